"""Operators that prepare text corpora for training language models. See README.md in this directory.

Nothing else in `epibrief` depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, pandas and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
