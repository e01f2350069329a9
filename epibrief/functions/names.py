"""Normalisation of column and entity names.

Spark has no Unicode normalisation, so this is the only place that uses Python UDFs. Callers apply
them to distinct names, never to every row of a feed.
"""

import re
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterable
from functools import cache

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from epibrief.functions.columns import ColumnOrName

# Pickle this module's helpers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Symbols that are spelled out, or removed without introducing a word boundary.
_SYMBOL_REPLACEMENTS = str.maketrans(
    {"%": " percent ", "#": " number ", "'": "", "’": "", '"': ""}
)


def to_snake_case(header: str) -> str:
    """Convert a header to an identifier: '% Reactive' to 'percent_reactive', '14-day note' to 'x14_day_note'."""
    decomposed = unicodedata.normalize("NFD", header.translate(_SYMBOL_REPLACEMENTS))
    unaccented = "".join(char for char in decomposed if not unicodedata.combining(char))
    name = "_".join(
        re.findall("[a-z0-9]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", unaccented).lower())
    )
    return name if name[:1].isalpha() else f"x{name}"


def clean_names(headers: Iterable[str]) -> list[str]:
    """Convert headers to snake_case, suffixing duplicates with '_2', '_3' and so on until all names are unique."""
    names = [to_snake_case(header) for header in headers]
    while len(set(names)) < len(names):
        occurrences: Counter[str] = Counter()
        for index, name in enumerate(names):
            occurrences[name] += 1
            if occurrences[name] > 1:
                names[index] = f"{name}_{occurrences[name]}"
    return names


def clean_name_array(headers: ColumnOrName) -> Column:
    """Apply `clean_names` to a column of header arrays. Each distinct array is cleaned once per batch."""

    def clean_batch(header_arrays: pd.Series) -> pd.Series:
        return header_arrays.map(tuple).map(cache(clean_names))

    return F.pandas_udf(clean_batch, "array<string>")(headers)


def normalize_name(name: ColumnOrName) -> Column:
    """Build a matching key that ignores case, leading and trailing spaces, and Unicode normalisation form."""

    def to_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return F.lower(F.trim(F.pandas_udf(to_nfc, "string")(name)))
