"""Embeddings quantized to integers, so that sums and products are exact and independent of aggregation order."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from epibrief.functions.numbers import finite_or_null
from epibrief.llm.tokens import as_numpy


def has_valid_embedding() -> Column:
    """Check that `embedding` is not null and all its components are finite numbers."""
    return F.coalesce(
        F.forall("embedding", lambda component: F.isnotnull(finite_or_null(component))),
        F.lit(False),
    )


def quantize_embedding(scale: int) -> Column:
    """Quantize each component x of `embedding` to floor(scale * x)."""
    return F.transform(
        "embedding", lambda component: F.floor(component.cast("double") * scale)
    )


def vector_bounds(vector_col: str) -> list[Column]:
    """Return aggregate expressions for the maximum vector length and maximum absolute component, each at least 1."""
    abs_extrema = (
        F.abs(func(vector_col).cast("double")) for func in (F.array_min, F.array_max)
    )
    return [
        F.greatest(F.max(value), F.lit(1))
        for value in (F.size(vector_col), F.greatest(*abs_extrema))
    ]


def as_matrix(
    list_array: pa.Array | pa.ChunkedArray, width: int, fill: int = 0
) -> np.ndarray:
    """Convert an Arrow list array of integers to a matrix, right-padding short rows with `fill`."""
    matrix = np.full((len(list_array), width), fill, np.int64)
    matrix[np.arange(width) < as_numpy(pc.list_value_length(list_array))[:, None]] = (
        as_numpy(pc.list_flatten(list_array))
    )
    return matrix
