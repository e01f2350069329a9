"""Null-propagating arithmetic for published figures."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from epibrief.functions.columns import ColumnOrName, as_column


def round_even(value: ColumnOrName, digits: int) -> Column:
    """Round half to even after scaling the double by 10^digits. Adding zero normalises -0.0 to 0.0."""
    scale = 10.0**digits
    return F.rint(as_column(value) * scale) / scale + 0.0


def round_whole(value: ColumnOrName) -> Column:
    """Round half to even and cast to bigint. Return null on overflow."""
    return F.rint(value).try_cast("bigint")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName, per: int = 1) -> Column:
    """Return (numerator / denominator) * per, or null if the denominator is zero."""
    quotient = F.try_divide(numerator, denominator)
    return quotient if per == 1 else quotient * per


def relative_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the change as a fraction of the previous value."""
    return ratio(as_column(current) - as_column(previous), previous)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def clamp_negative(count: ColumnOrName) -> Column:
    """Clamp negative counts to zero, preserving nulls."""
    count = as_column(count)
    return F.when(count < 0, 0).otherwise(count)


def non_negative_or_zero(count: ColumnOrName) -> Column:
    """Replace negative and null counts with zero, for totals that must never decrease."""
    return F.greatest(count, F.lit(0))


def count_rows() -> Column:
    """Count the rows in a group."""
    return F.count(F.lit(1))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the non-null values in a group. Return zero if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def strict_sum(value: ColumnOrName) -> Column:
    """Sum the values in a group. Return null if any value is null, and zero for empty input.

    The operation is associative, so it can be computed from partial aggregates.
    """
    return F.when(F.count(value) == count_rows(), sum_or_zero(value))


def strict_sums(*col_names: str) -> list[Column]:
    """Apply `strict_sum` to each column, keeping the column names."""
    return [strict_sum(name).alias(name) for name in col_names]


def sums_or_zero(*col_names: str) -> list[Column]:
    """Apply `sum_or_zero` to each column, keeping the column names."""
    return [sum_or_zero(name).alias(name) for name in col_names]


def sum_of_rounded(value: ColumnOrName, digits: int) -> Column:
    """Compute the `strict_sum` of values rounded to `digits` decimal places, independent of summation order."""
    scale = 10.0**digits
    return strict_sum(F.rint(as_column(value) * scale)) / scale
