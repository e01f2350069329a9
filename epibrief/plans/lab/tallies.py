"""Partial aggregates: sums over a subset of an entity's submissions that can be re-aggregated.

Each row has an `entity`, a `report_date`, the number of `submissions`, their net `tests` and `positives`
(null if any input is null), and `counted_tests` and `counted_positives` (negatives and nulls treated as zero).
The seven-day, weekly and cumulative summaries all accept this schema, so they work the same on individual
submissions and on a pre-aggregated feed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epibrief.functions.numbers import non_negative_or_zero, sums_or_zero, strict_sums


def to_partial_aggregates(submissions: DataFrame) -> DataFrame:
    """Convert each submission to a single-submission partial aggregate."""
    return submissions.withColumns(
        {
            "submissions": F.lit(1),
            "counted_tests": non_negative_or_zero("tests"),
            "counted_positives": non_negative_or_zero("positives"),
        }
    )


def net_sums() -> list[Column]:
    """Return expressions that sum `submissions`, `tests` and `positives` over partial aggregates."""
    return [*sums_or_zero("submissions"), *strict_sums("tests", "positives")]


def partial_aggregate_sums() -> list[Column]:
    """Return expressions that merge a group of partial aggregates into one by summing every metric."""
    return [*net_sums(), *sums_or_zero("counted_tests", "counted_positives")]


def aggregate_daily_counts(submissions: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum `tests` and `positives` by entity, day and `extra_keys`, treating negatives and nulls as zero."""
    agg_exprs = (
        F.sum(non_negative_or_zero(name)).alias(name) for name in ("tests", "positives")
    )
    return submissions.groupBy("entity", "report_date", *extra_keys).agg(*agg_exprs)
