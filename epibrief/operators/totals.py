"""Operators that return totals and row counts as DataFrame rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epibrief.functions.numbers import count_rows


def with_total_rows(
    df: DataFrame,
    group_by: Sequence[str],
    sums: Sequence[Column],
    total_name: str,
    entity_col: str = "entity",
) -> DataFrame:
    """Aggregate `sums` by `group_by` and entity, adding a rollup row named `total_name` to each group.

    Each row is exploded into an entity row and a total row, so `df` is scanned once; a union with a second
    aggregate would compute it twice. Pre-aggregate to one row per entity and group to keep the explode cheap.
    """
    entity_and_total = F.explode(F.array(entity_col, F.lit(total_name)))
    return (
        df.withColumn(entity_col, entity_and_total)
        .groupBy(*group_by, entity_col)
        .agg(*sums)
    )


def count_rows_per_frame(frames: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return one row per DataFrame, including empty ones, with its name in `name_col` and its `row_count`."""
    counts = (
        df.agg(F.lit(name).alias(name_col), count_rows().alias("row_count"))
        for name, df in frames.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df), counts)
