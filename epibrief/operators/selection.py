"""Operators that select the latest rows per key, per group or across a whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epibrief.functions.dates import week_start


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a table-wide aggregate as a scalar subquery, avoiding a join or an eager action."""
    return df.agg(aggregate).scalar()


def last_day(df: DataFrame, date_col: str = "report_date") -> Column:
    """Return the table's latest date as a scalar subquery."""
    return global_aggregate(df, F.max(date_col))


def filter_closed_weeks(
    df: DataFrame, latest_date: Column, date_col: str = "report_date"
) -> DataFrame:
    """Drop the week containing the feed's `latest_date`, even if complete, since its reports are still arriving."""
    return df.filter(F.col(date_col) < week_start(latest_date))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `order_by`.

    Nulls sort lowest. Each key must have at least one non-null ordering value, and tied rows must be identical.
    Using an aggregate reduces a hot key to one row per task before the shuffle and allows column pruning.
    """
    sort_key = _sort_key(order_by)
    latest_values = (
        F.max_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    )
    return df.groupBy(*keys).agg(*latest_values).select(df.columns)


def filter_newer_rows(
    df: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    or_equal: bool = False,
) -> DataFrame:
    """Keep rows whose `order_by` exceeds that of every `existing` row with the same key. `or_equal` also keeps ties."""
    existing_keys = existing.select(*keys, _sort_key(order_by)).toDF(
        *(f"_known_{name}" for name in (*keys, "order"))
    )
    key_conditions = [F.col(name) == F.col(f"_known_{name}") for name in keys]
    existing_order = F.col("_known_order")
    new_order = _sort_key(order_by)
    return df.join(
        existing_keys,
        [
            *key_conditions,
            existing_order > new_order if or_equal else existing_order >= new_order,
        ],
        "left_anti",
    )


def last_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Keep each group's n rows with the greatest `order_by`. Each task applies the limit before the shuffle."""
    window = Window.partitionBy(*group_by).orderBy(F.desc(order_by))
    return (
        df.withColumn("recency", F.row_number().over(window))
        .filter(F.col("recency") <= n)
        .drop("recency")
    )


def last_n_rows(
    df: DataFrame, order_by: Sequence[str], n: int, number: str
) -> DataFrame:
    """Keep the table's n rows with the greatest `order_by`, numbered from 1 in ascending order."""
    other_cols = [name for name in df.columns if name not in order_by]
    top_n = df.orderBy(*map(F.desc, order_by)).limit(n)
    sorted_rows = top_n.agg(
        F.sort_array(F.collect_list(F.struct(*order_by, *other_cols))).alias("rows")
    )
    return sorted_rows.select(F.posexplode("rows")).select(
        (F.col("pos") + 1).alias(number), "col.*"
    )


def _sort_key(order_by: Sequence[str]) -> Column:
    """Build a sort key, skipping the struct for a single column to allow hash aggregation and filter pushdown."""
    return F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
