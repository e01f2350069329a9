"""Operators for panel data: tables with at most one row per entity and day.

An entity's row count is bounded by the number of days, however many submissions it sent, so windows partitioned by
entity and arrays of days are safe here. Reduce a feed to a panel before using them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from epibrief.operators.selection import global_aggregate

_CELLS_PER_TASK = 200_000


def repartition_by_entity(
    panel: DataFrame, num_cells: int, entity: str = "entity"
) -> DataFrame:
    """Repartition by entity, with enough partitions for the `num_cells` cells that the rows will expand to.

    Spark would size partitions by compressed bytes, which is a poor estimate of the memory a task will need.
    """
    shuffle_partitions = int(
        panel.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return panel.repartition(
        max(shuffle_partitions, num_cells // _CELLS_PER_TASK + 1), entity
    )


def entity_window(day: str = "report_date", entity: str = "entity") -> WindowSpec:
    """Return a window partitioned by entity and ordered by day."""
    return Window.partitionBy(entity).orderBy(day)


def cumulative_window(day: str = "report_date", entity: str = "entity") -> WindowSpec:
    """Return a window from the entity's first row through the current row."""
    return entity_window(day, entity).rowsBetween(Window.unboundedPreceding, 0)


def day_range_window(
    first: int, last: int, day: str = "report_date", entity: str = "entity"
) -> WindowSpec:
    """Return a per-entity window from `first` to `last` calendar days after the current row; negative means before."""
    return (
        Window.partitionBy(entity).orderBy(F.unix_date(day)).rangeBetween(first, last)
    )


def observed_days(df: DataFrame, day: str = "report_date") -> Column:
    """Return the table's distinct days as an ascending array. Days with no reports are not included."""
    return global_aggregate(
        df.select(day).distinct(), F.sort_array(F.collect_list(day))
    )


def densify(
    panel: DataFrame,
    days: Column,
    carry: Sequence[str] = (),
    day: str = "report_date",
    entity: str = "entity",
    fixed: Sequence[str] = (),
) -> DataFrame:
    """Fill gaps so every entity has a row for each of `days`, an ascending array that includes all the panel's days.

    `has_row` is true for original rows. In generated rows, `carry` columns are forward-filled from the entity's
    previous row, `fixed` columns keep their constant per-entity value, and all others are null. Each row is
    exploded over the gap that follows it, so no entity-by-day grid or join is needed.
    """
    window = entity_window(day, entity)
    is_first = F.isnull(F.lag(day).over(window))
    next_day = F.lead(day).over(window)
    spans = panel.withColumns(
        {"_is_first": is_first, "_next_day": next_day}
    ).withColumns(
        {
            "_from": F.when(F.col("_is_first"), 1).otherwise(
                F.array_position(days, F.col(day))
            ),
            "_until": F.coalesce(
                F.array_position(days, F.col("_next_day")), F.array_size(days) + 1
            ),
        }
    )
    exploded = spans.withColumn(
        "_day", F.explode(F.slice(days, "_from", F.col("_until") - F.col("_from")))
    )
    is_original = F.col("_day") == F.col(day)
    is_on_or_after = F.col("_day") >= F.col(day)
    values = (
        F.when(is_on_or_after if name in carry else is_original, F.col(name)).alias(
            name
        )
        for name in panel.columns
        if name not in (entity, day, *fixed)
    )
    return exploded.select(
        entity, F.col("_day").alias(day), is_original.alias("has_row"), *fixed, *values
    )


def find_missing_entity_days(
    df: DataFrame, day: str = "report_date", entity: str = "entity"
) -> DataFrame:
    """Return the combinations of observed entity and observed day that have no row. Null counts as a value for both.

    `df` need not be a panel: only each entity's set of days is shuffled.
    """
    null_day = F.array_repeat(
        F.lit(None).cast("date"), F.max(F.isnull(day).cast("int"))
    )
    days = F.concat(F.collect_set(day), null_day)
    entity_days = df.groupBy(entity).agg(days.alias("days"))
    all_days = global_aggregate(
        entity_days.select(F.explode("days").alias(day)).distinct(), days
    )
    return entity_days.select(
        entity, F.explode(F.array_except(all_days, "days")).alias(day)
    )


def forward_fill(
    panel: DataFrame,
    columns: Sequence[str],
    day: str = "report_date",
    entity: str = "entity",
) -> DataFrame:
    """Fill nulls in `columns` with the entity's last non-null value."""
    return panel.withColumns(
        {
            name: F.last(name, ignorenulls=True).over(cumulative_window(day, entity))
            for name in columns
        }
    )
