"""Legacy running totals, retained to explain the figures published in older briefs.

Two bugs in the legacy logic are reproduced intentionally. An entity's total freezes permanently at its first
missing day or null count. If its series starts with either, it inherits the total of the preceding entity in
alphabetical order. Use the daily panel for new work.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.operators.joins import salted_join
from epibrief.operators.ordering import fill_down
from epibrief.operators.panel import observed_days, entity_window, cumulative_window
from epibrief.plans.lab.submissions import clamp_corrections
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.workspace import checkpoint

_COUNTS = ("tests", "positives")


def compute_legacy_running_totals(clamped: DataFrame) -> DataFrame:
    """Compute the legacy running totals for every entity and report date."""
    days = observed_days(checkpoint(clamped.select("report_date").distinct()))
    # An entity's series has no gaps as long as its n-th date matches the calendar's n-th date.
    is_contiguous = F.col("report_date") == F.try_element_at(days, F.col("day_no"))
    totals = F.struct(
        "day_no",
        *(F.sum(name).over(cumulative_window()).alias(name) for name in _COUNTS),
    )
    entity_totals = (
        _sum_before_first_null(clamped)
        .withColumn("day_no", F.row_number().over(entity_window()))
        .withColumn("totals", totals)
        .groupBy("entity")
        .agg(
            F.sort_array(F.collect_list(F.when(is_contiguous, F.col("totals")))).alias(
                "unbroken"
            )
        )
        .withColumns(
            {name: F.try_element_at("unbroken", F.lit(-1))[name] for name in _COUNTS}
        )
        # The downstream sort reads its input twice; a shuffle here avoids recomputing the windows.
        .hint("rebalance")
    )
    # From the first gap onward, use the entity's last totals or, if it has none, forward-fill from earlier entities.
    cumulative_columns = (
        F.coalesce(F.get("unbroken", "index")[name], name).alias(f"cum_{name}")
        for name in _COUNTS
    )
    return (
        fill_down(entity_totals, ["entity"], _COUNTS)
        .select("*", F.posexplode(days).alias("index", "report_date"))
        .select("entity", "report_date", *cumulative_columns)
    )


def _sum_before_first_null(clamped: DataFrame) -> DataFrame:
    """Sum each count column by entity and day, using only submissions before the entity's first null in that column."""
    sort_key = F.struct("report_date", "submission_id")
    first_nulls = (
        clamped.filter("tests is null or positives is null")
        .groupBy("entity")
        .agg(
            *(
                F.min(F.when(F.isnull(name), sort_key)).alias(f"unknown_{name}")
                for name in _COUNTS
            )
        )
    )
    masked_counts = {
        name: F.when(sort_key >= F.col(f"unknown_{name}"), None).otherwise(F.col(name))
        for name in _COUNTS
    }
    return (
        salted_join(clamped, first_nulls, ["entity"], "left")
        .groupBy("entity", "report_date")
        .agg(*(F.sum(count).alias(name) for name, count in masked_counts.items()))
    )


def frozen_cumulative_panel(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reproduce the legacy running totals, which freeze at the first gap and leak across entities."""
    return compute_legacy_running_totals(clamp_corrections(spark, input_dir, settings))
