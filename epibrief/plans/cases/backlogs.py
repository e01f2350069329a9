"""Redistribution of case backlogs that accumulate over a weekend or holiday and are reported on a single day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epibrief.functions.numbers import count_rows
from epibrief.operators.panel import entity_window
from epibrief.plans.cases.feed import case_days
from epibrief.sources.feeds import DAILY_CASES


def redistribute_backlogs(panel: DataFrame) -> DataFrame:
    """Distribute each day's new cases evenly over it and the directly preceding zero-count rows flagged as not updated.

    `spread_cases` values are integers, with any remainder assigned to the later days so that each entity's total
    is preserved. Negative corrections and null counts are not redistributed.
    """
    is_backlog_day = F.col("update_flag").eqNullSafe("FALSE") & F.col(
        "new_cases"
    ).eqNullSafe(0)
    updates_before = F.count_if(~is_backlog_day).over(
        entity_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    backlog_window = Window.partitionBy("entity", "updates_before")
    allocated_cases = F.expr("(pooled_cases + day_in_pool - 1) div days_pooled")
    return (
        panel.withColumn("updates_before", updates_before)
        .withColumns(
            {
                "pooled_cases": F.sum("new_cases").over(backlog_window),
                "days_pooled": count_rows().over(backlog_window),
                "day_in_pool": F.row_number().over(
                    backlog_window.orderBy("report_date")
                ),
            }
        )
        .withColumn(
            "spread_cases",
            F.when(F.col("pooled_cases") > 0, allocated_cases).otherwise(
                F.col("new_cases")
            ),
        )
        .select("entity", "report_date", "new_cases", "spread_cases", "days_pooled")
    )


def spread_held_back_cases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return daily new cases without the artificial dips and Monday spikes from areas that skip weekend reporting."""
    return redistribute_backlogs(
        case_days(DAILY_CASES.read(spark, input_dir), also=["update_flag"])
    )
