"""Internal consistency checks for the case feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.numbers import sum_or_zero
from epibrief.operators.panel import entity_window
from epibrief.plans.cases.feed import case_days
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import DAILY_CASES

_RECONCILED_MEASURES = (
    "total_cases",
    "new_cases",
    "total_deaths",
    "new_deaths",
    "active_cases",
)


def find_cumulative_mismatches(panel: DataFrame) -> DataFrame:
    """Return the days on which a cumulative total differs from the previous day's total plus the reported increase."""

    def build_daily_change(measure: str) -> Column:
        return F.struct(
            F.lag(f"total_{measure}").over(entity_window()).alias("previous_total"),
            F.col(f"total_{measure}").alias("total"),
            F.col(f"new_{measure}").alias("reported_new"),
        )

    return (
        panel.withColumns(
            {
                "previous_date": F.lag("report_date").over(entity_window()),
                "cases": build_daily_change("cases"),
                "deaths": build_daily_change("deaths"),
            }
        )
        .filter(F.datediff("report_date", "previous_date") == 1)
        .unpivot(["entity", "report_date"], ["cases", "deaths"], "measure", "step")
        .select("entity", "report_date", "measure", "step.*")
        .withColumn(
            "difference",
            F.col("total") - F.col("previous_total") - F.col("reported_new"),
        )
        .filter("difference != 0")
    )


def reconcile_total(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare the published total with the sum of all other entities' non-null values, per day and measure."""
    is_total = F.col("entity") == settings.total_name

    def build_comparison(measure: str) -> Column:
        entity_value = F.when(~is_total, F.col(measure))
        return F.struct(
            F.max(F.when(is_total, F.col(measure))).alias("published"),
            sum_or_zero(entity_value).alias("summed"),
            F.count(entity_value).alias("entities_counted"),
        ).alias(measure)

    return (
        panel.groupBy("report_date")
        .agg(*map(build_comparison, _RECONCILED_MEASURES))
        .unpivot("report_date", _RECONCILED_MEASURES, "measure", "comparison")
        .select("report_date", "measure", "comparison.*")
        .withColumn("difference", F.col("published") - F.col("summed"))
    )


def case_feed_breaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find days on which the change in an entity's cumulative cases or deaths differs from the reported daily count."""
    return find_cumulative_mismatches(case_days(DAILY_CASES.read(spark, input_dir)))


def national_total_reconciliation(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the published national case figures with the sum of all other entities, day by day."""
    return reconcile_total(case_days(DAILY_CASES.read(spark, input_dir)), settings)
