"""Data for the brief's three trend charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.display import axis_label
from epibrief.operators.selection import last_n_rows
from epibrief.plans.cases.clean import CaseSource
from epibrief.plans.cases.feed import dated_cases
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import DAILY_CASES

CHART_MEASURES = ("new_cases", "new_deaths", "active_cases")


def trend_points(cases: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the published national metrics from the latest reports, one row per chart and point, oldest first."""
    national = dated_cases(cases).filter(F.col("entity") == settings.total_name)
    order_by = ["report_date", "row_id"]
    return (
        last_n_rows(
            national.select(*order_by, *CHART_MEASURES),
            order_by,
            settings.trend_points,
            number="point_no",
        )
        .unpivot(["point_no", "report_date"], CHART_MEASURES, "measure", "amount")
        .select(
            "measure",
            "point_no",
            "report_date",
            axis_label("report_date").alias("label"),
            "amount",
        )
    )


def axis_ranges(cases: DataFrame) -> DataFrame:
    """Return each chart's axis range, from zero to the all-time peak, so that recent values are shown in proportion."""
    return (
        cases.agg(*(F.max(name).alias(name) for name in CHART_MEASURES))
        .unpivot([], CHART_MEASURES, "measure", "upper_limit")
        .select("measure", F.lit(0).cast("bigint").alias("lower_limit"), "upper_limit")
    )


def national_trend_series(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return national new cases, new deaths and active cases from the latest reports."""
    return trend_points(CaseSource(spark, input_dir, settings).history(), settings)


def trend_value_range(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the axis range of each trend chart."""
    return axis_ranges(DAILY_CASES.read(spark, input_dir))
