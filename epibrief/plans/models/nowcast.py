"""Nowcast final national test counts for recent days from historical reporting delays."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.numbers import sum_or_zero, ratio
from epibrief.plans.lab.submissions import filter_dated_reports
from epibrief.plans.quality.delays import aggregate_arrivals_by_delay
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import LAB_REPORTS
from epibrief.sources.workspace import checkpoint


def nowcast(
    reports: DataFrame, cutoff_date: date, settled_after: int = 28
) -> DataFrame:
    """Divide each unsettled day's test count by the share of tests that settled days had received at the same age.

    Only rows entered by `cutoff_date` are used. A day is settled (treated as final) once it is `settled_after` days old.
    """
    arrivals = checkpoint(
        aggregate_arrivals_by_delay(reports)
        .withColumn("age_days", F.datediff(F.lit(cutoff_date), "report_date"))
        .filter("delay_days <= age_days")
    )
    is_settled = F.col("age_days") >= settled_after
    tests_received = sum_or_zero(
        F.when(F.col("delay_days") <= F.col("age_days"), F.col("tests"))
    )
    expected_shares = (
        arrivals.filter(is_settled)
        .withColumn(
            "age_days", F.explode(F.sequence(F.lit(0), F.lit(settled_after - 1)))
        )
        .groupBy("age_days")
        .agg(ratio(tests_received, F.sum("tests")).alias("expected_share"))
    )
    return (
        arrivals.filter(~is_settled & (F.col("age_days") >= 0))
        .groupBy("report_date", "age_days")
        .agg(F.sum("tests").alias("tests_so_far"))
        .join(F.broadcast(expected_shares), "age_days", "left")
        .select("report_date", "age_days", "tests_so_far", "expected_share")
        .withColumn("nowcast_tests", ratio("tests_so_far", "expected_share"))
    )


def nowcast_daily_tests(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate final national test counts for the last four weeks, as of the end of the day before the run date."""
    return nowcast(
        filter_dated_reports(LAB_REPORTS.read(spark, input_dir)),
        settings.run_date - timedelta(days=1),
    )
