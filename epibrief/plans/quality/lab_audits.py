"""Audits for lab feed issues that the reports do not check: duplicates, invalid values, corrections and spikes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epibrief.functions.dates import parse_date
from epibrief.functions.numbers import (
    count_rows,
    non_negative_or_zero,
    sum_or_zero,
    ratio,
)
from epibrief.operators.panel import day_range_window, cumulative_window
from epibrief.plans.lab.submissions import filter_dated_reports
from epibrief.sources.feeds import LAB_REPORTS


def find_duplicate_entity_days(dated_reports: DataFrame) -> DataFrame:
    """Return entity-days that have multiple rows, with test totals before and after removing exact duplicates."""
    submissions = dated_reports.groupBy(
        "entity", "report_date", "submission_id", "tests"
    ).agg(count_rows().alias("copies"))
    return (
        submissions.groupBy("entity", "report_date")
        .agg(
            F.sum("copies").alias("row_count"),
            count_rows().alias("submissions"),
            sum_or_zero(F.col("tests") * F.col("copies")).alias("tests_all"),
            sum_or_zero("tests").alias("tests_once"),
            F.max("submission_id").alias("latest_submission_id"),
        )
        .filter("row_count > 1")
    )


def count_invalid_values(reports: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Count the rows that fail each data quality check, per entity. `tolerance` is in percentage points."""
    tests = F.col("tests")
    positives = F.col("positives")
    percent = F.nanvl("percent_positive", F.lit(None))
    violations = {
        "undated": parse_date("reported_at").isNull(),
        "no_tests": tests.isNull(),
        "percent_only": positives.isNull() & percent.isNotNull(),
        "count_only": positives.isNotNull() & percent.isNull(),
        "no_result": positives.isNull() & percent.isNull(),
        "negative": (tests < 0) | (positives < 0),
        "above_tests": (tests >= 0) & (positives > tests),
        "contradictory": (tests > 0)
        & (F.abs(percent - ratio(positives, tests, per=100)) > tolerance),
    }
    counts = (
        F.count_if(condition).alias(name) for name, condition in violations.items()
    )
    return (
        reports.filter("entity is not null")
        .groupBy("entity")
        .agg(count_rows().alias("row_count"), *counts)
    )


def absorb_corrections(dated_reports: DataFrame) -> DataFrame:
    """Deduct negative daily test counts from the preceding days: 10, 4, -6, 3 becomes 8, 0, 0, 3.

    The adjusted cumulative total is the largest non-decreasing series that never exceeds the net cumulative total.
    """
    date_desc_window = Window.partitionBy("entity").orderBy(F.desc("report_date"))
    lookahead_window = date_desc_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        dated_reports.groupBy("entity", "report_date")
        .agg(sum_or_zero("tests").alias("net_tests"))
        .withColumn("net_cum", F.sum("net_tests").over(cumulative_window()))
        .withColumn(
            "adjusted_cum",
            non_negative_or_zero(F.min("net_cum").over(lookahead_window)),
        )
        .withColumn(
            "adjusted_tests",
            F.col("adjusted_cum") - F.lead("adjusted_cum", 1, 0).over(date_desc_window),
        )
        .select(
            "entity",
            "report_date",
            "net_tests",
            "net_cum",
            "adjusted_tests",
            "adjusted_cum",
        )
    )


def find_volume_spikes(
    dated_reports: DataFrame,
    lookback_days: int = 28,
    min_baseline_days: int = 7,
    factor: float = 5.0,
) -> DataFrame:
    """Return entity-days whose tests exceed `factor` times the entity's median over the preceding `lookback_days`."""
    baseline_days = F.col("baseline_days")
    median_low, median_high = (
        F.get("earlier", F.shiftright(index, 1))
        for index in (baseline_days - 1, baseline_days)
    )
    return (
        dated_reports.filter("tests is not null")
        .groupBy("entity", "report_date")
        .agg(F.sum("tests").alias("tests"))
        .withColumn(
            "earlier",
            F.sort_array(
                F.collect_list("tests").over(day_range_window(-lookback_days, -1))
            ),
        )
        .withColumn("baseline_days", F.array_size("earlier"))
        .withColumn("median_tests", median_low / 2 + median_high / 2)
        .filter(
            (baseline_days >= min_baseline_days)
            & (F.col("tests") > F.col("median_tests") * factor)
        )
        .filter("median_tests > 0")
        .withColumn("ratio", ratio("tests", "median_tests"))
        .drop("earlier")
    )


def repeated_submission_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find entity-days with multiple lab rows, and measure how much exact duplicates inflate their test counts."""
    return find_duplicate_entity_days(
        filter_dated_reports(LAB_REPORTS.read(spark, input_dir))
    )


def lab_value_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each submitter's lab rows that are undated, incomplete, negative or contradictory."""
    return count_invalid_values(LAB_REPORTS.read(spark, input_dir))


def absorb_negative_corrections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return non-negative daily test counts that preserve each entity's net total."""
    return absorb_corrections(filter_dated_reports(LAB_REPORTS.read(spark, input_dir)))


def testing_volume_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag days when an entity's tests far exceed its recent median, a sign of data entry errors or backlogs."""
    return find_volume_spikes(filter_dated_reports(LAB_REPORTS.read(spark, input_dir)))
