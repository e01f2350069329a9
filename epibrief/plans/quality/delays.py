"""Lab submission reporting delays and their effect on previously published metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epibrief.functions.dates import parse_date
from epibrief.functions.numbers import (
    count_rows,
    non_negative_or_zero,
    ratio,
    strict_sum,
    strict_sums,
)
from epibrief.operators.panel import repartition_by_entity
from epibrief.plans.lab.seven_day import covering_run_dates
from epibrief.plans.lab.submissions import filter_dated_reports, dated_submissions
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import LAB_REPORTS


def aggregate_arrivals_by_delay(dated_reports: DataFrame) -> DataFrame:
    """Aggregate submissions and tests by report date and entry delay. `delay_days` is negative for misdated entries.

    Rows without an entry date are excluded. Negative and null test counts are treated as zero.
    """
    delay = F.datediff(parse_date("updated_at"), "report_date")
    return (
        dated_reports.groupBy("report_date", delay.alias("delay_days"))
        .agg(
            count_rows().alias("submissions"),
            F.sum(non_negative_or_zero("tests")).alias("tests"),
        )
        .filter("delay_days is not null")
    )


def build_delay_triangle(dated_reports: DataFrame) -> DataFrame:
    """Compute the cumulative count and share of tests by report date and delay. Early entries count as on time."""
    report_date_window = Window.partitionBy("report_date")
    return (
        aggregate_arrivals_by_delay(dated_reports)
        .groupBy("report_date", non_negative_or_zero("delay_days").alias("delay_days"))
        .agg(F.sum("submissions").alias("submissions"), F.sum("tests").alias("tests"))
        .withColumn(
            "cum_tests", F.sum("tests").over(report_date_window.orderBy("delay_days"))
        )
        .withColumn(
            "share_arrived", ratio("cum_tests", F.sum("tests").over(report_date_window))
        )
    )


def find_restated_windows(
    submissions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the run dates and entities whose window received rows after the run date, with as-of and final totals."""
    is_late = F.col("entered_on") > F.col("run_date")
    sum_exprs = []
    for name in ("tests", "positives"):
        sum_exprs.append(
            strict_sum(F.when(is_late, 0).otherwise(F.col(name))).alias(f"{name}_known")
        )
        sum_exprs.append(strict_sum(name).alias(f"{name}_final"))
    return (
        repartition_by_entity(
            _aggregate_by_entry_date(submissions, settings), submissions.count()
        )
        .withColumn("run_date", F.explode(covering_run_dates(settings)))
        .filter(F.col("run_date") <= settings.run_date)
        .groupBy("run_date", "entity")
        .agg(
            F.sum(F.when(is_late, F.col("submissions"))).alias("late_submissions"),
            *sum_exprs,
        )
        .filter("late_submissions > 0")
    )


def _aggregate_by_entry_date(submissions: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate by entity, report date and `entered_on`, grouping entry dates that are late for the same run dates."""
    first_run, last_run = (
        F.date_add("report_date", bound(settings.window_ages)) for bound in (min, max)
    )
    entered_on = F.least(
        F.greatest(parse_date("updated_at"), first_run), F.date_add(last_run, 1)
    )
    return (
        submissions.filter(first_run <= settings.run_date)
        .groupBy("entity", "report_date", entered_on.alias("entered_on"))
        .agg(count_rows().alias("submissions"), *strict_sums("tests", "positives"))
    )


def submission_delay_triangle(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tabulate submission delays by report date to show how long reports must wait for late-arriving data."""
    return build_delay_triangle(
        filter_dated_reports(LAB_REPORTS.read(spark, input_dir))
    )


def seven_day_restatement(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the historical seven-day testing metrics that were restated by late submissions."""
    return find_restated_windows(
        dated_submissions(LAB_REPORTS.read(spark, input_dir)), settings
    )
