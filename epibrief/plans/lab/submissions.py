"""Row-level validation and cleaning of lab submissions, the first step of every lab job."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.columns import without_inlining
from epibrief.functions.dates import month_start, parse_date, is_on_or_after
from epibrief.functions.numbers import (
    clamp_negative,
    finite_or_null,
    ratio,
    round_even,
    round_whole,
)
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.derived import DerivedTable
from epibrief.sources.feeds import LAB_REPORTS
from epibrief.sources.store import returns_stored_rows
from epibrief.sources.workspace import resolve_output_folder, run_concurrently

CLEAN_COLUMNS = (
    "submission_id",
    "entity",
    "report_date",
    "tests",
    "positives",
    "percent_positive",
)


def percent_positive() -> Column:
    """Return positives per 100 tests, rounded to the three decimal places used for daily metrics."""
    return round_even(ratio("positives", "tests", per=100), 3)


def filter_dated_reports(reports: DataFrame) -> DataFrame:
    """Parse `report_date` and keep rows with a non-null entity and a valid date. Metrics are left unchanged."""
    parsed = reports.withColumn(
        "report_date", without_inlining(parse_date("reported_at"))
    )
    return parsed.filter("entity is not null and report_date is not null")


def impute_results(reports: DataFrame) -> DataFrame:
    """Impute a missing `positives` or `percent_positive` from the other, since many areas report only one.

    Reported values take precedence, even if they are negative or inconsistent with each other.
    """
    percent = finite_or_null("percent_positive")
    positives = F.coalesce("positives", round_whole(F.col("tests") * (percent / 100)))
    return reports.withColumn("positives", positives).withColumn(
        "percent_positive", F.coalesce(percent, percent_positive())
    )


def dated_submissions(reports: DataFrame) -> DataFrame:
    """Return rows with an entity and a valid date, with results imputed. Used as the input to audits and analyses."""
    return impute_results(filter_dated_reports(reports))


def clean_submissions(reports: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the dated submissions, excluding entity names reserved for the total and cohort rows."""
    return dated_submissions(reports.filter(~_has_reserved_name(settings)))


def get_rejected_submissions(
    reports: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the raw rows rejected by `clean_submissions`, each with the first matching `reason`."""
    reason = (
        F.when(F.isnull("entity"), "no_entity")
        .when(_has_reserved_name(settings), "reserved_entity")
        .when(F.isnull(parse_date("reported_at")), "no_date")
    )
    return reports.withColumn("reason", reason).filter("reason is not null")


def clamp_negatives(submissions: DataFrame) -> DataFrame:
    """Clamp negative counts to zero. The percent becomes zero if either count is negative, else null if either is null."""
    is_correction = (F.col("tests") < 0) | (F.col("positives") < 0)
    return submissions.withColumns(
        {
            "tests": clamp_negative("tests"),
            "positives": clamp_negative("positives"),
            "percent_positive": F.when(is_correction, 0.0).when(
                ~is_correction, F.col("percent_positive")
            ),
        }
    )


def _has_reserved_name(settings: Settings) -> Column:
    return F.col("entity").isin(settings.total_name, settings.cohort.lab_name)


class CleanLabReports:
    """A table of clean submissions, partitioned by month and sorted by date, plus a quarantine for rejected rows.

    The feed is already roughly in chronological order, so no shuffle is needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        folder: str,
        settings: Settings = DEFAULTS,
    ):
        def derive_clean(reports: DataFrame) -> DataFrame:
            month = month_start("report_date").alias("month")
            return clean_submissions(reports, settings).select(*CLEAN_COLUMNS, month)

        def derive_rejected(reports: DataFrame) -> DataFrame:
            return get_rejected_submissions(reports, settings)

        source_options = {
            "feed": LAB_REPORTS,
            "input_dir": input_dir,
            "rules": [settings.total_name, settings.cohort.lab_name],
        }
        layout_options = {"partition_by": "month", "sort_by": "report_date"}
        self.table = DerivedTable(
            spark,
            f"{folder}/clean_lab_reports",
            derive=derive_clean,
            **source_options,
            **layout_options,
        )
        self.quarantine = DerivedTable(
            spark,
            f"{folder}/quarantine/lab_reports",
            derive=derive_rejected,
            **source_options,
        )

    def read(self, first: date | None = None, before: date | None = None) -> DataFrame:
        """Read the stored submissions, optionally bounded by `first` (inclusive) and `before` (exclusive)."""
        df = self.table.stored.read()
        if first:
            df = df.filter(
                (F.col("month") >= first.replace(day=1))
                & (F.col("report_date") >= first)
            )
        if before:
            df = df.filter((F.col("month") < before) & (F.col("report_date") < before))
        return df.drop("month")


def read_submissions(
    spark: SparkSession,
    feed_dir: str,
    settings: Settings,
    first: date | None = None,
    before: date | None = None,
) -> DataFrame:
    """Read clean submissions in the date range from `settings.clean_dir` if up to date, otherwise from the raw feed."""
    if settings.clean_dir:
        clean_reports = CleanLabReports(spark, feed_dir, settings.clean_dir, settings)
        if clean_reports.table.is_current():
            return clean_reports.read(first, before)
    reports = LAB_REPORTS.read(spark, feed_dir)
    if first:
        reports = reports.filter(is_on_or_after("reported_at", first))
    if before:
        reports = reports.filter(~is_on_or_after("reported_at", before))
    return clean_submissions(reports, settings).select(*CLEAN_COLUMNS)


@returns_stored_rows
def clean_lab_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write valid, imputed lab submissions to the clean table and rejected rows to the quarantine table."""
    clean_reports = CleanLabReports(
        spark, input_dir, resolve_output_folder(spark, output_dir), settings
    )
    run_concurrently(
        spark, [clean_reports.table.refresh, clean_reports.quarantine.refresh]
    )
    return clean_reports.read()


def clamp_corrections(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the clean submissions with negative corrections clamped to zero, as used by the daily panel."""
    return clamp_negatives(read_submissions(spark, input_dir, settings))
