"""Validate the case feed once and store it partitioned by date for all tables and series in the brief."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.numbers import count_rows
from epibrief.operators.joins import join_lookups
from epibrief.plans.cases.feed import (
    MEASURES,
    dated_cases,
    get_last_day_cases,
    rejected_cases,
)
from epibrief.settings import Settings
from epibrief.sources.derived import DerivedTable
from epibrief.sources.feeds import DAILY_CASES
from epibrief.sources.store import cluster_by_partition, returns_stored_rows
from epibrief.sources.workspace import resolve_output_folder, run_concurrently

_KEYS = ["entity", "report_date"]


def with_latest_entry_flag(cases: DataFrame) -> DataFrame:
    """Add `is_latest_entry`, which is true for the highest `row_id` per entity and date."""
    entry_stats = cases.groupBy(_KEYS).agg(
        count_rows().alias("entries"), F.max("row_id").alias("latest_id")
    )
    is_latest = F.coalesce(F.col("row_id") == F.col("latest_id"), F.lit(True)).alias(
        "is_latest_entry"
    )
    joined = join_lookups(cases, [entry_stats.filter("entries > 1")], _KEYS)
    return joined.select(
        "row_id", "entity_id", *_KEYS, is_latest, "update_flag", *MEASURES
    )


class CleanCases:
    """The clean case table, partitioned by report date, and the quarantine table for rejected rows."""

    def __init__(self, spark: SparkSession, input_dir: str, folder: str):
        self.table = DerivedTable(
            spark,
            f"{folder}/clean_case_feed",
            DAILY_CASES,
            input_dir,
            derive=lambda cases: dated_cases(cases).drop("dated_at"),
            complete=lambda cases: cluster_by_partition(
                with_latest_entry_flag(cases), "report_date"
            ),
            partition_by="report_date",
        )
        quarantine_path = f"{folder}/quarantine/daily_cases"
        self.quarantine = DerivedTable(
            spark, quarantine_path, DAILY_CASES, input_dir, rejected_cases
        )

    def last_day(self) -> date | None:
        """Return the latest partition date without scanning the data."""
        return max(
            map(date.fromisoformat, self.table.stored.partitions()), default=None
        )


class CaseSource:
    """Reads case rows from the table in `settings.clean_dir` if it is up to date, otherwise from the raw feed."""

    def __init__(self, spark: SparkSession, input_dir: str, settings: Settings):
        clean = (
            CleanCases(spark, input_dir, settings.clean_dir)
            if settings.clean_dir
            else None
        )
        self._spark, self._input_dir = spark, input_dir
        self._stored = (
            clean.table.stored if clean and clean.table.is_current() else None
        )
        self.known_last_day = clean.last_day() if self._stored else None

    def history(self) -> DataFrame:
        """Return all rows with a non-null entity and date."""
        return (
            self._stored.read()
            if self._stored
            else dated_cases(DAILY_CASES.read(self._spark, self._input_dir))
        )

    def snapshot(self) -> DataFrame:
        """Return the rows for the latest date. When using the clean table, only that partition is read."""
        return (
            self._stored.read(only=[self.known_last_day])
            if self._stored
            else get_last_day_cases(self.history())
        )


@returns_stored_rows
def clean_case_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store cases partitioned by date, flag the latest entry per entity and date, and quarantine invalid rows."""
    clean = CleanCases(spark, input_dir, resolve_output_folder(spark, output_dir))
    run_concurrently(spark, [clean.table.refresh, clean.quarantine.refresh])
    return clean.table.stored.read()
