"""Backfills for historical run dates, partitioned by run date.

Multiple run dates are computed in a single plan and written in batches. A restart skips the dates already written.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.columns import without_inlining, array_literal
from epibrief.functions.dates import is_in_dates, parse_date
from epibrief.operators.joins import join_lookups
from epibrief.plans.brief.situation import METRIC_TYPES
from epibrief.plans.cases.feed import dated_cases
from epibrief.plans.cases.rates import with_case_rate
from epibrief.plans.lab.figures import compute_lab_metrics, aggregate_by_run_date
from epibrief.plans.lab.seven_day import (
    SUMMARY_SCHEMA,
    covering_run_dates,
    prefilter_to_windows,
    summarize_windows,
)
from epibrief.plans.lab.submissions import clean_submissions
from epibrief.plans.lab.tallies import to_partial_aggregates
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import DAILY_CASES, LAB_REPORTS, POPULATION
from epibrief.sources.store import (
    StoredTable,
    cluster_by_partition,
    returns_stored_rows,
)
from epibrief.sources.workspace import checkpoint, resolve_output_folder


def find_missing_run_dates(table: StoredTable, run_dates: Iterable[date]) -> list[date]:
    """Return the run dates that have no partition in the table, in ascending order."""
    existing_partitions = table.partitions()
    return sorted(
        run_date for run_date in run_dates if str(run_date) not in existing_partitions
    )


def write_in_batches(
    table: StoredTable,
    run_dates: Sequence[date],
    batch_size: int,
    build_batch: Callable[[Sequence[date]], DataFrame],
) -> None:
    """Build and write `batch_size` run dates at a time, so an interruption loses at most one batch."""
    for start in range(0, len(run_dates), batch_size):
        table.write(
            cluster_by_partition(
                build_batch(run_dates[start : start + batch_size]), "run_date"
            )
        )


def aggregate_as_of_run_dates(
    reports: DataFrame, run_dates: Sequence[date], settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute partial aggregates as of each run date, excluding submissions dated or entered after it."""
    known_from = F.greatest(
        "report_date", parse_date("updated_at"), F.lit(min(run_dates))
    )
    submissions = clean_submissions(reports, settings).withColumn(
        "known_from", without_inlining(known_from)
    )
    return aggregate_by_run_date(
        submissions.filter(F.col("known_from") <= max(run_dates)), run_dates, settings
    )


def build_case_snapshots(cases: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Return the case rows for the latest report date on or before each run date. Broadcasts one row per run date."""
    dated_rows = dated_cases(cases)
    latest_report_dates = (
        dated_rows.select("report_date")
        .distinct()
        .withColumn("run_date", F.explode(array_literal(run_dates, "date")))
        .filter("report_date <= run_date")
        .groupBy("run_date")
        .agg(F.max("report_date").alias("report_date"))
    )
    return dated_rows.join(F.broadcast(latest_report_dates), "report_date")


@returns_stored_rows
def backfill_seven_day_summaries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    dates_per_write: int = 91,
) -> DataFrame:
    """Backfill the seven-day testing summary for every run date, up to the current one, whose window has data."""
    table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/seven_day_summaries",
        SUMMARY_SCHEMA,
        "run_date",
    )
    reports = LAB_REPORTS.read(spark, input_dir)
    population = POPULATION.read(spark, input_dir)
    run_date = F.explode(covering_run_dates(settings)).alias("run_date")

    def build_batch(batch_dates: Sequence[date]) -> DataFrame:
        partials = to_partial_aggregates(
            clean_submissions(
                prefilter_to_windows(reports, batch_dates, settings), settings
            )
        )
        batch_partials = partials.select("*", run_date).filter(
            is_in_dates("run_date", batch_dates)
        )
        return summarize_windows(batch_partials, population, batch_dates, settings)

    dates_with_data = (
        clean_submissions(reports, settings)
        .select("report_date")
        .distinct()
        .select(run_date)
        .distinct()
    )
    run_dates = [
        day
        for (day,) in dates_with_data.filter(
            F.col("run_date") <= settings.run_date
        ).collect()
    ]
    write_in_batches(
        table, find_missing_run_dates(table, run_dates), dates_per_write, build_batch
    )
    return table.read(only=run_dates)


@returns_stored_rows
def backfill_situation_figures(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    first_run_date: date | None = None,
    last_run_date: date | None = None,
    dates_per_write: int = 7,
) -> DataFrame:
    """Backfill the main table's metrics as of each run date in a range, by default the last 14 days."""
    last_run_date = last_run_date or settings.run_date
    first_run_date = first_run_date or last_run_date - timedelta(days=13)
    run_dates = [
        first_run_date + timedelta(days=n)
        for n in range((last_run_date - first_run_date).days + 1)
    ]

    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in {"run_date": "date", **METRIC_TYPES}.items()
    )
    table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/situation_figures",
        schema,
        "run_date",
    )
    if missing_dates := find_missing_run_dates(table, run_dates):
        cases, reports, population = (
            feed.read(spark, input_dir)
            for feed in (DAILY_CASES, LAB_REPORTS, POPULATION)
        )
        partials = aggregate_as_of_run_dates(reports, missing_dates, settings)
        snapshots = checkpoint(
            with_case_rate(build_case_snapshots(cases, missing_dates), population)
        )

        def build_batch(batch_dates: Sequence[date]) -> DataFrame:
            lab_metrics = compute_lab_metrics(
                partials, population, batch_dates, settings
            )
            joined = join_lookups(
                snapshots.filter(is_in_dates("run_date", batch_dates)),
                [lab_metrics],
                ["run_date", "entity"],
            )
            return joined.select("run_date", *METRIC_TYPES)

        write_in_batches(table, missing_dates, dates_per_write, build_batch)
    return table.read(only=run_dates)
