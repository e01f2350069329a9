"""Incrementally updated snapshot tables with one row per entity: cumulative testing and latest case counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.operators.selection import get_latest_per_key
from epibrief.plans.cases.feed import dated_cases
from epibrief.plans.cases.rates import with_case_rate
from epibrief.plans.lab.submissions import dated_submissions
from epibrief.plans.lab.tallies import aggregate_daily_counts
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import DAILY_CASES, LAB_REPORTS, POPULATION
from epibrief.sources.store import StoredTable
from epibrief.sources.workspace import resolve_output_folder
from epibrief.streaming.runner import process_available

_TOTALS_SCHEMA = "entity string, cum_tests bigint, cum_positives bigint, days array<date>, last_day_tests bigint"


def update_totals(totals: DataFrame, submissions: DataFrame) -> DataFrame:
    """Merge new submissions into each entity's totals. `days` holds distinct report dates, which bounds its size."""
    batch_totals = (
        aggregate_daily_counts(submissions)
        .groupBy("entity")
        .agg(
            F.sum("tests").alias("cum_tests"),
            F.sum("positives").alias("cum_positives"),
            F.collect_list("report_date").alias("days"),
            F.max_by("tests", "report_date").alias("last_day_tests"),
        )
    )
    last_day = F.array_max("days")
    # Each entity has at most two rows here. Sum them if their last days match; otherwise use the later row.
    last_day_tests = F.when(
        F.min(last_day) == F.max(last_day), F.sum("last_day_tests")
    ).otherwise(F.max_by("last_day_tests", last_day))
    return (
        totals.unionByName(batch_totals)
        .groupBy("entity")
        .agg(
            F.sum("cum_tests").alias("cum_tests"),
            F.sum("cum_positives").alias("cum_positives"),
            F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"),
            last_day_tests.alias("last_day_tests"),
        )
    )


def stream_cumulative_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update each entity's cumulative testing totals and latest report date."""
    folder = f"{resolve_output_folder(spark, output_dir)}/stream_cumulative_totals"
    table = StoredTable(spark, f"{folder}/totals", _TOTALS_SCHEMA)

    def save_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > table.notes().get("last_batch", -1):
            table.write(update_totals(table.read(), batch), {"last_batch": batch_id})

    submissions = dated_submissions(
        LAB_REPORTS.stream(spark, input_dir, settings.files_per_batch)
    )
    process_available(
        submissions.select("entity", "report_date", "tests", "positives"),
        folder,
        save_batch,
    )
    return table.read().select(
        "entity",
        "cum_tests",
        "cum_positives",
        F.array_size("days").cast("bigint").alias("distinct_days"),
        F.array_max("days").alias("last_date"),
        "last_day_tests",
    )


def stream_case_snapshot(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert each entity's latest case counts. Late-arriving rows for earlier dates never overwrite them."""
    folder = f"{resolve_output_folder(spark, output_dir)}/stream_case_snapshot"
    order_columns = ["report_date", "row_id"]
    cases = dated_cases(
        DAILY_CASES.stream(spark, input_dir, settings.files_per_batch)
    ).select(
        "entity",
        *order_columns,
        "total_cases",
        "new_cases",
        "active_cases",
        "total_deaths",
    )
    table = StoredTable(spark, f"{folder}/snapshot", cases.schema)

    def save_batch(batch: DataFrame, _: int) -> None:
        table.upsert(
            get_latest_per_key(batch, ["entity"], order_columns),
            ["entity"],
            order_columns,
        )

    process_available(cases, folder, save_batch)
    return with_case_rate(table.read(), POPULATION.read(spark, input_dir)).drop(
        "population"
    )
