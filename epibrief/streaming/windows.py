"""Weekly and sliding seven-day testing metrics, computed as stateful aggregations and upserted into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.dates import month_start
from epibrief.functions.numbers import ratio
from epibrief.plans.lab.submissions import dated_submissions
from epibrief.plans.lab.tallies import to_partial_aggregates, net_sums
from epibrief.plans.lab.weekly import aggregate_entity_weeks
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import LAB_REPORTS, POPULATION
from epibrief.sources.store import StoredTable, returns_stored_rows
from epibrief.sources.workspace import resolve_output_folder
from epibrief.streaming.runner import process_available


def aggregate_sliding_windows(
    partial_aggregates: DataFrame, window_days: int
) -> DataFrame:
    """Sum each entity's partial aggregates over every non-empty sliding window of `window_days` calendar days.

    Windows are built from dates because Spark's built-in time windows would shift with the session time zone.
    """
    window_starts = F.array(
        *(F.date_sub("report_date", offset) for offset in range(window_days))
    )
    return (
        partial_aggregates.withColumn("window_start", F.explode(window_starts))
        .groupBy("entity", "window_start")
        .agg(*net_sums())
    )


def _read_tally_stream(
    spark: SparkSession, input_dir: str, settings: Settings
) -> DataFrame:
    return to_partial_aggregates(
        dated_submissions(
            LAB_REPORTS.stream(spark, input_dir, settings.files_per_batch)
        )
    )


def _upsert_aggregate(
    aggregate: DataFrame, folder: str, period_column: str, settings: Settings
) -> DataFrame:
    """Upsert an aggregate into a table by entity and period. Each batch rewrites only the affected month partitions."""
    df = aggregate.withColumn("month", month_start(period_column))
    table = StoredTable(
        df.sparkSession, f"{folder}/figures", df.schema, partition_by="month"
    )
    process_available(
        df,
        folder,
        lambda batch, _: table.upsert(batch, ["entity", period_column]),
        settings.state_partitions,
    )
    return table.read().drop("month")


@returns_stored_rows
def stream_weekly_testing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update testing metrics per entity and week (starting Sunday), including the incomplete week."""
    folder = f"{resolve_output_folder(spark, output_dir)}/stream_weekly_testing"
    return _upsert_aggregate(
        aggregate_entity_weeks(_read_tally_stream(spark, input_dir, settings)),
        folder,
        "week_start",
        settings,
    )


def stream_seven_day_windows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update sliding seven-day testing totals. Rates are computed on read using current populations."""
    folder = f"{resolve_output_folder(spark, output_dir)}/stream_seven_day_windows"
    windows = aggregate_sliding_windows(
        _read_tally_stream(spark, input_dir, settings), settings.window_days
    )
    return (
        _upsert_aggregate(windows, folder, "window_start", settings)
        .join(POPULATION.read(spark, input_dir), "entity", "left")
        .select(
            "entity",
            "window_start",
            F.date_add("window_start", settings.window_days - 1).alias("window_end"),
            "submissions",
            "tests",
            "positives",
            ratio("positives", "tests").alias("positivity"),
            ratio("tests", "population", per=1000).alias("weekly_tests_per_1000"),
        )
    )
