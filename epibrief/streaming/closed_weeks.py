"""Publish final weekly testing metrics once, and track late submissions separately.

A week's deadline is its Saturday plus a grace period, and the week closes once any report is dated after it. A
watermark on the report date keeps the week's aggregates in state until then, when they are emitted once and evicted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.dates import is_in_dates, parse_date, week_start
from epibrief.plans.lab.submissions import CLEAN_COLUMNS, clean_submissions
from epibrief.plans.lab.tallies import to_partial_aggregates
from epibrief.plans.lab.weekly import aggregate_entity_weeks
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import LAB_REPORTS
from epibrief.sources.store import BatchLog, StoredTable
from epibrief.sources.workspace import cached, resolve_output_folder
from epibrief.streaming.runner import process_available

# Event time is measured from this Sunday so that weekly windows start on Sunday in any time zone, and a mistyped
# year such as 0221 doesn't fall before the initial watermark.
_EPOCH = "date '0000-12-31'"


def with_deadlines(submissions_df: DataFrame, grace_days: int) -> DataFrame:
    """Add `arrival`, `week_start`, the week's `deadline` and an `is_late` flag to each submission."""
    arrival_date = F.greatest("report_date", parse_date("updated_at"))
    week_start_date = week_start("report_date")
    dated_df = submissions_df.select(
        *CLEAN_COLUMNS,
        arrival_date.alias("arrival"),
        week_start_date.alias("week_start"),
    )
    deadline = F.date_add("week_start", 6 + grace_days)
    return dated_df.withColumns(
        {"deadline": deadline, "is_late": F.col("arrival") > deadline}
    )


def aggregate_closed_weeks(submissions_df: DataFrame, grace_days: int) -> DataFrame:
    """Aggregate the stream by entity, week and `is_late`, emitting results when the week closes.

    Late rows must also advance the watermark, so they are aggregated separately instead of being filtered out.
    """
    event_time = F.timestamp_seconds(
        F.date_diff("report_date", F.expr(_EPOCH)).cast("long") * 24 * 60 * 60
    )
    events_df = (
        to_partial_aggregates(submissions_df)
        .withColumn("event_time", event_time)
        .withWatermark("event_time", f"{grace_days} days")
    )
    return aggregate_entity_weeks(
        events_df, by=[F.window("event_time", "7 days"), "is_late"]
    ).drop("window")


def stream_closed_weeks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    grace_days: int = 2,
) -> DataFrame:
    """Publish each entity's weekly testing metrics once, when the week closes, and store late submissions separately.

    Returns the `final` metrics and the same metrics for the `late` submissions. A row entered on time but delivered
    after its week was published also counts as late. Each run processes all pending files in one batch, so file
    listing order cannot close a week early.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/stream_closed_weeks"
    submissions_df = with_deadlines(
        clean_submissions(LAB_REPORTS.stream(spark, input_dir), settings), grace_days
    )
    weekly_df = aggregate_closed_weeks(submissions_df, grace_days)
    final_table = StoredTable(
        spark,
        f"{job_dir}/final",
        weekly_df.drop("is_late").schema,
        partition_by="week_start",
    )
    late_log = BatchLog(spark, f"{job_dir}/late", submissions_df.drop("is_late").schema)

    def save_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress = final_table.notes()
        if progress.get("batch") == batch_id:
            # A replayed batch is already stored, but Spark only advances its state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with cached(batch_df):
            incoming_df = batch_df.filter("days_reported is null").select(
                submissions_df.columns
            )
            closed_df = (
                batch_df.filter("days_reported is not null and not is_late")
                .select(weekly_df.columns)
                .drop("is_late")
            )
            # Identify the rows that the watermark dropped from the aggregation.
            prev_max_date = F.lit(progress.get("last_day")).cast("date")
            is_dropped = (F.col("deadline") < prev_max_date) & ~is_in_dates(
                "week_start", final_table.partitions_of(closed_df)
            )
            late_log.append(
                incoming_df.filter(F.col("is_late") | is_dropped).drop("is_late"),
                batch_id,
            )

            (max_date,) = incoming_df.agg(
                F.greatest(F.max("report_date"), prev_max_date).cast("string")
            ).first()
            final_table.write(
                closed_df, notes={"batch": batch_id, "last_day": max_date}
            )

    combined_df = weekly_df.unionByName(submissions_df, allowMissingColumns=True)
    process_available(
        combined_df,
        job_dir,
        save_batch,
        settings.state_partitions,
        output_mode="append",
    )
    dfs_by_status = {
        "final": final_table.read(),
        "late": aggregate_entity_weeks(to_partial_aggregates(late_log.read())),
    }
    labelled_dfs = [
        df.withColumn("status", F.lit(status)) for status, df in dfs_by_status.items()
    ]
    columns = (
        "entity",
        "week_start",
        "status",
        "days_reported",
        "tests",
        "positives",
        "positivity",
        "tests_per_day",
    )
    return labelled_dfs[0].unionByName(labelled_dfs[1]).select(*columns)
