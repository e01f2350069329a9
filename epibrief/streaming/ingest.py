"""Append-only streaming ingestion of uploaded files and deduplicated submissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.operators.selection import global_aggregate
from epibrief.plans.ingest.lab_files import (
    accepted_records,
    file_outcomes,
    quarantined_records,
    validate_uploads,
)
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import LAB_FILES, LAB_REPORTS
from epibrief.sources.store import BatchLog, returns_stored_rows
from epibrief.sources.workspace import cached, resolve_output_folder
from epibrief.streaming.runner import process_available


def get_new_submissions(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Deduplicate the batch and exclude submissions that are already stored.

    IDs increase in arrival order, so filtering on the batch's minimum ID lets the scan skip most of the table.
    """
    recent_df = existing_df.filter(
        F.col("submission_id") >= global_aggregate(batch_df, F.min("submission_id"))
    )
    return batch_df.distinct().join(recent_df, "submission_id", "left_anti")


@returns_stored_rows
def stream_lab_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest lab files as they are uploaded, quarantining invalid files and records. Return each file's outcome."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/stream_lab_ingest"
    validated_df = validate_uploads(
        LAB_FILES.stream(spark, input_dir, settings.files_per_batch)
    )
    transforms = {
        "accepted": accepted_records,
        "quarantine": quarantined_records,
        "files": file_outcomes,
    }
    logs = {
        name: BatchLog(spark, f"{job_dir}/{name}", transform(validated_df).schema)
        for name, transform in transforms.items()
    }

    def save_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            for name, transform in transforms.items():
                logs[name].append(transform(batch_df), batch_id)

    process_available(validated_df, job_dir, save_batch)
    return logs["files"].read()


@returns_stored_rows
def stream_distinct_submissions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store each lab submission exactly once, regardless of how often or how late it is redelivered.

    Batches are deduplicated against the output table. Spark's stateful deduplication would store every ID again in
    the state store and shuffle all duplicates of a submission to one task.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/stream_distinct_submissions"
    reports_df = LAB_REPORTS.stream(spark, input_dir, settings.files_per_batch).drop(
        "updated_at", "note"
    )
    submissions_log = BatchLog(spark, f"{job_dir}/submissions", reports_df.schema)

    def save_batch(batch_df: DataFrame, batch_id: int) -> None:
        submissions_log.append(
            get_new_submissions(batch_df, submissions_log.read(before=batch_id)),
            batch_id,
        )

    process_available(reports_df, job_dir, save_batch)
    return submissions_log.read()
