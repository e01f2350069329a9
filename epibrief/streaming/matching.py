"""Join lab submissions to case counts on entity and report date, regardless of which feed arrives first.

Spark's stream-stream join would keep unbounded state for both feeds and send a skewed join key to a single
task. Instead, rows from both feeds are stored and each batch is matched using salted joins, skipping dates
before the batch's earliest report date.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.operators.joins import salted_join
from epibrief.operators.selection import global_aggregate
from epibrief.plans.cases.feed import dated_cases
from epibrief.plans.lab.submissions import filter_dated_reports
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import DAILY_CASES, LAB_REPORTS
from epibrief.sources.store import BatchLog, returns_stored_rows
from epibrief.sources.workspace import resolve_output_folder
from epibrief.streaming.runner import process_available

_KEYS = ["entity", "report_date"]
_LAB_COLUMNS = [*_KEYS, "submission_id", "tests", "positives"]
_CASE_COLUMNS = [*_KEYS, "row_id", "new_cases"]
_PAIR_COLUMNS = [*_KEYS, "submission_id", "row_id", "tests", "positives", "new_cases"]


def join_new_pairs(new_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the joined pairs in which at least one side is new. Each input contains rows from both feeds."""
    recent_df = history_df.filter(
        F.col("report_date") >= global_aggregate(new_df, F.min("report_date"))
    )
    new_lab_pairs_df = salted_join(
        _select_lab_rows(new_df),
        _select_case_rows(new_df.unionByName(recent_df)),
        _KEYS,
        "inner",
    )
    old_lab_pairs_df = salted_join(
        _select_lab_rows(recent_df), _select_case_rows(new_df), _KEYS, "inner"
    )
    return new_lab_pairs_df.unionByName(old_lab_pairs_df).select(_PAIR_COLUMNS)


def _select_lab_rows(df: DataFrame) -> DataFrame:
    return df.filter("submission_id is not null").select(_LAB_COLUMNS)


def _select_case_rows(df: DataFrame) -> DataFrame:
    return df.filter("row_id is not null").select(_CASE_COLUMNS)


@returns_stored_rows
def stream_case_lab_match(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append each matching pair of lab and case rows to the output table once both have arrived."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/stream_case_lab_match"
    lab_df = filter_dated_reports(
        LAB_REPORTS.stream(spark, input_dir, settings.files_per_batch)
    ).select(_LAB_COLUMNS)
    cases_df = dated_cases(
        DAILY_CASES.stream(spark, input_dir, settings.files_per_batch)
    ).select(_CASE_COLUMNS)
    combined_df = lab_df.unionByName(cases_df, allowMissingColumns=True).select(
        _PAIR_COLUMNS
    )
    input_log = BatchLog(spark, f"{job_dir}/arrivals", combined_df.schema)
    pairs_log = BatchLog(spark, f"{job_dir}/pairs", combined_df.schema)

    def save_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = input_log.append(batch_df, batch_id)
        pairs_log.append(
            join_new_pairs(new_df, input_log.read(before=batch_id)), batch_id
        )

    process_available(combined_df, job_dir, save_batch)
    return pairs_log.read()
