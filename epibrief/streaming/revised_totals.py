"""National daily testing totals that reflect revisions and withdrawals, regardless of arrival order.

Each micro-batch applies signed deltas: an effective revision is added to its report date, and the version it
supersedes is subtracted from that version's report date.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.numbers import non_negative_or_zero, sums_or_zero
from epibrief.operators.selection import filter_newer_rows, global_aggregate
from epibrief.plans.lab.submissions import dated_submissions
from epibrief.plans.upkeep.revisions import (
    COUNTED_COLUMNS,
    get_latest_revisions,
    get_original_submissions,
)
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import LAB_REPORTS, LAB_REVISIONS
from epibrief.sources.store import BatchLog, StoredTable, returns_stored_rows
from epibrief.sources.workspace import resolve_output_folder
from epibrief.streaming.runner import process_available

_METRICS = ("submissions", "revised", "tests", "positives")
_TOTALS_SCHEMA = "report_date date, submissions bigint, revised bigint, tests bigint, positives bigint"


def to_signed_deltas(versions: DataFrame, sign: int, is_revision: bool) -> DataFrame:
    """Convert submission versions to deltas for the daily totals. `sign` is +1 to add them or -1 to retract them."""
    return dated_submissions(
        versions.filter(~F.col("withdrawn")) if is_revision else versions
    ).select(
        "report_date",
        F.lit(sign).alias("submissions"),
        F.lit(sign if is_revision else 0).alias("revised"),
        (non_negative_or_zero("tests") * sign).alias("tests"),
        (non_negative_or_zero("positives") * sign).alias("positives"),
    )


def compute_revision_deltas(
    revisions: DataFrame, prior_revisions: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return deltas that add each new revision and retract the latest prior revision, or the original if none."""
    revised_ids = revisions.select("submission_id")
    superseded = get_latest_revisions(
        prior_revisions.join(revised_ids, "submission_id", "left_semi")
    )
    candidate_reports = reports.filter(
        F.col("submission_id") >= global_aggregate(revised_ids, F.min("submission_id"))
    )
    originals = get_original_submissions(
        candidate_reports,
        revised_ids.join(prior_revisions, "submission_id", "left_anti"),
    )
    return (
        to_signed_deltas(revisions, +1, is_revision=True)
        .unionByName(to_signed_deltas(superseded, -1, is_revision=True))
        .unionByName(to_signed_deltas(originals, -1, is_revision=False))
    )


def _sum_daily_deltas(deltas: DataFrame) -> DataFrame:
    return (
        deltas.groupBy("report_date")
        .agg(*sums_or_zero(*_METRICS))
        .filter("submissions > 0")
    )


@returns_stored_rows
def stream_revised_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update national daily totals as revisions arrive, using the lab feed as a static baseline."""
    folder = f"{resolve_output_folder(spark, output_dir)}/stream_revised_totals"
    reports = LAB_REPORTS.read(spark, input_dir).select(*COUNTED_COLUMNS)
    revisions = LAB_REVISIONS.stream(spark, input_dir, settings.files_per_batch)
    revisions = revisions.select(*COUNTED_COLUMNS, "revision_id", "withdrawn")
    totals = StoredTable(spark, f"{folder}/totals", _TOTALS_SCHEMA)
    revision_log = BatchLog(spark, f"{folder}/applied_revisions", revisions.schema)

    def save_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > totals.notes().get("last_batch", -1):
            prior_revisions = revision_log.read(before=batch_id)
            new_revisions = filter_newer_rows(
                get_latest_revisions(batch),
                prior_revisions,
                ["submission_id"],
                ["revision_id"],
            )
            deltas = compute_revision_deltas(
                revision_log.append(new_revisions, batch_id), prior_revisions, reports
            )
            totals.write(
                _sum_daily_deltas(totals.read().unionByName(deltas)),
                {"last_batch": batch_id},
            )

    if not totals.exists():
        totals.write(
            _sum_daily_deltas(
                to_signed_deltas(reports.distinct(), +1, is_revision=False)
            )
        )
    process_available(revisions, folder, save_batch)
    return totals.read()
