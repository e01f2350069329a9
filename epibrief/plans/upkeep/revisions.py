"""Revised, late and withdrawn lab submissions. The highest `revision_id` applies, regardless of arrival order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.operators.joins import (
    find_duplicate_keys,
    salted_join,
    split_by_keys,
    find_unmatched_rows,
)
from epibrief.operators.selection import get_latest_per_key
from epibrief.sources.derived import has_loaded, read_with_digest
from epibrief.sources.feeds import LAB_REPORTS, LAB_REVISIONS
from epibrief.sources.store import StoredTable, returns_stored_rows
from epibrief.sources.workspace import resolve_output_folder

# Columns required to include a submission in an aggregate.
COUNTED_COLUMNS = (
    "submission_id",
    "entity",
    "reported_at",
    "tests",
    "positives",
    "percent_positive",
)

_VALUE_COLUMNS = tuple(name for name in LAB_REPORTS.types if name != "submission_id")
_NUM_SHARDS = 1024
_MIN_IDS_PER_SHARD = 250_000


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each revised submission."""
    return get_latest_per_key(revisions, ["submission_id"], ["revision_id"])


def get_original_submissions(reports: DataFrame, revised: DataFrame) -> DataFrame:
    """Return the original feed row for each revised submission, dropping duplicate deliveries."""
    return salted_join(
        reports, revised.select("submission_id"), ["submission_id"], "inner"
    ).distinct()


class SubmissionTable:
    """The stored lab table, with one row per submission.

    Withdrawn submissions are kept as tombstones so a late-arriving older revision cannot restore them.
    Ranges of `ids_per_shard` consecutive ids share a partition. Ids increase in arrival order, so revisions of recent
    submissions rewrite few partitions. `ids_per_shard` is fixed when the table is created.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"{LAB_REPORTS.schema}, revision_id bigint, withdrawn boolean, shard bigint"
        )
        self._table = StoredTable(spark, path, schema, partition_by="shard")

    def seed(
        self,
        reports: DataFrame,
        digest: int | None = None,
        ids_per_shard: int | None = None,
    ) -> None:
        """Insert feed submissions not yet in the table, skipping the read if `digest` matches the previous load."""
        if has_loaded(self._table, digest):
            return
        metadata = self._table.notes()
        ids_per_shard = (
            metadata.get("ids_per_shard")
            or ids_per_shard
            or compute_ids_per_shard(reports)
        )
        duplicates, unique = split_by_keys(
            reports, find_duplicate_keys(reports, ["submission_id"]), ["submission_id"]
        )
        deduplicated = duplicates.distinct().unionByName(unique)
        new_reports = (
            find_unmatched_rows(deduplicated, self._table.read(), ["submission_id"])
            if metadata
            else deduplicated
        )
        inserts = new_reports.withColumns(
            {
                "revision_id": F.lit(None).cast("bigint"),
                "withdrawn": F.lit(False),
                "shard": shard(ids_per_shard),
            }
        )
        self._table.upsert(
            inserts,
            ["submission_id"],
            notes={"ids_per_shard": ids_per_shard, "feed_digest": digest},
        )

    def merge(self, revisions: DataFrame) -> None:
        """Upsert revisions. Idempotent and independent of batching and load order."""
        if not self._table.exists():
            raise RuntimeError("Seed the table before merging revisions into it.")
        changes = get_latest_revisions(revisions).withColumn(
            "shard", shard(self._table.notes()["ids_per_shard"])
        )
        self._table.upsert(
            changes.drop("received_at"), ["submission_id"], newest_by=["revision_id"]
        )

    def read(self) -> DataFrame:
        """Return the current submissions with their raw values. `revision_id` is null for unrevised submissions."""
        return (
            self._table.read()
            .filter(~F.col("withdrawn"))
            .select("submission_id", "revision_id", *_VALUE_COLUMNS)
        )


def compute_ids_per_shard(reports: DataFrame) -> int:
    """Compute the number of ids per shard so that a large feed fills half the shards."""
    min_id, max_id = reports.agg(F.min("submission_id"), F.max("submission_id")).first()
    return max(((max_id or 0) - (min_id or 0)) * 2 // _NUM_SHARDS, _MIN_IDS_PER_SHARD)


def shard(ids_per_shard: int) -> Column:
    """Return an expression that maps `submission_id` to its partition."""
    return F.expr(f"pmod(submission_id div {ids_per_shard}, {_NUM_SHARDS})")


@returns_stored_rows
def merge_lab_revisions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge revisions into the stored lab table, seeding it from the lab feed on the first run."""
    table = SubmissionTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/lab_submissions"
    )
    table.seed(*read_with_digest(spark, LAB_REPORTS, input_dir))
    table.merge(LAB_REVISIONS.read(spark, input_dir))
    return table.read()
