"""Full version history of lab submissions, with a validity interval for each version (SCD Type 2).

Revisions apply in id order but can arrive out of order. A version can therefore be superseded before it arrives,
and a late-arriving one restates the version numbers and validity intervals of the others.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epibrief.functions.numbers import count_rows
from epibrief.operators.joins import (
    find_duplicate_keys,
    salted_join,
    split_by_keys,
    find_unmatched_rows,
)
from epibrief.plans.upkeep.revisions import compute_ids_per_shard, shard
from epibrief.sources.derived import has_loaded, read_with_digest
from epibrief.sources.feeds import LAB_REPORTS, LAB_REVISIONS
from epibrief.sources.store import StoredTable, returns_stored_rows
from epibrief.sources.workspace import cached, checkpoint, resolve_output_folder

_VALUE_TYPES = {
    name: dtype for name, dtype in LAB_REPORTS.types.items() if name != "submission_id"
}
_SCHEMA = (
    "submission_id bigint, version_no int, revision_id bigint, withdrawn boolean, known_from timestamp_ntz, "
    f"known_until timestamp_ntz, was_current boolean, {', '.join(map(' '.join, _VALUE_TYPES.items()))}, shard bigint"
)
_KEYS = ["submission_id", "version_no"]
_VERSION_COLUMNS = [
    "submission_id",
    "revision_id",
    "withdrawn",
    "known_from",
    *_VALUE_TYPES,
]
# Limit each window partition to a bucket of at most 2 ** 10 consecutive revision ids.
_REVISION_BUCKET_BITS = 10


def with_validity_intervals(versions: DataFrame) -> DataFrame:
    """Add `version_no`, `known_until` and `was_current`. Expects all versions of each submission, deduplicated.

    Versions are bucketed by revision id range, and one summary row per bucket supplies the count of earlier versions
    and the first arrival of later ones. This avoids skew: a heavily revised submission is spread across tasks.
    """
    keys = ["submission_id", "run"]
    bucketed = versions.withColumn(
        "run",
        F.coalesce(
            F.shiftright("revision_id", _REVISION_BUCKET_BITS), F.lit(-(1 << 62))
        ),
    )
    submission_window = Window.partitionBy("submission_id")
    earlier_buckets, later_buckets = (
        submission_window.orderBy(order("run")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        for order in (F.asc, F.desc)
    )
    bucket_summaries = (
        bucketed.groupBy(keys)
        .agg(count_rows().alias("size"), F.min("known_from").alias("first"))
        .select(
            *keys,
            F.sum("size").over(earlier_buckets).alias("before"),
            F.min("first").over(later_buckets).alias("next"),
        )
    )

    bucket_window = Window.partitionBy(keys)
    later_versions = bucket_window.orderBy(F.desc("revision_id")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    version_no = F.coalesce("before", F.lit(0)) + F.row_number().over(
        bucket_window.orderBy("revision_id")
    )
    return (
        bucketed.join(bucket_summaries, keys)
        .withColumn("version_no", version_no.cast("int"))
        .withColumn(
            "known_until", F.least("next", F.min("known_from").over(later_versions))
        )
        .withColumn(
            "was_current",
            F.coalesce(F.col("known_until") > F.col("known_from"), F.lit(True)),
        )
        .drop("run", "before", "next")
    )


def _build_initial_history(versions: DataFrame) -> DataFrame:
    """Deduplicate versions and apply `with_validity_intervals`. Single-row submissions bypass its shuffle."""
    duplicate_keys = checkpoint(find_duplicate_keys(versions, ["submission_id"]))
    multi_row, single_row = split_by_keys(versions, duplicate_keys, ["submission_id"])
    open_interval = {
        "version_no": F.lit(1),
        "known_until": F.lit(None).cast("timestamp_ntz"),
        "was_current": F.lit(True),
    }
    return with_validity_intervals(checkpoint(multi_row.distinct())).unionByName(
        single_row.withColumns(open_interval)
    )


class SubmissionHistory:
    """Table of submission versions, sharded by id range in the same way as the current submissions table."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, _SCHEMA, partition_by="shard")

    def add_originals(self, reports: DataFrame, digest: int | None = None) -> None:
        """Store feed rows as initial versions, skipping the read if `digest` matches the previous load."""
        if not has_loaded(self._table, digest):
            ids_per_shard = self._table.notes().get(
                "ids_per_shard"
            ) or compute_ids_per_shard(reports)
            if self._table.exists():
                originals = self._table.read().filter("revision_id is null")
                reports = checkpoint(
                    find_unmatched_rows(reports, originals, ["submission_id"])
                )
            defaults = (
                "cast(null as bigint) revision_id",
                "false withdrawn",
                "cast(null as timestamp_ntz) known_from",
            )
            self._add(
                reports.selectExpr("*", *defaults),
                ids_per_shard=ids_per_shard,
                feed_digest=digest,
            )

    def add_revisions(self, revisions: DataFrame) -> None:
        """Add revisions to the history. Idempotent and independent of batching and load order."""
        if not self._table.exists():
            raise RuntimeError("Add the originals before any revisions.")
        self._add(revisions.withColumnRenamed("received_at", "known_from"))

    def read(self) -> DataFrame:
        """Return all versions with their raw values."""
        return self._table.read().drop("shard")

    def _add(self, versions: DataFrame, **metadata: int | None) -> None:
        """Insert new versions and recompute the history of the affected submissions."""
        shard_col = shard((metadata or self._table.notes())["ids_per_shard"]).alias(
            "shard"
        )
        version_key = F.struct("submission_id", "revision_id").alias("identity")
        batch = versions.select(*_VERSION_COLUMNS, shard_col)
        if not self._table.exists():
            self._table.upsert(_build_initial_history(batch), _KEYS, notes=metadata)
            return
        shard_rows = self._table.read(only=self._table.partitions_of(batch)).select(
            batch.columns
        )
        # Checkpoint the stored versions of the batch's submissions so the joins below share one scan.
        existing = checkpoint(split_by_keys(shard_rows, batch, ["submission_id"])[0])
        inserts = find_unmatched_rows(
            batch.distinct().select("*", version_key),
            existing.select(version_key),
            ["identity"],
        ).drop("identity")
        with cached(inserts):
            to_restate = salted_join(
                existing,
                inserts.select("submission_id").distinct(),
                ["submission_id"],
                "inner",
            )
            affected = checkpoint(inserts.unionByName(to_restate))
        self._table.upsert(with_validity_intervals(affected), _KEYS, notes=metadata)


@returns_stored_rows
def lab_submission_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every version of each lab submission with its validity interval, as an audit trail for the metrics.

    `known_from` is the version's arrival time, and `known_until` is the earliest arrival of any later version.
    `was_current` is false if the version was already superseded when it arrived.
    """
    history = SubmissionHistory(
        spark, f"{resolve_output_folder(spark, output_dir)}/lab_submission_history"
    )
    history.add_originals(*read_with_digest(spark, LAB_REPORTS, input_dir))
    history.add_revisions(LAB_REVISIONS.read(spark, input_dir))
    return history.read()
