"""Crash-safe, versioned output storage that never overwrites or deletes files.

Each write goes to a new `version=N` directory and is committed by its `_FINISHED` marker. A job can therefore read
the table it is replacing, interrupted writes are invisible, and a rerun simply writes the next version. The latest
version's manifest lists the location of each current partition, so read cost is independent of the version count.
Each directory supports only one writer at a time.
"""

import json
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from epibrief.operators.joins import split_by_keys
from epibrief.operators.selection import filter_newer_rows
from epibrief.sources.workspace import cached

_MARKER = "_FINISHED"
_MANIFEST = "_MANIFEST.json"


class VersionedFolder:
    """Numbered, write-once versions under one path, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._as_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path = self._files.makeQualified(self._as_path(path)).toString()
        self._last_seen: int | None = None

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths in this directory that match a glob pattern."""
        matches = self._files.globStatus(self._as_path(f"{self.path}/{pattern}")) or []
        return sorted(match.getPath().toString() for match in matches)

    def last_finished(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        version_paths = map(self._version, range(self._last_begun(), 0, -1))
        return next(
            (path for path in version_paths if self.exists(f"{path}/{_MARKER}")), None
        )

    def newest(self) -> str:
        """Return the path of the latest committed version, or raise FileNotFoundError."""
        if path := self.last_finished():
            return path
        raise FileNotFoundError(f"No finished version in {self.path}")

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield a new version path and commit it if the block exits without error."""
        path = self._version(self._last_begun() + 1)
        yield path
        self.write_text(f"{path}/{_MARKER}", "")

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._as_path(path))

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        with closing(self._files.open(self._as_path(path))) as file:
            return bytes(file.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file, which must not already exist."""
        with closing(self._files.create(self._as_path(path), False)) as file:
            file.write(text.encode())

    def _last_begun(self) -> int:
        """Return the highest version number in use. List the directory once, then only probe for newer versions."""
        if not (self._last_seen and self.exists(self._version(self._last_seen))):
            self._last_seen = max(
                (int(path.rpartition("=")[2]) for path in self.find("version=*")),
                default=0,
            )
        while self.exists(self._version(self._last_seen + 1)):
            self._last_seen += 1
        return self._last_seen

    def _version(self, number: int) -> str:
        return f"{self.path}/version={number:08d}"


class _State(NamedTuple):
    """A table snapshot: the latest version, partition paths relative to the table root, and writer metadata."""

    version: str | None
    partitions: dict[str, str]
    notes: dict[str, Any]


class StoredTable:
    """A Parquet table in a versioned directory.

    A write replaces the whole table or, with `partition_by` (a non-null date or integer column), only the
    partitions present in the input. Without a `schema`, the table can only be read once it contains data files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = partition_by

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._folder.last_finished() is not None

    def notes(self) -> dict[str, Any]:
        """Return the progress metadata from previous writes, which is committed atomically with the data."""
        return self._state().notes

    def partitions(self) -> dict[str, str]:
        """Map each partition value, as a string, to its current directory."""
        return {
            value: f"{self._folder.path}/{folder}"
            for value, folder in self._state().partitions.items()
        }

    def partitions_of(self, df: DataFrame) -> list[object] | None:
        """Return the distinct partition values in `df`, or None if the table is unpartitioned."""
        if self._partition_by is None:
            return None
        return [row[0] for row in df.select(self._partition_by).distinct().collect()]

    def superseded(self) -> list[str]:
        """List unreferenced directories that a retention job can delete while the table is not in use.

        Age-based retention is unsafe because an old version can still contain a current partition.
        """
        latest = self._folder.newest()
        current_paths = set(self.partitions().values())
        in_use = {path.rpartition("/")[0] for path in current_paths}
        stale_versions = [
            path
            for path in self._folder.find("version=*")
            if path < latest and path not in in_use
        ]
        partition_paths = [
            path
            for path in self._folder.find("version=*/*=*")
            if path.rpartition("/")[0] in in_use
        ]
        return sorted({*stale_versions, *partition_paths} - current_paths)

    def read(self, only: Collection[object] | None = None) -> DataFrame:
        """Read the current snapshot, limited to the partitions in `only` if given. Later writes don't affect it."""
        version, partitions, _ = self._state()
        if partitions:
            selected = (
                partitions.keys() if only is None else {str(value) for value in only}
            )
            paths = [
                f"{self._folder.path}/{folder}"
                for value, folder in partitions.items()
                if value in selected
            ]
        else:
            paths = [version] if version else []
        if not paths:
            return self._no_rows()
        reader = self._spark.read.option(
            "basePath", self._folder.path if partitions else version
        )
        if self._schema is None:
            return (
                reader.parquet(*paths).drop("version")
                if partitions
                else reader.parquet(*paths)
            )
        return reader.schema(self._schema).parquet(*paths).select(self._schema.names)

    def write(
        self,
        df: DataFrame,
        notes: Mapping[str, Any] | None = None,
        replacing: Collection[object] = (),
    ) -> None:
        """Replace the table or the partitions in `df`. Partitions in `replacing` with no new rows are dropped."""
        previous = self._state()
        replaced = {str(value) for value in replacing}
        partitions = {
            value: folder
            for value, folder in previous.partitions.items()
            if value not in replaced
        }
        with self._folder.new_version() as version:
            df.write.parquet(version, partitionBy=self._partition_by)
            for path in self._folder.find(f"{version.rpartition('/')[2]}/*=*"):
                partitions[path.rpartition("=")[2]] = path.removeprefix(
                    f"{self._folder.path}/"
                )
            manifest = {
                "partitions": partitions if self._partition_by else {},
                "notes": previous.notes | (notes or {}),
            }
            self._folder.write_text(f"{version}/{_MANIFEST}", json.dumps(manifest))

    def upsert(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert rows by key, rewriting only the partitions that change, if any.

        `changes_df` must have one row per key, and keys must not move between partitions. With `newest_by`, an update
        applies only if it is greater than the existing row in those columns; otherwise, only if the rows differ.
        """
        if not self.exists():
            self.write(cluster_by_partition(changes_df, self._partition_by), notes)
            return
        with ExitStack() as stack:
            existing_df = self.read(
                only=self.partitions_of(stack.enter_context(cached(changes_df)))
            )
            matched_df, _ = split_by_keys(existing_df, changes_df, keys)
            upserts_df = (
                filter_newer_rows(changes_df, matched_df, keys, newest_by)
                if newest_by
                else _exclude_existing_rows(changes_df, matched_df)
            )
            if not stack.enter_context(cached(upserts_df)).isEmpty() or notes:
                matched_df, unmatched_df = split_by_keys(
                    self.read(only=self.partitions_of(upserts_df)), upserts_df, keys
                )
                unchanged_df = matched_df.join(
                    upserts_df, list(keys), "left_anti"
                ).unionByName(unmatched_df)
                self.write(
                    cluster_by_partition(
                        unchanged_df.unionByName(upserts_df), self._partition_by
                    ),
                    notes,
                )

    def _state(self) -> _State:
        version = self._folder.last_finished()
        if version is None or not self._folder.exists(f"{version}/{_MANIFEST}"):
            return _State(version, {}, {})
        return _State(
            version, **json.loads(self._folder.read_text(f"{version}/{_MANIFEST}"))
        )

    def _no_rows(self) -> DataFrame:
        if self._schema is None:
            raise FileNotFoundError(f"No finished version in {self._folder.path}")
        columns = (
            f"cast(null as {field.dataType.simpleString()}) as `{field.name}`"
            for field in self._schema
        )
        return self._spark.range(0).selectExpr(*columns).limit(0)


class BatchLog:
    """An append-only table of numbered batches. Re-appending the last batch replaces it, so replays are idempotent.

    Compaction is tiered: every `fan_in` earlier batches are merged into one, every `fan_in` of those into one, and so
    on. The directory count and write amplification therefore grow logarithmically with the number of batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, fan_in: int = 16
    ):
        storage_schema = StructType([*schema, StructField("batch_id", LongType())])
        self._table = StoredTable(spark, path, storage_schema, partition_by="batch_id")
        self._fan_in = max(fan_in, 2)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append the batch and return its rows read back from storage."""
        span = 1
        while batch_id and batch_id % (span * self._fan_in) == 0:
            span *= self._fan_in
        self.compact(range(batch_id - span, batch_id))
        self._table.write(
            df.withColumn("batch_id", F.lit(batch_id)), replacing=[batch_id]
        )
        return self._table.read(only=[batch_id]).drop("batch_id")

    def compact(self, batch_ids: range) -> None:
        """Merge the given batches into the latest of them. They must not be replayed afterwards."""
        stored_ids = [
            batch_id for batch_id in self._batch_ids() if batch_id in batch_ids
        ]
        if len(stored_ids) > 1:
            merged_df = self._table.read(only=stored_ids).withColumn(
                "batch_id", F.lit(max(stored_ids))
            )
            self._table.write(merged_df, replacing=stored_ids)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those preceding `before`, the ID of the batch being appended."""
        selected_ids = (
            None
            if before is None
            else [batch_id for batch_id in self._batch_ids() if batch_id < before]
        )
        return self._table.read(only=selected_ids).drop("batch_id")

    def _batch_ids(self) -> list[int]:
        return list(map(int, self._table.partitions()))


def returns_stored_rows(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a job that persists its own result in its output directory, so callers don't write it again."""
    job.returns_stored_rows = True
    return job


def cluster_by_partition(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance by the partition column so that a write produces fewer, larger files.

    Splitting a skewed partition across tasks requires adaptive query execution (AQE). When AQE is disabled, as in
    stateful streams, `df` is returned unchanged.
    """
    if (
        partition_by is None
        or df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() != "true"
    ):
        return df
    return df.hint("rebalance", partition_by)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new version of the table at `path` and read it back."""
    with VersionedFolder(df.sparkSession, path).new_version() as version:
        df.write.parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version)


def write_csv(df: DataFrame, path: str) -> None:
    """Write RFC 4180 CSV files with headers. Sort order is preserved across part files in file name order."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def store_csv(df: DataFrame, path: str) -> None:
    """Write `df` as a new CSV version at `path`."""
    with VersionedFolder(df.sparkSession, path).new_version() as version:
        write_csv(df, version)


def _exclude_existing_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    join_conditions = [
        F.col(f"rows.{name}").eqNullSafe(F.col(f"known.{name}")) for name in df.columns
    ]
    return df.alias("rows").join(
        existing_df.alias("known"), join_conditions, "left_anti"
    )
