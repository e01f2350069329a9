"""Stored tables derived from a single feed, with staleness detection and incremental refresh."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epibrief.sources.feeds import Feed
from epibrief.sources.store import StoredTable
from epibrief.sources.workspace import cached

Transform = Callable[[DataFrame], DataFrame]


class FeedState(NamedTuple):
    """A digest of a feed's file paths, sizes and modification times, plus the latest of those times in milliseconds."""

    digest: int | None
    newest: int | None


def get_feed_state(
    spark: SparkSession, feed: Feed, input_dir: str, cutoff_ms: int | None = None
) -> FeedState:
    """Return the state of the feed's files, excluding any modified after `cutoff_ms`. No file is opened."""
    files = spark.read.load(
        feed.path(input_dir), "binaryFile", recursiveFileLookup=True
    )
    files = files.select(
        "path", "length", F.unix_millis("modificationTime").alias("changed")
    )
    if cutoff_ms is not None:
        files = files.filter(F.col("changed") <= cutoff_ms)
    return FeedState(
        *files.agg(F.bit_xor(F.xxhash64(*files.columns)), F.max("changed")).first()
    )


def read_with_digest(
    spark: SparkSession, feed: Feed, input_dir: str
) -> tuple[DataFrame, int | None]:
    """Return the feed's rows and file digest. The digest is computed first, so it never covers an unread file."""
    digest = get_feed_state(spark, feed, input_dir).digest
    return feed.read(spark, input_dir), digest


def read_rows_since(
    spark: SparkSession,
    feed: Feed,
    input_dir: str,
    previous_state: FeedState | None,
    current_state: FeedState,
    schema: StructType | None = None,
) -> tuple[DataFrame, bool]:
    """Return (new rows, True) if files were only added between the two states, otherwise (all rows, False)."""
    modified_ms = F.unix_millis("_metadata.file_modification_time")
    # Listing after the state was captured, then filtering to that state, neither misses a file nor includes a newer one.
    df = spark.read.load(feed.path(input_dir), "parquet", schema).filter(
        modified_ms <= current_state.newest
    )
    is_incremental = previous_state is not None and previous_state == get_feed_state(
        spark, feed, input_dir, previous_state.newest
    )
    return (
        feed.conform(
            df.filter(modified_ms > previous_state.newest) if is_incremental else df
        ),
        is_incremental,
    )


def has_loaded(table: StoredTable, digest: int | None) -> bool:
    """Check whether the table's `feed_digest` metadata matches `digest`. Data without a digest always counts as new."""
    return digest is not None and table.notes().get("feed_digest") == digest


class DerivedTable:
    """A table materialized from a feed by the row-wise transform `derive`.

    `complete` adds values that depend on other rows in the partition, and `rules` identifies the settings that the rows
    depend on. Each file is sorted by `sort_by`, so that readers can use its statistics for data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        feed: Feed,
        input_dir: str,
        derive: Transform,
        complete: Transform | None = None,
        partition_by: str | None = None,
        sort_by: str | None = None,
        rules: Sequence[str] = (),
    ):
        self._spark = spark
        self._feed = feed
        self._input_dir = input_dir
        self._derive = derive
        self._complete = complete
        self._rules = list(rules)
        self._layout = [name for name in (partition_by, sort_by) if name]
        self._files = spark.read.parquet(feed.path(input_dir))
        self.stored = StoredTable(
            spark,
            path,
            self._laid_out(derive(feed.conform(self._files))).schema,
            partition_by,
        )

    def is_current(self) -> bool:
        """Check whether the table was built from exactly the feed's current files, with the same rules."""
        return self._made_from() == get_feed_state(
            self._spark, self._feed, self._input_dir
        )

    def refresh(self) -> None:
        """Refresh the table. If files were only added, read just those and rewrite the affected partitions."""
        previous_state = self._made_from()
        current_state = get_feed_state(self._spark, self._feed, self._input_dir)
        if previous_state == current_state:
            return
        metadata = {"rules": self._rules, "feed": current_state}
        df, is_incremental = read_rows_since(
            self._spark,
            self._feed,
            self._input_dir,
            previous_state,
            current_state,
            self._files.schema,
        )
        df = self._derive(df)
        with cached(df) if is_incremental or self._complete else nullcontext():
            partitions = (
                self.stored.partitions_of(df)
                if is_incremental
                else self.stored.partitions()
            )
            output_df = (
                self.stored.read(only=partitions).select(df.columns).unionByName(df)
                if is_incremental
                else df
            )
            self.stored.write(self._laid_out(output_df), metadata, partitions or ())

    def _made_from(self) -> FeedState | None:
        metadata = self.stored.notes()
        return (
            FeedState(*metadata["feed"])
            if metadata.get("rules") == self._rules
            else None
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        df = self._complete(df) if self._complete else df
        return df.sortWithinPartitions(self._layout) if self._layout else df
