"""Byte-balanced sharding using Karmarkar-Karp differencing over groups of documents that must share a shard.

Each group starts as a partial partition with one non-empty shard. The two partial partitions with the largest spread
are merged, pairing the largest shard of one with the smallest of the other, until one partition remains.

No task processes more than about two blocks of groups. For larger inputs, blocks are partitioned in parallel and the
resulting parts become the groups of the next level. One block always passes through unmerged, so the final level still
has small groups to balance the large ones.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epibrief.functions.columns import ColumnOrName, as_column
from epibrief.llm.rows import document_key, restore_columns, stash_columns
from epibrief.operators.joins import salted_join
from epibrief.operators.ordering import add_running_sums
from epibrief.sources.workspace import Save, scratch_tables

_MIN_GROUPS_PER_SHARD = 8


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group_by: ColumnOrName = "text",
    order_by: ColumnOrName = "doc_id",
    row_overhead: int = 16,
    block_groups: int = 10_000,
) -> DataFrame:
    """Add each document's `size`, zero-based `shard` and `slot`, its zero-based row number in the shard by `order_by`.

    `size` is the text's length in UTF-8 bytes (0 for null) plus `row_overhead`. Documents with the same `group_by`
    value, including null, share a shard. Groups are never split, so an oversized group produces an oversized shard.
    With fewer groups than shards, the last shards stay empty. Ties are broken by hash, so assignments don't depend on
    input partitioning. Rows are deduplicated by `doc_id` and `text`. Overwrites existing columns with the same names.
    """
    if n_shards < 1:
        raise ValueError("shards must be at least 1.")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + row_overhead
    metadata = F.struct(
        as_column(order_by).alias("rank"),
        F.xxhash64(group_by).alias("group"),
        size.alias("size"),
    )

    with scratch_tables(docs.sparkSession) as save:
        keyed_docs = docs.select(document_key().alias("key"), metadata.alias("facts"))
        doc_metadata = save(
            keyed_docs.groupBy("key")
            .agg(F.min("facts").alias("facts"))
            .select("key", "facts.*")
        )
        groups = doc_metadata.groupBy("group").agg(F.sum("size").alias("size"))
        group_shards = _balance_shards(
            groups, n_shards, max(block_groups, _MIN_GROUPS_PER_SHARD * n_shards), save
        )
        assigned = salted_join(doc_metadata, group_shards, ["group"], "inner").drop(
            "group"
        )
        ranked = add_running_sums(
            assigned, ["shard"], ["rank", "key"], {"so_far": F.lit(1)}
        )

    slots = ranked.select("key", "size", "shard", (F.col("so_far") - 1).alias("slot"))
    deduplicated = stash_columns(docs, key=document_key()).dropDuplicates(["key"])
    return restore_columns(
        deduplicated.join(slots, "key"), docs, "size", "shard", "slot"
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by `shard`. Large shards span several files, named in slot order."""
    sharded_docs.sort("shard", "slot").write.partitionBy("shard").parquet(path)


def largest_differencing(sizes: Sequence[int], n_parts: int) -> np.ndarray:
    """Return each item's part index using the largest differencing method. Part 0 has the largest total.

    A partial partition is a list of its non-empty parts, largest first, each stored as (total, representative item).
    """

    def to_heap_entry(parts: list[tuple[int, int]]) -> tuple:
        min_total = parts[-1][0] if len(parts) == n_parts else 0
        return min_total - parts[0][0], parts

    parents = np.arange(len(sizes))
    heap = sorted(to_heap_entry([(size, item)]) for item, size in enumerate(sizes))
    while len(heap) > 1:
        (_, left), (_, right) = heapq.heappop(heap), heapq.heappop(heap)
        # Pair parts in opposite order. Each side's largest parts pair with the other's empty ones; only the rest merge.
        left_split = min(len(left), n_parts - len(right))
        right_split = min(len(right), n_parts - len(left))
        parts = left[:left_split] + right[:right_split]
        for (total, item), (other_total, other) in zip(
            left[left_split:], reversed(right[right_split:]), strict=True
        ):
            parents[other] = item
            parts.append((total + other_total, item))
        heapq.heappush(heap, to_heap_entry(sorted(parts, reverse=True)))

    while (parents != parents[parents]).any():
        parents = parents[parents]
    part_by_root = np.zeros(len(sizes), np.int32)
    for part, (_, item) in enumerate(heap[0][1] if heap else []):
        part_by_root[item] = part
    return part_by_root[parents]


def _balance_shards(
    groups: DataFrame, n_shards: int, block_groups: int, save: Save
) -> DataFrame:
    """Assign each `group` to a `shard`, balancing the total `size` per shard."""
    groups = save(groups)
    n_blocks = -(-groups.count() // block_groups)
    if n_blocks <= 2:
        return save(
            _partition_by_differencing(groups, F.lit(0), n_shards).select(
                "group", F.col("part").alias("shard")
            )
        )

    block = F.pmod("group", F.lit(n_blocks))
    parent = F.when(block == 0, F.col("group")).otherwise(
        F.xxhash64(F.lit(n_blocks), block, "part")
    )
    children = save(
        _partition_by_differencing(groups, block, n_shards).select(
            "group", "size", parent.alias("bundle")
        )
    )
    parent_groups = children.groupBy(F.col("bundle").alias("group")).agg(
        F.sum("size").alias("size")
    )
    parent_shards = _balance_shards(
        parent_groups, n_shards, block_groups, save
    ).withColumnRenamed("group", "bundle")
    return children.join(parent_shards, "bundle").select("group", "shard")


def _partition_by_differencing(
    groups: DataFrame, block: Column, n_parts: int
) -> DataFrame:
    """Add each group's `part` within its block."""

    def assign_parts(table: pa.Table) -> pa.Table:
        ordered = table.select(["group", "size"]).sort_by("group")
        return ordered.append_column(
            "part", [largest_differencing(ordered["size"].to_pylist(), n_parts)]
        )

    return (
        groups.withColumn("block", block)
        .groupBy("block")
        .applyInArrow(assign_parts, "group long, size long, part int")
    )
