import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epibrief.llm.queries import shard_manifest
from epibrief.llm.sharding import assign_shards, largest_differencing, write_shards
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_input_columns_preserved,
    documents,
    make_edge_case_rows,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, rows_of


def reference_partition_totals(sizes: list[int], n_parts: int) -> list[int]:
    partitions = [[size] + [0] * (n_parts - 1) for size in sizes]
    while len(partitions) > 1:
        *partitions, left, right = sorted(
            partitions, key=lambda totals: totals[0] - totals[-1]
        )
        partitions.append(
            sorted((a + b for a, b in zip(left, reversed(right))), reverse=True)
        )
    return partitions[0]


def shard_sizes(sharded) -> list[int]:
    """Return each shard's size in bytes, asserting that its slots are contiguous from 0."""
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for size, shard, slot in rows_of(sharded, "size", "shard", "slot"):
        sizes[shard] += size
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [sizes[shard] for shard in range(len(sizes))]


def test_largest_differencing_beats_greedy_on_textbook_example():
    sizes = [8, 7, 6, 5, 4]
    assert np.bincount(largest_differencing(sizes, 2), sizes).tolist() == [16, 14]


@given(st.integers(1, 40), st.integers(1, 7), st.integers())
def test_sparse_partition_totals_match_dense_reference(n_items, n_parts, seed):
    sizes = random.Random(seed).sample(range(1, 10**12), n_items)
    totals = np.bincount(largest_differencing(sizes, n_parts), sizes, n_parts)
    assert totals.tolist() == reference_partition_totals(sizes, n_parts)


@pytest.mark.side_by_side
def test_multilevel_sharding_balances_skewed_groups_regardless_of_partitioning(spark):
    rng = random.Random(0)
    texts = [f"{n} {'x' * rng.randrange(400)}" for n in range(3_000)] + [
        "copy " * 40
    ] * 500
    docs = documents(spark, texts)
    sharded = assign_shards(docs, 5, block_groups=60)
    sizes = shard_sizes(sharded)
    assert len(sizes) == 5 and max(sizes) - min(sizes) < 0.002 * max(sizes)
    assert sharded.filter("doc_id >= 3000").select("shard").distinct().count() == 1
    assert_same_rows(assign_shards(docs.repartition(5), 5, block_groups=60), sharded)


@pytest.mark.side_by_side
def test_blockwise_shard_sizes_match_two_level_differencing_reference(spark):
    docs = documents(
        spark, ["x" * size for size in random.Random(0).sample(range(100_000), 72)]
    )
    blocks = defaultdict(list)
    for digest, length in rows_of(docs.select(F.xxhash64("text"), F.length("text"))):
        blocks[digest % 3].append(length + 16)
    expected = reference_partition_totals(
        [
            *blocks[0],
            *reference_partition_totals(blocks[1], 3),
            *reference_partition_totals(blocks[2], 3),
        ],
        3,
    )
    assert shard_sizes(assign_shards(docs, 3, block_groups=24)) == expected


@pytest.mark.side_by_side
def test_oversized_group_gets_dedicated_shard(spark):
    rows = [
        (n, f"{n:04}", None, "hot" if n % 3 == 0 else f"site {n}") for n in range(300)
    ]
    sharded = assign_shards(
        make_df(spark, DOCUMENTS_SCHEMA, rows), 5, group_by="source"
    )
    assert shard_sizes(sharded) == [2_000, 1_000, 1_000, 1_000, 1_000]


@pytest.mark.side_by_side
def test_handles_edge_case_rows_clashing_columns_and_empty_input(spark):
    docs = with_clashing_columns(
        make_df(
            spark, DOCUMENTS_SCHEMA, [*make_edge_case_rows(), (9, None, None, None)]
        )
    )
    sharded = assign_shards(docs, 40)
    assert_input_columns_preserved(sharded, docs, "size", "shard", "slot")
    assignments = rows_of(sharded, "doc_id", "size", "shard", "slot")
    by_id = {row[0]: row[1:] for row in assignments}
    assert len(assignments) == 12 and len(shard_sizes(sharded)) == 10
    assert by_id[9] == (16, by_id[0][1], 1) and by_id[7] == (*by_id[6][:2], 1)
    assert assign_shards(documents(spark, []), 3).collect() == []


@pytest.mark.side_by_side
def test_write_shards_writes_all_texts_in_slot_order(spark, tmp_path):
    texts = [f"text {n}" for n in range(90)]
    write_shards(assign_shards(documents(spark, texts), 3), str(tmp_path / "shards"))
    shards = [
        pq.read_table(shard_dir).to_pydict()
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert len(shards) == 3 and all(
        shard["slot"] == list(range(len(shard["slot"]))) for shard in shards
    )
    assert sorted(text for shard in shards for text in shard["text"]) == sorted(texts)


@pytest.mark.side_by_side
def test_manifest_lists_every_document_in_balanced_shards(spark, sample):
    manifest = shard_manifest(spark, sample)
    encoded_texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(sample, "documents")
    }
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded_texts.items()
    ]
    assert_same_rows(manifest.drop("shard", "slot"), expected)
    sizes = shard_sizes(manifest)
    assert len(sizes) == 40 and max(sizes) - min(sizes) < 0.005 * max(sizes)
    assert manifest.select("text_crc32", "shard").distinct().count() == len(
        set(encoded_texts.values())
    )
