"""Tiled computation of exact Jaccard similarity between shingle sets.

Sets are sorted so that likely matches are adjacent, then split into blocks by cumulative size. Each pair of sets
belongs to exactly one tile, identified by their two blocks. A text is shuffled once to each tile where it has
candidates, regardless of how many. Each tile encodes every set once as a bitset and computes intersection sizes 64 bits
at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from epibrief.llm.tokens import Tokens, as_numpy, split_words
from epibrief.operators.ordering import add_running_sums

# Fixed weight added to each set's shingle count. Bounds the sets per block, and therefore the pairs per tile.
_SET_OVERHEAD = 128
_WORD_BATCH_SIZE = 1 << 19
# Tiles are hashed into lanes and packed within each lane. Using many lanes makes collisions between large tiles rare.
_LANES_PER_TASK = 16


def assign_node_ids(sets: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Assign each set a `node` id at the midpoint of its cumulative weight range, based on its `size`.

    Using the midpoint puts a very large set in its own block.
    """
    with_offsets = add_running_sums(
        sets.withColumn("all", F.lit(0)), ["all"], order_by, {"node": _set_weight()}
    )
    return with_offsets.withColumn(
        "node", F.col("node") - F.shiftright(_set_weight(), 1)
    ).drop("all")


def get_block_id(node: str, block_shingles: int) -> Column:
    """Return the block id for a node id from `assign_node_ids`."""
    return F.call_function("div", node, F.lit(block_shingles))


def assign_sets_to_tiles(
    probes: DataFrame, pivots: DataFrame, block_shingles: int
) -> DataFrame:
    """Return one row per set and tile, given rows of (node, size, component, bucket) and the `other` block to compare.

    A probe forms a candidate pair with each pivot of its bucket in that block. Small tiles are packed into a shared
    workload, identified by `load`.
    """
    block = get_block_id("node", block_shingles)
    other = F.col("other")
    tile = F.xxhash64(F.least(block, other), F.greatest(block, other)).alias("tile")
    probe_df = probes.select(
        tile,
        "node",
        "size",
        "component",
        F.xxhash64("bucket", block, other).alias("seeks"),
    )
    pivot_df = pivots.select(
        tile,
        "node",
        "size",
        "component",
        F.xxhash64("bucket", other, block).alias("offers"),
    )
    tile_rows = probe_df.unionByName(pivot_df, allowMissingColumns=True).groupBy(
        "tile", "node", "size", "component"
    )
    tile_rows = tile_rows.agg(
        *(F.collect_list(name).alias(name) for name in ("seeks", "offers"))
    )

    lane = F.pmod(
        "tile",
        F.lit(
            _LANES_PER_TASK
            * int(pivots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ),
    )
    tile_rows = tile_rows.withColumn("lane", lane).repartitionByRange("lane")
    offset = F.sum(_set_weight()).over(Window.partitionBy("lane").orderBy("tile"))
    return tile_rows.withColumn(
        "load", F.xxhash64("lane", F.floor(offset / block_shingles))
    ).drop("tile", "size", "lane")


@dataclass(frozen=True)
class TileComparator:
    """Verifies candidate pairs within tiles. Input rows need `text` and `tried`, the nodes already compared against."""

    threshold: Fraction
    shingle_words: int

    def pairs(self, tile_rows: DataFrame) -> DataFrame:
        """Return each compared (`node`, `pivot`) pair, its components (`source`, `target`) and match flag `is_link`."""

        def compare_pairs(load: pa.Table) -> pa.Table:
            left, right, is_match = self._compare(load)
            pair_cols = (
                load[name].take(indices)
                for name in ("node", "component")
                for indices in (left, right)
            )
            return pa.table(
                [*pair_cols, is_match], ["node", "pivot", "source", "target", "is_link"]
            )

        schema = "node long, pivot long, source long, target long, is_link boolean"
        return _group_by_workload(tile_rows).applyInArrow(compare_pairs, schema)

    def forest(self, tile_rows: DataFrame) -> DataFrame:
        """Return edges (source, target) with the same connectivity as all matching pairs, at most one per input row."""

        def build_spanning_forest(load: pa.Table) -> pa.Table:
            left, right, is_match = self._compare(load)
            components, index = np.unique(
                as_numpy(load["component"]), return_inverse=True
            )
            roots = components[
                _find_component_roots(
                    index[left[is_match]], index[right[is_match]], len(components)
                )
            ]
            return pa.table(
                {
                    "source": components[roots != components],
                    "target": roots[roots != components],
                }
            )

        return _group_by_workload(tile_rows).applyInArrow(
            build_spanning_forest, "source long, target long"
        )

    def _compare(self, load: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        left, right = open_pairs(load)
        intersection, union = compute_overlaps(
            load["text"].combine_chunks(), left, right, self.shingle_words
        )
        return (
            left,
            right,
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator,
        )


def open_pairs(load: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of distinct candidate pairs that are in different components and not yet compared."""
    components = as_numpy(load["component"])
    n_rows = len(load)
    compared = _has_shared_value(
        _flatten_lists(load["tried"]),
        (as_numpy(load["node"]), np.arange(n_rows)),
        n_rows,
    )
    is_candidate = _has_shared_value(
        _flatten_lists(load["seeks"]), _flatten_lists(load["offers"]), n_rows
    )
    is_candidate &= ~(compared | compared.T) & (components[:, None] != components)
    return np.nonzero(is_candidate & ~np.tril(is_candidate.T))


def compute_overlaps(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute exact shingle intersection and union sizes for the text pairs indexed by `left` and `right`."""
    sets = _build_shingle_sets(texts, width)
    is_shared = np.bincount(sets.type_of) > 1
    shared_mask = is_shared[sets.type_of]
    word_index, bit_index = np.divmod(
        (np.cumsum(is_shared) - 1)[sets.type_of[shared_mask]], 64
    )
    bitsets = np.zeros((len(texts), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets,
        (sets.text_of[shared_mask], word_index),
        np.uint64(1) << bit_index.astype(np.uint64),
    )

    intersection = np.zeros(len(left), np.int64)
    batch_size = _WORD_BATCH_SIZE // bitsets.shape[1] + 1
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(left), batch_size)
    ):
        intersection[batch] = np.bitwise_count(
            bitsets[left[batch]] & bitsets[right[batch]]
        ).sum(axis=1)
    sizes = sets.counts()
    return intersection, sizes[left] + sizes[right] - intersection


def _group_by_workload(tile_rows: DataFrame) -> GroupedData:
    """Group by `load`, using range partitioning to balance row counts across tasks.

    Hash partitioning could send several large workloads to the same task.
    """
    return tile_rows.repartitionByRange("load").groupBy("load")


def _build_shingle_sets(texts: pa.Array, width: int) -> Tokens:
    """Return each text's distinct shingles, encoded as word ids and padded with -1 past the end of the text."""
    words = split_words(pc.ascii_lower(texts))
    positions = np.arange(len(words.text_of))
    text_lengths = words.counts()[words.text_of]
    remaining = np.cumsum(words.counts())[words.text_of] - positions
    starts = positions[remaining >= np.minimum(text_lengths, width), None]
    steps = np.arange(width)
    ngrams = np.where(
        steps < remaining[starts], words.type_of.take(starts + steps, mode="clip"), -1
    ).astype(np.int32)
    encoded = pa.Array.from_buffers(
        pa.binary(4 * width), len(ngrams), [None, pa.py_buffer(ngrams)]
    ).dictionary_encode()
    return Tokens(
        encoded.dictionary,
        as_numpy(encoded.indices),
        words.text_of[starts[:, 0]],
        len(texts),
    ).distinct()[0]


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return as_numpy(pc.list_flatten(lists)), as_numpy(pc.list_parent_indices(lists))


def _has_shared_value(
    left: tuple[np.ndarray, np.ndarray],
    right: tuple[np.ndarray, np.ndarray],
    n_rows: int,
) -> np.ndarray:
    """Return a boolean matrix where [i, j] is true if left row i and right row j share a value.

    Each side is a (values, row indices) pair of arrays.
    """
    (left_values, left_rows), order = left, np.argsort(right[0])
    right_values, right_rows = (column[order] for column in right)
    cursor = right_values.searchsorted(left_values)
    end = right_values.searchsorted(left_values, "right")
    matches = np.zeros((n_rows, n_rows), bool)
    while (active := cursor < end).any():
        left_rows = left_rows[active]
        cursor = cursor[active]
        end = end[active]
        matches[left_rows, right_rows[cursor]] = True
        cursor += 1
    return matches


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node id in each node's connected component, given edges between `src` and `dst`."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _set_weight() -> Column:
    return F.col("size").cast("long") + _SET_OVERHEAD
