"""Hard negative mining for contrastive training, using slot-decomposed top-k selection.

Each positive of an anchor defines a score window, from its own score down to a fraction of it, and needs the top-k rows
with other labels in that window. The windows overlap, but their upper bounds partition the scores into disjoint slots:
slot j spans from the score of positive j down to that of the next. A row belongs to only one slot, so only the top k
per slot are needed. A positive's negatives are then the top rows of its own slot, followed by those of lower slots.

Scores are computed exhaustively in tiles, each pairing a block of anchors with a block of rows. A tile emits only its
top k per slot. Positives are found in the same way in an earlier pass, with a single slot.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epibrief.functions.numbers import count_rows
from epibrief.llm.tokens import as_numpy
from epibrief.llm.vectors import (
    as_matrix,
    vector_bounds,
    has_valid_embedding,
    quantize_embedding,
)
from epibrief.sources.workspace import checkpoint, scratch_tables

_SCORE_BATCH_SIZE = 1 << 21
_NO_SCORE = np.iinfo(np.int64).min


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    min_share: float = 0.8,
    scale: int = 256,
    block_bytes: int = 64 << 20,
) -> DataFrame:
    """Return triplets as `anchor_id`, `positive_id`, 1-based `rank`, `negative_id`, `positive_score`, `negative_score`.

    `vectors` has `vec_id`, `embedding` and `label`. A score is the inner product with the anchor, after quantizing each
    component x to floor(scale * x). Rows are ranked by descending score, with ties broken by the smaller id. An
    anchor's positives are the top `positives` other rows with the same label. Each is paired with the top `negatives`
    rows with other labels that score between `min_share` times its score and its score, inclusive. A positive that
    scores below zero therefore gets no negatives.

    Rows with a null id, label or vector, or with a null or non-finite component, are excluded. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the one with the smallest label and vector. Other columns are
    ignored, and an empty table returns no rows. Components large enough to overflow a score raise an error.

    Each task holds two blocks of about `block_bytes`, regardless of skew in labels or vectors.
    """
    if min(positives, negatives) < 1 or not 0 <= min_share <= 1:
        raise ValueError(
            "positives and negatives must be at least 1, and min_share from 0 to 1."
        )
    min_ratio = Fraction(min_share).limit_denominator(10_000)

    with scratch_tables(vectors.sparkSession) as save:
        rows = save(_prepare_vectors(vectors, is_anchor, scale))
        tiling = _Tiling.of(rows, max(positives, negatives), block_bytes)
        anchors = rows.filter("is_anchor")

        top_positives = tiling.best(
            anchors, partial(_find_positive_candidates, k=positives), positives
        )
        score_window = F.struct(
            "place",
            "other_id",
            "score",
            _score_threshold(F.col("score"), min_ratio).alias("floor"),
        )
        score_windows = save(
            top_positives.groupBy("vec_id").agg(
                F.sort_array(F.collect_list(score_window)).alias("windows")
            )
        )

        anchors_with_bounds = anchors.join(
            score_windows.select("vec_id", "windows.score", "windows.floor"), "vec_id"
        )
        top_negatives = tiling.best(
            anchors_with_bounds,
            partial(_find_negative_candidates, n_slots=positives),
            negatives,
        )
        sorted_slots = F.sort_array(
            F.collect_list(F.struct("slot", "place", "other_id", "score"))
        ).alias("slots")
        return checkpoint(
            _merge_window_negatives(
                top_negatives.groupBy("vec_id")
                .agg(sorted_slots)
                .join(score_windows, "vec_id"),
                negatives,
            )
        )


def _prepare_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    row = F.struct(
        "label", quantize_embedding(scale).alias("vector"), is_anchor.alias("is_anchor")
    )
    valid_vectors = vectors.filter(
        F.isnotnull("vec_id") & F.isnotnull("label") & has_valid_embedding()
    )
    deduplicated = (
        valid_vectors.groupBy(F.col("vec_id").cast("long"))
        .agg(F.min(row))
        .toDF("vec_id", "row")
    )
    return deduplicated.select("vec_id", "row.*")


def _score_threshold(score: Column, ratio: Fraction) -> Column:
    """Return ceil(score * ratio), computed exactly."""
    product = score.cast("decimal(19,0)") * ratio.numerator
    return F.call_function(
        "div", product + F.pmod(-product, ratio.denominator), F.lit(ratio.denominator)
    )


def _merge_window_negatives(anchors: DataFrame, negatives: int) -> DataFrame:
    """Merge each window's slot with the lower slots. Slots are disjoint and descending, so concatenation suffices."""
    positive = F.col("positive")
    candidates = F.filter("slots", lambda row: row["slot"] >= positive["place"])
    top_negatives = F.filter(
        F.slice(candidates, 1, negatives), lambda row: row["score"] >= positive["floor"]
    )
    return (
        anchors.withColumn("positive", F.explode("windows"))
        .select(
            "vec_id", "positive", F.posexplode(top_negatives).alias("place", "negative")
        )
        .selectExpr(
            "vec_id as anchor_id",
            "positive.other_id as positive_id",
            "place + 1 as rank",
            "negative.other_id as negative_id",
            "positive.score as positive_score",
            "negative.score as negative_score",
        )
    )


class _Block(NamedTuple):
    """A block of rows sorted by label."""

    table: pa.Table
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, width: int, number_type: type) -> "_Block":
        table = rows.sort_by("label")
        vectors = as_matrix(table["vector"], width).astype(number_type, copy=False)
        return cls(
            table.drop_columns("vector"),
            as_numpy(table["vec_id"]),
            as_numpy(table["label"]),
            vectors,
        )

    def part(self, start: int, stop: int) -> "_Block":
        return _Block(*(values[start:stop] for values in self))


# Returns (anchor ids, slots, row ids, scores) for a candidate set that includes the top k of each slot.
_CandidateFn = Callable[[_Block, _Block], tuple[np.ndarray, ...]]


@dataclass(frozen=True)
class _Tiling:
    """Hash partitioning of anchors and `rows` into blocks by id."""

    rows: DataFrame
    anchor_blocks: int
    row_blocks: int
    width: int
    number_type: type

    @classmethod
    def of(cls, rows: DataFrame, k: int, block_bytes: int) -> "_Tiling":
        n_rows, n_anchors, width, max_component = rows.agg(
            count_rows(), F.count_if("is_anchor"), *vector_bounds("vector")
        ).first()
        if width * max_component**2 >= 1 << 63:
            raise ValueError("At this scale, scores would not fit in 64 bits.")
        anchor_blocks, row_blocks = (
            max(math.ceil(8 * width * n / block_bytes), 1) for n in (n_anchors, n_rows)
        )
        # More blocks increase parallelism, but only help while each emits fewer rows than it reads.
        shuffle_partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        row_blocks = max(
            row_blocks,
            min(shuffle_partitions // anchor_blocks, n_rows // (k * n_anchors + 1)),
        )
        # Doubles multiply much faster, and are exact up to 2^53.
        return cls(
            rows,
            anchor_blocks,
            row_blocks,
            width,
            np.float64 if width * max_component**2 < 1 << 53 else np.int64,
        )

    def best(self, anchors: DataFrame, candidate_fn: _CandidateFn, k: int) -> DataFrame:
        """Return the top `k` rows per anchor and `slot`, as `other_id`, `score` and the 0-based rank `place`."""
        as_block = partial(_Block.of, width=self.width, number_type=self.number_type)

        def score_tile(anchors: pa.Table, rows: pa.Table) -> pa.Table:
            batches = (
                _top_k_in_tile(as_block(anchors), as_block(rows), candidate_fn, k)
                if len(anchors) * len(rows)
                else ()
            )
            columns = np.concatenate([np.empty((4, 0), np.int64), *batches], axis=1)
            return pa.table(list(columns), ["vec_id", "slot", "other_id", "score"])

        n_tiles = self.anchor_blocks * self.row_blocks
        first_anchor_tile = (
            F.pmod(F.xxhash64("vec_id"), self.anchor_blocks) * self.row_blocks
        )
        anchor_tile_ids = F.sequence(
            first_anchor_tile, first_anchor_tile + self.row_blocks - 1
        )
        row_tile_ids = F.sequence(
            F.pmod(F.xxhash64("vec_id"), self.row_blocks),
            F.lit(n_tiles - 1),
            F.lit(self.row_blocks),
        )
        tiles = anchors.withColumn("tile", F.explode(anchor_tile_ids)).groupBy("tile")
        tiles = tiles.cogroup(
            self.rows.toDF(*self.rows.columns)
            .withColumn("tile", F.explode(row_tile_ids))
            .groupBy("tile")
        )

        rank_window = Window.partitionBy("vec_id", "slot").orderBy(
            F.desc("score"), "other_id"
        )
        candidates = tiles.applyInArrow(
            score_tile, "vec_id long, slot long, other_id long, score long"
        )
        ranked = candidates.withColumn("place", F.row_number().over(rank_window))
        return ranked.filter(F.col("place") <= k).withColumn(
            "place", F.col("place") - 1
        )


def _top_k_in_tile(
    anchors: _Block, rows: _Block, candidate_fn: _CandidateFn, k: int
) -> Iterator[np.ndarray]:
    batch_size = max(_SCORE_BATCH_SIZE // len(rows.ids), 1)
    for start in range(0, len(anchors.ids), batch_size):
        anchor_ids, slots, other_ids, scores = candidates = np.array(
            candidate_fn(anchors.part(start, start + batch_size), rows)
        )
        ranked = candidates[:, np.lexsort((other_ids, -scores, slots, anchor_ids))]
        outside_top_k = np.zeros(len(scores), bool)
        outside_top_k[k:] = (ranked[:2, k:] == ranked[:2, :-k]).all(axis=0)
        yield ranked[:, ~outside_top_k]


def _find_positive_candidates(
    anchors: _Block, rows: _Block, k: int
) -> tuple[np.ndarray, ...]:
    rows = rows.part(
        rows.labels.searchsorted(anchors.labels[0]),
        rows.labels.searchsorted(anchors.labels[-1], "right"),
    )
    is_eligible = (anchors.labels[:, None] == rows.labels) & (
        anchors.ids[:, None] != rows.ids
    )
    scores = np.where(
        is_eligible, (anchors.vectors @ rows.vectors.T).astype(np.int64), _NO_SCORE
    )
    if len(rows.ids) > k:
        is_eligible &= scores >= np.partition(scores, -k, axis=1)[:, [-k]]
    anchor_idx, row_idx = np.nonzero(is_eligible)
    return (
        anchors.ids[anchor_idx],
        np.zeros_like(anchor_idx),
        rows.ids[row_idx],
        scores[anchor_idx, row_idx],
    )


def _find_negative_candidates(
    anchors: _Block, rows: _Block, n_slots: int
) -> tuple[np.ndarray, ...]:
    """Find negatives per slot, pruning scores below the slot's own window, as no window covering it extends lower."""
    upper_bounds = as_matrix(anchors.table["score"], n_slots, fill=_NO_SCORE)
    lower_bounds = as_matrix(
        anchors.table["floor"], n_slots, fill=np.iinfo(np.int64).max
    )
    scores = anchors.vectors @ rows.vectors.T
    anchor_idx, row_idx = np.nonzero(
        (scores >= lower_bounds.min(axis=1, keepdims=True))
        & (scores <= upper_bounds[:, :1])
    )
    candidate_scores = scores[anchor_idx, row_idx].astype(np.int64)
    slots = sum(bound[anchor_idx] >= candidate_scores for bound in upper_bounds.T) - 1
    is_eligible = (candidate_scores >= lower_bounds[anchor_idx, slots]) & (
        anchors.labels[anchor_idx] != rows.labels[row_idx]
    )
    return (
        anchors.ids[anchor_idx[is_eligible]],
        slots[is_eligible],
        rows.ids[row_idx[is_eligible]],
        candidate_scores[is_eligible],
    )
