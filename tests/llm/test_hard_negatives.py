import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from epibrief.llm.definitions import TRAINING_TRIPLETS_SQL
from epibrief.llm.hard_negatives import mine_hard_negatives
from epibrief.llm.queries import read_table, training_triplets
from tests.llm.corpus import (
    assert_matches_reference_sql,
    embeddings,
    make_invalid_vectors,
    with_clashing_columns,
)
from tests.support import CLUSTER_LIKE_CONF, assert_same_rows, configured

pytestmark = pytest.mark.side_by_side


def brute_force_triplets(
    rows, anchor_stride, positives=5, negatives=5, min_share=0.8, scale=256
) -> list[tuple]:
    quantized = {
        vec_id: [math.floor(scale * x) for x in vector] for vec_id, vector, _ in rows
    }
    triplets = []
    for anchor, _, label in (row for row in rows if row[0] % anchor_stride == 0):
        scores = {
            vec_id: sum(x * y for x, y in zip(quantized[anchor], quantized[vec_id]))
            for vec_id in quantized
        }
        ranked = sorted(
            (row for row in rows if row[0] != anchor),
            key=lambda row: (-scores[row[0]], row[0]),
        )
        for positive in [row[0] for row in ranked if row[2] == label][:positives]:
            min_score, positive_score = (
                Fraction(str(min_share)) * scores[positive],
                scores[positive],
            )
            hard_negatives = [
                row[0]
                for row in ranked
                if row[2] != label and min_score <= scores[row[0]] <= positive_score
            ][:negatives]
            triplets += [
                (anchor, positive, rank, negative, positive_score, scores[negative])
                for rank, negative in enumerate(hard_negatives, 1)
            ]
    return triplets


def make_rows_with_ties(n_rows: int, n_labels: int, seed: int = 0) -> list[tuple]:
    """Generate embeddings from few distinct values to force score ties. A third of the rows share the same vector."""
    rng = random.Random(seed)
    vectors = (
        [1, 0.5, 0] if n % 3 == 1 else [rng.randint(-4, 4) / 4 for _ in range(3)]
        for n in range(n_rows)
    )
    return [
        (n - 20, vector, rng.randrange(n_labels)) for n, vector in enumerate(vectors)
    ]


@pytest.mark.parametrize(
    ("labels", "block_bytes", "options"),
    [
        (4, 1 << 20, {}),
        (4, 600, {}),
        (90, 2_000, {}),
        (30, 2_000, {"positives": 12, "negatives": 2, "min_share": 0.35}),
        (30, 2_000, {"positives": 1, "negatives": 40, "min_share": 0}),
        (90, 2_000, {"min_share": 1}),
        (9, 2_000, {"scale": 1_000_000_007}),
    ],
)
def test_tiled_mining_matches_brute_force(spark, labels, block_bytes, options):
    rows = make_rows_with_ties(300, labels)
    with configured(spark, CLUSTER_LIKE_CONF):
        is_anchor = F.col("vec_id") % 5 == 0
        triplets = mine_hard_negatives(
            embeddings(spark, rows), is_anchor, block_bytes=block_bytes, **options
        )
    assert_same_rows(triplets, expected := brute_force_triplets(rows, 5, **options))
    assert len(expected) > 100


def test_score_bounds_are_inclusive_and_overlapping_ranges_share_negatives(spark):
    scores = {
        1: 100,
        2: 90,
        3: -10,
        11: 101,
        12: 100,
        13: 90,
        14: 80,
        15: 79,
        16: 72,
        17: 71,
        18: -9,
    }
    rows = [(0, [1], 0), *((n, [score], n // 10) for n, score in scores.items())]
    triplets = mine_hard_negatives(
        embeddings(spark, rows), F.col("vec_id") == 0, scale=1
    )
    expected = [
        (1, 1, 12),
        (1, 2, 13),
        (1, 3, 14),
        (2, 1, 13),
        (2, 2, 14),
        (2, 3, 15),
        (2, 4, 16),
    ]
    assert_same_rows(triplets.select("positive_id", "rank", "negative_id"), expected)


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [
        *make_rows_with_ties(60, 3),
        (100, [], 0),
        (105, [1.0], 1),
        (110, [0.25] * 5_000, 2),
        (115, [1.0], 77),
    ]
    ignored_rows = [
        *make_invalid_vectors(),
        (None, [1, 1, 1], 0),
        (120, [1, 1, 1], None),
        (105, [9.0], 2),
        *rows[:9],
    ]
    triplets = mine_hard_negatives(
        with_clashing_columns(embeddings(spark, rows + ignored_rows)),
        F.col("vec_id") % 5 == 0,
    )
    assert_same_rows(triplets, brute_force_triplets(rows, 5))


def test_supports_string_labels(spark):
    rows = make_rows_with_ties(80, 12)
    string_label_df = embeddings(spark, rows).withColumn(
        "label", F.format_string("class %d", "label")
    )
    assert_same_rows(
        mine_hard_negatives(string_label_df, F.col("vec_id") % 5 == 0),
        brute_force_triplets(rows, 5),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0), (2, [1.0], 1)], [(0, [1.0], 0), (2, [1.0], 1)]]
)
def test_returns_no_triplets_without_rows_anchors_or_positives(spark, rows):
    assert training_triplets(embeddings(spark, rows)).collect() == []


def test_raises_when_scores_could_overflow(spark):
    with pytest.raises(ValueError, match="64 bits"):
        training_triplets(embeddings(spark, [(0, [-1e30], 0)]))


def test_training_triplets_match_reference_sql(spark, sample):
    triplets = training_triplets(read_table(spark, sample, "embeddings"))
    assert dict(triplets.dtypes)["rank"] == "int" and not triplets.isEmpty()
    assert_matches_reference_sql(triplets, TRAINING_TRIPLETS_SQL, sample)
