import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.accumulators import AddingAccumulatorParam

from epibrief.llm import set_tiles
from epibrief.llm.components import connected_components
from epibrief.llm.definitions import NEAR_DUPLICATES_SQL
from epibrief.llm.minmax_hash import Banding, hash_shingle_sets, compute_signature
from epibrief.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from epibrief.llm.queries import near_duplicates
from epibrief.llm.set_tiles import open_pairs, compute_overlaps
from epibrief.sources.workspace import scratch_tables
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_matches_reference_sql,
    assert_input_columns_preserved,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    configured,
    make_df,
    rows_of,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingle_set(text: str) -> set[tuple[bytes, ...]]:
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_groups(texts: list[str], threshold: str) -> list[tuple]:
    shingle_ids, labels, min_similarity = (
        {},
        list(range(len(texts))),
        Fraction(threshold),
    )
    sets = [
        {
            shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in shingle_set(text)
        }
        for text in texts
    ]
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(sets[left] & sets[right])
        if overlap and overlap >= min_similarity * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            merged_labels = {labels[left], labels[right]}
            labels = [
                min(merged_labels) if label in merged_labels else label
                for label in labels
            ]
    return [(n, len(sets[n]), labels[n], labels[n] == n) for n in range(len(texts))]


def generate_variants(
    original: str, count: int, most_edits: int, marks: int = 10**6
) -> list[str]:
    rng = random.Random(count)
    positions = range(len(original.split()))
    edits = (rng.sample(positions, rng.randint(1, most_edits)) for _ in range(count))
    return [
        replace_words(original, *edit_positions, mark=f"v{rng.randrange(marks)}_")
        for edit_positions in edits
    ]


def run_instrumented_dedup(
    spark, texts: list[str]
) -> tuple[list[tuple], list[tuple[int, int]], int]:
    """Return the groups at similarity threshold 0.85, all compared pairs, and the number of texts sent to tiles."""
    pairs = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))
    texts_sent = spark.sparkContext.accumulator(0)

    def open_pairs_spy(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        pair_indices = open_pairs(tile)
        pairs.add((np.sort(tile["node"].to_numpy()[np.array(pair_indices)], axis=0).T,))
        texts_sent.add(len(tile))
        return pair_indices

    with patch.object(set_tiles, "open_pairs", open_pairs_spy):
        groups = rows_of(
            group_near_duplicates(documents(spark, texts), 0.85), *RESULT_COLUMNS
        )
    return (
        groups,
        list(map(tuple, np.concatenate(pairs.value).tolist())),
        texts_sent.value,
    )


@settings(deadline=None)
@given(st.lists(st.text("aAbé \n", max_size=400), min_size=1, max_size=6))
def test_bitsets_give_exact_intersection_and_union_sizes(texts):
    left, right = np.triu_indices(len(texts), 1)
    set_pairs = [
        (shingle_set(texts[a]), shingle_set(texts[b])) for a, b in zip(left, right)
    ]
    assert list(zip(*compute_overlaps(pa.array(texts), left, right, 5))) == [
        (len(a & b), len(a | b)) for a, b in set_pairs
    ]


def test_minmax_hash_estimates_jaccard_similarity_without_bias():
    multipliers = Banding(bands=20, rows=5).permutations()
    assert len(multipliers) == 50
    signature_matches = []
    for seed in range(300):
        words = generate_text(seed, 24).split()
        sets = hash_shingle_sets(
            pa.array([" ".join(words[:20]), " ".join(words[4:])]), 5
        )
        signature_matches.append(
            np.equal(*(compute_signature(hashes, multipliers) for hashes in sets))
        )
    min_matches, max_matches = np.split(np.array(signature_matches), 2, axis=1)
    assert [min_matches.mean(), max_matches.mean()] == pytest.approx(
        [12 / 20] * 2, abs=0.015
    )
    assert np.mean(min_matches & max_matches) < min_matches.mean() * max_matches.mean()


@pytest.mark.parametrize("threshold", [0.1, 0.5, 0.8, 0.85, 1.0])
def test_lsh_banding_meets_false_negative_rate(threshold):
    banding = Banding.for_threshold(threshold, 1e-6)
    assert (
        banding.bands % 2 == 0
        and (1 - threshold**banding.rows) ** banding.bands <= 1e-6
    )


@pytest.mark.side_by_side
def test_long_path_and_star_graphs_each_form_one_component(spark):
    edges = [(n + 1, n) for n in range(200)] + [(n, 1_000) for n in range(1_001, 1_050)]
    with scratch_tables(spark) as save:
        labels = dict(
            connected_components(
                make_df(spark, "source bigint, target bigint", edges), save
            ).collect()
        )
    assert len(labels) == 251 and len(set(labels.values())) == 2
    assert all(labels[source] == labels[target] for source, target in edges)


@pytest.mark.side_by_side
@pytest.mark.parametrize("threshold", ["0.8", "0.85"])
def test_groups_match_brute_force_for_dense_clusters_and_chains(spark, threshold):
    original = generate_text(1, 100)
    chain_words = generate_text(2, 400).split()
    shared_prefix = generate_text(3, 60)
    texts = [
        *generate_variants(original, 120, most_edits=3, marks=1),
        *generate_variants(replace_words(original, 10, 30, 50), 40, most_edits=1),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 5)),
        *(f"{shared_prefix} {generate_text(100 + n, n)}" for n in range(40)),
    ]
    random.Random(0).shuffle(texts)
    with configured(spark, CLUSTER_LIKE_CONF if threshold == "0.8" else {}):
        groups = group_near_duplicates(documents(spark, texts), float(threshold))
        assert_same_rows(
            groups.select(*RESULT_COLUMNS), brute_force_groups(texts, threshold)
        )


@pytest.mark.side_by_side
def test_threshold_is_inclusive_and_short_texts_require_identical_tokens(spark):
    words = generate_text(1, 24).split()
    other_words = generate_text(2, 24).split()
    texts = [
        *map(" ".join, (words, words[:21], other_words, other_words[:20])),
        "A b\tc",
        "a B c",
        "a b",
        "É",
        "é",
    ]
    groups = group_near_duplicates(documents(spark, texts), 0.85).sort("doc_id")
    expected = [
        (20, 0),
        (17, 0),
        (20, 2),
        (16, 3),
        (1, 4),
        (1, 4),
        (1, 6),
        (1, 7),
        (1, 8),
    ]
    assert rows_of(groups, "n_shingles", "component_id") == expected


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(spark):
    original = generate_text(1, 150)
    texts = [original] * 300 + generate_variants(original, 900, most_edits=6)
    groups, pairs, _ = run_instrumented_dedup(spark, texts)
    assert 0 < len(set(pairs)) == len(pairs) < 5 * 900
    assert_same_rows(groups, brute_force_groups(texts, "0.85"))


def test_templated_pages_are_compared_once_without_shuffling_text_per_pair(spark):
    rng = random.Random(0)
    template = generate_text(1, 600)
    texts = [
        replace_words(
            template, *(pos for pos in range(7, 600, 15) if rng.random() < 0.5)
        )
        for _ in range(500)
    ]
    with patch(
        "epibrief.llm.near_dedup.connected_components", wraps=connected_components
    ) as components_spy:
        groups, pairs, texts_sent = run_instrumented_dedup(spark, texts)
    # Each cluster centre yields a few edges here, but too few to justify more iterations.
    assert components_spy.call_count <= 3
    assert (
        len(set(pairs)) == len(pairs) > 10 * texts_sent
        and 1 < len({row[2] for row in groups}) < 500
    )
    assert_same_rows(groups, brute_force_groups(texts, "0.85"))


@pytest.mark.side_by_side
def test_handles_edge_case_rows_and_clashing_columns(spark):
    extra_rows = [
        (None, generate_text(8, 40), None, None),
        (9, replace_words(generate_text(4, 60_000), 59_000), None, None),
        (10, None, None, None),
    ]
    docs = with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, make_edge_case_rows() + extra_rows)
    )
    groups = group_near_duplicates(docs)
    assert_input_columns_preserved(groups, docs, *RESULT_COLUMNS[1:])
    representatives = [(n, n, True) for n in (0, 1, 2, 3, 4, 5, 6, 6, 8, 8, 10, None)]
    duplicates = [(7, 6, False), (9, 4, False), (None, 8, False)]
    assert_same_rows(
        groups.select("doc_id", "component_id", "kept"), representatives + duplicates
    )


@pytest.mark.side_by_side
def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, make_edge_case_rows())
    )
    deduplicated = drop_near_duplicates(docs)
    assert_input_columns_preserved(deduplicated, docs)
    assert_same_rows(
        deduplicated.select("doc_id"), [(n,) for n in (0, 1, 2, 3, 4, 5, 6, 8, 8, None)]
    )


@pytest.mark.side_by_side
def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.side_by_side
def test_near_duplicates_match_reference_sql(spark, sample):
    assert_matches_reference_sql(
        near_duplicates(spark, sample), NEAR_DUPLICATES_SQL, sample
    )
