import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epibrief.llm.lattice import Vocabulary, expected_piece_counts, word_log_probs
from epibrief.llm.lm_scoring import fit_language_model, score_baseline, score_likelihood
from epibrief.llm.queries import document_likelihoods
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_input_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, rows_of

# Synthetic vocabulary. Single bytes not listed here have weight 1.
WEIGHTS = {
    b" ": 40,
    b"a": 30,
    b"b": 20,
    b" a": 25,
    b"ab": 15,
    b"ba": 9,
    b" abab": 7,
    "é".encode(): 5,
    b"c": 1,
}
ALL_WEIGHTS = {bytes([byte]): 1 for byte in range(256)} | WEIGHTS
VOCABULARY = Vocabulary.of(WEIGHTS)


def enumerate_segmentations(data: bytes) -> Iterator[list[bytes]]:
    if not data:
        yield []
    for end in range(1, len(data) + 1):
        if data[:end] in ALL_WEIGHTS:
            yield from (
                [data[:end], *rest] for rest in enumerate_segmentations(data[end:])
            )


def probability(pieces: list[bytes]) -> float:
    return math.prod(ALL_WEIGHTS[piece] / sum(ALL_WEIGHTS.values()) for piece in pieces)


def marginal_probability(word: str) -> float:
    return sum(map(probability, enumerate_segmentations(f" {word}".encode())))


def tokenize(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def reference_unigram_score(
    text: str | None, counts: Counter, total: int
) -> tuple[int, float]:
    token_counts = [counts[token] for token in tokenize(text)]
    return sum(count > 0 for count in token_counts), sum(
        math.log10((count + 1) / (total + len(counts) + 1)) for count in token_counts
    )


@settings(deadline=None)
@given(st.lists(st.text("abé字\x00", min_size=1, max_size=7), max_size=5))
def test_forward_algorithm_sums_over_all_segmentations(words):
    log_probs = word_log_probs(pa.array(words, pa.string()), VOCABULARY)
    assert log_probs.tolist() == pytest.approx(
        [math.log(marginal_probability(word)) for word in words]
    )


def test_expected_piece_counts_average_over_all_segmentations():
    word_counts = {"abab": 3, "baé": 2}
    expected = Counter()
    for word in word_counts:
        for pieces in enumerate_segmentations(f" {word}".encode()):
            for piece in pieces:
                expected[piece] += (
                    word_counts[word] * probability(pieces) / marginal_probability(word)
                )
    piece_counts = expected_piece_counts(
        pa.array(list(word_counts)), np.array(list(word_counts.values())), VOCABULARY
    )
    assert sorted(piece_counts[piece_counts > 0]) == pytest.approx(
        sorted(expected.values())
    )


@pytest.mark.side_by_side
def test_likelihood_is_product_of_word_and_eos_probabilities(spark):
    model = fit_language_model(documents(spark, ["a b c"]), VOCABULARY, corpus_weight=0)
    eos_prob = 2 / 6
    two_word_prob = (
        marginal_probability("abab")
        * marginal_probability("É")
        * (1 - eos_prob) ** 2
        * eos_prob
    )
    assert_same_rows(
        score_likelihood(documents(spark, [" ABab\n\tÉ ", "", None]), model).select(
            "doc_id", "n_tokens", "score"
        ),
        [
            (0, 3, math.log10(two_word_prob)),
            (1, 1, math.log10(eos_prob)),
            (2, 1, math.log10(eos_prob)),
        ],
    )


@pytest.mark.side_by_side
def test_fitted_model_sums_over_segmentations_with_interpolated_weights(spark):
    train_texts = ["abab ba é", "BA ba c", None]
    test_texts = ["ab BAba", "é字 c", ""]
    piece_counts = Counter()
    for word in (token for text in train_texts for token in tokenize(text)[:-1]):
        for pieces in enumerate_segmentations(b" " + word):
            for piece in pieces:
                piece_counts[piece] += probability(pieces) / marginal_probability(
                    word.decode()
                )
    interpolated_probs = {
        piece: 0.75 * probability([piece])
        + 0.25 * piece_counts[piece] / piece_counts.total()
        for piece in ALL_WEIGHTS
    }
    eos_prob = (3 + 1) / (9 + 2)

    def word_probability(word: bytes) -> float:
        return (1 - eos_prob) * sum(
            math.prod(map(interpolated_probs.get, pieces))
            for pieces in enumerate_segmentations(b" " + word)
        )

    model = fit_language_model(
        documents(spark, train_texts), VOCABULARY, corpus_weight=0.25
    )
    expected = [
        math.log10(eos_prob * math.prod(map(word_probability, tokenize(text)[:-1])))
        for text in test_texts
    ]
    assert_same_rows(
        score_likelihood(documents(spark, test_texts), model).select("doc_id", "score"),
        enumerate(expected),
    )


@pytest.mark.side_by_side
def test_fitting_raises_held_out_likelihood_mainly_for_in_domain_text(spark):
    train_docs = documents(spark, [generate_text(n, 100) for n in range(20)])
    held_out_docs = documents(
        spark, [generate_text(50, 100), generate_text(51, 100, "north")]
    )
    models = [fit_language_model(train_docs, VOCABULARY, weight) for weight in (0, 0.5)]
    before, after = (
        rows_of(score_likelihood(held_out_docs, model), "score") for model in models
    )
    assert after[0] > before[0] and after[0][0] - before[0][0] > 2 * (
        after[1][0] - before[1][0]
    )
    assert np.exp(models[1].vocabulary.log_probs).sum() == pytest.approx(1)


@pytest.mark.side_by_side
@pytest.mark.parametrize("common_words", [0, 500, 100_000])
def test_handles_edge_case_rows_and_clashing_columns_for_any_common_word_limit(
    spark, common_words
):
    rows = make_edge_case_rows()
    docs = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    model = fit_language_model(docs.filter("doc_id < 7"), VOCABULARY)
    result = score_baseline(score_likelihood(docs, model), model, common_words).cache()
    assert_input_columns_preserved(
        result, docs, "n_tokens", "score", "n_known", "base_score"
    )

    counts = Counter(token for row in rows[:8] for token in tokenize(row[1]))
    expected = [
        (
            row[0],
            len(tokenize(row[1])),
            *reference_unigram_score(row[1], counts, counts.total()),
        )
        for row in rows
    ]
    assert_same_rows(
        result.select("doc_id", "n_tokens", "n_known", "base_score"), expected
    )
    assert all(-math.inf < score < 0 for (score,) in rows_of(result, "score"))


@pytest.mark.side_by_side
def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    model = fit_language_model(empty_df, VOCABULARY)
    assert score_baseline(score_likelihood(empty_df, model), model).collect() == []
    assert rows_of(
        score_baseline(documents(spark, ["a b"]), model), "n_known", "base_score"
    ) == [(0, 0.0)]


@pytest.mark.side_by_side
def test_document_likelihoods_match_python_reference(spark, sample):
    rows = read_table_rows(sample, "documents")
    held_out_mask = [zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2 for row in rows]
    counts = Counter(
        token
        for row, is_held_out in zip(rows, held_out_mask)
        if not is_held_out
        for token in tokenize(row["text"])
    )
    total, expected = counts.total(), []
    for row, is_held_out in zip(rows, held_out_mask):
        n_known, base_score = reference_unigram_score(row["text"], counts, total)
        expected.append(
            (
                row["doc_id"],
                is_held_out,
                len(tokenize(row["text"])),
                n_known,
                total,
                base_score,
            )
        )
    result = rows_of(document_likelihoods(spark, sample))
    assert_same_rows([row[:-1] for row in result], expected)
    assert all(-math.inf < row[-1] < 0 for row in result)
