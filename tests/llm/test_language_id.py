import math
import random
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epibrief.llm.language_id import (
    LanguageAutomaton,
    _code_lengths,
    _Stretches,
    _build_suffix_automaton,
    fit_languages,
    identify_language,
    filter_by_language_confidence,
)
from epibrief.llm.queries import document_languages
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    assert_input_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import make_df, rows_of


@pytest.fixture(scope="module")
def languages(spark) -> list[LanguageAutomaton]:
    rows = [
        (n, generate_text(n, 200, lang), lang, "web")
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    return fit_languages(make_df(spark, DOCUMENTS_SCHEMA, rows))


def count_longest_match_phrases(text: str, training_text: str) -> int:
    normalized, n_phrases, start = (
        " ".join(["", *text.lower().replace(",", " ").split(), ""]),
        0,
        0,
    )
    while start < len(normalized):
        ends = (
            end
            for end in range(start + 1, len(normalized))
            if normalized[start : end + 1] not in training_text
        )
        n_phrases, start = n_phrases + 1, next(ends, len(normalized))
    return n_phrases


def count_automaton_phrases(texts: list[str], training_text: str) -> list[float]:
    language = LanguageAutomaton(
        "made up", 256, _build_suffix_automaton(training_text.encode())
    )
    return (_code_lengths(language, [_Stretches.of(pa.array(texts))]) / 8).tolist()


@settings(deadline=None)
@given(
    st.text("abc ", min_size=1, max_size=60),
    st.lists(st.text("abcD ,"), min_size=1),
    st.integers(1, 200),
)
def test_automaton_phrase_counts_match_brute_force(training_text, fragments, repeats):
    texts = [fragment * repeats for fragment in fragments]
    assert count_automaton_phrases(texts, training_text) == [
        count_longest_match_phrases(text, training_text) for text in texts
    ]


def test_matches_phrases_thousands_of_bytes_long():
    training_text = f" {generate_text(1, 600)} {'a' * 77}"
    texts = [
        generate_text(1, 600),
        f"{generate_text(2, 300)} {generate_text(1, 500)} {generate_text(3, 300)}",
        generate_text(4, 900),
        "a" * 5_000,
    ]
    phrase_counts = count_automaton_phrases(texts, training_text)
    assert (
        phrase_counts
        == [count_longest_match_phrases(text, training_text) for text in texts]
        and phrase_counts[0] == 1
    )


@pytest.mark.side_by_side
def test_classifies_held_out_documents_accurately(spark, sample):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample, "documents")
    }
    rows = document_languages(spark, sample).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert (
        len(rows) == len(true_labels)
        and len(is_correct) > 100
        and sum(is_correct) / len(is_correct) > 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


@pytest.mark.side_by_side
def test_prediction_uses_full_text_and_ignores_label(spark, languages):
    text = f"{generate_text(1, 3_000, 'south')} {generate_text(2, 9_000, 'north')}"
    assert rows_of(
        identify_language(documents(spark, [text]), languages), "lang_pred"
    ) == [("north",)]


@pytest.mark.side_by_side
def test_texts_without_a_known_language_are_rejected(spark, languages):
    docs = documents(
        spark,
        [generate_text(99, 5, "east"), None, "", "404 -- !", "字典里没有这些字" * 50],
    )
    *_, (_, unknown_script_score) = predictions = rows_of(
        identify_language(docs, languages), "lang_pred", "score"
    )
    assert predictions[0][0] == "east" and predictions[1:4] == [("und", 0.0)] * 3
    assert math.isclose(unknown_script_score, 1 / 3)
    assert rows_of(filter_by_language_confidence(docs, languages), "doc_id") == [(0,)]


@pytest.mark.side_by_side
@pytest.mark.parametrize("n_languages", [1, 2])
def test_unknown_script_is_rejected_even_with_few_languages(
    spark, languages, n_languages
):
    docs = documents(
        spark, [generate_text(99, 30, languages[0].name), "字典里没有这些字" * 50]
    )
    assert rows_of(
        filter_by_language_confidence(docs, languages[:n_languages]), "doc_id"
    ) == [(0,)]


@pytest.mark.side_by_side
def test_lower_max_bits_per_byte_rejects_random_letters_and_evaluates_udf_once(
    spark, languages
):
    noise = "".join(random.Random(0).choices(string.ascii_lowercase, k=2_000))
    filtered = filter_by_language_confidence(
        documents(spark, [generate_text(99, 300), noise]),
        languages,
        min_score=0,
        max_bits_per_byte=5,
    )
    assert (
        filtered._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("best_language(")
        == 1
    )
    assert rows_of(filtered, "doc_id") == [(0,)]


@pytest.mark.side_by_side
def test_ties_resolve_to_the_more_frequent_language(spark):
    rows = [
        (n, "same words", lang, "web")
        for n, lang in enumerate(["rare", "usual", "usual"])
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    assert set(
        rows_of(identify_language(docs, fit_languages(docs)), "lang_pred", "score")
    ) == {("usual", 0.5)}


@pytest.mark.side_by_side
def test_fit_enforces_sample_size_and_language_count_limits(spark):
    docs = make_df(spark, DOCUMENTS_SCHEMA, make_edge_case_rows())
    assert (
        max(
            language.sample_bytes
            for language in fit_languages(docs, sample_bytes=2_000)
        )
        == 2_000
    )
    with pytest.raises(ValueError, match="max_languages"):
        fit_languages(docs, max_languages=1)


@pytest.mark.side_by_side
def test_handles_edge_case_rows_and_clashing_columns(spark):
    docs = with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, make_edge_case_rows())
    )
    result = identify_language(docs, fit_languages(docs))
    assert_input_columns_preserved(result, docs, "lang_pred", "score", "bits_per_byte")
    expected = ["und"] * 4 + ["south"] * 2 + ["north"] * 3 + ["south"] * 3
    assert [lang for (lang,) in rows_of(result, "lang_pred")] == expected


@pytest.mark.side_by_side
def test_empty_input_fits_empty_model_that_retains_documents_with_words(
    spark, languages
):
    empty_docs = documents(spark, [])
    docs = documents(spark, ["words", "1"])
    assert (
        fit_languages(empty_docs) == []
        and identify_language(empty_docs, languages).collect() == []
    )
    assert (
        rows_of(identify_language(docs, []), "lang_pred", "score") == [("und", 0.0)] * 2
    )
    assert rows_of(filter_by_language_confidence(docs, []), "text") == [("words",)]
