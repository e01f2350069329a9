import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from epibrief.llm.definitions import RULE_VERDICTS_SQL
from epibrief.llm.quality_rules import add_text_metrics, remove_frequent_lines
from epibrief.llm.queries import rule_verdicts
from tests.event_log import EventLog
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_matches_reference_sql,
    assert_input_columns_preserved,
    assert_no_python_udfs,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    CLUSTER_LIKE_CONF,
    make_arrow_table,
    assert_same_rows,
    configured,
    make_df,
    rows_of,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT_COLUMNS = ("clean_text", "n_removed_lines", "n_chars_left", "kept")


def reference_counts(text: str) -> tuple[int, ...]:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.mark.side_by_side
def test_text_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments, weights = ["a ", "b ", "\n", "😀 ", "<#>\r\x0b"], [20, 8, 6, 1, 1]
    texts = ["".join(rng.choices(fragments, weights, k=n)) for n in range(300)] + [
        row[1] for row in make_edge_case_rows()
    ]
    texts += ["a " * 8, "a " * 9, f"{generate_text(1, 30_000)}\n{generate_text(1, 20)}"]
    docs = with_clashing_columns(documents(spark, texts))
    result = add_text_metrics(docs)
    assert_input_columns_preserved(result, docs, *COUNT_COLUMNS)
    assert rows_of(result, *COUNT_COLUMNS) == [
        reference_counts(text or "") for text in texts
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize("options", [{}, CLUSTER_LIKE_CONF])
def test_removes_lines_above_per_host_document_frequency_limit(spark, options):
    rows = [
        (1, "one two three\nPage 1 of 9\n\n---", "shop"),
        (2, "page 22 of 30.\nfour five six\n\n---", "shop"),
        (3, "PAGE 3  OF 9\nseventy\n\n---", "shop"),
        (4, "Page 4 of 9", "shop"),
        (5, "a refrain\na refrain\na refrain", "shop"),
        (5, "a refrain\na refrain\na refrain", "shop"),
        (6, "a refrain", "shop"),
        (7, "Page 1 of 9", "blog"),
        *((n, f"no host here\n{str(n)[0] * 12}", None) for n in (8, 9, None)),
    ]
    docs = make_df(spark, "doc_id bigint, text string, site string", rows)
    with configured(spark, options):
        assert_same_rows(
            remove_frequent_lines(
                docs, host="site", max_documents=2, min_chars=10
            ).select("doc_id", *RESULT_COLUMNS),
            [
                (1, "one two three\n\n---", 1, 16, True),
                (2, "four five six\n\n---", 1, 16, True),
                (3, "seventy\n\n---", 1, 10, False),
                (4, "", 1, 0, False),
                *[(5, "a refrain\na refrain\na refrain", 0, 27, True)] * 2,
                (6, "a refrain", 0, 9, False),
                (7, "Page 1 of 9", 0, 11, True),
                *((n, str(n)[0] * 12, 1, 12, True) for n in (8, 9, None)),
            ],
        )


@pytest.mark.side_by_side
def test_removes_lines_on_large_host_only_above_max_share(spark):
    texts = [
        f"{generate_text(n, 30)}\n{'rare' if n < 10 else 'usual'} footer"
        for n in range(100)
    ]
    cleaned = remove_frequent_lines(documents(spark, texts), max_share=0.1).sort(
        "doc_id"
    )
    assert rows_of(cleaned, "n_removed_lines") == [(0,)] * 10 + [(1,)] * 90


@pytest.mark.side_by_side
def test_removes_low_share_footer_but_keeps_exact_duplicates_on_hot_host(
    spark, tmp_path
):
    # Synthetic pages. The footer and the duplicated text each appear in 0.4% of the hot host's documents.
    footer = generate_text(0, 6, "east")
    texts = [f"{generate_text(n, 30, 'east')}\n{footer}" for n in range(1, 13)] + [
        generate_text(0, 30)
    ] * 12
    texts += [generate_text(n, 30) for n in range(24, 3_000)]
    rows = [(n, text, None, "hot") for n, text in enumerate(texts)] + [
        (3_000, texts[0], None, "other")
    ]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), tmp_path / "documents.parquet"
    )
    verdicts = rule_verdicts(spark, str(tmp_path))
    assert (
        rows_of(verdicts.sort("doc_id"), "n_removed_lines", "kept")
        == [(1, True)] * 12 + [(0, True)] * 2_989
    )
    assert_matches_reference_sql(verdicts, RULE_VERDICTS_SQL, str(tmp_path))


@pytest.mark.side_by_side
def test_removes_footer_from_duplicates_but_keeps_body_shared_with_variants(
    spark, tmp_path
):
    # Synthetic pages. No line appears in more than 0.5% of them.
    first_line = generate_text(0, 30)
    second_line = generate_text(1, 30)
    footer = generate_text(2, 6)
    texts = [f"{first_line}\n{second_line}"] * 12 + [
        f"{generate_text(3, 30)}\n{footer}"
    ] * 12
    texts += [
        f"{line}\n{generate_text(n, 30)}"
        for n, line in enumerate([first_line, second_line, footer] * 11, start=4)
    ]
    texts += [generate_text(n, 3) for n in range(len(texts), 5_000)]
    rows = [(n, text, None, "hot") for n, text in enumerate(texts)]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), tmp_path / "documents.parquet"
    )
    verdicts = rule_verdicts(spark, str(tmp_path))
    assert (
        rows_of(verdicts.sort("doc_id"), "n_removed_lines", "kept")[:24]
        == [(0, True)] * 12 + [(1, True)] * 12
    )
    assert_matches_reference_sql(verdicts, RULE_VERDICTS_SQL, str(tmp_path))


@pytest.mark.side_by_side
def test_keeps_exact_duplicates_of_clean_text_regardless_of_host_size(spark):
    texts = [generate_text(0, 40)] * 4 + [generate_text(n, 4) for n in range(1, 900)]
    rows = [
        (n, texts[n], None, f"host of {size}")
        for size in (4, 20, 799, 800, 900)
        for n in range(size)
    ]
    duplicates = remove_frequent_lines(make_df(spark, DOCUMENTS_SCHEMA, rows)).filter(
        "doc_id < 4"
    )
    assert rows_of(duplicates, "clean_text", "kept") == [(texts[0], True)] * 20


@pytest.mark.side_by_side
@pytest.mark.parametrize("host_size", [40, 3_000])
def test_keeps_one_of_eleven_near_duplicates_and_removes_its_footer(
    spark, tmp_path, host_size
):
    # Synthetic pages. Each near-duplicate has one unique line, and 29 other pages share the footer.
    body = "\n".join(generate_text(n, 15) for n in range(4))
    footer = generate_text(5, 6)
    texts = [f"{body}\n{generate_text(10 + n, 3)}\n{footer}" for n in range(11)]
    texts += [
        f"{generate_text(100 + n, 30)}\n{footer if n < 40 else ''}"
        for n in range(11, host_size)
    ]
    rows = [(n, text, None, "web") for n, text in enumerate(texts)]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), tmp_path / "documents.parquet"
    )
    verdicts = rule_verdicts(spark, str(tmp_path))
    expected = [(1, True)] + [(5, False)] * 10 + [(1, True)] * 29
    assert rows_of(verdicts.sort("doc_id"), "n_removed_lines", "kept")[:40] == expected
    assert_matches_reference_sql(verdicts, RULE_VERDICTS_SQL, str(tmp_path))


@pytest.mark.side_by_side
def test_rule_verdicts_do_not_shuffle_text_when_broadcast_is_disabled(spark, tmp_path):
    rows = [
        (n, f"{generate_text(n, 3_000)}\nthe same footer", None, "web")
        for n in range(200)
    ]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), tmp_path / "documents.parquet"
    )
    with configured(spark, CLUSTER_LIKE_CONF), EventLog(spark).recorded() as metrics:
        assert (
            rows_of(rule_verdicts(spark, str(tmp_path)), "n_removed_lines", "kept")
            == [(1, True)] * 200
        )
    assert (
        metrics.bytes_shuffled() < 0.1 * (tmp_path / "documents.parquet").stat().st_size
    )


@pytest.mark.side_by_side
def test_requires_twenty_words_after_frequent_line_removal(spark, tmp_path):
    rows = [
        (n, f"{generate_text(n, n)}\nthe same footer", None, "web")
        for n in (18, 19, 20, 21)
    ]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), tmp_path / "documents.parquet"
    )
    verdicts = rule_verdicts(spark, str(tmp_path))
    assert (
        rows_of(verdicts.sort("doc_id"), "base_failed", "kept")
        == [(False, False)] * 2 + [(False, True)] * 2
    )
    assert_matches_reference_sql(verdicts, RULE_VERDICTS_SQL, str(tmp_path))


@pytest.mark.side_by_side
def test_handles_edge_case_rows_clashing_columns_and_empty_input(spark):
    docs = with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, make_edge_case_rows())
    )
    cleaned = remove_frequent_lines(docs)
    assert_input_columns_preserved(cleaned, docs, *RESULT_COLUMNS)
    texts = [row[1] or "" for row in make_edge_case_rows()]
    assert_same_rows(
        cleaned.select("clean_text", "kept"),
        [(text, len(text) >= 50) for text in texts],
    )
    assert remove_frequent_lines(add_text_metrics(documents(spark, []))).collect() == []


@pytest.mark.side_by_side
def test_rule_verdicts_match_reference_sql(spark, sample):
    verdicts = rule_verdicts(spark, sample)
    assert_no_python_udfs(verdicts)
    assert_matches_reference_sql(verdicts, RULE_VERDICTS_SQL, sample)
