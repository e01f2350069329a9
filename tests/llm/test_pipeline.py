from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_input_columns_preserved,
    replace_words,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import Stopped, make_arrow_table, assert_same_rows, make_df

# Synthetic benchmark item.
BENCHMARK_ITEM = generate_text(9_999, 20)


def write_corpus(corpus_dir: Path, rows: list[tuple]) -> str:
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", [(1, BENCHMARK_ITEM)]),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


@pytest.mark.side_by_side
def test_pipeline_applies_every_stage_and_leaves_clean_documents_unchanged(
    spark, tmp_path
):
    sources = ["hot"] * 400 + ["a", "b"] * 100
    languages = ["south", "north"] * 300
    clean_rows = [
        (n, generate_text(n, 80, languages[n]), languages[n], source)
        for n, source in enumerate(sources)
    ]
    bad_texts_by_stage = {
        "language_id": [None, "12 34 56"],
        "near_dedup": [clean_rows[0][1], replace_words(clean_rows[2][1], 40)],
        "decontamination": [f"{generate_text(700, 500)} {BENCHMARK_ITEM}"],
    }
    rows, expected_drops = list(clean_rows), {}
    for stage, texts in bad_texts_by_stage.items():
        expected_drops[stage] = set(range(len(rows), len(rows) + len(texts)))
        rows += [(len(rows) + n, text, "south", "a") for n, text in enumerate(texts)]

    sharded = (
        run(spark, write_corpus(tmp_path, rows), str(tmp_path / "out"))
        .sort("shard", "slot")
        .collect()
    )

    input_ids = {row[0] for row in rows}
    for stage, dropped_ids in expected_drops.items():
        output_ids = set(pq.read_table(tmp_path / "out" / stage)["doc_id"].to_pylist())
        assert input_ids - output_ids == dropped_ids
        input_ids = output_ids
    # The hot source is downsampled to twice the size of each other source.
    assert Counter(row.source for row in sharded) == {"hot": 200, "a": 100, "b": 100}
    assert {tuple(row)[:4] for row in sharded} <= set(clean_rows) and {
        row.shard for row in sharded
    } == set(range(40))

    mix = pq.read_table(tmp_path / "out" / "mixing")["doc_id"].to_pylist()
    assert [sources[doc_id] for doc_id in mix] == ["hot", "a", "b", "hot"] * 100
    assert sharded == sorted(
        sharded, key=lambda row: (row.shard, mix.index(row.doc_id))
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("stage", "n_rows"),
    [
        ("language_id", 8),
        ("near_dedup", 10),
        ("decontamination", 12),
        ("mixing", 8),
        ("sharding", 11),
    ],
)
def test_each_stage_handles_edge_case_rows_and_clashing_columns(
    spark, tmp_path, stage, n_rows
):
    docs = with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, make_edge_case_rows())
    )
    result = dict(STAGES)[stage](spark, docs, write_corpus(tmp_path, []))
    assert_input_columns_preserved(
        result, docs, *(("size", "shard", "slot") if stage == "sharding" else ())
    )
    assert result.count() == n_rows


@pytest.mark.side_by_side
def test_mixing_and_sharding_chain_without_intermediate_files(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, make_edge_case_rows())
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    docs = docs.join(docs.select("doc_id").filter("doc_id > 3"), "doc_id", "left_semi")
    for _, stage in STAGES[-2:]:
        docs = stage(spark, docs, corpus_dir)
    # Source sizes 1, 2 and 3 are tempered to their square roots, which sum to 4.15 and round up to 5 slots.
    assert Counter(row.source for row in docs.select("source").collect()) == {
        None: 1,
        "books": 2,
        "web": 2,
    }


def test_rerun_resumes_from_first_incomplete_or_stale_stage(
    spark, tmp_path, stop_at_write
):
    started_stages = []

    def make_stub_stage(index: int):
        return lambda spark, docs, corpus_dir: started_stages.append(
            index
        ) or docs.filter(docs.doc_id != index)

    def run_and_get_stages(*expected_ids: int) -> list[int]:
        started_stages.clear()
        assert_same_rows(
            run(spark, corpus_dir, corpus_dir).select("doc_id", "version"),
            [(n, "mine") for n in expected_ids],
        )
        return started_stages

    def write_documents(count: int) -> None:
        rows = [(n, "mine") for n in range(count)]
        pq.write_table(
            make_arrow_table("doc_id bigint, version string", rows),
            tmp_path / "documents.parquet",
        )

    corpus_dir = write_corpus(tmp_path, [])
    write_documents(6)
    with patch.object(
        corpus_pipeline,
        "STAGES",
        [(name, make_stub_stage(n)) for n, (name, _) in enumerate(STAGES)],
    ):
        for write_completed in (True, False, True, True, True, False):
            stop_at_write(tmp_path, 1, write_completed)
            with pytest.raises(Stopped):
                run(spark, corpus_dir, corpus_dir)
        assert (
            started_stages == [0, 1, 1, 2, 3, 4]
            and run_and_get_stages(5) == [4]
            and run_and_get_stages(5) == []
        )

        pq.write_table(
            make_arrow_table("item_id bigint, text string", []),
            tmp_path / "benchmark.parquet",
        )
        assert run_and_get_stages(5) == [2, 3, 4]
        write_documents(7)
        assert run_and_get_stages(5, 6) == [0, 1, 2, 3, 4]


@pytest.mark.side_by_side
def test_handles_empty_corpus(spark, tmp_path):
    result = run(spark, write_corpus(tmp_path, []))
    assert result.columns[-3:] == ["size", "shard", "slot"] and result.collect() == []
