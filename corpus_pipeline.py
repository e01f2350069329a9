"""Five-stage pipeline that turns raw documents into balanced training shards. Part of `epibrief.llm`.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage is a function of (spark, docs, corpus directory) and consumes the previous stage's output. All but the last
preserve the input columns, including extra ones, and every stage accepts an empty DataFrame.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from epibrief.llm.decontamination import drop_contaminated
from epibrief.llm.language_id import fit_languages, filter_by_language_confidence
from epibrief.llm.mixing import mix_sources, compute_tempered_shares
from epibrief.llm.near_dedup import drop_near_duplicates
from epibrief.llm.queries import SHARDS, read_table
from epibrief.llm.sharding import assign_shards, write_shards
from epibrief.operators.ordering import storage_order_key
from epibrief.session import build_session
from epibrief.sources.derived import get_feed_state
from epibrief.sources.feeds import Feed
from epibrief.sources.store import StoredTable, VersionedFolder
from epibrief.sources.workspace import resolve_output_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language learned from the labelled documents.

    Documents with a null `lang` are scored like any other, and duplicate rows are kept or dropped together.
    """
    return filter_by_language_confidence(docs, fit_languages(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of documents linked by a five-word shingle similarity of at least 0.8.

    Duplicate rows are kept once. Texts without words are never treated as near-duplicates.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing 80% of any benchmark item's five-word shingles. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave the sources using tempered weights, downsampling large sources to their target weight.

    Rows are returned in mix order. Rows with a null source form one source, and duplicate rows are used once.
    """
    return mix_sources(docs, compute_tempered_shares(docs))


def balance_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the `size`, `shard` and `slot` columns, preserving the mix order within each shard.

    A null text counts only the per-row overhead towards its size, and duplicate rows are assigned once.
    """
    return assign_shards(docs, SHARDS, order_by=storage_order_key(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_target_weights),
    ("sharding", balance_shards),
]
# Tables that a stage reads in addition to its input documents.
_EXTRA_INPUT_TABLES = {"decontamination": ["benchmark"]}


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each stage's output is written as Parquet and read by the next.

    Outputs are versioned tables in `output_dir`, which defaults to the session's shared directory. Each records its
    input lineage, so a rerun skips completed stages and resumes at the first one whose input has changed.
    """
    output_root = resolve_output_folder(spark, output_dir)
    lineage = [_get_table_digest(spark, sf_dir, "documents")]
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        lineage += [
            _get_table_digest(spark, sf_dir, table)
            for table in _EXTRA_INPUT_TABLES.get(name, ())
        ]
        stage_table = StoredTable(spark, f"{output_root}/{name}")
        if stage_table.notes().get("made_from") != lineage:
            stage_table.write(
                stage(spark, docs, sf_dir),
                notes={"made_from": lineage, "id": uuid.uuid4().hex},
            )
        docs = stage_table.read()
        lineage = [stage_table.notes()["id"]]
    return docs


def main() -> None:
    """Run the pipeline and write the result as a new version of `shards`, with one directory per shard."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into balanced training shards."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="folder for the result of each stage and the shards; give it again to resume",
    )
    args, spark = parser.parse_args(), build_session()
    sharded_df = run(spark, args.corpus, args.output)
    with VersionedFolder(spark, f"{args.output}/shards").new_version() as version_dir:
        write_shards(sharded_df, version_dir)


def _get_table_digest(spark: SparkSession, sf_dir: str, table: str) -> int | None:
    return get_feed_state(spark, Feed(table, schema=""), sf_dir).digest


if __name__ == "__main__":
    main()
