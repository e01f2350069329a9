"""Report queries that each run one operator over a corpus directory with production settings.

The directory contains `documents.parquet` (doc_id, text, lang, source), `labels.parquet` (doc_id, quality, toxic),
`benchmark.parquet` (item_id, text), `pages.parquet` (page_id, url, html) and `embeddings.parquet` (vec_id, embedding,
label). Rows marked `held_out` are excluded from training so they can be used for unbiased evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.llm.chat import expand_conversations, extract_reply, parse_turns
from epibrief.llm.decontamination import flag_contaminated
from epibrief.llm.hard_negatives import mine_hard_negatives
from epibrief.llm.language_id import fit_languages, identify_language
from epibrief.llm.lattice import read_vocabulary
from epibrief.llm.lm_scoring import fit_language_model, score_baseline, score_likelihood
from epibrief.llm.mixing import schedule_sources, compute_tempered_shares
from epibrief.llm.near_dedup import group_near_duplicates
from epibrief.llm.quality_classifier import fit_quality, score_quality
from epibrief.llm.quality_rules import add_text_metrics, remove_frequent_lines
from epibrief.llm.sharding import assign_shards
from epibrief.llm.text import bind
from epibrief.llm.toxicity import fit_toxicity, score_toxicity
from epibrief.llm.vector_codes import encode_vectors, fit_codebooks
from epibrief.llm.warc import read_pages, write_archives
from epibrief.operators.joins import salted_join
from epibrief.sources.workspace import checkpoint, resolve_output_folder

SHARDS = 40
_MIN_WORDS = 20
_VOCABULARY_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents are held out."""
    docs = _read_documents_with_holdout(spark, corpus_dir, folds=5, held_out=0)
    predictions = identify_language(docs, fit_languages(docs.filter("not held_out")))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def document_likelihoods(
    spark: SparkSession, corpus_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under the subword model and the word-count baseline.

    One seventh of the documents are held out. The vocabulary is a SentencePiece model, loaded by default from the
    directory in the TOKENIZER_DIR environment variable.
    """
    if not (vocabulary_path or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Give a vocabulary_path, or set TOKENIZER_DIR to the folder that holds {_VOCABULARY_FILE}."
        )
    docs = _read_documents_with_holdout(spark, corpus_dir, folds=7, held_out=2)
    vocabulary = read_vocabulary(
        vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], _VOCABULARY_FILE)
    )
    model = fit_language_model(docs.filter("not held_out"), vocabulary)
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    scored = score_baseline(score_likelihood(docs, model), model)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def document_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic and flag scores >= 0.7. One third are held out."""
    docs = _read_documents_with_holdout(spark, corpus_dir, folds=3, held_out=1)
    model = fit_toxicity(
        docs.filter("not held_out"), read_table(spark, corpus_dir, "labels")
    )
    return _select_predictions(score_toxicity(docs, model), cut=0.7)


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's probability of being good quality and flag scores >= 0.5. One third are held out."""
    docs = _read_documents_with_holdout(spark, corpus_dir, folds=3, held_out=1)
    model = fit_quality(
        docs.filter("not held_out"), read_table(spark, corpus_dir, "labels")
    )
    return _select_predictions(score_quality(docs, model), cut=0.5)


def shard_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum. Identical texts share a shard.

    Null text is treated as empty. `law` names the quantity being balanced. Balancing by bytes reassigns all documents
    when a shard is added, so `grown_shard` is always null.
    """
    docs = read_table(spark, corpus_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    docs = docs.withColumn("text_crc32", F.crc32("text"))
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def source_schedule(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's slot in a data mix that downweights large sources, and whether it is included."""
    docs = read_table(spark, corpus_dir, "documents")
    scheduled = schedule_sources(docs, compute_tempered_shares(docs))
    return scheduled.select(
        "doc_id", "source", "weight", "block", "release", "deadline", "slot", "in_mix"
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 and flag the one to keep in each group."""
    groups = group_near_duplicates(
        read_table(spark, corpus_dir, "documents"), threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and best match."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", "n_items", "item_id", "containment"
    )


def rule_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rules.

    A document fails outright if it has fewer than 20 words or more than 30 percent of them are in repeated n-grams.
    Otherwise it is kept if enough text, including at least 20 words, remains after removing the lines that are
    frequent in its source.
    """
    cleaned = remove_frequent_lines(
        add_text_metrics(read_table(spark, corpus_dir, "documents")),
        min_words=_MIN_WORDS,
    )
    failed = (F.col("n_words") < _MIN_WORDS) | (
        100 * F.col("n_repeat_words") > 30 * F.col("n_words")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    flag_cols = (failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))
    return cleaned.select(
        "doc_id", *metric_cols, *flag_cols, "n_removed_lines", "n_chars_left"
    )


def archived_pages(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read them back, and return the size and SHA-1 of each round-tripped payload.

    Duplicate payloads of 1,000 bytes or more are stored once. For the other pages, `refers_to` points to that copy.
    """
    archive_dir = resolve_output_folder(spark, output_dir)
    pages = read_pages(
        write_archives(read_table(spark, corpus_dir, "pages"), archive_dir), archive_dir
    )
    size = F.octet_length("payload").cast("long")
    digest = F.sha1("payload")
    payload_cols = (size.alias("payload_bytes"), digest.alias("payload_digest"))
    return pages.select("page_id", *payload_cols, "record_type", "refers_to")


def training_triplets(vectors: DataFrame) -> DataFrame:
    """Mine training triplets, using ids divisible by 100 as anchors.

    Each anchor gets five positives, each with up to five hard negatives that reach at least 80 percent of its score.
    """
    return mine_hard_negatives(vectors, is_anchor=F.col("vec_id") % 100 == 0)


def embedding_codes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each embedding's 8-byte code, its squared quantisation error and the total error for its label."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    codebooks = fit_codebooks(vectors)
    # Wrap the label in a struct to make the join null-safe.
    join_key = F.struct("label").alias("group")
    code = F.lower(F.hex("code")).alias("code")
    encoded = checkpoint(
        encode_vectors(vectors, codebooks).select("vec_id", code, "error", join_key)
    )
    by_label = encoded.groupBy("group").agg(F.sum("error").alias("label_error"))
    digest = F.lit(codebooks.digest()).alias("codebooks_sha256")
    return salted_join(encoded, by_label, ["group"], "inner").select(
        "vec_id", "code", "error", "label_error", digest
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Expand conversations into training examples and compute per-conversation digests for round-trip validation.

    `n_turns` and `turns_sha256` come from parsing the longest example. `loss_chars` and `loss_sha256` cover the text
    selected by all loss masks, concatenated in order. `formatted_chars` is the total length of all examples.
    """
    examples = expand_conversations(turns, keep_unanswered=True)

    def hash_transcript(parsed_turns: Column) -> Column:
        lines = F.transform(
            parsed_turns,
            lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit("")),
        )
        digest = F.sha2(F.array_join(lines, ""), 256)
        return F.struct(
            F.size(parsed_turns).cast("long").alias("n_turns"),
            digest.alias("turns_sha256"),
        )

    parsed_examples = examples.select(
        "conv_id",
        bind(parse_turns(F.col("text")), hash_transcript).alias("transcript"),
        F.struct(
            "n_turns",
            extract_reply(*map(F.col, ("text", "loss_start", "loss_end"))).alias(
                "text"
            ),
        ).alias("reply"),
        F.length("text").alias("chars"),
    )
    by_conversation = parsed_examples.groupBy("conv_id").agg(
        F.max("transcript").alias("longest"),
        F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        F.count("reply.text").alias("n_targets"),
    )
    loss_cols = (
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
    )
    return by_conversation.select(
        "conv_id", "longest.*", *loss_cols, "formatted_chars", "n_targets"
    )


def _read_documents_with_holdout(
    spark: SparkSession, corpus_dir: str, folds: int, held_out: int
) -> DataFrame:
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    return read_table(spark, corpus_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(held_out)
    )


def _select_predictions(scored: DataFrame, cut: float) -> DataFrame:
    return scored.select(
        "doc_id",
        "held_out",
        "score",
        (F.col("score") >= cut).cast("int").alias("predicted"),
    )
