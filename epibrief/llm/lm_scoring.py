"""Document-level language model scoring: a subword lattice likelihood and a word-count baseline for comparison.

Texts are ASCII-lowercased, and null is treated as empty. Each text is tokenised into words plus one end-of-text token.
Vocabulary pieces never cross word boundaries, so a text's probability, marginalised over all segmentations, is the
product of its words' marginal probabilities, one continuation probability per word and the end-of-text probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epibrief.llm.lattice import Vocabulary, expected_piece_counts, word_log_probs
from epibrief.llm.rows import (
    document_key,
    restore_columns,
    stash_columns,
    with_struct_fields,
)
from epibrief.llm.text import text_for_udf
from epibrief.llm.tokens import Tokens, as_numpy, iter_chunk_slices, split_words
from epibrief.operators.joins import salted_join
from epibrief.sources.workspace import checkpoint, scratch_tables

_BYTES_PER_COMMON_WORD = 32


@dataclass(frozen=True)
class LanguageModel:
    """Piece weights and the corpus counts used to fit them. `word_counts` (word, times) stays distributed."""

    vocabulary: Vocabulary
    word_counts: DataFrame
    n_texts: int
    n_tokens: int
    n_types: int


def fit_language_model(
    docs: DataFrame, vocabulary: Vocabulary, corpus_weight: float = 0.5
) -> LanguageModel:
    """Count all words in the corpus and adapt the vocabulary's piece weights to those counts.

    Expected piece counts are computed over the segmentations of each distinct word, using the existing scores. They
    are normalised and interpolated with the existing probabilities by `corpus_weight`; 0 leaves the scores unchanged,
    as does empty input. Pieces are never added or removed. Duplicate rows are all counted.
    """
    if not 0 <= corpus_weight < 1:
        raise ValueError("corpus_weight must be at least 0 and less than 1.")
    partial_counts = docs.select(text_for_udf(docs)).mapInArrow(
        _count_words, "word string, times long"
    )
    word_counts = checkpoint(
        partial_counts.groupBy("word").agg(F.sum("times").alias("times"))
    )
    n_texts = docs.count()
    n_words, n_distinct = word_counts.agg(
        F.coalesce(F.sum("times"), F.lit(0)), F.count("word")
    ).first()
    if n_words and corpus_weight:
        piece_counts = _count_pieces(word_counts, vocabulary)
        probs = (1 - corpus_weight) * np.exp(
            vocabulary.log_probs
        ) + corpus_weight * piece_counts / piece_counts.sum()
        vocabulary = replace(
            vocabulary,
            log_probs=np.log(probs, out=vocabulary.log_probs.copy(), where=probs > 0),
        )
    return LanguageModel(
        vocabulary,
        word_counts,
        n_texts,
        n_words + n_texts,
        n_distinct + min(n_texts, 1),
    )


def score_likelihood(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `n_tokens` and `score`, the text's log10 probability over all segmentations, without a shuffle.

    Scores are finite for texts and words of any length or script. A null or empty text has only the end-of-text token.
    Returns one row per input row, including duplicates, and overwrites existing columns with the same names.
    """
    vocabulary = model.vocabulary
    end_prob = (model.n_texts + 1) / (model.n_tokens + 2)

    def score_tokens(tokens: Tokens) -> pa.Array:
        type_log_probs = word_log_probs(tokens.types, vocabulary) + math.log1p(
            -end_prob
        )
        log_probs = tokens.sums(type_log_probs[tokens.type_of]) + math.log(end_prob)
        return pa.StructArray.from_arrays(
            [tokens.counts() + 1, log_probs / math.log(10)], ["n_tokens", "score"]
        )

    @F.arrow_udf("struct<n_tokens: long, score: double>")
    def compute_likelihood(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([score_tokens(tokens) for tokens in _words(texts)])

    return with_struct_fields(docs, compute_likelihood(text_for_udf(docs)))


def score_baseline(
    docs: DataFrame, model: LanguageModel, max_common_words: int = 300_000
) -> DataFrame:
    """Add `base_score`, the add-one smoothed log10 probability, and `n_known`, the number of tokens seen in training.

    Counts for up to `max_common_words` frequent words are sent to every task, with long words counting as several
    towards the limit. Each remaining word is looked up once per text, in a salted join that handles skewed keys for
    both known and unknown words. The limit does not affect the results. Null texts, empty texts and duplicate rows are
    handled as in `score_likelihood`.
    """
    common_counts = _collect_common_words(model.word_counts, max_common_words)

    @F.arrow_udf(
        "struct<n_words: long, n_known: long, log_counts: double, rare: map<string, long>>"
    )
    def look_up_common_words(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_sum_common_words(tokens, common_counts) for tokens in _words(texts)]
        )

    n_copies = F.count("n_words")
    n_known = (F.sum("n_known") / n_copies).cast("long") + min(model.n_texts, 1)
    log_counts = F.sum("log_counts") / n_copies + math.log10(model.n_texts + 1)
    base_score = log_counts - (F.max("n_words") + 1) * math.log10(
        model.n_tokens + model.n_types + 1
    )

    with scratch_tables(docs.sparkSession) as save:
        common_stats = docs.select(
            document_key().alias("key"),
            look_up_common_words(text_for_udf(docs)).alias("found"),
        )
        common_stats = save(common_stats.select("key", "found.*"))
        rare_words = common_stats.select("key", F.explode("rare").alias("word", "uses"))
        rare_stats = salted_join(
            rare_words, model.word_counts.hint("merge"), ["word"], "inner"
        )
        rare_stats = rare_stats.selectExpr(
            "key", "uses as n_known", "uses * log10(times + 1) as log_counts"
        )
        all_stats = common_stats.drop("rare").unionByName(
            rare_stats, allowMissingColumns=True
        )
        scores = checkpoint(
            all_stats.groupBy("key").agg(
                n_known.alias("n_known"), base_score.alias("base_score")
            )
        )
    return restore_columns(
        stash_columns(docs, key=document_key()).join(scores, "key"),
        docs,
        "n_known",
        "base_score",
    )


def _words(texts: pa.Array) -> Iterator[Tokens]:
    return (
        split_words(pc.ascii_lower(texts[chunk])) for chunk in iter_chunk_slices(texts)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tokens in _words(batch[0]):
            yield pa.record_batch(
                {"word": tokens.types, "times": np.bincount(tokens.type_of)}
            )


def _count_pieces(word_counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Return each piece's expected count in the corpus. Collects at most one row per piece to the driver."""
    n_nodes = len(vocabulary.log_probs)

    def count_partition_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_nodes)
        for batch in batches:
            counts += expected_piece_counts(
                batch["word"], as_numpy(batch["times"]), vocabulary
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    totals = (
        word_counts.mapInArrow(count_partition_pieces, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(as_numpy(totals[0]), as_numpy(totals[1]), n_nodes)


def _collect_common_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Collect the most frequent words that fit within `limit`.

    The frequency cutoff comes from a log-scale histogram of at most a few hundred rows.
    """
    count_bin = F.floor(4 * F.log2("times"))
    word_size = F.ceil(F.octet_length("word") / _BYTES_PER_COMMON_WORD)
    histogram = dict(
        sorted(
            word_counts.groupBy(count_bin).agg(F.sum(word_size)).collect(), reverse=True
        )
    )
    cutoffs = [
        cutoff
        for cutoff, size in zip(histogram, accumulate(histogram.values()), strict=True)
        if size <= limit
    ]
    return word_counts.filter(count_bin >= min(cutoffs, default=math.inf)).toArrow()


def _sum_common_words(tokens: Tokens, lookup: pa.Table) -> pa.Array:
    counts = as_numpy(
        lookup["times"].take(pc.index_in(tokens.types, lookup["word"])).fill_null(0)
    )[tokens.type_of]
    rare, freqs = replace(
        tokens, type_of=tokens.type_of[counts == 0], text_of=tokens.text_of[counts == 0]
    ).distinct()
    rare_freqs = pa.MapArray.from_arrays(
        np.cumsum([0, *rare.counts()]), tokens.types.take(rare.type_of), freqs
    )
    return pa.StructArray.from_arrays(
        [
            tokens.counts(),
            tokens.sums(counts > 0).astype(np.int64),
            tokens.sums(np.log10(counts + 1)),
            rare_freqs,
        ],
        ["n_words", "n_known", "log_counts", "rare"],
    )
