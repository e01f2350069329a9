"""Document quality classifier using kernel ridge regression on text statistics with random Fourier features.

Random cosine features of the standardised statistics approximate a Gaussian kernel (Rahimi and Recht, 2007). Each
partition computes partial sums of the normal equations, so training uses all labelled rows but only solves one small
linear system. Isotonic calibration, fitted on leave-one-out scores, then converts raw scores to probabilities.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epibrief.llm.calibration import apply_calibration, fit_calibration
from epibrief.llm.rows import restore_columns, stash_columns
from epibrief.llm.text import text_for_udf
from epibrief.llm.tokens import (
    as_list_array,
    as_numpy,
    byte_counts,
    iter_chunk_slices,
    split_lines,
    split_words,
)
from epibrief.sources.workspace import checkpoint

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
}
STATISTICS = (
    "log_words",
    "log_word_length",
    "byte_entropy",
    "recurring_words",
    "top_word",
    "stutters",
    "words_without_letters",
    "recurring_lines",
    *_CHARACTER_CLASSES,
)


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample a feature map for the kernel exp(-sum(((x - y) / bandwidths) ** 2) / 2)."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), n_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, stats: pa.Array) -> np.ndarray:
        matrix = as_numpy(stats.flatten()).reshape(-1, len(self.frequencies))
        return np.sqrt(2 / len(self.phases)) * np.cos(
            matrix @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Fitted quality model. The raw score is `base_rate + features(x) @ weights`, calibrated by `curve`."""

    features: FourierFeatures
    weights: np.ndarray
    base_rate: float
    curve: list[float]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    kernel_width: float = 4.0,
    ridge: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all documents whose `doc_id` has a `quality` of 0 or 1 in `labels`. Texts are not shuffled.

    `kernel_width` is in standard deviations of each statistic. Null ids and null labels are ignored, multiple labels
    for an id are averaged, and documents are not deduplicated. Without labels, every text scores 0.5.
    """
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    doc_stats = docs.select("doc_id", statistics(docs).alias("statistics"))
    examples = checkpoint(doc_stats.join(mean_labels, "doc_id").drop("doc_id"))
    stddev_exprs = (
        F.stddev_pop(F.col("statistics")[index]) for index in range(len(STATISTICS))
    )
    base_rate, *stddevs = examples.agg(
        F.coalesce(F.avg("label"), F.lit(0.5)), *stddev_exprs
    ).first()
    bandwidths = kernel_width * np.array([max(stddev or 0, 0.01) for stddev in stddevs])
    features = FourierFeatures.draw(bandwidths, n_features, seed)

    gram, moments = _build_normal_equations(examples, features, base_rate)
    # Avoid `inv` and `solve`: they deadlock in some OpenBLAS versions once the process has forked to start the JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
    weights = inverse @ moments

    @F.arrow_udf("double")
    def score_leave_one_out(stats: pa.Array, label: pa.Array) -> pa.Array:
        design_matrix = features(stats)
        leverage = (design_matrix @ inverse * design_matrix).sum(axis=1)
        return pa.array(
            (base_rate + design_matrix @ weights - leverage * as_numpy(label))
            / (1 - leverage)
        )

    curve = fit_calibration(
        examples.select(
            score_leave_one_out("statistics", "label").alias("raw"), "label"
        )
    )
    return QualityModel(features, weights, base_rate, curve)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability from 0 to 1 that the full `text` is of good quality. Requires no shuffle.

    Null is scored as an empty string, whose statistics are all 0. Identical texts get identical scores. Returns one
    row per input row, including duplicates, and overwrites any existing `score` column.
    """

    @F.arrow_udf("double")
    def compute_raw_score(stats: pa.Array) -> pa.Array:
        return pa.array(
            np.round(model.base_rate + model.features(stats) @ model.weights, 9)
        )

    scored = stash_columns(docs, raw=compute_raw_score(statistics(docs)))
    return restore_columns(
        scored.withColumn("score", apply_calibration(F.col("raw"), model.curve)),
        docs,
        "score",
    )


def statistics(docs: DataFrame) -> Column:
    """Return the `STATISTICS` of the full `text` as an array. Ratios are square-rooted to spread out small values."""

    @F.arrow_udf("array<double>")
    def text_statistics(texts: pa.Array) -> pa.Array:
        return as_list_array(
            np.concatenate(
                [
                    _compute_statistics(texts[chunk])
                    for chunk in iter_chunk_slices(texts)
                ]
            )
        )

    return text_statistics(text_for_udf(docs))


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    lines = split_lines(texts)
    counts = byte_counts(texts)
    n_words, (distinct_words, occurrences) = (
        np.maximum(words.counts(), 1),
        words.distinct(),
    )
    byte_ratios = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    is_consecutive_repeat = (np.diff(words.type_of, prepend=-1) == 0) & (
        np.diff(words.text_of, prepend=-1) == 0
    )
    has_letter = as_numpy(pc.match_substring_regex(words.types, r"\pL"))
    ratios = {
        "recurring_words": distinct_words.sums(occurrences - 1) / n_words,
        "top_word": distinct_words.maxima(occurrences - 1) / n_words,
        "stutters": words.sums(is_consecutive_repeat) / n_words,
        "words_without_letters": words.sums(~has_letter[words.type_of]) / n_words,
        "recurring_lines": (lines.counts() - lines.distinct()[0].counts())
        / np.maximum(lines.counts(), 1),
        **{
            name: byte_ratios[:, list(chars.encode())].sum(axis=1)
            for name, chars in _CHARACTER_CLASSES.items()
        },
    }
    stats = {
        "log_words": np.log1p(words.counts()),
        "log_word_length": np.log1p(
            words.sums(as_numpy(pc.utf8_length(words.types))[words.type_of]) / n_words
        ),
        "byte_entropy": -(
            byte_ratios * np.log2(np.where(counts > 0, byte_ratios, 1))
        ).sum(axis=1),
        **{name: np.sqrt(ratio) for name, ratio in ratios.items()},
    }
    return np.column_stack([stats[name] for name in STATISTICS])


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures, base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y for features Z and centred labels y. Partitions emit partial sums keyed by matrix cell."""
    size = len(features.phases) + 1
    upper = np.triu_indices(size)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size))
        for batch in batches:
            augmented = np.column_stack(
                [features(batch["statistics"]), as_numpy(batch["label"]) - base_rate]
            )
            sums += augmented.T @ augmented
        nonzero_cells = np.flatnonzero(sums[upper])
        yield pa.record_batch(
            {"cell": nonzero_cells, "value": sums[upper][nonzero_cells]}
        )

    cell_sums = (
        examples.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    sums = np.zeros((size, size))
    sums[upper] = sums.T[upper] = np.bincount(
        as_numpy(cell_sums[0]), as_numpy(cell_sums[1]), len(upper[0])
    )
    return sums[:-1, :-1], sums[:-1, -1]
