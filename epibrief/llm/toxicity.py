"""A toxicity classifier: gradient-boosted trees over a few dense features, with isotonic calibration.

The features are the densities of lexicon terms, their nearness to a word for "you", and the rates of capitals,
punctuation and disguised spelling. The lexicon is learned from the labels, so it covers whatever languages they do.
The examples fall into folds, and each is described by a lexicon learned without its fold. So the trees see how the
lexicon does on new texts, not on those it was made from. Likewise, trees are boosted once without each fold: their
scores for that fold fit the calibration, and their mean scores new texts.
"""

import re
import string
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epibrief.llm.calibration import apply_calibration, fit_calibration
from epibrief.llm.rows import restore_columns, stash_columns, unit_hash
from epibrief.llm.text import text_for_udf
from epibrief.llm.tokens import (
    Tokens,
    as_list_array,
    as_numpy,
    byte_counts,
    iter_chunk_slices,
    split_words,
)
from epibrief.operators.joins import broadcast_if_small
from epibrief.sources.workspace import Save, scratch_tables

# Words for "you" and "your" in English, French, German and Spanish.
_SECOND_PERSON = """
    you your yours yourself you're u ur
    tu toi ton ta tes vous votre
    du dich dir dein deine euch
    tú ti tus usted ustedes vosotros
""".split()
# Characters that stand in for letters, and those that are slipped in between letters.
_DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", "*._-")
_OBFUSCATION_PATTERN = "|".join(
    [
        r"[\d@$]\pL",
        r"\pL\d",
        r"\pL[*!._]+\pL",
        *(3 * letter for letter in string.ascii_lowercase),
    ]
)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")
_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"

# A word is known by its stems of these lengths. Its end counts as a character, so the longest is the word itself.
_STEM_LENGTHS = (5, 7, 32)
_WEIGHT_TIERS = (0.2, 0.35, 0.5, 0.75)
_CONTEXT_WINDOW_WORDS = 4
_FOLDS = 5
_NO_FOLD = _FOLDS
_EXAMPLES_PER_TASK = 10_000


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights from 0 to 1: one column of `weights` for each fold left out, and a last one from all."""

    terms: pa.Array
    weights: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Without examples of both labels there are no `boosters`, and every raw score is the `base_rate`."""

    lexicon: Lexicon
    boosters: list[GBTClassificationModel]
    base_rate: float
    curve: list[float]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 500_000,
    n_trees: int = 20,
) -> ToxicityModel:
    """Learn from the whole texts whose `doc_id` has a `toxic` of 0 or 1 in `labels`.

    At most `max_examples` ids are used, chosen by hash. The lexicon keeps every term that they show to be toxic. It
    goes to all tasks, so more than `max_terms` are an error. Null ids and null labels teach nothing, an id with both
    labels is toxic, and equal texts count once. Without labels, every text scores 0.5.
    """
    known = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    with scratch_tables(docs.sparkSession) as save:
        known = save(known.join(docs.select("doc_id"), "doc_id", "left_semi"))
        draw = unit_hash("doc_id")
        chosen = save(
            known.filter(draw * known.count() < 2 * max_examples)
            .orderBy(draw)
            .limit(max_examples)
        )
        examples = save(
            docs.select("doc_id", text_for_udf(docs).alias("text"))
            .join(broadcast_if_small(chosen, row_bytes=24), "doc_id")
            .groupBy("text")
            .agg(F.max("label").alias("label"))
            .withColumn("fold", F.pmod(F.hash("text"), F.lit(_FOLDS)))
        )
        n_toxic, n_examples = examples.agg(
            F.count_if(F.col("label") == 1), F.count("label")
        ).first()
        base_rate = (n_toxic + 1) / (n_examples + 2)
        lexicon = _learn_lexicon(examples, base_rate, max_terms, save)

        features = _build_feature_column(examples, lexicon, F.col("fold")).alias(
            "features"
        )
        described = save(examples.select(features, "label", "fold"))
        with ThreadPoolExecutor(_FOLDS) as pool:
            boost = inheritable_thread_target(docs.sparkSession)(
                partial(_fit_boosters, n_trees=n_trees)
            )
            by_fold = list(
                pool.map(
                    boost, (described.filter(f"fold != {n}") for n in range(_FOLDS))
                )
            )
        unseen = (
            _with_raw_score(described.filter(f"fold = {n}"), by_fold[n], base_rate)
            for n in range(_FOLDS)
        )
        curve = fit_calibration(
            reduce(
                lambda a, b: a.union(b),
                (rows.select("raw", "label") for rows in unseen),
            )
        )
    return ToxicityModel(
        lexicon,
        [booster for boosters in by_fold for booster in boosters],
        base_rate,
        curve,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability from 0 to 1 that the whole `text` is toxic. Shuffles nothing.

    Null is scored as the empty text, whose features are all 0. Equal texts get equal scores. Every row gives one
    row, repeats included, and the result replaces any column of the same name.
    """
    rows = stash_columns(
        docs, features=_build_feature_column(docs, model.lexicon, F.lit(_NO_FOLD))
    )
    scored = _with_raw_score(rows, model.boosters, model.base_rate)
    return restore_columns(
        scored.withColumn("score", apply_calibration(F.col("raw"), model.curve)),
        docs,
        "score",
    )


def _fit_boosters(described: DataFrame, n_trees: int) -> list[GBTClassificationModel]:
    """The boosted trees, or nothing if a label is missing from the examples."""
    n_labels, n_examples = described.agg(
        F.count_distinct("label"), F.count("label")
    ).first()
    if n_labels < 2:
        return []
    # Every level of every tree is a job of its own, so the sample goes to a few full tasks.
    dealt = described.repartition(
        -(-n_examples // _EXAMPLES_PER_TASK)
    ).sortWithinPartitions("features", "label")
    boosting = GBTClassifier(
        maxIter=n_trees,
        maxDepth=2,
        maxBins=64,
        stepSize=0.3,
        minInstancesPerNode=3,
        seed=0,
    )
    return [
        boosting.fit(
            dealt.select(array_to_vector(F.col("features")).alias("features"), "label")
        )
    ]


def _with_raw_score(
    rows: DataFrame, boosters: list[GBTClassificationModel], base_rate: float
) -> DataFrame:
    rows = rows.withColumns(
        {"features": array_to_vector(F.col("features")), "raw": F.lit(0.0)}
    )
    for booster in boosters:
        rows = booster.transform(rows).withColumn(
            "raw", F.col("raw") + vector_to_array(F.col("probability"))[1]
        )
        rows = rows.drop("rawPrediction", "probability", "prediction")
    return rows.withColumn(
        "raw", F.col("raw") / len(boosters) if boosters else F.lit(base_rate)
    )


def _learn_lexicon(
    examples: DataFrame, base_rate: float, max_terms: int, save: Save
) -> Lexicon:
    """Weigh each term by how far the toxic share of its texts surely lies above the base rate."""
    cells = [
        f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(_FOLDS)
    ]

    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"])
        ):
            words, _ = split_words(part["text"]).distinct()
            stems = pa.concat_arrays(
                _extract_stems(_normalize_spelling(words.types)[0])
            ).dictionary_encode()
            stem_of = as_numpy(stems.indices).reshape(len(_STEM_LENGTHS), -1)[
                :, words.type_of
            ]
            found, _ = Tokens(
                stems.dictionary, stem_of, words.text_of, len(part)
            ).distinct()
            cell_of = (_FOLDS * as_numpy(part["label"]) + as_numpy(part["fold"]))[
                found.text_of
            ]
            counts = np.bincount(
                cell_of * len(found.types) + found.type_of,
                minlength=len(cells) * len(found.types),
            )
            yield pa.record_batch(
                [found.types, *counts.reshape(len(cells), -1)], ["term", *cells]
            )

    def weight(left_out: int) -> Column:
        folds = [fold for fold in range(_FOLDS) if fold != left_out]
        toxic, clean = (
            sum(F.sum(f"{label}_{fold}") for fold in folds)
            for label in ("toxic", "clean")
        )
        # The lower end of Wilson's interval, two standard errors wide.
        share = (
            toxic + 2 - 2 * F.sqrt(F.try_divide(toxic * clean, toxic + clean) + 1)
        ) / (toxic + clean + 4)
        return F.greatest((share - base_rate) / (1 - base_rate), F.lit(0.0))

    telling = save(
        examples.mapInArrow(
            count_texts, ", ".join(["term string", *(f"{cell} long" for cell in cells)])
        )
        .groupBy("term")
        .agg(F.array(*map(weight, range(_FOLDS + 1))).alias("weights"))
        .filter(F.array_max("weights") >= _WEIGHT_TIERS[0])
    )
    if (n_terms := telling.count()) > max_terms:
        raise ValueError(
            f"The lexicon has {n_terms} terms. Raise max_terms={max_terms}, or lower max_examples."
        )
    terms, weights = (column.combine_chunks() for column in telling.toArrow().columns)
    return Lexicon(terms, as_numpy(weights.flatten()).reshape(-1, _FOLDS + 1))


def _build_feature_column(docs: DataFrame, lexicon: Lexicon, fold: Column) -> Column:
    @F.arrow_udf("array<double>")
    def toxicity_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        parts = [
            _extract_features(texts[chunk], as_numpy(folds[chunk]), lexicon)
            for chunk in iter_chunk_slices(texts)
        ]
        return as_list_array(np.concatenate(parts))

    return toxicity_features(text_for_udf(docs), fold)


def _extract_features(
    texts: pa.Array, folds: np.ndarray, lexicon: Lexicon
) -> np.ndarray:
    words = split_words(texts)
    counts = byte_counts(texts)
    plain, disguised = _normalize_spelling(words.types)
    table = np.vstack([lexicon.weights, np.zeros(_FOLDS + 1)])
    entries = (
        as_numpy(pc.index_in(stems, lexicon.terms).fill_null(-1))
        for stems in _extract_stems(plain)
    )
    weight = np.max([table[entry] for entry in entries], axis=0)[
        words.type_of, folds[words.text_of]
    ]
    addresses = as_numpy(pc.is_in(plain, pa.array(_SECOND_PERSON)))[words.type_of]

    per_word = [
        *(weight >= tier for tier in _WEIGHT_TIERS),
        weight**2,
        addresses,
        weight * _is_near_marked_token(addresses, words.text_of),
        as_numpy(pc.utf8_is_upper(words.types))[words.type_of],
        disguised[words.type_of],
        weight * disguised[words.type_of],
    ]
    n_words = np.maximum(words.counts(), 1)
    n_bytes = np.maximum(counts.sum(axis=1), 1)
    characters = (string.ascii_uppercase, "!?", string.punctuation)
    return np.column_stack(
        [
            words.maxima(weight),
            *(words.sums(values) / n_words for values in per_word),
            *(
                counts[:, list(members.encode())].sum(axis=1) / n_bytes
                for members in characters
            ),
        ]
    )


def _normalize_spelling(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words in lower case without marks around them or disguises, and which of them were disguised."""
    bare = pc.utf8_lower(
        pc.utf8_ltrim(
            pc.utf8_rtrim(words, _PUNCTUATION),
            _PUNCTUATION.replace("$", "").replace("@", ""),
        )
    )
    disguised = pc.match_substring_regex(bare, _OBFUSCATION_PATTERN)
    plain = [
        _REPEATED_CHAR_PATTERN.sub(r"\1", word.translate(_DEOBFUSCATION_TABLE))
        for word in bare.filter(disguised).to_pylist()
    ]
    return pc.replace_with_mask(bare, disguised, pa.array(plain, bare.type)), as_numpy(
        disguised
    )


def _extract_stems(words: pa.Array) -> list[pa.Array]:
    ended = pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    return [pc.utf8_slice_codeunits(ended, 0, length) for length in _STEM_LENGTHS]


def _is_near_marked_token(marked: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Which tokens are within a few words of a marked one in the same text."""
    centres = np.flatnonzero(marked)[:, None]
    around = np.clip(
        centres + np.arange(-_CONTEXT_WINDOW_WORDS, _CONTEXT_WINDOW_WORDS + 1),
        0,
        len(marked) - 1,
    )
    near = np.zeros(len(marked), bool)
    near[around[text_of[around] == text_of[centres]]] = True
    return near
