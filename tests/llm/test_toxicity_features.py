"""Check the toxicity lexicon and features against a pure-Python reference. The insults are synthetic test data."""

import math
import random
import re
import string
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from epibrief.llm.toxicity import _build_feature_column, _learn_lexicon
from epibrief.sources.workspace import scratch_tables
from tests.llm.corpus import generate_text
from tests.support import make_df, rows_of

BASE_RATE = 0.3
INSULTS = [
    "snollygoster",
    "Snollygosters,",
    "$N0LLYG0ST3R!",
    "d.o.l.t",
    "doooolt",
    "«dolt»",
    "ninny",
]
SECOND_PERSON_WORDS = ["you", "YOU,", "tú"]
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}


def normalize_word(word: str) -> tuple[str, bool]:
    stripped = word.rstrip(",!?»").lstrip("«").lower()
    runs = [
        "".join(run)
        for _, run in groupby(
            LEET_SUBSTITUTIONS.get(char, char) for char in stripped if char != "."
        )
    ]
    if re.search(r"[\d$.][a-z]|[a-z]\d", stripped) or any(len(run) > 2 for run in runs):
        return "".join(run[0] if len(run) > 2 else run for run in runs), True
    return stripped, False


def extract_stems(word: str) -> set[str]:
    return {f"{normalize_word(word)[0]} "[:length] for length in (5, 7, 32)}


def reference_lexicon(examples: list[tuple[str, int, int]]) -> dict[str, list[float]]:
    term_sets = [
        {stem for word in text.split() for stem in extract_stems(word)}
        for text, _, _ in examples
    ]
    weights = {term: [] for term in set().union(*term_sets)}
    for held_out in range(6):
        counts = Counter(
            (term, row[1])
            for terms, row in zip(term_sets, examples)
            if row[2] != held_out
            for term in terms
        )
        for term, fold_weights in weights.items():
            n = max(counts[term, 0] + counts[term, 1], 1)
            toxic_rate = counts[term, 1] / n
            wilson_lower = (
                toxic_rate
                + 2 / n
                - 2 * math.sqrt(toxic_rate * (1 - toxic_rate) / n + 1 / n**2)
            ) / (1 + 4 / n)
            fold_weights.append(max((wilson_lower - BASE_RATE) / (1 - BASE_RATE), 0))
    return {
        term: fold_weights
        for term, fold_weights in weights.items()
        if max(fold_weights) >= 0.2
    }


def reference_features(
    text: str, fold: int, lexicon: dict[str, list[float]]
) -> list[float]:
    words = text.split()
    weights = [
        max(
            lexicon[stem][fold] if stem in lexicon else 0
            for stem in extract_stems(word)
        )
        for word in words
    ]
    obfuscated = [normalize_word(word)[1] for word in words]
    second_person = [word in SECOND_PERSON_WORDS for word in words]
    word_features = [
        *(
            [weight >= threshold for weight in weights]
            for threshold in (0.2, 0.35, 0.5, 0.75)
        ),
        [weight**2 for weight in weights],
        second_person,
        [
            weight
            for i, weight in enumerate(weights)
            if any(second_person[max(i - 4, 0) : i + 5])
        ],
        [word.isupper() for word in words],
        obfuscated,
        [weight for weight, is_obfuscated in zip(weights, obfuscated) if is_obfuscated],
    ]
    char_counts = [
        sum(map(text.count, charset))
        for charset in (string.ascii_uppercase, "!?", string.punctuation)
    ]
    rates = [sum(values) / max(len(words), 1) for values in word_features]
    return [
        max(weights, default=0),
        *rates,
        *(count / max(len(text.encode()), 1) for count in char_counts),
    ]


def test_lexicon_and_features_match_python_reference(spark):
    rng = random.Random(0)
    benign_words = [
        *generate_text(0, 40).split(),
        *SECOND_PERSON_WORDS,
        "2021",
        "WHAT?",
    ]
    rows = [
        (
            " ".join(
                rng.choices(
                    benign_words + INSULTS * (n % 3 == 0 or n % 17 == 0), k=n % 30
                )
            ),
            int(n % 3 == 0),
            n % 5,
        )
        for n in range(200)
    ]
    examples = make_df(spark, "text string, label int, fold int", rows)
    with scratch_tables(spark) as save:
        lexicon = _learn_lexicon(examples.repartition(3), BASE_RATE, 1_000, save)

    expected = reference_lexicon(rows)
    assert (
        sorted(lexicon.terms.to_pylist()) == sorted(expected)
        and {"dolt ", "snoll"} < expected.keys()
    )
    assert lexicon.weights.tolist() == [
        pytest.approx(expected[term]) for term in lexicon.terms.to_pylist()
    ]
    actual = [
        features
        for (features,) in rows_of(
            examples.select(_build_feature_column(examples, lexicon, F.col("fold")))
        )
    ]
    assert actual == [
        pytest.approx(reference_features(text, fold, expected))
        for text, _, fold in rows
    ]
