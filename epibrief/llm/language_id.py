"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split, from left to right, into the longest phrases that occur in a language's sample text. A suffix
automaton of the sample finds each phrase in one step per byte. The phrase count times log2 of the sample length, per
byte of text, estimates the cross entropy. The language with the lowest estimate is predicted.
"""

import math
import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epibrief.functions.columns import array_literal
from epibrief.llm.rows import unit_hash, with_struct_fields
from epibrief.llm.text import text_for_udf, sanitized_text
from epibrief.llm.tokens import as_numpy, iter_chunk_slices, utf8_bytes

UNDETERMINED = "und"

_PASSAGE_CHARS = 256
# Texts are split into segments of this many bytes for vectorized parsing. Phrases can span segment boundaries.
_SEGMENT_BYTES = 256
_WARMUP_BYTES = 64
_PADDING, _UNSEEN = 0, 1
_SPACE = ord(" ")
_LETTER_OR_SPACE = np.array(
    [
        byte if byte >= 0x80 or chr(byte) in string.ascii_lowercase else _SPACE
        for byte in range(256)
    ],
    np.uint8,
)
# A phrase costs about 17 bits, so one phrase fewer makes a language about four times as likely.
_BITS_PER_DOUBLING = 8
# The cost of uncompressed text. Above this, no language fits better than another.
_PLAIN_BITS_PER_BYTE = 8


@dataclass(frozen=True)
class LanguageAutomaton:
    """A language's suffix automaton, as rows of (state, byte, next state). State 0 is the initial state."""

    name: str
    sample_bytes: int
    transitions: np.ndarray


def fit_languages(
    docs: DataFrame, sample_bytes: int = 1 << 17, max_languages: int = 200
) -> list[LanguageAutomaton]:
    """Build one automaton per value of `lang`, ordered by descending language frequency.

    A sample holds at most `sample_bytes` of deduplicated passages, hash-sampled from across that language's texts.
    This bounds the model size at 36 * sample_bytes per language. More than `max_languages` languages raise an error.
    Rows with a null `lang` or no letters in `text` are ignored, and an empty table returns no languages.
    """
    labelled = docs.filter(F.isnotnull("lang") & has_letter()).select(
        "lang", sanitized_text().alias("text")
    )
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"The column lang has more than max_languages={max_languages} values."
        )

    max_passages = math.ceil(1.5 * sample_bytes / _PASSAGE_CHARS)
    lang_doc_count = F.map_from_arrays(
        array_literal(doc_counts, "string"),
        array_literal(doc_counts.values(), "bigint"),
    )[F.col("lang")]
    passage = F.explode(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
    )
    passages = (
        labelled.filter(
            unit_hash(F.col("doc_id"), "text") * lang_doc_count < max_passages
        )
        .select("lang", passage.alias("passage"))
        .distinct()
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("lang").orderBy(F.xxhash64("passage"))
            ),
        )
        .filter(F.col("rank") <= max_passages)
    )

    def build_automaton(group: pa.Table) -> pa.Table:
        sample = _normalize_texts(group.sort_by("rank")["passage"].combine_chunks())[0][
            :sample_bytes
        ]
        transitions = _build_suffix_automaton(sample.tobytes()).ravel()
        return pa.table(
            {
                "lang": group["lang"][:1],
                "size": [len(sample)],
                "transitions": [transitions],
            }
        )

    automata = (
        passages.groupBy("lang")
        .applyInArrow(build_automaton, "lang string, size long, transitions array<int>")
        .toArrow()
    )
    languages = {
        name.as_py(): LanguageAutomaton(
            name.as_py(), size.as_py(), as_numpy(transitions.values).reshape(-1, 3)
        )
        for name, size, transitions in zip(*automata.columns, strict=True)
    }
    return [languages[name] for name in doc_counts if name in languages]


def identify_language(docs: DataFrame, languages: list[LanguageAutomaton]) -> DataFrame:
    """Add `lang_pred`, its confidence `score` from 0 to 1 and its `bits_per_byte`, based only on the full `text`.

    A text that is null or has no letters is `und` with score 0, as is every text if `languages` is empty. Ties are
    broken by list order. A text that fits no language, such as one in another script, scores 1 / len(languages).
    Returns one row per input row, including duplicates, and overwrites existing columns with the same names.
    """
    return with_struct_fields(docs, _predict_language(docs, languages))


def filter_by_language_confidence(
    docs: DataFrame,
    languages: list[LanguageAutomaton],
    min_score: float = 0.4,
    max_bits_per_byte: float = _PLAIN_BITS_PER_BYTE,
) -> DataFrame:
    """Keep rows, unchanged, whose predicted language scores at least `min_score` and costs at most `max_bits_per_byte`.

    The score is relative to the other languages, so with only one or two, any text scores well. Bits per byte measures
    whether the predicted language actually fits. The default rejects other scripts; about 5 also rejects random letters.
    If `languages` is empty, only texts without letters are dropped.
    """
    if not languages:
        return docs.filter(has_letter())
    prediction = _predict_language(docs, languages)
    return docs.filter(
        (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )


def has_letter() -> Column:
    """Return whether `text` contains a letter of any script."""
    return sanitized_text().rlike(r"\p{L}")


def _predict_language(docs: DataFrame, languages: list[LanguageAutomaton]) -> Column:
    schema = "struct<lang_pred: string, score: double, bits_per_byte: double>"
    undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None)).cast(schema)
    if not languages:
        return undetermined

    @F.arrow_udf(schema)
    def predict_batch(texts: pa.Array) -> pa.Array:
        segment_chunks = [
            _Stretches.of(texts[chunk]) for chunk in iter_chunk_slices(texts)
        ]
        lengths = np.concatenate([segments.lengths for segments in segment_chunks])
        bits = np.array(
            [_code_lengths(language, segment_chunks) for language in languages]
        )
        capped_bits = np.minimum(bits, _PLAIN_BITS_PER_BYTE * lengths)
        score = 1 / np.exp2(
            (capped_bits.min(axis=0) - capped_bits) / _BITS_PER_DOUBLING
        ).sum(axis=0)
        names = pa.array([language.name for language in languages]).take(
            bits.argmin(axis=0)
        )
        return pa.StructArray.from_arrays(
            [names, score, bits.min(axis=0) / lengths],
            ["lang_pred", "score", "bits_per_byte"],
        )

    return F.when(has_letter(), predict_batch(text_for_udf(docs))).otherwise(
        undetermined
    )


@dataclass(frozen=True)
class _Stretches:
    """Texts segmented for vectorized parsing, with one zero-padded column of `grid` per segment."""

    grid: np.ndarray
    text_of: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Stretches":
        data, lengths = _normalize_texts(texts)
        segments_per_text = -(-lengths // _SEGMENT_BYTES)
        segment_lengths = np.full(segments_per_text.sum(), _SEGMENT_BYTES)
        segment_lengths[np.cumsum(segments_per_text) - 1] = (
            lengths - 1
        ) % _SEGMENT_BYTES + 1
        grid = np.zeros((len(segment_lengths), _SEGMENT_BYTES), np.uint8)
        grid[np.arange(_SEGMENT_BYTES) < segment_lengths[:, None]] = data
        return cls(
            np.ascontiguousarray(grid.T),
            np.repeat(np.arange(len(texts)), segments_per_text),
            lengths,
        )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased texts as bytes, with one space around and between words, and the length of each text."""
    data, lengths = utf8_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    data = _LETTER_OR_SPACE[data]
    starts = np.cumsum(lengths) - lengths
    keep_mask = (data != _SPACE) | (np.roll(data, 1) != _SPACE)
    keep_mask[starts] = True
    return data[keep_mask], np.add.reduceat(keep_mask, starts, dtype=np.int64)


def _code_lengths(
    language: LanguageAutomaton, segment_chunks: list[_Stretches]
) -> np.ndarray:
    """Return each text's code length in bits, with every phrase encoded as an offset into the language's sample."""
    byte_to_symbol, table = _build_transition_table(language)
    phrase_counts = [
        _count_phrases(segments, byte_to_symbol, table) for segments in segment_chunks
    ]
    return np.concatenate(phrase_counts) * math.log2(max(language.sample_bytes, 256))


def _count_phrases(
    segments: _Stretches, byte_to_symbol: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """Count the phrases in each text, with exactly the same result as a sequential parse.

    Parses from different offsets converge quickly, so a short warm-up nearly always finds a segment's start state.
    If the previous segment actually ends in a different state, the segment is reparsed from that state.
    """
    symbols = byte_to_symbol.take(segments.grid)
    is_continuation = np.diff(segments.text_of, prepend=-1) == 0
    start_states = (
        np.roll(_parse(table, symbols[-_WARMUP_BYTES:], 0)[0], 1) * is_continuation
    )
    end_states, phrase_counts = _parse(table, symbols, start_states)
    for segment in np.flatnonzero(
        is_continuation & (start_states != np.roll(end_states, 1))
    ):
        while (
            segment < len(start_states)
            and is_continuation[segment]
            and start_states[segment] != end_states[segment - 1]
        ):
            start_states[segment] = start_state = int(end_states[segment - 1])
            end_states[segment], phrase_counts[segment] = _parse(
                memoryview(table), symbols[:, segment].tolist(), start_state
            )
            segment += 1
    return np.bincount(segments.text_of, phrase_counts, len(segments.lengths))


def _parse(
    table: np.ndarray | memoryview, symbols: Iterable, state: np.ndarray | int
) -> tuple:
    """Return the final state and the number of phrases started, for one segment or an array of segments."""
    n_phrases = 0
    for symbol in symbols:
        transition = table[state + symbol]
        state = transition >> 1
        n_phrases = n_phrases + (transition & 1)
    return state, n_phrases


def _build_transition_table(
    language: LanguageAutomaton,
) -> tuple[np.ndarray, np.ndarray]:
    """Build a byte-to-symbol lookup and a flat transition table indexed by state and symbol.

    Each entry packs the next state's row offset and, in its lowest bit, whether a new phrase starts. Where the
    automaton has no transition, the match was the longest possible, and the byte is read from the initial state.
    """
    states, labels, targets = language.transitions.T
    alphabet = np.unique(labels)
    byte_to_symbol = np.full(256, _UNSEEN, np.int32)
    byte_to_symbol[0], byte_to_symbol[alphabet] = _PADDING, np.arange(len(alphabet)) + 2
    width = len(alphabet) + 2
    packed_transitions = (targets * width) << 1 | (states == 0)

    restart_row = np.zeros(width, np.int32)
    restart_row[_UNSEEN], restart_row[byte_to_symbol[labels[states == 0]]] = (
        1,
        packed_transitions[states == 0],
    )
    table = np.tile(restart_row, targets.max() + 1)
    table[states * width + byte_to_symbol[labels]] = packed_transitions
    return byte_to_symbol, table


def _build_suffix_automaton(sample: bytes) -> np.ndarray:
    """Return the transitions of the minimal automaton for exactly the substrings of `sample` (Blumer et al., 1985)."""
    edges: list[dict[int, int]] = [{}]
    suffix_link, max_length, last = [-1], [0], 0
    for byte in sample:
        state, last = last, len(edges)
        edges.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = edges[state][byte]
        if max_length[target] > max_length[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_link.append(suffix_link[target])
            max_length.append(max_length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte] = clone
                state = suffix_link[state]
    return np.fromiter(
        (
            (state, *edge)
            for state, out_edges in enumerate(edges)
            for edge in out_edges.items()
        ),
        (np.int32, 3),
    )
