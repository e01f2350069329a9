"""Shingle sets and their min-max hash signatures (Ji et al., 2013).

A text's shingle set contains its distinct ASCII-lowercased n-grams of `width` words. A shorter text forms a single
shingle. Under a random permutation, the probability that two sets have the same minimum equals their Jaccard
similarity, and the same holds for the maximum. Using both halves the number of permutations for a given signature
length. Because the two are negatively correlated, it also slightly reduces the variance of the similarity estimate.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from epibrief.llm.tokens import as_list_array, as_numpy, iter_chunk_slices, split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters: `bands` bands of `rows` values each. Half the bands hold minima, and half maxima."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float) -> "Banding":
        """Choose a banding whose false negative rate is at most `miss_rate` for pairs exactly at `threshold`."""
        rows = max(rows for rows in range(1, 7) if rows == 1 or threshold**rows >= 0.2)
        bands = math.log(miss_rate) / math.log(max(1 - threshold**rows, miss_rate))
        return cls(2 * math.ceil(bands / 2), rows)

    def permutations(self) -> np.ndarray:
        """Return odd multipliers, each of which permutes the 64-bit hash space and yields two signature values."""
        return (
            np.random.default_rng(0).integers(
                1 << 64, size=self.bands * self.rows // 2, dtype=np.uint64
            )
            | 1
        )


def sketch(text: Column, width: int, banding: Banding) -> Column:
    """Return a struct of the shingle set's size `n_shingles`, 128-bit `digest` and LSH `buckets` (one key per band)."""
    multipliers = banding.permutations()

    @F.arrow_udf("struct<n_shingles: long, digest: binary, buckets: array<long>>")
    def compute_min_max_sketch(texts: pa.Array) -> pa.Array:
        sizes, digests, signatures = [], [], []
        for hashes in hash_shingle_sets(texts, width):
            sizes.append(len(hashes))
            digests.append(hashlib.blake2b(hashes, digest_size=16).digest())
            signatures.append(compute_signature(hashes, multipliers))
        bands = np.reshape(signatures, (-1, banding.bands, banding.rows))
        bucket_keys = np.arange(banding.bands, dtype=np.uint64)
        for row in range(banding.rows):
            bucket_keys = _mix(bucket_keys, bands[:, :, row])
        return pa.StructArray.from_arrays(
            [sizes, digests, as_list_array(bucket_keys.view(np.int64))],
            ["n_shingles", "digest", "buckets"],
        )

    return compute_min_max_sketch(text)


def shingle_hashes(text: Column, width: int) -> Column:
    """Return the text's distinct shingles as an array of 64-bit hashes."""

    @F.arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashes.view(np.int64) for hashes in hash_shingle_sets(texts, width)],
            pa.list_(pa.int64()),
        )

    return hash_shingles(text)


def compute_signature(hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum hash under each permutation, followed by the maximum under each."""
    minima = ~np.zeros_like(multipliers)
    maxima = np.zeros_like(multipliers)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        permuted = multipliers[:, None] * hashes[start : start + _SHINGLE_BATCH_SIZE]
        minima = np.minimum(minima, permuted.min(axis=1))
        maxima = np.maximum(maxima, permuted.max(axis=1))
    return np.concatenate([minima, maxima])


def hash_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order."""
    for chunk in iter_chunk_slices(texts):
        words = split_words(pc.ascii_lower(texts[chunk]))
        word_hashes = pd.util.hash_array(as_numpy(words.types), categorize=False)[
            words.type_of
        ]
        # ngram_hashes[n][i] is the hash of the n-gram starting at word i.
        ngram_hashes = [np.zeros_like(word_hashes)]
        for offset in range(width):
            ngram_hashes.append(_mix(ngram_hashes[-1], np.roll(word_hashes, -offset)))
        for start, end in pairwise([0, *np.cumsum(words.counts()).tolist()]):
            length = max(min(width, end - start), 1)
            sorted_hashes = np.sort(ngram_hashes[length][start : end - length + 1])
            yield np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )


def _mix(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    product = (state ^ value) * _HASH_MULTIPLIER
    return product ^ (product >> 32)
