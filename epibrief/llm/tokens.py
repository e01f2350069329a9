"""Flat token and byte arrays for batches of text, used by operators that process Arrow batches on executors."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens of a text batch, in order. String operations run once per distinct token (type)."""

    types: pa.Array
    type_of: np.ndarray
    text_of: np.ndarray
    n_texts: int

    def counts(self) -> np.ndarray:
        """Count the tokens in each text."""
        return np.bincount(self.text_of, minlength=self.n_texts)

    def sums(self, token_values: np.ndarray) -> np.ndarray:
        """Sum the token values for each text."""
        return np.bincount(self.text_of, token_values, self.n_texts).astype(float)

    def maxima(self, token_values: np.ndarray) -> np.ndarray:
        """Return the maximum token value for each text, with a lower bound of 0."""
        max_values = np.zeros(self.n_texts)
        np.maximum.at(max_values, self.text_of, token_values.astype(float))
        return max_values

    def distinct(self) -> tuple["Tokens", np.ndarray]:
        """Return the distinct tokens of each text and their frequencies in that text."""
        n_types = max(len(self.types), 1)
        pair_keys, frequencies = np.unique(
            self.text_of * n_types + self.type_of, return_counts=True
        )
        return (
            Tokens(self.types, pair_keys % n_types, pair_keys // n_types, self.n_texts),
            frequencies,
        )


def split_words(texts: pa.Array) -> Tokens:
    """Split texts into words on ASCII whitespace. Texts must not be null."""
    return _encode_tokens(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> Tokens:
    """Split texts into non-empty lines. Texts must not be null."""
    return _encode_tokens(pc.split_pattern(texts, "\n"))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of about `chunk_bytes` bytes to bound the size of derived arrays. Texts are never split."""
    lengths = as_numpy(pc.binary_length(texts))
    starts = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // chunk_bytes)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *starts.tolist(), len(texts)])
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of all texts, and the byte length of each text."""
    _, offsets, data = (encoded := texts.cast(pa.large_binary())).buffers()
    bounds = (
        np.frombuffer(offsets, np.int64)[encoded.offset :][: len(texts) + 1]
        if len(texts)
        else np.zeros(1, int)
    )
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def byte_counts(texts: pa.Array) -> np.ndarray:
    """Return a 256-bin histogram of byte values for each text."""
    data, lengths = utf8_bytes(texts)
    bin_indices = np.repeat(np.arange(len(texts)) * 256, lengths) + data
    return np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)


def as_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array without nulls to NumPy, copying only if the data type requires it."""
    return values.to_numpy(zero_copy_only=False)


def as_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _encode_tokens(token_lists: pa.Array) -> Tokens:
    tokens = token_lists.flatten()
    non_empty = pc.not_equal(tokens, "")
    encoded = tokens.filter(non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(non_empty)
    return Tokens(
        encoded.dictionary,
        as_numpy(encoded.indices),
        as_numpy(text_indices),
        len(token_lists),
    )
