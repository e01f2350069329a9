"""Word probabilities under a unigram subword model, marginalised over all segmentations (Kudo, 2018)."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from epibrief.llm.tokens import iter_chunk_slices, utf8_bytes

# SentencePiece encodes a word's leading space as this character.
_WORD_START = "▁"
_LATTICE_BYTES = 1 << 17


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces stored in a UTF-8 byte trie, with their natural log probabilities.

    `trie[n]` encodes the edge into node n + 1 as 256 * parent + byte; node 0 is the root. `log_probs` is indexed by
    node and is -inf for non-terminal nodes.
    """

    trie: pd.Index
    log_probs: np.ndarray

    @classmethod
    def of(cls, weights: Mapping[bytes, float]) -> "Vocabulary":
        """Build a vocabulary by normalising the piece weights.

        Missing single-byte pieces get the minimum weight, so that every word has a segmentation.
        """
        weights = dict.fromkeys(
            (bytes([byte]) for byte in range(256)), min(weights.values())
        ) | dict(weights)
        nodes: dict[int, int] = {}
        terminal_nodes = []
        for piece in weights:
            node = 0
            for byte in piece:
                node = nodes.setdefault(256 * node + byte, len(nodes) + 1)
            terminal_nodes.append(node)
        log_probs = np.full(len(nodes) + 1, -np.inf)
        log_probs[terminal_nodes] = np.log(
            np.array(list(weights.values())) / sum(weights.values())
        )
        return cls(pd.Index(list(nodes)), log_probs)


def read_vocabulary(path: str) -> Vocabulary:
    """Load an ASCII-lowercased vocabulary from a SentencePiece model file.

    Unigram model scores are log probabilities. BPE model scores are integers that only rank the pieces, so they are
    converted to probabilities using Zipf's law. Weights are summed for pieces that differ only in ASCII case.
    """
    # Import lazily so that the other operators run without sentencepiece installed.
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    scores = pd.Series(model.get_score(ids))
    probs = (
        1 / scores.rank(ascending=False)
        if scores.eq(scores.round()).all()
        else np.exp(scores)
    )
    weights: dict[bytes, float] = defaultdict(float)
    for piece, prob in zip(model.id_to_piece(ids), probs, strict=True):
        weights[piece.replace(_WORD_START, " ").encode().lower()] += prob
    return Vocabulary.of(weights)


def word_log_probs(words: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Return each word's natural log probability, including its leading space, marginalised over all segmentations."""
    lattices = (
        _Lattice(words[chunk], vocabulary)
        for chunk in iter_chunk_slices(words, _LATTICE_BYTES)
    )
    return np.concatenate([lattice.forward()[lattice.last] for lattice in lattices])


def expected_piece_counts(
    words: pa.Array, word_counts: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Compute expected piece counts by forward-backward, weighted by `word_counts` and indexed by trie node."""
    counts = np.zeros(len(vocabulary.log_probs))
    for chunk in iter_chunk_slices(words, _LATTICE_BYTES):
        lattice = _Lattice(words[chunk], vocabulary)
        alpha = lattice.forward()
        beta = lattice.backward()
        word_idx = lattice.word_of[lattice.source]
        log_posteriors = (
            alpha[lattice.source]
            + lattice.weight
            + beta[lattice.target]
            - alpha[lattice.last][word_idx]
        )
        counts += np.bincount(
            lattice.piece,
            np.exp(log_posteriors) * word_counts[chunk][word_idx],
            len(counts),
        )
    return counts


class _Lattice:
    """Segmentation lattice with a node per byte boundary, including both word ends, and an edge per piece match."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, lengths = utf8_bytes(words)
        self.last = np.cumsum(lengths + 2) - 1
        self.first = self.last - lengths - 1
        self.word_of = np.repeat(np.arange(len(words)), lengths + 2)
        self.place = np.arange(len(self.word_of)) - self.first[self.word_of]

        next_byte = np.zeros(len(self.word_of), np.int64)
        next_byte[self.first], next_byte[self.last] = ord(" "), np.iinfo(np.int64).min
        next_byte[next_byte == 0] = data

        source = target = np.arange(len(next_byte))
        node = np.zeros_like(source)
        edges = [np.empty((3, 0), np.int64)]
        while len(node):
            node = vocabulary.trie.get_indexer(256 * node + next_byte[target]) + 1
            matched_idx = np.flatnonzero(node)
            source = source[matched_idx]
            target = target[matched_idx] + 1
            node = node[matched_idx]
            terminal_idx = np.flatnonzero(np.isfinite(vocabulary.log_probs[node]))
            edges.append(
                np.stack(
                    [source[terminal_idx], target[terminal_idx], node[terminal_idx]]
                )
            )
        self.source, self.target, self.piece = np.concatenate(edges, axis=1)
        self.weight = vocabulary.log_probs[self.piece]

    def forward(self) -> np.ndarray:
        """Return, for each node, the log of the total probability of all paths from the start of its word."""
        return self._sweep(
            self.first, self.source, self.target, self.place[self.source]
        )

    def backward(self) -> np.ndarray:
        """Return, for each node, the log of the total probability of all paths to the end of its word."""
        return self._sweep(
            self.last,
            self.target,
            self.source,
            self.place.max(initial=0) - self.place[self.target],
        )

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: np.ndarray,
    ) -> np.ndarray:
        order = np.argsort(
            steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
        )
        sources = sources[order]
        targets = targets[order]
        weights = self.weight[order]
        log_probs = np.full(len(self.word_of), -np.inf)
        log_probs[origins] = 0
        for start, end in pairwise([0, *np.cumsum(np.bincount(steps)).tolist()]):
            np.logaddexp.at(
                log_probs,
                targets[start:end],
                log_probs[sources[start:end]] + weights[start:end],
            )
        return log_probs
