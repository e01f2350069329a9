"""Embedding compression by product quantization (Jégou et al., 2011), trained with dual-tree k-means (Lloyd).

Each vector is split into equal-length subvectors, and each subvector is encoded as the index of the nearest centroid in
its subspace's codebook. Training builds one tree per batch and subspace up front and checkpoints it to shared storage.
In each iteration, tasks traverse these trees against a tree of centroids, and Spark aggregates the totals per centroid.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, fields, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epibrief.llm.dual_tree import BoxTree, compute_centroid_totals, nearest_entries
from epibrief.llm.rows import with_struct_fields
from epibrief.llm.tokens import as_list_array, as_numpy, utf8_bytes
from epibrief.llm.vectors import (
    as_matrix,
    vector_bounds,
    has_valid_embedding,
    quantize_embedding,
)
from epibrief.sources.workspace import checkpoint

_TREE_ARRAYS = [field.name for field in fields(BoxTree)]
_TREE_MATRICES = ("points", "low", "high", "sums")


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids in units of 1 / `scale`. `entries` is indexed by (subspace, centroid, component)."""

    entries: np.ndarray
    scale: int

    def digest(self) -> str:
        """Return the SHA-256 of the comma-joined components. Codes are comparable only if their digests match."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Split quantized vectors into subvectors, indexed by (subspace, row, component)."""
        n_subspaces, _, width = self.entries.shape
        return (
            as_matrix(vectors, n_subspaces * width)
            .reshape(-1, n_subspaces, width)
            .swapaxes(0, 1)
        )


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    n_iterations: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Train a codebook for each of `parts` subspaces on all (vec_id, embedding) rows, without shuffling vectors.

    Each component x is quantized to floor(scale * x). Centroids are initialized from the rows with the smallest ids,
    nulls last. Each iteration sets a centroid to the floored mean of its cluster, or keeps it if the cluster is empty.

    Null vectors and vectors with a null or non-finite component are ignored. Vectors are zero-padded to the smallest
    common length divisible by `parts`. Rows are not deduplicated, and ties on id are broken by vector. With fewer rows
    than `entries`, each codebook has one centroid per row, or none for empty input. Raises ValueError if components
    are large enough for a distance to overflow.
    """
    if parts < 1 or not 1 <= entries <= 256:
        raise ValueError("parts must be at least 1, and entries from 1 to 256.")
    quantized = vectors.filter(has_valid_embedding()).select(
        "vec_id", quantize_embedding(scale).alias("vector")
    )
    n_dims, max_component = quantized.agg(*vector_bounds("vector")).first()
    width = -(-n_dims // parts)
    if max_component > _max_safe_component(parts * width):
        raise ValueError("At this scale, squared distances would not fit in 64 bits.")

    codebooks = Codebooks(np.zeros((parts, 0, width), np.int64), scale)
    seed_rows = (
        quantized.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).toArrow()
    )
    codebooks = replace(codebooks, entries=codebooks.cut(seed_rows["vector"]))
    if not len(seed_rows):
        return codebooks

    trees = checkpoint(_build_trees(quantized, codebooks))
    for _ in range(n_iterations):
        counts, sums = np.split(
            _aggregate_centroid_totals(trees, codebooks), [1], axis=2
        )
        codebooks = replace(
            codebooks,
            entries=np.where(counts > 0, sums // counts.clip(min=1), codebooks.entries),
        )
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add a binary `code` (one byte per subspace) and `error`, the quantized vector's squared reconstruction error.

    Ties resolve to the lowest centroid index. Rows without a valid embedding are dropped; all others are preserved,
    including duplicates. Existing `code` and `error` columns are overwritten. Fails if a vector has more dimensions
    than the codebooks or components large enough for a distance to overflow. Does not shuffle.
    """
    n_subspaces, n_centroids, width = codebooks.entries.shape

    @F.arrow_udf("struct<code: binary, error: long>")
    def encode_batch(batch: pa.Array) -> pa.Array:
        if (
            not n_centroids
            or as_numpy(batch.value_lengths()).max() > n_subspaces * width
        ):
            raise ValueError("The codebooks were not made for vectors of this length.")
        subvectors = codebooks.cut(batch)
        if np.abs(subvectors, dtype=float).max() > _max_safe_component(
            n_subspaces * width
        ):
            raise ValueError(
                "At this scale, squared distances would not fit in 64 bits."
            )
        trees = map(BoxTree.over_points, subvectors), map(
            BoxTree.over_entries, codebooks.entries
        )
        codes = np.array(list(map(nearest_entries, *trees)))
        errors = (
            (subvectors - codebooks.entries[np.arange(n_subspaces)[:, None], codes])
            ** 2
        ).sum(axis=(0, 2))
        packed = pa.Array.from_buffers(
            pa.binary(n_subspaces),
            len(batch),
            [None, pa.py_buffer(np.uint8(codes.T).tobytes())],
        )
        return pa.StructArray.from_arrays(
            [packed.cast(pa.binary()), errors], ["code", "error"]
        )

    return with_struct_fields(
        vectors.filter(has_valid_embedding()),
        encode_batch(quantize_embedding(codebooks.scale)),
    )


def decoded(code: Column, codebooks: Codebooks) -> Column:
    """Reconstruct a vector from its code, using the midpoint of each quantization bin. Null codes return null."""
    n_subspaces = len(codebooks.entries)

    @F.arrow_udf("array<double>")
    def decode_batch(codes: pa.Array) -> pa.Array:
        centroid_ids = utf8_bytes(codes.fill_null(bytes(n_subspaces)))[0].reshape(
            -1, n_subspaces
        )
        quantized = codebooks.entries[np.arange(n_subspaces), centroid_ids].reshape(
            len(codes), -1
        )
        return as_list_array((quantized + 0.5) / codebooks.scale)

    return F.when(F.isnotnull(code), decode_batch(code))


def _max_safe_component(n_dims: int) -> float:
    return ((1 << 62) / n_dims) ** 0.5 / 2


def _build_trees(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Build a tree for each batch and subspace (`part`), and return one row of serialized arrays per tree."""

    def build_partition_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for subspace, tree in enumerate(
                map(BoxTree.over_points, codebooks.cut(batch["vector"]))
            ):
                yield pa.record_batch(
                    {"part": [subspace]}
                    | {name: [data.tobytes()] for name, data in vars(tree).items()}
                )

    schema = ", ".join(["part long", *(f"{name} binary" for name in _TREE_ARRAYS)])
    return vectors.select("vector").mapInArrow(build_partition_trees, schema)


def _deserialize_tree(row: dict, width: int) -> BoxTree:
    arrays = {name: np.frombuffer(row[name], np.int64) for name in _TREE_ARRAYS}
    return BoxTree(
        **arrays | {name: arrays[name].reshape(-1, width) for name in _TREE_MATRICES}
    )


def _aggregate_centroid_totals(trees: DataFrame, codebooks: Codebooks) -> np.ndarray:
    """Return the count, then the sum, of assigned subvectors by subspace and centroid. Pre-aggregates per partition."""
    n_subspaces, n_centroids, width = codebooks.entries.shape
    shape = (n_subspaces, n_centroids, 1 + width)
    centroid_trees = list(map(BoxTree.over_entries, codebooks.entries))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for row in (row for batch in batches for row in batch.to_pylist()):
            totals[row["part"]] += compute_centroid_totals(
                _deserialize_tree(row, width), centroid_trees[row["part"]], n_centroids
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "value": totals[totals != 0]}
        )

    aggregated = (
        trees.mapInArrow(aggregate_partition, "cell long, value long")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.flat[as_numpy(aggregated[0])] = as_numpy(aggregated[1])
    return totals
