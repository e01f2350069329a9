"""Merge-on-read tables that store changes as small delta layers and compact them periodically."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.operators.selection import get_latest_per_key
from epibrief.sources.store import StoredTable, cluster_by_partition
from epibrief.sources.workspace import cached

_METADATA_TYPES = {"is_deleted": "boolean", "serial": "bigint", "layer": "string"}


class LayeredTable:
    """A merge-on-read table with a base layer and delta layers per partition. Reads return the latest row per key.

    Keys must not be null or move between partitions. As with `StoredTable`, writes are atomic and never overwrite
    existing files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: str,
        max_layers: int = 16,
    ):
        storage_schema = ", ".join([schema, *map(" ".join, _METADATA_TYPES.items())])
        self._table = StoredTable(spark, path, storage_schema, partition_by="layer")
        self._keys = list(keys)
        self._partition_by = partition_by
        self._max_layers = max_layers

    def notes(self) -> dict[str, Any]:
        """Return the progress metadata recorded by previous writes."""
        return self._table.notes()

    def partitions(self) -> dict[str, dict[str, int]]:
        """Map each partition value, as a string, to its layer names and row counts, oldest layer first."""
        return self.notes().get("layers", {})

    def read(self) -> DataFrame:
        """Read the current rows. Only delta layers are aggregated; partitions without deltas are just scanned."""
        return (
            self._merged(self.partitions().values())
            .filter("not is_deleted")
            .drop(*_METADATA_TYPES)
        )

    def apply(
        self, changes_df: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Write only the given changes (one row per key) as new layers. Rows with `is_deleted` are tombstones."""
        self._add_layers(changes_df, self.partitions(), notes or {})

    def compact(self, fully: bool = False) -> None:
        """Compact eligible layers, or all layers of every partition if `fully` is set. Table contents are unchanged.

        A partition is fully compacted once its deltas hold at least as many rows as its base layer. Otherwise, if it
        exceeds `max_layers`, it is compacted from the oldest layer that is no larger than all newer layers combined.
        """
        partitions = self.partitions()
        to_compact = {
            value: list(sizes)[0 if fully else self._layers_to_leave(sizes) :]
            for value, sizes in partitions.items()
        }
        to_compact = {
            value: layers for value, layers in to_compact.items() if len(layers) > 1
        }
        if not to_compact:
            return
        for value, layers in to_compact.items():
            partitions[value] = {
                layer: size
                for layer, size in partitions[value].items()
                if layer not in layers
            }
        has_older_layers = (
            F.col(self._partition_by)
            .cast("string")
            .isin([value for value in to_compact if partitions[value]])
        )
        self._add_layers(
            self._merged(to_compact.values()).filter(
                ~F.col("is_deleted") | has_older_layers
            ),
            partitions,
            {},
        )

    def _layers_to_leave(self, layer_sizes: Mapping[str, int]) -> int:
        sizes = list(layer_sizes.values())
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes),
        )
        return (
            min(start, self._max_layers - 1)
            if start == 0 or len(sizes) > self._max_layers
            else len(sizes)
        )

    def _merged(self, partition_layers: Iterable[Iterable[str]]) -> DataFrame:
        bases_without_deltas = []
        bases_with_deltas = []
        delta_layers = []
        for base, *deltas in partition_layers:
            (bases_with_deltas if deltas else bases_without_deltas).append(base)
            delta_layers += deltas
        base_df = self._table.read(only=bases_without_deltas)
        if not delta_layers:
            return base_df
        changes_df = self._table.read(only=delta_layers)
        unchanged_df = self._table.read(only=bases_with_deltas).join(
            changes_df, self._keys, "left_anti"
        )
        return base_df.unionByName(unchanged_df).unionByName(
            get_latest_per_key(changes_df, self._keys, ["serial"])
        )

    def _add_layers(
        self,
        df: DataFrame,
        partitions: dict[str, dict[str, int]],
        notes: Mapping[str, Any],
    ) -> None:
        """Write `df` as a new layer in each affected partition, dropping existing layers not listed in `partitions`."""
        seq_num = self.notes().get("serial", 0) + 1
        partition_col = F.col(self._partition_by).cast("string")
        metadata_cols = {
            "serial": F.lit(seq_num).cast("long"),
            "layer": F.concat(partition_col, F.lit(f"_{seq_num}")),
        }
        with cached(df):
            for value, row_count in df.groupBy(partition_col).count().collect():
                partitions.setdefault(value, {})[f"{value}_{seq_num}"] = row_count
            self._table.write(
                cluster_by_partition(
                    df.withColumns(metadata_cols), "layer"
                ).sortWithinPartitions("layer", *self._keys),
                notes={
                    **notes,
                    "serial": seq_num,
                    "layers": {
                        value: sizes for value, sizes in partitions.items() if sizes
                    },
                },
                replacing=self._table.partitions().keys()
                - set().union(*partitions.values()),
            )
