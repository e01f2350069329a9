"""Run a streaming query until all available input has been processed."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def process_available(
    stream: DataFrame,
    folder: str,
    save_batch: Callable[[DataFrame, int], None],
    state_partitions: int | None = None,
    output_mode: Literal["update", "append"] = "update",
) -> None:
    """Pass all unprocessed input to `save_batch`, checkpointing offsets and state in `<folder>/progress`.

    A micro-batch contains the new rows or, for an aggregation, the updated groups (in append mode, the groups
    finalized by the watermark). State grows with the feeds, and its partition count is permanently fixed by the first
    run's `state_partitions`. It is stored on disk in RocksDB unless the session configures another provider.
    """
    conf = stream.sparkSession.conf
    conf_overrides = {
        _STATE_STORE_PROVIDER_KEY: conf.get(
            _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
        ),
        _SHUFFLE_PARTITIONS_KEY: state_partitions or conf.get(_SHUFFLE_PARTITIONS_KEY),
    }
    original_conf = {key: conf.get(key, None) for key in conf_overrides}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(save_batch)
        .trigger(availableNow=True)
    )
    try:
        for key, value in conf_overrides.items():
            conf.set(key, value)
        query = writer.start(checkpointLocation=f"{folder}/progress")
    finally:
        # The query copies the session config on start, so it is safe to restore the original values.
        for key, value in original_conf.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)
    try:
        query.awaitTermination()
    finally:
        query.stop()
