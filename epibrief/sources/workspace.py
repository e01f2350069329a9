"""Checkpoints, scratch tables and caching for intermediate results that remain recoverable after executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Save = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="epibrief-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, or a unique path in the shared directory for a one-off run."""
    return output_dir or f"{get_shared_folder(spark)}/epibrief-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared directory and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    # `toDF` assigns new expression IDs. With the original IDs, Spark can fail to resolve a join back to `df`.
    return df.toDF(*df.columns).checkpoint()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Save]:
    """Yield a function that writes a DataFrame to a temporary Parquet table in the shared directory and reads it back.

    Unlike checkpoints, these tables are compressed, support column pruning and give Spark accurate size statistics.
    Their dedicated subdirectory is deleted on exit, so `checkpoint` any result that must outlive the block.
    """
    scratch_dir = resolve_output_folder(spark, None)
    table_ids = count()

    def save(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/table-{next(table_ids)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield save
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the `with` block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], object]]
) -> list:
    """Run independent steps concurrently and return their results. This uses cores that small stages leave idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
