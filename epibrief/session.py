"""SparkSession setup tuned for these jobs. The jobs also run in any caller-provided session."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

TUNING_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    # One submitter can account for a large share of a feed, so splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads, backfills and micro-batches repeat plans whose generated classes exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A table partitioned by day has hundreds of directories. One task per directory costs more than the listing itself.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a SparkSession, or reuse the active one. Leave `master` unset under spark-submit."""
    conf = (
        SparkConf()
        .setAppName("epibrief")
        .setAll(list({**TUNING_CONFIG, **(options or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()
