"""Resolve chains of source-to-target links by pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epibrief.sources.workspace import checkpoint


def resolve_chains(links: DataFrame, source: str, target: str) -> DataFrame:
    """Return the final `target` of each `source` and the number of `hops` to reach it.

    Sources must be unique. Both results are null for a chain that leads into a cycle. Each iteration merges two
    consecutive links into one, so a chain of n links takes about log2(n) iterations. While any acyclic chain is
    unresolved, the next iteration resolves at least one; so once an iteration resolves none, only cycles remain.
    """
    paths = links.select(
        source,
        target,
        F.lit(1).cast("bigint").alias("hops"),
        F.lit(False).alias("ended"),
    )
    prev_unresolved_count = None
    while True:
        paths = checkpoint(_jump_pointers(paths, source, target))
        unresolved_count = paths.filter(~F.col("ended")).count()
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count
    return paths.select(
        source,
        *(F.when(F.col("ended"), F.col(name)).alias(name) for name in (target, "hops")),
    )


def _jump_pointers(paths: DataFrame, source: str, target: str) -> DataFrame:
    successors = paths.select(
        F.col(source).alias(target), F.struct(target, "hops", "ended").alias("onward")
    )
    return paths.join(successors, target, "left").select(
        source,
        F.coalesce(f"onward.{target}", target).alias(target),
        (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
        F.coalesce("onward.ended", F.lit(True)).alias("ended"),
    )
