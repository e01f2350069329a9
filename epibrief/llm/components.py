"""Fully distributed connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epibrief.sources.workspace import Save


def connected_components(edges: DataFrame, save: Save) -> DataFrame:
    """Assign each `node` in the (source, target) edges a `label`: the representative node of its component.

    Each iteration merges every node into the target with the lowest hash among its edges. Star graphs whose edges
    point to the centre contract in one iteration, and the expected iteration count is logarithmic in the graph size.
    """
    mappings = []
    for iteration in count():
        endpoints_df = edges.select(
            F.explode(F.array("source", "target")).alias("node"), "target"
        )
        target_rank = F.struct(F.xxhash64("target", F.lit(iteration)), "target")
        mappings.append(
            save(
                endpoints_df.groupBy("node").agg(
                    F.min(target_rank)["target"].alias("label")
                )
            )
        )

        contracted_df = relabel(
            relabel(edges, "source", mappings[-1]), "target", mappings[-1]
        ).filter("source != target")
        ranks = (
            F.struct(
                F.xxhash64(column, F.lit(iteration + 1)), F.col(column).alias("node")
            )
            for column in ("source", "target")
        )
        sorted_nodes = F.sort_array(F.array(*ranks))["node"]
        edges = save(
            contracted_df.select(
                sorted_nodes[1].alias("source"), sorted_nodes[0].alias("target")
            ).distinct()
        )
        if edges.isEmpty():
            break

    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        labels_df = relabel(mapping_df, "label", labels_df)
    return save(labels_df) if mappings else labels_df


def relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace each value in `column` that matches a `node` in `labels_df` with that node's `label`."""
    lookup_df = labels_df.select(
        F.col("node").alias(column), F.col("label").alias("new_label")
    )
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, F.coalesce("new_label", column))
        .select(df.columns)
    )
