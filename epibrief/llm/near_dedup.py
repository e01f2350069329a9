"""Near-duplicate document grouping using min-max hash LSH and exact similarity verification.

Documents with identical shingle sets are deduplicated first. The remaining sets are candidates if they share an LSH
bucket (the key of one band). Only the connected components are needed, not every edge, so all-pairs comparison within
a bucket can be avoided:

- Large buckets are split by prefix filtering: two similar sets must share one of their rarest shingles.
- Each member is compared with its bucket's centre, and verified edges are merged into connected components.
- A bucket is resolved once all its members are in one component. Unresolved buckets get new centres as long as each
  iteration resolves a large enough fraction of the remaining pairs, so the iteration count is logarithmic in the
  number of pairs.
- Any remaining cross-component pairs are compared exhaustively.

None of these steps reduces recall, and a large group of near-duplicates costs about one comparison per document.
Comparisons are batched into tiles, and no pair is compared twice.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epibrief.functions.numbers import count_rows
from epibrief.llm.bloom import BloomFilter, deduplicate_by_verdict
from epibrief.llm.components import connected_components, relabel
from epibrief.llm.minmax_hash import Banding, shingle_hashes, sketch
from epibrief.llm.rows import document_key, restore_columns, stash_columns
from epibrief.llm.set_tiles import (
    TileComparator,
    get_block_id,
    assign_sets_to_tiles,
    assign_node_ids,
)
from epibrief.llm.text import text_for_udf
from epibrief.operators.joins import salted_join
from epibrief.sources.workspace import Save, checkpoint, scratch_tables

# Above this bucket size, pruning candidate pairs is cheaper than comparing them.
_LARGE_BUCKET_THRESHOLD = 16
# Shingles per block. Small blocks balance the load best when each set is compared against only a few of them.
# Otherwise, large blocks limit how often its text is replicated. Block size does not affect the results.
_SMALL_BLOCK, _LARGE_BLOCK = 1 << 14, 1 << 17
_BLOCK_VISIT_THRESHOLD = 8
# Stop choosing new centres when an iteration leaves more than this fraction of the pairs unresolved.
_SLOW_PROGRESS_RATIO = 0.75


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Group near-duplicate documents, adding `n_shingles`, `component_id` and `kept` to every row.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least `threshold`. `component_id`
    is the smallest `doc_id` in the connected component, and `kept` flags that document. There are no false positives,
    and a pair exactly at the threshold is missed with probability at most `miss_rate`.

    Texts are never truncated. A text that is null or has no words has an empty shingle set and matches nothing. Rows
    with the same `doc_id` and `text` are treated as one document and get the same results; rows that share only the ID
    are distinct documents. Null IDs sort last. Existing columns with the same names as the output columns are
    overwritten.
    """
    groups = _compute_groups(docs, threshold, shingle_words, miss_rate)
    return restore_columns(
        stash_columns(docs, key=document_key()).join(groups, "key"),
        docs,
        "n_shingles",
        "component_id",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return one row per document that `group_near_duplicates` flags as `kept`, with the input columns unchanged."""
    groups = _compute_groups(docs, threshold, shingle_words, miss_rate)
    return restore_columns(
        deduplicate_by_verdict(stash_columns(docs, key=document_key()), groups), docs
    )


def _compute_groups(
    docs: DataFrame, threshold: float, shingle_words: int, miss_rate: float
) -> DataFrame:
    """Compute `copies`, `n_shingles`, `component_id` and `kept` for each document key."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    texts = docs.select(document_key().alias("key"), text_for_udf(docs).alias("text"))
    sketch_col = sketch(
        F.col("text"), shingle_words, Banding.for_threshold(threshold, miss_rate)
    )
    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]

    with scratch_tables(docs.sparkSession) as save:
        sketches = save(
            texts.select("key", sketch_col.alias("sketch")).select("key", "sketch.*")
        )
        distinct_sets = save(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(
                min_key.alias("key"),
                F.first("n_shingles").alias("size"),
                F.first("buckets").alias("buckets"),
            )
        )
        candidates = save(_find_candidates(distinct_sets, save))
        prefiltered_texts = texts.filter(
            BloomFilter(candidates, "key").may_hold("key")
        ).dropDuplicates(["key"])
        candidate_texts = save(
            prefiltered_texts.join(candidates, "key").select(
                "node", "home.crowd", "text"
            )
        )

        groups = candidates.select("key", F.col("node").alias("component"))
        linker = _BucketLinker(
            candidate_texts,
            Fraction(threshold).limit_denominator(10_000),
            shingle_words,
            save,
        )
        for mapping in linker.merges(
            candidates.select("node", "size", F.inline("buckets"))
        ):
            groups = relabel(groups, "component", mapping)
        groups = save(groups)
        canonical_keys = groups.join(
            save(groups.groupBy("component").agg(min_key.alias("leader"))), "component"
        )
        canonical_key = F.coalesce("leader", "key")
        key_by_digest = distinct_sets.join(canonical_keys, "key", "left").select(
            "digest", canonical_key.alias("leader")
        )

        distinct_docs = save(
            sketches.groupBy("key", "n_shingles", "digest").agg(
                count_rows().alias("copies")
            )
        )
        outputs = (
            canonical_key["doc_id"].alias("component_id"),
            (canonical_key == F.col("key")).alias("kept"),
        )
        return checkpoint(
            salted_join(distinct_docs, key_by_digest, ["digest"], "left").select(
                "key", "copies", "n_shingles", *outputs
            )
        )


def _find_candidates(shingle_sets: DataFrame, save: Save) -> DataFrame:
    """Return the sets that share LSH `buckets` with others. `crowd` is the bucket size, `home` a set's largest bucket."""
    members = shingle_sets.select(F.explode("buckets").alias("bucket"), "key", "size")
    shared_buckets = save(
        members.groupBy("bucket").agg(count_rows().alias("crowd")).filter("crowd > 1")
    )
    matched = members.filter(
        BloomFilter(shared_buckets, "bucket").may_hold("bucket")
    ).join(shared_buckets, "bucket")
    candidates = save(
        matched.groupBy("key", "size").agg(
            F.collect_list(F.struct("crowd", "bucket")).alias("buckets")
        )
    )
    return assign_node_ids(
        candidates.withColumn("home", F.array_max("buckets")), ["home", "key"]
    )


@dataclass(frozen=True)
class _BucketLinker:
    """Resolves buckets into connected components by comparing their members' `texts` (node, crowd, text).

    A member is a row of (bucket, node, size, shareable, in_crowd, component). Its bucket only needs to find edges whose
    overlap is at most `shareable` shingles, and can skip pairs where both members are `in_crowd`, since prefix
    filtering covers those.
    """

    texts: DataFrame
    threshold: Fraction
    shingle_words: int
    save: Save

    def merges(self, lsh_members: DataFrame) -> list[DataFrame]:
        """Return (node, label) DataFrames that, applied in order, map each node to its connected component."""
        members = self._with_crowds_split(lsh_members).withColumn(
            "component", F.col("node")
        )
        comparator = TileComparator(self.threshold, self.shingle_words)
        mappings = []
        rejected = lsh_members.sparkSession.range(0).selectExpr(
            "id as node", "id as pivot"
        )
        stalled = False
        prev_n_pairs = math.inf
        while True:
            pending = self.save(_find_unresolved_members(members))
            n_members, n_pairs, blocks_per_set = pending.agg(
                count_rows(), F.sum("outsiders"), _estimate_blocks_per_set()
            ).first()
            if not n_members:
                return mappings
            is_slow = n_pairs > _SLOW_PROGRESS_RATIO * prev_n_pairs
            prev_n_pairs = n_pairs
            if (
                is_last := stalled
                or is_slow
                or bool(mappings)
                and n_pairs <= _LARGE_BUCKET_THRESHOLD * n_members
            ):
                edges = self.save(
                    comparator.forest(
                        self._seats(
                            pending,
                            pending.filter("is_outsider"),
                            rejected,
                            _LARGE_BLOCK,
                        )
                    )
                )
            else:
                block_size = (
                    _SMALL_BLOCK
                    if blocks_per_set <= _BLOCK_VISIT_THRESHOLD
                    else _LARGE_BLOCK
                )
                pairs = self.save(
                    comparator.pairs(
                        self._seats(
                            pending,
                            pending.filter("node = centre"),
                            rejected,
                            block_size,
                        )
                    )
                )
                edges = pairs.filter("is_link").select("source", "target")
                rejected = rejected.union(
                    pairs.filter("not is_link").select("node", "pivot")
                )
            stalled = edges.isEmpty()
            members = pending.filter("node != centre").select(members.columns)
            if not stalled:
                mappings.append(connected_components(edges, self.save))
                members = relabel(members, "component", mappings[-1])
            if is_last:
                return mappings

    def _with_crowds_split(self, lsh_members: DataFrame) -> DataFrame:
        """Split large buckets by prefix filtering, with one bucket per prefix shingle (Xiao et al., 2008).

        Under a global shingle order, two sets have no overlap before their first shared shingle. A set therefore only
        needs buckets for shingles followed by enough others to reach the threshold. Shingles are ordered rarest first,
        so the edits that distinguish a near-duplicate come first.
        """
        small_buckets = lsh_members.filter(
            F.col("crowd") <= _LARGE_BUCKET_THRESHOLD
        ).selectExpr("bucket", "node", "size", "size as shareable")
        large_bucket_texts = self.texts.filter(F.col("crowd") > _LARGE_BUCKET_THRESHOLD)
        if large_bucket_texts.isEmpty():
            return small_buckets.withColumn("in_crowd", F.lit(False))

        hashes = shingle_hashes(F.col("text"), self.shingle_words).alias("hashes")
        shingle_sets = self.save(
            large_bucket_texts.select("node", hashes).withColumn(
                "size", F.size("hashes")
            )
        )
        shingles = shingle_sets.select(
            "node", "size", F.explode("hashes").alias("bucket")
        )
        shared_shingles = (
            shingles.groupBy("bucket")
            .count()
            .filter("count > 1")
            .hint("rebalance")
            .hint("merge")
        )
        rarest_first = F.sort_array(F.collect_list(F.struct("count", "bucket")))[
            "bucket"
        ].alias("shared")
        members = self.save(
            shingles.join(shared_shingles, "bucket")
            .groupBy("node", "size")
            .agg(rarest_first, F.count("bucket").alias("n_shared"))
            .select(
                "node",
                "size",
                "n_shared",
                F.posexplode("shared").alias("place", "bucket"),
            )
            .selectExpr("bucket", "node", "size", "n_shared - place as shareable")
            .filter(self._is_similar(F.col("shareable"), F.col("size")))
        )
        min_sizes = (
            members.groupBy("bucket")
            .agg(F.min("size").alias("smallest"))
            .hint("rebalance")
        )
        min_union_size = (
            F.col("size") + F.greatest("smallest", "shareable") - F.col("shareable")
        )
        candidates = members.join(min_sizes, "bucket").filter(
            self._is_similar(F.col("shareable"), min_union_size)
        )
        flagged = small_buckets.join(
            shingle_sets.select("node", F.lit(True).alias("in_crowd")), "node", "left"
        )
        return self.save(
            flagged.unionByName(
                candidates.drop("smallest"), allowMissingColumns=True
            ).fillna(False)
        )

    def _seats(
        self,
        members: DataFrame,
        pivots: DataFrame,
        rejected: DataFrame,
        block_size: int,
    ) -> DataFrame:
        """Assign members to tiles, pairing each with the blocks that hold a candidate pivot from one of its buckets."""
        block_id = get_block_id("node", block_size)
        block_stats = pivots.groupBy("bucket", block_id.alias("other")).agg(
            F.max("shareable").alias("most_shareable"),
            F.min("size").alias("least_size"),
            F.min(F.col("size") - F.col("shareable")).alias("least_own"),
            F.bool_and("in_crowd").alias("all_in_crowd"),
            F.when(F.min("component") == F.max("component"), F.min("component")).alias(
                "only_component"
            ),
        )
        max_overlap = F.least("shareable", "most_shareable")
        probes = self.save(
            members.join(block_stats.hint("rebalance"), "bucket")
            .filter("not (component <=> only_component or in_crowd and all_in_crowd)")
            .filter(
                self._is_similar(
                    max_overlap,
                    F.col("size")
                    + F.greatest(F.col("least_size") - max_overlap, "least_own"),
                )
            )
            .select("bucket", "node", "size", "component", "other")
        )
        block_pairs = probes.select(
            "bucket", F.col("other").alias("block"), block_id.alias("other")
        ).distinct()
        matched_pivots = pivots.withColumn("block", block_id).join(
            block_pairs, ["bucket", "block"]
        )
        tile_assignments = assign_sets_to_tiles(probes, matched_pivots, block_size)
        rejected_pivots = rejected.groupBy("node").agg(
            F.collect_list("pivot").alias("tried")
        )
        return self.save(tile_assignments.join(rejected_pivots, "node", "left")).join(
            self.texts, "node"
        )

    def _is_similar(self, intersection: Column, union: Column) -> Column:
        return (
            intersection.cast("long") * self.threshold.denominator
            >= union.cast("long") * self.threshold.numerator
        )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    A bucket's `centre` is the member that minimises `size - shareable`. `outsiders` counts the members outside the
    bucket's largest component; every unresolved pair includes at least one of them.
    """
    sort_key = F.struct(F.col("size") - F.col("shareable"), "node")
    components = members.groupBy("bucket", "component").agg(
        F.count("node").alias("n"), F.min(sort_key).alias("best")
    )
    bucket_stats = components.groupBy("bucket").agg(
        F.min("best")["node"].alias("centre"),
        F.max(F.struct("n", "component"))["component"].alias("largest"),
        (F.sum("n") - F.max("n")).alias("outsiders"),
    )
    return members.join(
        bucket_stats.filter("outsiders > 0").hint("rebalance"), "bucket"
    ).selectExpr(
        *members.columns, "centre", "outsiders", "component != largest as is_outsider"
    )


def _estimate_blocks_per_set() -> Column:
    """Return an aggregate expression estimating the mean number of small blocks that hold a set's bucket centres."""
    node_block_hash = F.xxhash64("node", get_block_id("centre", _SMALL_BLOCK))
    return F.try_divide(
        F.approx_count_distinct(node_block_hash), F.approx_count_distinct("node")
    )
