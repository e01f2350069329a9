"""Benchmark decontamination using size-partitioned MinHash containment search. Spark SQL only.

An item's containment in a document is the fraction of its shingles that appear in the document. Jaccard similarity is
unsuitable here, since it tends to zero as the document grows. However, each of an item's smallest shingle hashes
appears in the document with a probability equal to the containment, regardless of document length. The index therefore
stores a bottom-k MinHash sketch of every item, and is probed with the documents' hashes.

Items are partitioned by size, in powers of two. A partition's upper bound limits how many shingles of a contained
item can be missing, and its sketches are longer than that limit, so there are no false negatives. Candidates are then
verified against the actual shingles. Items with the same words are deduplicated before the search, so a question
repeated across benchmarks adds no work.

A Bloom filter prefilters each join with the corpus. Shuffle size therefore scales with the matches, and neither the
index nor the matches have to be small enough to broadcast.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epibrief.llm.bloom import BloomFilter, bloom_filter_join
from epibrief.llm.rows import document_key, restore_columns, stash_columns
from epibrief.llm.text import (
    bind,
    extract_normalized_words,
    shingle_hashes,
    shingles,
    sanitized_text,
)
from epibrief.sources.workspace import checkpoint, scratch_tables

# Sketch values stored beyond the maximum that can be missing. Chance matches with fewer hits don't become candidates.
_MIN_SKETCH_HITS = 3
# Candidates are verified in batches of this many shingles, in case a document quotes an entire benchmark.
_SHINGLE_BATCH_SIZE = 20_000


def find_contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Return every (`doc_id`, `item_id`) pair with a `containment` of at least `threshold`.

    `benchmark` has `item_id` and `text`. Words are lowercased runs of letters and digits, so matching ignores
    whitespace and punctuation. An item with fewer than `shingle_words` words is matched as a single phrase.

    Texts are never truncated. A document or item that is null or has no words matches nothing, and an empty table on
    either side returns no pairs. Duplicate rows count once. Ids may be null, and rows that share only their id are
    treated as different documents or items.
    """
    matches = _find_matches(docs, benchmark, threshold, shingle_words).drop("item_id")
    item_id_lookup = _deduplicate_items(benchmark).select(
        F.xxhash64("words").alias("item"), "item_id"
    )
    return matches.join(item_id_lookup, "item").select(
        "key.doc_id", "item_id", "containment"
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Add a `contaminated` flag, the match count `n_items`, and the best match's `item_id` and `containment`.

    Matches are defined as in `find_contained_items`. Ties are broken by the smallest item id, and clean documents have
    a null `item_id` and `containment`. Returns one row per input row, including duplicates, and overwrites existing
    columns with the same names.
    """
    best_item_id = F.min(
        F.struct(-F.col("containment"), F.isnull("item_id"), "item_id")
    )["item_id"].alias("item_id")
    matches_by_doc = checkpoint(
        _find_matches(docs, benchmark, threshold, shingle_words)
        .groupBy("key")
        .agg(
            F.sum("copies").alias("found"),
            best_item_id,
            F.max("containment").alias("containment"),
        )
    )
    joined = bloom_filter_join(
        stash_columns(docs, key=document_key()), matches_by_doc, "left"
    )
    flagged = joined.withColumns(
        {"contaminated": F.isnotnull("found"), "n_items": F.coalesce("found", F.lit(0))}
    )
    return restore_columns(
        flagged, docs, "contaminated", "n_items", "item_id", "containment"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Drop documents that contain a benchmark item (see `find_contained_items`), leaving other rows unchanged."""
    matches = _find_matches(docs, benchmark, threshold, shingle_words).select("key")
    return restore_columns(
        bloom_filter_join(
            stash_columns(docs, key=document_key()), matches, "left_anti"
        ),
        docs,
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return verified (document `key`, `item`) pairs, with each item's number of `copies` and smallest `item_id`."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    min_containment = Fraction(threshold).limit_denominator(10_000)

    with scratch_tables(docs.sparkSession) as save:
        items = save(_partition_items(benchmark, min_containment, shingle_words))
        widths = sorted(
            width for (width,) in items.select("width").distinct().collect()
        ) or [shingle_words]
        texts = docs.select(document_key().alias("key"), sanitized_text().alias("text"))

        def shingle_document(shingle_fn: Callable[[Column, int], Column]) -> Column:
            return bind(
                extract_normalized_words(F.col("text")),
                lambda words: F.concat(*(shingle_fn(words, width) for width in widths)),
            )

        index = save(_build_sketch_index(items, widths))
        candidates = (
            texts.select(
                "key", F.explode(shingle_document(shingle_hashes)).alias("hash")
            )
            .filter(BloomFilter(index, "hash").may_hold("hash"))
            .join(index, "hash")
            .groupBy("key", "item", "min_hits")
            .agg(F.count_distinct("hash").alias("hits"))
            .filter("hits >= min_hits")
        )
        cumulative_shingles = F.sum(F.size("shingles")).over(
            Window.partitionBy("key").orderBy("item")
        )
        candidate_batches = save(
            candidates.join(items, "item")
            .withColumn("portion", F.floor(cumulative_shingles / _SHINGLE_BATCH_SIZE))
            .groupBy("key", "portion")
            .agg(
                F.collect_list(F.struct("item", "item_id", "copies", "shingles")).alias(
                    "wanted"
                )
            )
        )

        missing_shingles = F.array_except(
            F.flatten("wanted.shingles"), shingle_document(shingles)
        )
        items_with_counts = bind(
            missing_shingles,
            lambda missing: F.transform(
                "wanted", lambda item: _with_exact_counts(item, missing)
            ),
        )
        return checkpoint(
            bloom_filter_join(texts, candidate_batches, "inner")
            .select("key", F.inline(items_with_counts))
            .filter(
                F.col("size") - F.col("found")
                <= _max_missing_shingles(F.col("size"), min_containment)
            )
            .select(
                "key",
                "item",
                "item_id",
                "copies",
                (F.col("found") / F.col("size")).alias("containment"),
            )
            .distinct()
        )


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    return (
        benchmark.select(
            "item_id", extract_normalized_words(sanitized_text()).alias("words")
        )
        .distinct()
        .filter(F.size("words") > 0)
    )


def _partition_items(
    benchmark: DataFrame, min_containment: Fraction, shingle_words: int
) -> DataFrame:
    """Compute each item's distinct shingles, its partition's sketch length, and the minimum hits for a candidate."""
    size = F.size("shingles").cast("long")
    upper_bound = F.pow(2, F.length(F.bin(size - 1))).cast("long")
    single_shingle = F.array(F.array_join("words", " "))
    return (
        _deduplicate_items(benchmark)
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"), F.count("words").alias("copies"))
        .select(
            "*",
            F.xxhash64("words").alias("item"),
            F.least(F.size("words"), F.lit(shingle_words)).alias("width"),
            F.when(F.size("words") < shingle_words, single_shingle)
            .otherwise(F.array_distinct(shingles(F.col("words"), shingle_words)))
            .alias("shingles"),
        )
        .withColumn(
            "sketch_length",
            F.least(
                size,
                _max_missing_shingles(upper_bound, min_containment) + _MIN_SKETCH_HITS,
            ),
        )
        .withColumn(
            "min_hits",
            F.col("sketch_length") - _max_missing_shingles(size, min_containment),
        )
    )


def _build_sketch_index(items: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Build an inverted index with one (hash, item, min_hits) row per sketch value.

    Shingles shared by several items, such as a common instruction, rank after an item's unique shingles. This keeps a
    document that quotes the instruction from joining with the entire benchmark.
    """
    item_hashes = F.coalesce(
        *(
            F.when(F.col("width") == width, shingle_hashes(F.col("words"), width))
            for width in widths
        )
    )
    hashes = items.select(
        "item",
        "sketch_length",
        "min_hits",
        F.explode(F.array_distinct(item_hashes)).alias("hash"),
    )
    ranked_hashes = F.sort_array(F.collect_list(F.struct("count", "hash")))["hash"]
    return (
        hashes.join(hashes.groupBy("hash").count().hint("rebalance"), "hash")
        .groupBy("item", "sketch_length", "min_hits")
        .agg(
            F.slice(ranked_hashes, 1, F.col("sketch_length").cast("int")).alias(
                "sketch"
            )
        )
        .select(F.explode("sketch").alias("hash"), "item", "min_hits")
    )


def _max_missing_shingles(size: Column, min_containment: Fraction) -> Column:
    """Return how many shingles can be missing from a contained set of this size, using integer arithmetic."""
    return F.call_function(
        "div",
        size.cast("long") * (min_containment.denominator - min_containment.numerator),
        F.lit(min_containment.denominator),
    )


def _with_exact_counts(item: Column, missing_shingles: Column) -> Column:
    n_matched = F.size(F.array_except(item["shingles"], missing_shingles))
    return (
        item.withField("size", F.size(item["shingles"]))
        .withField("found", n_matched)
        .dropFields("shingles")
    )
