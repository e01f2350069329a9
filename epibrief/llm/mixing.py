"""Weighted source interleaving using proportionate-fair scheduling (Baruah et al., 1996), in pure Spark SQL.

The mix is a sequence of slots holding one block each. Block j of a source with weight w is released at slot
floor(j / w) and is due before slot ceil((j + 1) / w). Released blocks are scheduled earliest deadline first. After t
slots, the block count of every source that is not yet exhausted differs from w * t by less than one.

Weights stay in a DataFrame and scheduling windows use exact integer division, so this guarantee holds for any number
of sources of any size.
"""

import math
from collections.abc import Mapping
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.columns import array_literal
from epibrief.llm.rows import document_key, restore_columns, stash_columns
from epibrief.llm.slots import fill_slots
from epibrief.operators.ordering import add_running_sums
from epibrief.sources.workspace import checkpoint, scratch_tables

# Unnormalised source weights, as a DataFrame of (source, share) or a mapping. In a DataFrame, a null source matches
# rows with a null source. In a mapping, the None key covers those rows and all unlisted sources as one group.
Shares = DataFrame | Mapping[str | None, float]

_SHARE_TYPE = "decimal(25, 9)"
_SHARE_UNITS = 10**9


def schedule_sources(
    docs: DataFrame,
    shares: Shares,
    size: Column | None = None,
    block_size: int = 1,
    max_shortfall: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Add each document's source `weight`, its `block`, that block's `release`, `deadline` and `slot`, and `in_mix`.

    Each source's documents are shuffled using `seed`, concatenated and split into blocks of `block_size`. `size` gives
    the document size, such as a token count, and defaults to 1. A document belongs to the block containing its start
    `offset` within the source. A source is exhausted at the deadline of its last block, and the mix ends once the
    combined weight of exhausted sources exceeds `max_shortfall`. Remaining sources keep their original rates, which
    leaves some slots empty. Documents past the end are still assigned slots, but `in_mix` is false.

    Shares are rounded to nine decimal places. Sources without documents are excluded before shares are normalised to
    weights. Documents without a positive share get null results and are excluded from the mix. Null or negative sizes
    are treated as 0, and `text` is only used to identify documents. Deadline ties are broken by mapping order, or by
    source name with nulls last. Rows are deduplicated on `doc_id`, `text` and `source`. Existing columns with the same
    names as the output columns are overwritten.
    """
    schedule = _build_schedule(
        docs,
        shares,
        F.lit(1) if size is None else size,
        block_size,
        max_shortfall,
        seed,
    )
    scheduled_docs = _deduplicate_documents(docs).join(
        schedule.hint("merge"), "key", "left"
    )
    scheduled_docs = scheduled_docs.withColumn(
        "in_mix", F.col("in_mix").eqNullSafe(True)
    )
    return restore_columns(
        scheduled_docs,
        docs,
        "weight",
        "offset",
        "block",
        "release",
        "deadline",
        "slot",
        "in_mix",
    )


def mix_sources(
    docs: DataFrame, shares: Shares, max_shortfall: float = 0.01, seed: int = 0
) -> DataFrame:
    """Return the documents selected by `schedule_sources`, one per block, in slot order and with the input schema."""
    slots = (
        _build_schedule(docs, shares, F.lit(1), 1, max_shortfall, seed)
        .filter("in_mix")
        .select("key", "slot")
    )
    return restore_columns(
        _deduplicate_documents(docs).join(slots.hint("merge"), "key").sort("slot"), docs
    )


def compute_tempered_shares(
    docs: DataFrame, exponent: float = 0.5, undamped_fraction: float = 0.1
) -> DataFrame:
    """Return (source, share) rows that downsample large sources in proportion to size ** `exponent`, never upsampling.

    A share is the number of documents the source contributes to the mix. The smallest sources, which together hold
    `undamped_fraction` of the documents, are included in full, since upweighting them would only exhaust them early.
    Rows with a null source are treated as a single source, and duplicate rows are counted once.
    """
    counts = checkpoint(
        docs.select("source", document_key("source"))
        .distinct()
        .groupBy("source")
        .count()
    )
    # Safe to collect: n documents give at most sqrt(2 n) distinct source sizes, regardless of the number of sources.
    totals = dict(sorted(counts.groupBy("count").agg(F.sum("count")).collect()))
    cumulative = zip(totals, accumulate(totals.values()), strict=True)
    target = undamped_fraction * sum(totals.values())
    max_undamped_size = next(
        (size for size, n_docs in cumulative if n_docs >= target), 0
    )
    damping = F.least(max_undamped_size / F.col("count"), F.lit(1)) ** (1 - exponent)
    return counts.select("source", (F.col("count") * damping).alias("share"))


def _build_schedule(
    docs: DataFrame,
    shares: Shares,
    size: Column,
    block_size: int,
    max_shortfall: float,
    seed: int,
) -> DataFrame:
    """Compute the scheduling columns for each document key."""
    if block_size < 1:
        raise ValueError("block_size must be at least 1.")
    queue_id, queues = _build_queues(docs.sparkSession, shares)
    sizes = docs.select(
        document_key("source"), queue_id, F.greatest(size.cast("long"), F.lit(0))
    )
    sizes = (
        sizes.toDF("key", "queue", "size")
        .groupBy("key", "queue")
        .agg(F.max("size").alias("size"))
    )

    with scratch_tables(docs.sparkSession) as save:
        with_sort_key = sizes.filter("queue is not null").withColumn(
            "draw", F.xxhash64("key", F.lit(seed))
        )
        doc_offsets = save(
            add_running_sums(
                with_sort_key, ["queue"], ["draw", "key"], {"reach": F.col("size")}
            )
            .selectExpr(
                "key",
                "queue",
                "reach - size as offset",
                "reach - least(size, 1) as last",
            )
            .selectExpr(
                "key",
                "queue",
                "offset",
                f"offset div {block_size} as block",
                f"last div {block_size} as last",
            )
        )
        block_counts = doc_offsets.groupBy("queue").agg(
            (F.max("last") + 1).alias("n_blocks")
        )
        queues = save(block_counts.join(queues, "queue"))
        total_share = queues.agg(F.sum("share")).first()[0] or Decimal(1)
        end_slot = _find_shortfall_slot(queues, total_share, max_shortfall)

        windows = _generate_blocks(queues).select(
            "queue",
            "block",
            (F.col("share").cast("double") / total_share).alias("weight"),
            F.call_function("div", F.col("block") * total_share, "share").alias(
                "release"
            ),
            _compute_deadline(F.col("block") + 1, total_share).alias("deadline"),
        )
        slots = fill_slots(windows, ["deadline", "queue"], save)
        # Force a sort-merge join: sequential numbers compress so well that Spark would otherwise broadcast a table
        # with one row per document.
        schedule = doc_offsets.drop("last").join(
            slots.hint("merge"), ["queue", "block"]
        )
        return checkpoint(
            schedule.drop("queue").withColumn("in_mix", F.col("slot") < end_slot)
        )


def _build_queues(spark: SparkSession, shares: Shares) -> tuple[Column, DataFrame]:
    """Return a document's queue ID expression and a DataFrame of (queue, share) with shares scaled to integers.

    Queue IDs sort in tie-breaking order.
    """
    source = F.col("source").cast("string")
    if isinstance(shares, DataFrame):
        queue_id = F.coalesce(F.concat(F.lit("named "), source), F.lit("unnamed"))
        queues = shares.select(queue_id, "share")
    else:
        if not all(0 <= share < math.inf for share in shares.values()):
            raise ValueError("shares must be numbers from 0.")
        queue_ids = {name: index for index, name in enumerate(shares)}
        default_queue_id = F.lit(queue_ids.pop(None, None)).cast("int")
        queue_lookup = F.map_from_arrays(
            array_literal(queue_ids, "string"), array_literal(queue_ids.values(), "int")
        )
        queue_id = F.coalesce(F.try_element_at(queue_lookup, source), default_queue_id)
        queues = spark.range(1).select(
            F.posexplode(array_literal(shares.values(), _SHARE_TYPE))
        )
    units = (F.col("share").cast(_SHARE_TYPE) * _SHARE_UNITS).cast("decimal(25, 0)")
    return queue_id, queues.toDF("queue", "share").groupBy("queue").agg(
        F.max(units).alias("share")
    ).filter("share > 0")


def _generate_blocks(queues: DataFrame) -> DataFrame:
    """Generate one row per `block` of each queue, exploding in chunks to spread large queues across tasks."""
    n_partitions = int(queues.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    step = F.ceil(F.sqrt("n_blocks"))
    chunks = queues.withColumn(
        "first", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1, step))
    )
    block_ids = F.sequence("first", F.least(F.col("first") + step, "n_blocks") - 1)
    return chunks.repartition(n_partitions, "queue", "first").withColumn(
        "block", F.explode(block_ids)
    )


def _compute_deadline(n_blocks: Column, total_share: Decimal) -> Column:
    """Return the deadline for a source's first `n_blocks` blocks: ceil(n_blocks * total_share / share)."""
    return F.call_function("div", n_blocks * total_share + F.col("share") - 1, "share")


def _find_shortfall_slot(
    queues: DataFrame, total_share: Decimal, max_shortfall: float
) -> float:
    """Return the first slot at which the combined weight of exhausted sources exceeds `max_shortfall`."""
    ends = queues.groupBy(
        _compute_deadline(F.col("n_blocks"), total_share).alias("end")
    ).agg(F.sum("share").alias("lost"))
    shortfall_limit = Decimal(int(total_share * Decimal(str(max_shortfall))))
    earliest = ends.sort("end").first()
    if earliest and earliest.lost <= shortfall_limit:
        running_totals = add_running_sums(
            ends.withColumn("all", F.lit(0)), ["all"], ["end"], {"lost": F.col("lost")}
        )
        earliest = (
            running_totals.filter(F.col("lost") > shortfall_limit).sort("end").first()
        )
    return earliest.end if earliest else math.inf


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return stash_columns(docs, key=document_key("source")).dropDuplicates(["key"])
