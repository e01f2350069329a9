"""Join types that Spark lacks, and joins that handle skewed keys.

Entity lookups have no broadcast hint anywhere in this package: those tables grow with the number of
areas, so Spark broadcasts them while they are small enough and falls back to a shuffle join otherwise.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epibrief.functions.columns import array_literal
from epibrief.functions.numbers import count_rows

# Any other key accounts for at most about 1 percent of the rows. It is not salted, but Spark can still split it.
_MAX_HOT_KEYS = 100
_MAX_BROADCAST_BYTES = 32 << 20
# Maximum number of 64-bit words in the Bloom filter. Each key sets three bits in a single word.
_FILTER_WORDS = 1 << 20


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_day: str,
    right_day: str,
    aggregates: Mapping[str, Column],
    same_day: bool = True,
) -> DataFrame:
    """Add `aggregates` to each left row, computed over the right rows with the same key up to its day.

    `max_by(value, right_day)` gives the latest value and `sum(value)` the running total; any aggregate that ignores
    nulls works. With `same_day=False` only earlier days count. Both sides must be panels that share no column except
    the join key. They are unioned into one timeline per key, which avoids a many-to-many join.
    """
    merged = left.withColumn("_is_left", F.lit(True)).unionByName(
        right, allowMissingColumns=True
    )
    side_order = (
        F.asc_nulls_first("_is_left") if same_day else F.asc_nulls_last("_is_left")
    )
    window = Window.partitionBy(key).orderBy(
        F.coalesce(left_day, right_day), side_order
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        merged.withColumns(
            {
                name: aggregate.over(running_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter("_is_left")
        .select(*left.columns, *aggregates)
    )


def salted_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: Literal["inner", "left"]
) -> DataFrame:
    """Equi-join with salting, spreading each hot key of `df` across tasks in proportion to its frequency.

    One extra pass detects hot keys with a fixed-size sketch, and only their matching rows in `other` are
    replicated. Use this where AQE skew handling falls short: it measures compressed bytes, which hides large numbers
    of identical rows, and it skips joins whose output partitioning the next operator could reuse.
    """
    key_hash = F.xxhash64(*keys)
    hot_keys = _find_hot_keys(df, key_hash)
    salt_counts = F.map_from_arrays(
        array_literal(hot_keys, "bigint"), array_literal(hot_keys.values(), "int")
    )
    num_salts = F.coalesce(F.try_element_at(salt_counts, key_hash), F.lit(1))
    salted = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated = other.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Measure a materialized table and add a broadcast hint if it is at most 32 MB.

    Larger tables are shuffled, as is every table when automatic broadcast joins are disabled.
    """
    if not _is_broadcast_enabled(df):
        return df
    (total_bytes,) = df.agg(F.sum(F.lit(row_bytes))).first()
    return F.broadcast(df) if (total_bytes or 0) <= _MAX_BROADCAST_BYTES else df


def side_by_side(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join any number of DataFrames in a single shuffle.

    Each must have at most one row per key, and they must share no other column.
    """
    unioned = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    values = (
        F.first(name, ignorenulls=True).alias(name)
        for name in unioned.columns
        if name not in keys
    )
    return unioned.groupBy(*keys).agg(*values)


def join_lookups(
    df: DataFrame, lookups: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left-join lookup tables with at most one row per key, keeping AQE skew join optimization available.

    Spark applies it only to a single join whose sides both come directly from a shuffle. The lookups are therefore
    combined first, then rebalanced to discard the partitioning that the join would otherwise reuse.
    """
    combined = side_by_side(lookups, keys) if len(lookups) > 1 else lookups[0]
    return df.join(combined.hint("rebalance"), list(keys), "left")


def find_unmatched_rows(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `other`: an anti join that is safe to use after an aggregation.

    Spark pushes a native anti join below the aggregation if it expects to broadcast `other`. If that proves too large,
    the raw rows are shuffled by key, and all rows of a hot key land in one task. A lookup join is not pushed down.
    """
    other_keys = other.select(*keys).distinct().withColumn("_is_present", F.lit(True))
    return (
        join_lookups(df, [other_keys], keys)
        .filter("_is_present is null")
        .select(df.columns)
    )


def split_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose key may be in `other` and rows whose key definitely is not.

    Only the first part needs an exact join. Key comparison is null-safe. The keys are broadcast as a Bloom filter of
    bounded size, whose false positive rate rises as it fills. If automatic broadcast joins are disabled, all rows go to
    the first part.
    """
    if not _is_broadcast_enabled(df):
        return df, df.limit(0)
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in keys)
    )
    word_idx = key_hash.bitwiseAND(_FILTER_WORDS - 1)
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = other.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom_filter), word_idx == F.col("_word"), "left")
    may_match = F.zeroifnull("_bits").bitwiseAND(mask) == mask
    return probed.filter(may_match).select(df.columns), probed.filter(
        ~may_match
    ).select(df.columns)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row. No other column is shuffled."""
    return (
        df.groupBy(*keys)
        .agg(count_rows().alias("_rows"))
        .filter("_rows > 1")
        .select(*keys)
    )


def _is_broadcast_enabled(df: DataFrame) -> bool:
    return not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def _find_hot_keys(df: DataFrame, key: Column) -> dict[int, int]:
    """Map the most frequent keys that exceed half a shuffle partition to their salt count, one per half partition."""
    top_keys = F.call_function(
        "approx_top_k", key, F.lit(_MAX_HOT_KEYS), F.lit(3 * _MAX_HOT_KEYS)
    )
    total, candidates = df.agg(count_rows(), top_keys).first()
    max_salts = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return {
        item: math.ceil(count * max_salts / total)
        for item, count in candidates
        if count * max_salts > total
    }
