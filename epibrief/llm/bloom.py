"""A Bloom filter in Spark SQL that prunes non-matching rows before a join's shuffle.

Each value sets a few bits in one 64-bit word (Putze et al., 2007), so a membership test is one array lookup in
generated code. False positives never affect results: rows that pass the filter still go through the exact join.
"""

from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epibrief.functions.columns import ColumnOrName
from epibrief.sources.workspace import checkpoint

_VALUES_PER_WORD = 2
_BITS_PER_VALUE = 5
_MAX_WORDS = 1 << 22
_PAGE_BITS = 12


class BloomFilter:
    """Bloom filter over one column of a materialised DataFrame, using four bytes per value and at most 32 MB.

    The false positive rate is about 1 in 2,000. It rises beyond eight million values, reaching a third at 80 million.
    """

    def __init__(self, df: DataFrame, column: str, max_words: int = _MAX_WORDS):
        self._n_words = min(df.count() // _VALUES_PER_WORD + 1, max_words)
        zeros_df = df.sparkSession.range(self._n_words).select(
            F.col("id").alias("place"), F.lit(0).alias("bits")
        )
        masks_df = zeros_df.union(df.select(self._place(column), _bits(column)))
        words_df = masks_df.groupBy("place").agg(F.bit_or("bits").alias("bits"))
        pages_df = words_df.groupBy(
            F.shiftright("place", _PAGE_BITS).alias("page")
        ).agg(_collect_sorted_bits("place").alias("bits"))
        self._words = checkpoint(
            pages_df.agg(F.flatten(_collect_sorted_bits("page")).alias("bits"))
        )

    def may_hold(self, value: ColumnOrName) -> Column:
        """Test membership: true for all inserted values and false for most others of the same type. Never null."""
        word = F.get(self._words.scalar(), self._place(value).cast("int"))
        return F.bitwise_not(word).bitwiseAND(_bits(value)) == 0

    def _place(self, value: ColumnOrName) -> Column:
        return (
            F.shiftrightunsigned(F.xxhash64(value), 6 * _BITS_PER_VALUE) % self._n_words
        )


def bloom_filter_join(
    left_df: DataFrame, right_df: DataFrame, how: Literal["inner", "left", "left_anti"]
) -> DataFrame:
    """Join to the materialised `right_df` on `key`, shuffling only the rows of `left_df` that may match.

    Left and left anti joins scan `left_df` a second time for the rows that the filter rejects.
    """
    may_match = BloomFilter(right_df, "key").may_hold("key")
    # Force a sort-merge join: similar rows compress so well that Spark could mistake a large table for a small one.
    joined_df = left_df.filter(may_match).join(right_df.hint("merge"), "key", how)
    return (
        joined_df
        if how == "inner"
        else left_df.filter(~may_match).unionByName(joined_df, allowMissingColumns=True)
    )


def deduplicate_by_verdict(df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Return one row per `key` marked `kept` in the materialised `verdicts_df`, which also counts each key's `copies`.

    One Bloom filter holds the dropped or duplicated keys, and a second holds the few kept keys that pass the first.
    Rows that fail the first are kept, rows that then fail the second are dropped, and only the rest are shuffled.
    """
    may_drop = BloomFilter(
        verdicts_df.filter("not kept or copies > 1"), "key"
    ).may_hold("key")
    candidate_keys_df = checkpoint(
        verdicts_df.filter(F.col("kept") & may_drop).select("key")
    )
    deduped_df = df.filter(
        may_drop & BloomFilter(candidate_keys_df, "key").may_hold("key")
    ).dropDuplicates(["key"])
    return df.filter(~may_drop).unionByName(deduped_df.join(candidate_keys_df, "key"))


def _bits(value: ColumnOrName) -> Column:
    """Build the value's bitmask. Each low-order 6-bit group of the hash selects one bit of the word."""
    shifts = (
        F.shiftright(F.xxhash64(value), 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_VALUE)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), shift) for shift in shifts
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def _collect_sorted_bits(order_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, "bits")))["bits"]
