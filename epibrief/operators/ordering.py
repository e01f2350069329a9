"""Distributed row numbers, running sums and forward fill for data too large to sort in a single task.

A plain window sends a whole group, or the whole table, to one task. Here the rows are instead range-partitioned into
evenly sized blocks, and each block derives its starting value from one summary row per preceding block. The
blocks are checkpointed, so summaries and rows stay consistent even if executors are lost in between.

All sorts are ascending with nulls last. The order of ties is undefined.

Spark sizes blocks by compressed bytes, so it would coalesce large numbers of identical rows into one. For data with
that kind of skew, pass the number of `partitions` to balance the blocks by row count.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epibrief.functions.columns import ColumnOrName, array_literal
from epibrief.functions.numbers import count_rows
from epibrief.sources.workspace import checkpoint

_ORIGIN_COL = "_origin"
_BLOCK_COL = "_block"
_ROW_COL = "_row"
# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROW_MASK = (1 << 33) - 1


def storage_order_key(df: DataFrame) -> Column:
    """Return a sort key for on-disk row order: by file name, then by position in the file.

    Spark itself schedules files largest first. Rows that don't come from a single scan fall back to partition order.
    """
    partition_order = F.monotonically_increasing_id()
    file_order = F.struct(
        F.input_file_name(), F.input_file_block_start(), partition_order
    )
    try:
        df.select(file_order)
    except AnalysisException:
        return partition_order
    return file_order


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add a global row number starting at 1. The rows are checkpointed in that order, so writing needs no extra sort."""
    blocks = _sort_into_blocks(df, order_by, partitions)
    sizes = (
        summary.get("size", 0)
        for summary in _collect_block_aggregates(blocks, count_rows().alias("size"))
    )
    return blocks.withColumn(
        name,
        _lookup_block_value(accumulate(sizes, initial=1), "bigint") + F.col(_ROW_COL),
    ).drop(_BLOCK_COL, _ROW_COL)


def add_running_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
    partitions: int | None = None,
) -> DataFrame:
    """Add a column for each entry in `amounts` with its running sum within the group, including the current row.

    Null amounts count as zero. Group keys must not be null.
    """
    with_amounts = df.withColumns(
        {name: F.coalesce(amount, F.lit(0)) for name, amount in amounts.items()}
    )
    blocks = _sort_into_blocks(with_amounts, [*group_by, *order_by], partitions)
    partition_keys = [_BLOCK_COL, *group_by]

    subtotals = blocks.groupBy(*partition_keys).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    preceding_blocks = (
        Window.partitionBy(*group_by)
        .orderBy(_BLOCK_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a block's first group can have rows in preceding blocks, so at most one row per block is broadcast.
    block_offsets = subtotals.select(
        *partition_keys,
        *(
            F.sum(name).over(preceding_blocks).alias(f"_carried_{name}")
            for name in amounts
        ),
    ).dropna()

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(_ROW_COL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.sum(name).over(running_window)
        + F.coalesce(f"_carried_{name}", F.lit(0))
        for name in amounts
    }
    return (
        blocks.join(F.broadcast(block_offsets), partition_keys, "left")
        .withColumns(sums)
        .select(with_amounts.columns)
    )


def fill_down(
    df: DataFrame, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls in `columns` across the whole table with the last non-null value, if any."""
    blocks = _sort_into_blocks(df, order_by)
    summaries = _collect_block_aggregates(
        blocks,
        *(
            F.max_by(name, F.when(F.isnotnull(name), F.col(_ROW_COL))).alias(name)
            for name in columns
        ),
    )
    running_window = (
        Window.partitionBy(_BLOCK_COL)
        .orderBy(_ROW_COL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def fill_column(name: str) -> Column:
        last_values = [None, *(summary.get(name) for summary in summaries)]
        initial_values = accumulate(
            last_values, lambda acc, value: acc if value is None else value
        )
        return F.coalesce(
            F.last(name, ignorenulls=True).over(running_window),
            _lookup_block_value(initial_values, dict(df.dtypes)[name]),
        )

    return blocks.withColumns({name: fill_column(name) for name in columns}).drop(
        _BLOCK_COL, _ROW_COL
    )


def _sort_into_blocks(
    df: DataFrame, order_by: Sequence[ColumnOrName], partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort the rows. Ties are broken by input partition, so even a hot sort key is split."""
    keys = [*map(F.asc_nulls_last, order_by), _ORIGIN_COL]
    tagged = df.withColumn(_ORIGIN_COL, F.spark_partition_id())
    ordered = (
        tagged.repartitionByRange(partitions, *keys).sortWithinPartitions(keys)
        if partitions
        else tagged.sort(keys)
    )
    position_columns = {
        _BLOCK_COL: F.spark_partition_id(),
        _ROW_COL: F.monotonically_increasing_id().bitwiseAND(_ROW_MASK),
    }
    return checkpoint(ordered.drop(_ORIGIN_COL).withColumns(position_columns))


def _collect_block_aggregates(blocks: DataFrame, *aggregates: Column) -> list[dict]:
    """Collect each block's aggregates to the driver, in order. A block is a partition, so the result is small."""
    by_block = {
        row[_BLOCK_COL]: row.asDict()
        for row in blocks.groupBy(_BLOCK_COL).agg(*aggregates).collect()
    }
    return [by_block.get(block, {}) for block in range(max(by_block, default=-1) + 1)]


def _lookup_block_value(values: Iterable, data_type: str) -> Column:
    return F.get(array_literal(values, data_type), F.col(_BLOCK_COL))
