"""Helpers for building document keys and passing input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key(*extra_cols: str) -> Column:
    """Build a compact, non-null join key from `doc_id` and a hash of `text` and any `extra_cols`.

    Joins on this key stay correct and avoid skew when ids are null or duplicated. Its type survives a Parquet round
    trip, so such joins need no cast and can reuse an existing partitioning by the key.
    """
    return F.struct("doc_id", F.xxhash64("text", *extra_cols)).cast(
        "struct<doc_id: bigint, content: bigint>"
    )


def unit_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1), so task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def stash_columns(docs: DataFrame, **temp_cols: Column) -> DataFrame:
    """Add `temp_cols` and rename the input columns to positional placeholders to avoid name collisions."""
    stashed_names = (_stashed_column_name(index) for index in range(len(docs.columns)))
    return docs.select("*", *temp_cols.values()).toDF(*stashed_names, *temp_cols)


def restore_columns(
    stashed_df: DataFrame, docs: DataFrame, *output_cols: str
) -> DataFrame:
    """Undo `stash_columns`: select the columns of `docs`, then `output_cols`, which replace any with the same names."""
    replaced = {name.lower() for name in output_cols}
    input_cols = (
        F.col(_stashed_column_name(index)).alias(name)
        for index, name in enumerate(docs.columns)
        if name.lower() not in replaced
    )
    return stashed_df.select(*input_cols, *output_cols)


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting existing columns with the same names."""
    df = stash_columns(docs, result=struct_col)
    return restore_columns(
        df.select("*", "result.*"), docs, *df.schema["result"].dataType.names
    )


def _stashed_column_name(index: int) -> str:
    return f"_column_{index}"
