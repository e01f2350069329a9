"""Reshape between long format for computation and wide format for presentation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def unpivot_numbered(
    df: DataFrame, id_columns: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot to one (measure_no, measure, amount) row per input row and measure, keeping null amounts."""
    stack_args = (
        f"{idx}, '{name}', `{name}`" for idx, name in enumerate(measures, start=1)
    )
    return df.selectExpr(
        *id_columns,
        f"stack({len(measures)}, {', '.join(stack_args)}) as (measure_no, measure, amount)",
    )


def map_to_columns(
    df: DataFrame, id_columns: Sequence[str], map_column: str, headers: Sequence[str]
) -> DataFrame:
    """Expand a map keyed by 1-based header index into one column per header. Missing keys become null.

    Unlike a pivot, this needs no shuffle, so row order is preserved.
    """
    values = (
        f"try_element_at({map_column}, {idx})" for idx in range(1, len(headers) + 1)
    )
    return df.selectExpr(*id_columns, *values).toDF(*id_columns, *headers)


def select_with_headers(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Select the mapped columns in mapping order and rename them to their display headers."""
    return df.select(*headers).toDF(*headers.values())
