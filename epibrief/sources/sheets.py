"""Header-based readers for spreadsheet tabs exported as CSV text, one tab per row in the `body` column.

Both readers return one row per sheet row, with the export's `keep` columns, `record_no`, `raw_text` and the requested
columns as strings. Headers must match exactly, and the leftmost duplicate is used. Missing and empty cells are null.
"""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epibrief.functions.columns import without_inlining
from epibrief.functions.csv_text import skip_header, csv_fields, split_csv_records


class CellRange(NamedTuple):
    """A rectangular cell range whose first row is the header. Row and column numbers are 1-based."""

    first_column: int
    first_row: int
    last_column: int
    last_row: int

    @classmethod
    def parse(cls, notation: str) -> "CellRange":
        """Parse a range in A1 notation, such as 'B3:M17'."""
        match = re.fullmatch(r"([A-Z]+)([1-9]\d*):([A-Z]+)([1-9]\d*)", notation.upper())
        cell_range = match and cls(
            _column_number(match[1]),
            int(match[2]),
            _column_number(match[3]),
            int(match[4]),
        )
        if (
            not cell_range
            or cell_range.last_column < cell_range.first_column
            or cell_range.last_row < cell_range.first_row
        ):
            raise ValueError(f"Not a cell range: {notation!r}")
        return cell_range


def scan_sheet(
    exports_df: DataFrame, headers: Mapping[str, str], keep: Sequence[str]
) -> DataFrame:
    """Read entire tabs, skipping empty lines. `record_no` starts at 1 for the first record after the header."""
    indexed_df = exports_df.withColumn("records", split_csv_records("body")).withColumn(
        "indexes",
        _field_indexes(csv_fields(F.get("records", 0)), headers, first_column=1),
    )
    return _extract_columns(indexed_df, skip_header("records"), 1, headers, keep)


def scan_cell_range(
    exports_df: DataFrame,
    cell_range: CellRange,
    headers: Mapping[str, str],
    keep: Sequence[str],
) -> DataFrame:
    """Read a cell range from each tab where it contains all requested headers. `record_no` is the sheet row number."""
    indexed_df = _locate_range(exports_df, cell_range, headers)
    rows = F.slice(
        "records", cell_range.first_row + 1, cell_range.last_row - cell_range.first_row
    )
    return _extract_columns(
        indexed_df,
        F.when(_has_all_headers(), rows),
        cell_range.first_row + 1,
        headers,
        keep,
    )


def find_exports_without_range(
    exports_df: DataFrame, cell_range: CellRange, headers: Mapping[str, str]
) -> DataFrame:
    """Return the exports that `scan_cell_range` skips, each with its `missing_headers`."""
    missing = F.filter(
        F.lit(list(headers.values())), lambda _, i: F.isnull(F.get("indexes", i))
    )
    invalid_df = _locate_range(exports_df, cell_range, headers).filter(
        ~_has_all_headers()
    )
    return invalid_df.select(*exports_df.columns, missing.alias("missing_headers"))


def _locate_range(
    exports_df: DataFrame, cell_range: CellRange, headers: Mapping[str, str]
) -> DataFrame:
    header_row = csv_fields(F.get("records", cell_range.first_row - 1))
    actual_headers = F.slice(
        header_row,
        cell_range.first_column,
        cell_range.last_column - cell_range.first_column + 1,
    )
    return exports_df.withColumn(
        "records", split_csv_records("body", keep_empty_lines=True)
    ).withColumn(
        "indexes", _field_indexes(actual_headers, headers, cell_range.first_column)
    )


def _field_indexes(
    actual_headers: Column, headers: Mapping[str, str], first_column: int
) -> Column:
    """Return each requested header's 0-based field index in the full record, or null if it is missing."""
    positions = F.transform(
        F.lit(list(headers.values())),
        lambda header: F.array_position(actual_headers, header),
    )
    return F.transform(
        positions,
        lambda position: F.when(
            position > 0, position.cast("int") + (first_column - 2)
        ),
    )


def _has_all_headers() -> Column:
    return F.forall("indexes", F.isnotnull)


def _extract_columns(
    indexed_df: DataFrame,
    records: Column,
    first_record_no: int,
    headers: Mapping[str, str],
    keep: Sequence[str],
) -> DataFrame:
    cells = (F.get("fields", F.get("indexes", i)) for i in range(len(headers)))
    return (
        indexed_df.select(
            *keep, "indexes", F.posexplode(records).alias("index", "record")
        )
        .withColumn("fields", without_inlining(csv_fields("record")))
        .select(
            *keep,
            (F.col("index") + first_record_no).alias("record_no"),
            F.col("record").alias("raw_text"),
            *(
                F.nullif(cell, F.lit("")).alias(name)
                for name, cell in zip(headers, cells, strict=True)
            ),
        )
    )


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
