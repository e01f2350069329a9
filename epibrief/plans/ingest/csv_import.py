"""Build the brief's input feeds from CSV exports, for teams that have no Parquet tables yet.

The source folder contains five CSV files, or folders of such files:

- `lab_reports.csv`: the lab system's export of all submissions.
- `daily_cases.csv`: the case tab of the workbook.
- `care_deaths.csv`: the current care-home tab of each workbook, as a grid starting at cell A1.
- `population.csv` and `entities.csv`: reference tables whose headers match the feeds' column names.

Files in a folder are concatenated in file name order. Invalid records are quarantined individually, so a malformed
quote affects only its own record. All files in a folder must share one layout, because schema drift in an export
should fail the import. For files from multiple senders, `mixed_layouts` parses each file using its own header.
Pass a `dialect` for files that don't use comma delimiters, decimal points and UTF-8.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.columns import without_inlining
from epibrief.functions.csv_text import parse_formatted_count
from epibrief.plans.ingest.lab_files import parse_lab_records
from epibrief.plans.ingest.workbooks import CARE_CELLS, parse_case_records
from epibrief.sources.dialects import AUTO, DEFAULT_DIALECT, Dialect
from epibrief.sources.feeds import (
    CARE_DEATHS,
    CARE_GRID_HEADERS,
    CASE_SHEET_HEADERS,
    DAILY_CASES,
    ENTITIES,
    LAB_CSV_HEADERS,
    LAB_REPORTS,
    POPULATION,
    Feed,
    SchemaMismatch,
)
from epibrief.sources.files import read_csv_columns, read_documents
from epibrief.sources.sheets import find_exports_without_range, scan_cell_range

logger = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    """A feed's valid `rows`, and its `rejects` with `record_no`, `reason`, `raw_text`, `file` and `record_in_file`."""

    rows: DataFrame
    rejects: DataFrame


def read_lab_csv(
    spark: SparkSession,
    path: str,
    mixed_layouts: bool = False,
    dialect: Dialect = DEFAULT_DIALECT,
) -> ValidationResult:
    """Read the lab feed from CSV, including notes if present. Each record's number becomes its `submission_id`.

    As with uploads, records must have valid quoting, the same field count as the header, and unformatted numbers.
    """
    raw_records = read_csv_columns(
        spark, path, LAB_CSV_HEADERS, ["note"], mixed_layouts, dialect
    )
    records = parse_lab_records(
        _normalize_numbers(raw_records, LAB_REPORTS, dialect), F.col("fault")
    )
    return _split_rejects(
        records.withColumn("submission_id", F.col("record_no")), LAB_REPORTS
    )


def read_case_csv(
    spark: SparkSession,
    path: str,
    mixed_layouts: bool = False,
    dialect: Dialect = DEFAULT_DIALECT,
) -> ValidationResult:
    """Read the case feed from CSV. Later rows and files get higher IDs, so they supersede earlier ones.

    With `mixed_layouts`, only the entity and date columns are required. Missing columns are filled with nulls.
    """
    optional_cols = (
        CASE_SHEET_HEADERS.keys() - {"entity", "report_date"} if mixed_layouts else ()
    )
    raw_records = read_csv_columns(
        spark, path, CASE_SHEET_HEADERS, optional_cols, mixed_layouts, dialect
    )
    records = parse_case_records(_normalize_numbers(raw_records, DAILY_CASES, dialect))
    records = records.withColumns(
        {"row_id": F.col("record_no"), "dated_at": F.col("report_date")}
    )
    return _split_rejects(records.withColumn("reason", F.col("fault")), DAILY_CASES)


def read_care_csv(
    spark: SparkSession, path: str, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Read the current care-home report from exported grids. Raise `SchemaMismatch` if any grid lacks a header."""
    grids = read_documents(spark, path, dialect).withColumn(
        "delimiter", dialect.delimiter_of(F.col("body"))
    )
    grids = grids.withColumn("body", _swap_delimiter_and_comma("body"))
    if (
        invalid_file := find_exports_without_range(grids, CARE_CELLS, CARE_GRID_HEADERS)
        .drop("body")
        .first()
    ):
        raise SchemaMismatch(
            f"{invalid_file.file_name} lacks the headers {invalid_file.missing_headers}"
        )
    records = scan_cell_range(
        grids, CARE_CELLS, CARE_GRID_HEADERS, keep=["delimiter"]
    ).filter("code is not null")
    records = records.withColumns(
        {name: _swap_delimiter_and_comma(name) for name in CARE_GRID_HEADERS}
    )
    records = _normalize_numbers(records, CARE_DEATHS, dialect)
    return CARE_DEATHS.conform(
        records.withColumn("care_deaths", parse_formatted_count(F.col("care_deaths")))
    )


def read_list_csv(
    spark: SparkSession, path: str, feed: Feed, dialect: Dialect = DEFAULT_DIALECT
) -> ValidationResult:
    """Read a manually maintained list whose headers are the feed's column names. Allows thousands separators."""
    per_file_headers = dialect.delimiter == AUTO
    raw_records = read_csv_columns(
        spark, path, {name: name for name in feed.types}, (), per_file_headers, dialect
    )
    if per_file_headers and (
        invalid_file := raw_records.filter("fault = 'bad_header'")
        .select("file")
        .first()
    ):
        raise SchemaMismatch(
            f"{invalid_file.file} lacks some of the headers {list(feed.types)}"
        )
    raw_records = _normalize_numbers(raw_records, feed, dialect)
    parsed_counts = {
        name: parse_formatted_count(F.col(name))
        for name, data_type in feed.types.items()
        if data_type == "bigint"
    }
    records = raw_records.dropna(how="all", subset=[*feed.types, "fault"]).withColumns(
        parsed_counts
    )
    return _split_rejects(records.withColumn("reason", F.col("fault")), feed)


def import_csv_feeds(
    spark: SparkSession,
    csv_dir: str,
    feed_dir: str,
    mixed_layouts: bool = False,
    dialect: Dialect = DEFAULT_DIALECT,
) -> None:
    """Write the brief's five feeds and their `quarantine/` tables to `feed_dir`. They must not already exist."""

    def get_csv_path(feed: Feed) -> str:
        return f"{csv_dir}/{feed.name}.csv"

    # Validate the headers of every source before writing any output.
    care_deaths = read_care_csv(spark, get_csv_path(CARE_DEATHS), dialect)
    results_by_feed = {
        POPULATION: read_list_csv(spark, get_csv_path(POPULATION), POPULATION, dialect),
        ENTITIES: read_list_csv(spark, get_csv_path(ENTITIES), ENTITIES, dialect),
        DAILY_CASES: read_case_csv(
            spark, get_csv_path(DAILY_CASES), mixed_layouts, dialect
        ),
        LAB_REPORTS: read_lab_csv(
            spark, get_csv_path(LAB_REPORTS), mixed_layouts, dialect
        ),
    }
    care_deaths.write.parquet(CARE_DEATHS.path(feed_dir))
    for feed, (valid_rows, rejects) in results_by_feed.items():
        quarantine_path = f"{feed_dir}/quarantine/{feed.name}"
        rejects.write.parquet(quarantine_path)
        valid_rows.write.parquet(feed.path(feed_dir))
        logger.info("Wrote %s", feed.path(feed_dir))
        if reject_count := spark.read.parquet(quarantine_path).count():
            logger.warning(
                "%d records were rejected; they are listed in %s.",
                reject_count,
                quarantine_path,
            )


def _normalize_numbers(
    raw_records: DataFrame, feed: Feed, dialect: Dialect
) -> DataFrame:
    numeric_cols = [
        name
        for name in raw_records.columns
        if feed.types.get(name) in ("bigint", "double")
    ]
    return raw_records.withColumns(
        {name: dialect.number_text(F.col(name)) for name in numeric_cols}
    )


def _swap_delimiter_and_comma(text_col: str) -> Column:
    """Swap delimiters and commas to make a grid comma-delimited. Reapply to a parsed cell to restore its text."""
    return F.call_function(
        "translate",
        text_col,
        F.concat("delimiter", F.lit(",")),
        F.concat(F.lit(","), "delimiter"),
    )


def _split_rejects(records: DataFrame, feed: Feed) -> ValidationResult:
    records = records.withColumn("reason", without_inlining(F.col("reason")))
    rejects = records.filter("reason is not null").select(
        "record_no", "reason", "raw_text", "file", "record_in_file"
    )
    return ValidationResult(feed.conform(records.filter("reason is null")), rejects)
