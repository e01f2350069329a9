"""Ingest case counts and care-home reports from exported tabs of the regional workbooks."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.csv_text import parse_formatted_count
from epibrief.functions.dates import parse_date
from epibrief.plans.cases.feed import MEASURES
from epibrief.sources.feeds import CARE_GRID_HEADERS, CASE_SHEET_HEADERS, SHEET_EXPORTS
from epibrief.sources.sheets import (
    CellRange,
    find_exports_without_range,
    scan_cell_range,
    scan_sheet,
)
from epibrief.sources.store import returns_stored_rows, store
from epibrief.sources.workspace import cached, resolve_output_folder

logger = logging.getLogger(__name__)

# Workbook tabs and cell range that contain the source data.
CASE_TAB = "PT Data"
CARE_TAB = "LTC"
CARE_CELLS = CellRange.parse("B3:M17")

# Sort keys for ordering exported records by recency, most significant first.
RECORD_ORDER = ("exported_at", "export_id", "record_no")


def extract_case_sheet_records(exports: DataFrame) -> DataFrame:
    """Extract all records from the exported case tabs and parse them with `parse_case_records`."""
    case_tabs = exports.filter(F.col("tab_name") == CASE_TAB)
    return parse_case_records(
        scan_sheet(case_tabs, CASE_SHEET_HEADERS, ["export_id", "exported_at"])
    )


def parse_case_records(raw_records: DataFrame) -> DataFrame:
    """Parse the date and numeric case fields. Add a `reason` that is null unless the entity or date is missing."""
    parsed = raw_records.withColumns(
        {
            "report_date": parse_date("report_date"),
            **{
                name: parse_formatted_count(F.col(name))
                for name in ("entity_id", *MEASURES)
            },
        }
    )
    reason = F.when(F.isnull("entity"), "no_entity").when(
        F.isnull("report_date"), "no_date"
    )
    return parsed.withColumn("reason", reason)


def load_case_sheets(exports: DataFrame, folder: str) -> DataFrame:
    """Store and return the valid records from the case tabs, and quarantine the rest."""
    with cached(extract_case_sheet_records(exports)) as records:
        store(records.filter("reason is not null"), f"{folder}/quarantine/case_sheets")
        return store(
            records.filter("reason is null").drop("reason", "raw_text"),
            f"{folder}/case_sheets",
        )


def care_returns(exports: DataFrame) -> DataFrame:
    """Extract the care-home grid rows that have a `code`. Suppressed or annotated counts, such as '<5', become null."""
    metadata_cols = ["export_id", "workbook", "exported_at"]
    records = scan_cell_range(
        _filter_care_tabs(exports), CARE_CELLS, CARE_GRID_HEADERS, metadata_cols
    )
    return records.filter("code is not null").select(
        "export_id",
        F.col("record_no").alias("sheet_row"),
        "workbook",
        "exported_at",
        "code",
        parse_formatted_count(F.col("care_deaths")).alias("care_deaths"),
    )


def find_invalid_care_grids(exports: DataFrame) -> DataFrame:
    """Return the care-home exports that are empty or lack a header, with their `missing_headers` and `reason`."""
    reason = F.when(F.coalesce("body", F.lit("")) == "", "empty").otherwise(
        "bad_header"
    )
    return find_exports_without_range(
        _filter_care_tabs(exports), CARE_CELLS, CARE_GRID_HEADERS
    ).withColumn("reason", reason)


def _filter_care_tabs(exports: DataFrame) -> DataFrame:
    return exports.filter(F.col("tab_name") == CARE_TAB)


@returns_stored_rows
def ingest_case_sheets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the case tab of every exported workbook into a typed table, and quarantine invalid rows."""
    return load_case_sheets(
        SHEET_EXPORTS.read(spark, input_dir), resolve_output_folder(spark, output_dir)
    ).drop("exported_at")


@returns_stored_rows
def ingest_care_grids(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the codes and death counts from every care-home grid, and quarantine grids with missing headers."""
    folder = resolve_output_folder(spark, output_dir)
    exports = SHEET_EXPORTS.read(spark, input_dir)
    quarantine_path = f"{folder}/quarantine/care_grids"
    if reject_count := store(find_invalid_care_grids(exports), quarantine_path).count():
        logger.warning(
            "%d care-home grids lack a required header; they are listed in %s.",
            reject_count,
            quarantine_path,
        )
    return store(care_returns(exports), f"{folder}/care_returns")
