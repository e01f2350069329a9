"""A consolidated quarantine ledger that provides an audit trail for all data rejected during ingestion.

It reuses the ingestion jobs' validation checks, so it stays consistent with their own quarantine tables.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.plans.cases.feed import rejected_cases
from epibrief.plans.ingest.lab_files import quarantined_records, validate_uploads
from epibrief.plans.ingest.workbooks import (
    extract_case_sheet_records,
    find_invalid_care_grids,
)
from epibrief.plans.lab.submissions import get_rejected_submissions
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import (
    DAILY_CASES,
    LAB_FILES,
    LAB_REPORTS,
    SHEET_EXPORTS,
    Feed,
)
from epibrief.sources.store import returns_stored_rows, store
from epibrief.sources.workspace import resolve_output_folder


def to_quarantine_records(feed: Feed, rejects: DataFrame) -> DataFrame:
    """Conform a feed's rejects to the ledger schema. A missing `raw_text` column defaults to the row as JSON."""
    source_id = F.col(next(iter(feed.types))).alias("source_id")
    defaults = {
        "record_no": F.lit(None).cast("int"),
        "raw_text": F.to_json(F.struct(*feed.types)),
    }
    records = rejects.withColumns(
        {name: value for name, value in defaults.items() if name not in rejects.columns}
    )
    return records.select(
        F.lit(feed.name).alias("source"), source_id, "record_no", "reason", "raw_text"
    )


@returns_stored_rows
def quarantine_ledger(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store every rejected row, record and file with its source, rejection reason and raw content.

    `record_no` is the record's position after the file or tab header, and is null for table rows and whole files.
    The returned DataFrame omits `raw_text`.
    """
    exports = SHEET_EXPORTS.read(spark, input_dir)
    reject_dfs = [
        to_quarantine_records(
            LAB_REPORTS,
            get_rejected_submissions(LAB_REPORTS.read(spark, input_dir), settings),
        ),
        to_quarantine_records(
            DAILY_CASES, rejected_cases(DAILY_CASES.read(spark, input_dir))
        ),
        to_quarantine_records(
            LAB_FILES,
            quarantined_records(validate_uploads(LAB_FILES.read(spark, input_dir))),
        ),
        to_quarantine_records(
            SHEET_EXPORTS,
            extract_case_sheet_records(exports).filter("reason is not null"),
        ),
        to_quarantine_records(
            SHEET_EXPORTS,
            find_invalid_care_grids(exports).withColumnRenamed("body", "raw_text"),
        ),
    ]
    ledger = reduce(lambda acc, df: acc.unionByName(df), reject_dfs)
    return store(
        ledger, f"{resolve_output_folder(spark, output_dir)}/quarantine_ledger"
    ).drop("raw_text")
