"""Incremental upserts into the stored case table from workbook exports that overlap and restate each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.dates import month_start
from epibrief.operators.selection import get_latest_per_key, filter_newer_rows
from epibrief.plans.cases.feed import MEASURES, dated_cases
from epibrief.plans.ingest.workbooks import RECORD_ORDER, load_case_sheets
from epibrief.sources.derived import has_loaded, read_with_digest
from epibrief.sources.feeds import DAILY_CASES, SHEET_EXPORTS
from epibrief.sources.store import StoredTable, returns_stored_rows
from epibrief.sources.workspace import resolve_output_folder

_KEYS = ["entity", "report_date"]
# Lineage columns identify the source export record or feed row. Nulls sort first, so exports supersede the feed.
_LINEAGE_TYPES = dict(
    zip(
        (*RECORD_ORDER, "row_id"),
        ("timestamp_ntz", "bigint", "int", "bigint"),
        strict=True,
    )
)


class CaseTable:
    """Case table with one row per entity and day, partitioned by month so merges don't rewrite older months.

    Each row stores its lineage, so an older export that is loaded late cannot overwrite newer data.
    """

    def __init__(self, spark: SparkSession, path: str):
        types = {
            "entity": "string",
            "report_date": "date",
            **_LINEAGE_TYPES,
            **dict.fromkeys(MEASURES, "bigint"),
        }
        schema = ", ".join(f"{name} {data_type}" for name, data_type in types.items())
        self._table = StoredTable(
            spark, path, f"{schema}, month date", partition_by="month"
        )

    def seed(self, cases: DataFrame, digest: int | None = None) -> None:
        """Upsert the case feed, skipping the read if `digest` matches the previous load.

        The sheet is maintained manually, so a row corrected in place overwrites its stored version.
        """
        if not has_loaded(self._table, digest):
            latest = _to_table_schema(
                get_latest_per_key(dated_cases(cases), _KEYS, ["row_id"])
            )
            changes = filter_newer_rows(
                latest, self._table.read(), _KEYS, list(_LINEAGE_TYPES), or_equal=True
            )
            self._table.upsert(changes, _KEYS, notes={"feed_digest": digest})

    def merge(self, records: DataFrame) -> None:
        """Upsert parsed sheet records. Idempotent and independent of load order."""
        changes = _to_table_schema(get_latest_per_key(records, _KEYS, RECORD_ORDER))
        self._table.upsert(changes, _KEYS, newest_by=list(_LINEAGE_TYPES))

    def read(self) -> DataFrame:
        """Return the current metrics. `export_id` is null for feed rows that no export has replaced."""
        return self._table.read().select(*_KEYS, "export_id", *MEASURES)


def _to_table_schema(df: DataFrame) -> DataFrame:
    null_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in _LINEAGE_TYPES.items()
        if name not in df.columns
    }
    month = month_start("report_date").alias("month")
    return df.withColumns(null_columns).select(
        *_KEYS, *_LINEAGE_TYPES, *MEASURES, month
    )


@returns_stored_rows
def merge_case_exports(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the exported case sheets into the stored case table, seeding it from the case feed on the first run."""
    folder = resolve_output_folder(spark, output_dir)
    table = CaseTable(spark, f"{folder}/case_days")
    table.seed(*read_with_digest(spark, DAILY_CASES, input_dir))
    table.merge(load_case_sheets(SHEET_EXPORTS.read(spark, input_dir), folder))
    return table.read()
