"""Ingest uploaded lab CSV files, validating each record so that one bad line doesn't fail the whole upload."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.columns import without_inlining
from epibrief.functions.csv_text import (
    skip_header,
    csv_fields,
    split_csv_records,
    missing_as_null,
    try_cast_text,
    strip_bom,
)
from epibrief.functions.names import clean_name_array
from epibrief.functions.numbers import count_rows
from epibrief.operators.joins import join_lookups
from epibrief.sources.feeds import LAB_CSV_HEADERS, LAB_FILES, LAB_REPORTS
from epibrief.sources.store import returns_stored_rows, store
from epibrief.sources.workspace import cached, checkpoint, resolve_output_folder


def validate_uploads(files: DataFrame) -> DataFrame:
    """Return one typed row per data record, or one row with a null `record_no` for a file that yields none.

    `status` is file-level: 'empty', 'bad_header' or 'loaded'. For a rejected file or record, `reason` gives
    the cause and `raw_text` holds the original content. Both are null for valid rows.
    """
    status = (
        F.when(F.coalesce(F.array_size("records"), F.lit(0)) == 0, "empty")
        .when(_is_expected_header(F.get("records", 0)), "loaded")
        .otherwise("bad_header")
    )
    is_loaded = F.col("status") == "loaded"
    records = (
        files.withColumn("records", _split_upload_records())
        .withColumn("status", status)
        .select(
            "file_id",
            "status",
            "records",
            F.when(~is_loaded, F.col("body")).alias("rejected_body"),
        )
        .select(
            "*",
            F.posexplode_outer(F.when(is_loaded, skip_header("records"))).alias(
                "index", "record"
            ),
        )
        .withColumns(
            {
                "record_no": F.col("index") + 1,
                "fields": without_inlining(csv_fields("record")),
            }
        )
        .withColumns(
            {name: F.get("fields", index) for index, name in enumerate(LAB_CSV_HEADERS)}
        )
    )
    reject_reason = F.when(~is_loaded, F.col("status")).when(
        F.array_size("fields") != len(LAB_CSV_HEADERS), "field_count"
    )
    raw_text = F.when(F.isnotnull("reason"), F.coalesce("record", "rejected_body"))
    return parse_lab_records(records, reject_reason).select(
        "file_id",
        "status",
        "record_no",
        "reason",
        raw_text.alias("raw_text"),
        *LAB_CSV_HEADERS,
    )


def parse_lab_records(raw_records: DataFrame, reject_reason: Column) -> DataFrame:
    """Cast the numeric lab fields. Set `reason` to `reject_reason` if non-null, or to 'bad_number' if a cast fails."""
    normalized_cols = {name: missing_as_null(F.col(name)) for name in LAB_CSV_HEADERS}
    typed_cols = {
        name: f"_typed_{name}" for name in ("tests", "positives", "percent_positive")
    }
    for name, typed_col in typed_cols.items():
        reject_reason = F.coalesce(
            reject_reason, F.when(F.isnotnull(name) & F.isnull(typed_col), "bad_number")
        )
    return (
        raw_records.withColumns(normalized_cols)
        .withColumns(
            {
                typed_col: try_cast_text(F.col(name), LAB_REPORTS.types[name])
                for name, typed_col in typed_cols.items()
            }
        )
        .withColumns(
            {
                **{name: F.col(typed_col) for name, typed_col in typed_cols.items()},
                "reason": reject_reason,
            }
        )
        .drop(*typed_cols.values())
    )


def accepted_records(screened: DataFrame, *also: str) -> DataFrame:
    """Return the typed submissions that passed validation, with `file_id` and any columns in `also`."""
    return screened.filter("record_no is not null and reason is null").select(
        "file_id", *also, *LAB_CSV_HEADERS
    )


def quarantined_records(screened: DataFrame) -> DataFrame:
    """Return the files and records that failed validation."""
    return screened.filter("reason is not null").select(
        "file_id", "record_no", "reason", "raw_text"
    )


def file_outcomes(screened: DataFrame) -> DataFrame:
    """Return each file's status with its accepted and rejected record counts."""
    is_record = F.isnotnull("record_no")
    return screened.groupBy("file_id", "status").agg(
        F.count_if(is_record & F.isnull("reason")).alias("accepted"),
        F.count_if(is_record & F.isnotnull("reason")).alias("rejected"),
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find exact duplicates of an earlier file, identified by `first_file_id`. Shuffles digests, not file contents."""
    digest = F.sha2("body", 256).alias("digest")
    digests = checkpoint(
        files.filter("body is not null").select(
            "file_id", "file_name", "received_at", digest
        )
    )
    first_file_id = F.min_by("file_id", F.struct("received_at", "file_id")).alias(
        "first_file_id"
    )
    matched = join_lookups(
        digests, [digests.groupBy("digest").agg(first_file_id)], ["digest"]
    )
    return matched.filter("file_id != first_file_id").drop("digest")


def count_header_usage(files: DataFrame) -> DataFrame:
    """Count files by header and column position, including each header's unique snake_case name."""
    layouts = (
        files.groupBy(F.get(_split_upload_records(), 0).alias("header"))
        .agg(count_rows().alias("files"))
        .withColumn("raw_header", F.coalesce(csv_fields("header"), F.array()))
        .withColumn("clean_name", clean_name_array("raw_header"))
    )
    return (
        layouts.select("files", F.posexplode(F.arrays_zip("raw_header", "clean_name")))
        .groupBy(
            (F.col("pos") + 1).alias("column_no"), "col.raw_header", "col.clean_name"
        )
        .agg(F.sum("files").alias("files"))
    )


def _split_upload_records() -> Column:
    return split_csv_records(strip_bom("body"))


def _is_expected_header(record: Column) -> Column:
    """Check the header by comparing only lowercased letters, since export tools differ in case, dots and padding."""
    normalized_headers = F.transform(
        csv_fields(record),
        lambda header: F.regexp_replace(F.lower(header), r"\P{L}", ""),
    )
    return normalized_headers == F.lit(
        [header.lower().replace(" ", "") for header in LAB_CSV_HEADERS.values()]
    )


@returns_stored_rows
def ingest_lab_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploaded lab files into a typed table, and quarantine invalid files and records with a reason."""
    folder = resolve_output_folder(spark, output_dir)
    with cached(validate_uploads(LAB_FILES.read(spark, input_dir))) as validated:
        store(quarantined_records(validated), f"{folder}/quarantine/lab_files")
        return store(accepted_records(validated), f"{folder}/uploaded_submissions")


def clean_header_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the header layouts used in the uploaded lab files, with a snake_case name for every header."""
    return count_header_usage(LAB_FILES.read(spark, input_dir))


def repeated_uploads(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the lab files that were re-uploaded under a new ID and whose tests would be double-counted."""
    return find_duplicate_files(LAB_FILES.read(spark, input_dir))
