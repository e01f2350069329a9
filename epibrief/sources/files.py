"""Readers for CSV files exported by reporting systems and spreadsheet programs."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.columns import without_inlining
from epibrief.functions.csv_text import split_delimited_fields, strip_bom
from epibrief.functions.names import clean_name_array, clean_names, to_snake_case
from epibrief.sources.csv_splitting import read_records
from epibrief.sources.dialects import AUTO, DEFAULT_DIALECT, Dialect
from epibrief.sources.feeds import SchemaMismatch


def read_csv_columns(
    spark: SparkSession,
    path: str,
    headers: Mapping[str, str],
    optional: Collection[str] = (),
    mixed_layouts: bool = False,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Read the requested columns as strings from a CSV file or directory. Empty cells become null.

    Headers are compared in snake_case, so 'Report Date' also matches 'Report.Date'. Other columns are ignored, and
    `optional` ones may be missing. Each record yields one row with its `raw_text`, source `file`, position
    `record_in_file`, and a 1-based `record_no` across all files in file name order. Its values are unreliable if
    `fault` is set: 'broken_quote' for malformed quoting, or 'field_count' if the count differs from the header's.

    All files must share one layout unless `mixed_layouts` is set, which parses each file using its own header. In that
    mode, a missing required header flags the file's records as 'bad_header' instead of raising an error. Per-file
    delimiter detection through `dialect` also requires `mixed_layouts`.
    """
    required = [header for name, header in headers.items() if name not in optional]
    shared_names = (
        None
        if mixed_layouts
        else _read_shared_header_names(spark, path, required, dialect)
    )

    def locate(header_row: Column) -> Column:
        names = (
            clean_name_array(header_row)
            if shared_names is None
            else F.lit(shared_names)
        )
        return F.array(
            *(
                F.array_position(names, to_snake_case(header)).cast("int") - 1
                for header in headers.values()
            )
        )

    records = read_records(
        spark,
        path,
        None if shared_names is None else len(shared_names),
        locate=locate,
        dialect=dialect,
    )
    delimiter = (
        F.col("delimiter") if dialect.delimiter == AUTO else F.lit(dialect.delimiter)
    )
    indexes = {header: F.col("places")[i] for i, header in enumerate(headers.values())}
    cells = (
        F.nullif(F.get("fields", indexes[header]), F.lit("")).alias(name)
        for name, header in headers.items()
    )
    error_code = (
        F.when(F.array_contains(F.array(*map(indexes.get, required)), -1), "bad_header")
        .when(F.col("is_broken"), "broken_quote")
        .when(F.size("fields") != F.col("header_width"), "field_count")
    )
    return records.withColumn(
        "fields", without_inlining(split_delimited_fields("record", delimiter))
    ).select(
        "record_no",
        F.col("record").alias("raw_text"),
        error_code.alias("fault"),
        *cells,
        "file",
        "record_in_file",
    )


def read_documents(
    spark: SparkSession, path: str, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Read non-tabular files as one row per file, with its `file_name` and its full text in `body`."""
    files_df = spark.read.text(path, wholetext=True)
    return files_df.select(
        "_metadata.file_name", strip_bom(dialect.decoded(F.col("value"))).alias("body")
    )


def _read_shared_header_names(
    spark: SparkSession, path: str, required: Collection[str], dialect: Dialect
) -> list[str]:
    if dialect.delimiter == AUTO:
        raise ValueError("Name the delimiter, or read the files as mixed layouts.")
    reader = spark.read.options(
        header=True, escape='"', multiLine=True, sep=dialect.delimiter
    )
    if dialect.encoding == "utf-8":
        names = clean_names(reader.csv(path).columns)
    else:
        # Latin-1 maps every byte to a character, so the raw bytes round-trip unchanged.
        raw_headers = (
            F.lit(name.encode("latin-1"))
            for name in reader.csv(path, encoding="ISO-8859-1").columns
        )
        names = clean_names(
            spark.range(1).select(*map(dialect.decoded, raw_headers)).first()
        )
    if missing := [header for header in required if to_snake_case(header) not in names]:
        raise SchemaMismatch(f"{path} lacks the headers {missing}")
    return names
