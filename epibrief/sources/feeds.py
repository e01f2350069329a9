"""Input feeds: Parquet tables named `<feed>.parquet` in one directory, each with a declared schema."""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Source types that can be upcast to each declared type without loss.
_NARROWER_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
    "timestamp_ntz": {"date", "timestamp"},
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a feed or has an incompatible type."""


@dataclass(frozen=True)
class Feed:
    """A named input table and its expected schema, given as comma-separated `name type` pairs."""

    name: str
    schema: str

    @property
    def types(self) -> dict[str, str]:
        """The declared type of each column, in schema order."""
        return dict(column.split() for column in self.schema.split(","))

    def path(self, input_dir: str) -> str:
        """Return the path of the feed's Parquet file or directory."""
        return f"{input_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, input_dir: str) -> DataFrame:
        """Read and validate the feed. Passing the schema to the reader would fill a missing column with nulls."""
        return self.conform(spark.read.parquet(self.path(input_dir)))

    def stream(
        self, spark: SparkSession, input_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the feed as a file stream, inferring and validating the schema from any existing files."""
        try:
            source_schema = spark.read.parquet(self.path(input_dir)).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            source_schema = self.schema
        reader = spark.readStream.schema(source_schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream requires a directory or a glob. The braces form a glob that also matches a single file.
        return self.conform(reader.parquet(f"{input_dir}/{{{self.name}.parquet}}"))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns, or raise a SchemaMismatch listing every mismatch."""
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
            for column, expected_type in self.types.items()
            if actual_types.get(column)
            not in {expected_type, "void", *_NARROWER_TYPES.get(expected_type, ())}
        ]
        if mismatches:
            raise SchemaMismatch(f"{self.name}: {'; '.join(mismatches)}")
        return df.selectExpr(
            *(
                f"cast({column} as {dtype}) as {column}"
                for column, dtype in self.types.items()
            )
        )


_SUBMISSION_SCHEMA = (
    "entity string, reported_at string, tests bigint, positives bigint, percent_positive double, "
    "updated_at string, note string"
)

LAB_REPORTS = Feed("lab_reports", f"submission_id bigint, {_SUBMISSION_SCHEMA}")
LAB_REVISIONS = Feed(
    "lab_revisions",
    f"revision_id bigint, submission_id bigint, received_at timestamp_ntz, withdrawn boolean, {_SUBMISSION_SCHEMA}",
)
LAB_FILES = Feed(
    "lab_files",
    "file_id bigint, file_name string, received_at timestamp_ntz, body string",
)
DAILY_CASES = Feed(
    "daily_cases",
    "row_id bigint, entity_id bigint, entity string, dated_at timestamp_ntz, update_flag string, "
    "total_cases bigint, total_recovered bigint, total_deaths bigint, "
    "new_cases bigint, new_deaths bigint, active_cases bigint",
)
SHEET_EXPORTS = Feed(
    "sheet_exports",
    "export_id bigint, workbook string, tab_name string, exported_at timestamp_ntz, body string",
)
CARE_DEATHS = Feed("care_deaths", "code string, care_deaths bigint")
POPULATION = Feed("population", "entity string, population bigint")
ENTITIES = Feed("entities", "entity string, code string, sort_rank bigint")
ENTITY_ALIASES = Feed("entity_aliases", "old_name string, new_name string")

# Column name to source header mappings, in the order the reporting systems export them.
LAB_CSV_HEADERS = {
    "reported_at": "Report Date",
    "entity": "Jurisdiction",
    "tests": "Tests Performed",
    "positives": "Positive Test Results",
    "percent_positive": "Percent Positive Test Results",
    "updated_at": "Latest Update Date",
    "note": "Note",
}
CASE_SHEET_HEADERS = {
    "entity_id": "pruid",
    "entity": "prname",
    "report_date": "date",
    "update_flag": "update",
    "total_cases": "numtotal",
    "total_recovered": "numrecover",
    "total_deaths": "numdeaths",
    "new_cases": "numtoday",
    "new_deaths": "numdeathstoday",
    "active_cases": "numactive",
}
CARE_GRID_HEADERS = {"code": "P/T", "care_deaths": "# Deaths in LTC"}
