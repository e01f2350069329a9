"""The brief's main table: cases and testing per location.

Each row combines four reference periods, each the latest with reliable source data: the latest case date, the day
before the latest lab date, the run date's reporting window, and the latest closed lab week.
"""

from pyspark.sql import DataFrame, SparkSession

from epibrief.functions.display import (
    format_count,
    format_decimal,
    format_percent,
    relabel,
)
from epibrief.functions.numbers import round_even
from epibrief.operators.joins import join_lookups
from epibrief.operators.reshape import select_with_headers
from epibrief.plans.brief.display_table import DisplayTable, format_window_label
from epibrief.plans.cases.clean import CaseSource
from epibrief.plans.cases.rates import per_100k
from epibrief.plans.entities.dimension import with_display_position
from epibrief.plans.lab.figures import compute_current_lab_metrics
from epibrief.plans.lab.submissions import read_submissions
from epibrief.plans.lab.weekly import format_positivity_header
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import ENTITIES, POPULATION
from epibrief.sources.store import store_csv
from epibrief.sources.workspace import checkpoint, resolve_output_folder

METRIC_TYPES = {
    "row_id": "bigint",
    "entity": "string",
    "total_cases": "bigint",
    "new_cases": "bigint",
    "new_cases_per_100k": "double",
    "active_cases": "bigint",
    "total_deaths": "bigint",
    "cum_tests": "bigint",
    "cum_positivity": "double",
    "cum_tests_per_1000": "bigint",
    "negatives_per_positive": "double",
    "tests_per_day": "double",
    "tests_per_1000": "double",
    "week_start": "date",
    "week_positivity": "double",
}

# The published column headers, in order. The final weekly positivity header is derived from the data at runtime.
HEADERS = {
    "location": "Location",
    "total_cases": "Total cases",
    "new_cases": "New cases reported in the last 24 hours",
    "new_cases_per_100k": "Rate of new daily infections per 100,000",
    "active_cases": "Active cases",
    "total_deaths": "Total deaths",
    "cum_tests": "Total tests performed",
    "cum_positivity": "Cumulative percent of test positives",
    "cum_tests_per_1000": "Rate of tests performed per thousand",
    "negatives_per_positive": "Number of negative tests per positive (last 7 days)",
    "tests_per_day": "Average number of tests performed per day for last 7 days",
    "tests_per_1000": "Average number of tests performed per day for last 7 days per thousand",
}


def build_situation_table(
    snapshot: DataFrame,
    testing: DataFrame,
    population: DataFrame,
    entities: DataFrame,
    settings: Settings = DEFAULTS,
) -> DisplayTable:
    """Build the formatted main table from the latest case snapshot and materialized lab metrics, total row last."""
    headers = {
        name: format_window_label(header, settings.window_days)
        for name, header in HEADERS.items()
    }
    headers["week_positivity"] = format_positivity_header(testing)
    rows = format_metrics(snapshot, testing, population, entities, settings).select(
        "position", *headers
    )
    return DisplayTable(rows, select_with_headers(rows, headers))


def format_metrics(
    snapshot: DataFrame,
    testing: DataFrame,
    population: DataFrame,
    entities: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the main table's formatted metrics, with each row's `position` and `entity`."""
    metrics = _join_lookups(snapshot, population, testing, entities).select(
        *METRIC_TYPES, "sort_rank"
    )
    ordered = with_display_position(metrics, settings, then_by=["row_id"])

    count_cols = (
        "total_cases",
        "new_cases",
        "active_cases",
        "total_deaths",
        "cum_tests",
    )
    return ordered.withColumns(
        {
            "location": relabel("entity", settings.total_name, settings.total_label),
            **{name: format_count(name) for name in count_cols},
            "cum_positivity": format_percent("cum_positivity"),
            "negatives_per_positive": format_decimal("negatives_per_positive", 1),
            "tests_per_day": format_decimal("tests_per_day", 0),
            "tests_per_1000": round_even("tests_per_1000", 2),
            "week_positivity": format_percent("week_positivity"),
        }
    )


def _join_lookups(snapshot: DataFrame, *lookups: DataFrame) -> DataFrame:
    """Join the lookups on exact entity name, preserving the row count, and add new cases per 100,000."""
    return join_lookups(snapshot, lookups, ["entity"]).withColumn(
        "new_cases_per_100k", per_100k("new_cases")
    )


def situation_figures(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the metrics of the brief's main table as unformatted numeric columns."""
    population = POPULATION.read(spark, input_dir)
    testing = compute_current_lab_metrics(
        read_submissions(spark, input_dir, settings), population, settings
    )
    snapshot = CaseSource(spark, input_dir, settings).snapshot()
    return _join_lookups(snapshot, population, testing).select(*METRIC_TYPES)


def situation_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the brief's main table of cases and testing per location, and write it as CSV."""
    population, entities = (
        feed.read(spark, input_dir) for feed in (POPULATION, ENTITIES)
    )
    snapshot = CaseSource(spark, input_dir, settings).snapshot()
    testing = checkpoint(
        compute_current_lab_metrics(
            read_submissions(spark, input_dir, settings), population, settings
        )
    )
    table = build_situation_table(snapshot, testing, population, entities, settings)
    store_csv(
        table.display, f"{resolve_output_folder(spark, output_dir)}/situation_table"
    )
    return table.rows
