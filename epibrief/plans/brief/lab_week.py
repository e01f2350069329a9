"""Display table for the seven-day testing summary, with a plain-language interpretation per entity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.display import (
    format_adaptive_percent,
    format_count,
    format_decimal,
)
from epibrief.functions.numbers import ratio
from epibrief.operators.ordering import number_rows
from epibrief.operators.reshape import select_with_headers
from epibrief.plans.brief.display_table import DisplayTable, format_window_label
from epibrief.plans.entities.dimension import with_sort_rank
from epibrief.plans.lab.seven_day import seven_day_testing_summary
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import ENTITIES
from epibrief.sources.store import store_csv
from epibrief.sources.workspace import resolve_output_folder

# The published column headers, in order, and the two interpretation messages.
HEADERS = {
    "location": "Jurisdiction",
    "population": "Population",
    "tests": "Total tests performed in the past 7 days",
    "positives": "Total Positive CASES reported in the past 7 days",
    "positivity": "Percent test positives in the past 7 days",
    "negatives_per_positive": "Number of NEGATIVE tests for each POSITIVE test",
    "interpretation": "Interpretation",
    "tests_per_day": "Average number of tests performed per day (past 7 days)",
    "tests_per_1000": "Average number of tests performed per day per 1,000 population (past 7 days)",
}
NO_CASES = "No new cases in past 7 days"
TESTS_PER_POSITIVE_TEMPLATE = (
    "One positive for every %s tests conducted in the past 7 days"
)

_THOUSANDS_SEPARATOR = " "


def interpretation(positives: Column, ratio_text: Column, window_days: int) -> Column:
    """Build a row's interpretation message. Null positives are treated as zero, and a null ratio is shown as 'NA'."""
    ratio_message = F.format_string(
        format_window_label(TESTS_PER_POSITIVE_TEMPLATE, window_days),
        F.coalesce(ratio_text, F.lit("NA")),
    )
    return F.when(positives != 0, ratio_message).otherwise(
        format_window_label(NO_CASES, window_days)
    )


def build_lab_week_table(
    summary: DataFrame, entities: DataFrame, settings: Settings = DEFAULTS
) -> DisplayTable:
    """Format a seven-day summary. This table's daily average covers the full window, including days without reports.

    Ranked areas come first, then the total. Unranked entities follow with a null location.
    """
    is_total = F.col("entity") == settings.total_name
    is_ranked = F.isnotnull("sort_rank")
    section = F.when(is_total, 2).when(is_ranked, 1).otherwise(3)
    ordered = number_rows(
        with_sort_rank(summary, entities), [section, "sort_rank", "entity"]
    )

    tests_per_day = F.col("tests") / settings.window_days
    negatives_per_positive = format_decimal(
        "negatives_per_positive", 1, _THOUSANDS_SEPARATOR
    )
    rows = ordered.select(
        "entity",
        "position",
        F.when(is_total | is_ranked, F.col("entity")).alias("location"),
        *(
            format_count(name, _THOUSANDS_SEPARATOR).alias(name)
            for name in ("population", "tests", "positives")
        ),
        format_adaptive_percent("positivity", thousands=_THOUSANDS_SEPARATOR).alias(
            "positivity"
        ),
        negatives_per_positive.alias("negatives_per_positive"),
        interpretation(
            F.col("positives"), negatives_per_positive, settings.window_days
        ).alias("interpretation"),
        format_decimal(tests_per_day, 0, _THOUSANDS_SEPARATOR).alias("tests_per_day"),
        format_decimal(
            ratio(tests_per_day, "population", per=1000), 2, _THOUSANDS_SEPARATOR
        ).alias("tests_per_1000"),
    )
    headers = {
        name: format_window_label(header, settings.window_days)
        for name, header in HEADERS.items()
    }
    return DisplayTable(rows, select_with_headers(rows, headers))


def testing_brief_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the display table of the seven-day testing summary, and write it as CSV."""
    summary = seven_day_testing_summary(spark, input_dir, settings)
    table = build_lab_week_table(summary, ENTITIES.read(spark, input_dir), settings)
    store_csv(
        table.display, f"{resolve_output_folder(spark, output_dir)}/testing_brief_table"
    )
    return table.rows
