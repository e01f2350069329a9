"""Errata: cells in a published brief's main table that change once late-arriving data is included.

`brief_errata/run_date=<day>/` contains the write-once `published` edition, the `corrected` edition and
the `changes` between them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.display import format_count, format_decimal
from epibrief.operators.joins import side_by_side
from epibrief.plans.brief.situation import HEADERS, format_metrics
from epibrief.plans.cases.feed import dated_cases, get_last_day_cases
from epibrief.plans.lab.figures import compute_current_lab_metrics
from epibrief.plans.lab.submissions import clean_submissions
from epibrief.plans.upkeep.consolidation import (
    consolidated_daily_cases,
    consolidated_lab_reports,
)
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import DAILY_CASES, ENTITIES, LAB_REPORTS, POPULATION
from epibrief.sources.store import StoredTable, returns_stored_rows, store
from epibrief.sources.workspace import resolve_output_folder, run_concurrently

METRICS = [*(name for name in HEADERS if name != "location"), "week_positivity"]


def build_table_as_of_run_date(
    reports: DataFrame,
    cases: DataFrame,
    population: DataFrame,
    entities: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the main table from feed rows up to the run date, with an `entity` column and all metrics as strings."""
    is_on_or_before_run_date = F.col("report_date") <= settings.run_date
    testing = compute_current_lab_metrics(
        clean_submissions(reports, settings).filter(is_on_or_before_run_date),
        population,
        settings,
    )
    snapshot = get_last_day_cases(dated_cases(cases).filter(is_on_or_before_run_date))
    table = format_metrics(snapshot, testing, population, entities, settings)
    formatted_rates = {
        "new_cases_per_100k": format_decimal("new_cases_per_100k", 1, thousands=""),
        "cum_tests_per_1000": format_count("cum_tests_per_1000", thousands=""),
        "tests_per_1000": format_decimal("tests_per_1000", 2, thousands=""),
    }
    return table.withColumns(formatted_rates).select(
        "position", "entity", "location", *METRICS
    )


def find_changed_cells(published: DataFrame, corrected: DataFrame) -> DataFrame:
    """Return one row per entity and metric whose text differs. Duplicate entities use their highest-`position` row."""
    editions = (
        edition.groupBy("entity").agg(
            F.max_by(F.array(*METRICS), "position").alias(name)
        )
        for name, edition in (("published", published), ("corrected", corrected))
    )
    status = (
        F.when(F.isnull("published"), "added")
        .when(F.isnull("corrected"), "removed")
        .otherwise("changed")
    )
    return (
        side_by_side(list(editions), ["entity"])
        .select(
            "*",
            status.alias("status"),
            F.posexplode(F.lit(METRICS)).alias("place", "figure"),
        )
        .selectExpr(
            "entity",
            "figure",
            "status",
            "published[place] as published",
            "corrected[place] as corrected",
        )
        .filter("not published <=> corrected")
    )


@returns_stored_rows
def brief_errata(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild the run date's main table with all data received since, and return every published cell that changed."""
    folder = f"{resolve_output_folder(spark, output_dir)}/brief_errata/run_date={settings.run_date}"
    population, entities = (
        feed.read(spark, input_dir) for feed in (POPULATION, ENTITIES)
    )
    published = StoredTable(spark, f"{folder}/published")

    def publish_if_missing() -> None:
        if not published.exists():
            reports, cases = (
                feed.read(spark, input_dir) for feed in (LAB_REPORTS, DAILY_CASES)
            )
            published.write(
                build_table_as_of_run_date(
                    reports, cases, population, entities, settings
                )
            )

    consolidation_tasks = (
        partial(job, spark, input_dir)
        for job in (consolidated_lab_reports, consolidated_daily_cases)
    )
    *feeds, _ = run_concurrently(spark, [*consolidation_tasks, publish_if_missing])
    corrected = store(
        build_table_as_of_run_date(*feeds, population, entities, settings),
        f"{folder}/corrected",
    )
    return store(find_changed_cells(published.read(), corrected), f"{folder}/changes")
