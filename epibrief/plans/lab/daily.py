"""Daily testing panel: one row per entity and report date, with running totals, cohort and national total rows."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.columns import array_literal
from epibrief.functions.dates import date_literal
from epibrief.functions.numbers import (
    sum_or_zero,
    sums_or_zero,
    strict_sum,
    strict_sums,
)
from epibrief.operators.ordering import number_rows
from epibrief.operators.panel import densify, observed_days, cumulative_window
from epibrief.operators.selection import global_aggregate
from epibrief.plans.entities.dimension import with_sort_rank
from epibrief.plans.lab.submissions import clamp_corrections, percent_positive
from epibrief.settings import DEFAULTS, Cohort, Settings
from epibrief.sources.feeds import ENTITIES
from epibrief.sources.store import returns_stored_rows, store
from epibrief.sources.workspace import checkpoint, resolve_output_folder

METRICS = (
    "tests",
    "positives",
    "percent_positive",
    "cum_tests",
    "cum_positives",
    "carried_forward",
)


def build_entity_panel(clamped: DataFrame, days: Column) -> DataFrame:
    """Build one row per entity and date in `days` from submissions with negative counts clamped to zero.

    Days with no reported tests are zero-filled and flagged `carried_forward`. Running totals are
    forward-filled across the gaps.
    """
    return _densify_panel(_aggregate_reported_days(clamped), days)


def _densify_panel(
    daily_counts: DataFrame, days: Column, fixed: Sequence[str] = ()
) -> DataFrame:
    panel = densify(
        _with_running_totals(daily_counts),
        days,
        carry=["cum_tests", "cum_positives"],
        fixed=fixed,
    )
    is_reported = F.col("reports") > 0
    percent = F.when(F.col("reports") == 1, F.col("percent_positive")).when(
        is_reported, percent_positive()
    )
    return panel.withColumns(
        {
            "positives": F.when(is_reported, F.col("positives")).otherwise(0),
            "percent_positive": percent.otherwise(0.0),
            "carried_forward": F.when(is_reported, None).otherwise(1),
            **{
                name: F.coalesce(name, F.lit(0))
                for name in ("tests", "cum_tests", "cum_positives")
            },
        }
    ).select("entity", "report_date", *fixed, *METRICS)


def build_ordered_panel(
    clamped: DataFrame, entities: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the full panel, with `position` ordering each day's rows as areas, then cohort, then total.

    Submissions are scanned once: the calendar, entity names and total all derive from the entity-day aggregates.
    """
    daily_counts = checkpoint(_aggregate_reported_days(clamped))
    all_areas, calendar = _aggregate_all_areas(daily_counts, settings)
    days = array_literal(calendar, "date")
    # The panel is dense, so the areas are numbered once instead of once per day.
    ranked_entities = with_sort_rank(daily_counts.select("entity").distinct(), entities)
    positions = number_rows(ranked_entities, ["sort_rank", "entity"]).select(
        "entity", "position"
    )

    area_count = F.when(
        F.array_contains(days, F.col("report_date")),
        global_aggregate(positions, F.max("position")),
    )
    position_offset = F.when(F.col("entity") == settings.total_name, 2).otherwise(1)
    cohort_and_total = _build_cohort_and_total(
        all_areas, calendar, settings
    ).withColumn("position", area_count.otherwise(0) + position_offset)
    return _densify_panel(
        daily_counts.join(positions, "entity"), days, fixed=["position"]
    ).unionByName(cohort_and_total)


def build_recent_panel(clamped: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the panel, including cohort and total rows, for the feed's last `extract_days` calendar days.

    Running totals need the full history, but not at daily grain, so older rows are collapsed into a single
    baseline date before the shuffle.
    """
    national_counts = _aggregate_reported_days(
        clamped.withColumn("entity", F.lit(settings.total_name))
    )
    all_areas, calendar = _aggregate_all_areas(national_counts, settings)
    last_day = max(
        _get_cohort_days(calendar, settings.cohort), default=settings.run_date
    )
    baseline_date = last_day - timedelta(days=settings.extract_days)

    collapsed = clamped.withColumn(
        "report_date", F.greatest("report_date", date_literal(baseline_date))
    )
    days = array_literal(
        [baseline_date, *(day for day in calendar if day > baseline_date)], "date"
    )
    panel = build_entity_panel(collapsed, days).unionByName(
        _build_cohort_and_total(all_areas, calendar, settings)
    )
    return panel.filter(F.col("report_date") > date_literal(baseline_date))


def _aggregate_reported_days(clamped: DataFrame) -> DataFrame:
    """Aggregate by entity and day. Positives with null `tests` count toward the running total only."""
    has_tests = F.isnotnull("tests")
    return clamped.groupBy("entity", "report_date").agg(
        F.count("tests").alias("reports"),
        sum_or_zero("tests").alias("tests"),
        strict_sum(F.when(has_tests, F.col("positives")).otherwise(0)).alias(
            "positives"
        ),
        F.max(F.when(has_tests, F.col("percent_positive"))).alias("percent_positive"),
        sum_or_zero("positives").alias("all_positives"),
    )


def _with_running_totals(daily_counts: DataFrame) -> DataFrame:
    return daily_counts.withColumns(
        {
            "cum_tests": F.sum("tests").over(cumulative_window()),
            "cum_positives": F.sum("all_positives").over(cumulative_window()),
        }
    ).drop("all_positives")


def _aggregate_all_areas(
    daily_counts: DataFrame, settings: Settings
) -> tuple[DataFrame, list[date]]:
    """Return the daily sums across all areas and their sorted dates, for building the total rows."""
    by_day = daily_counts.groupBy(
        F.lit(settings.total_name).alias("entity"), "report_date"
    )
    daily_totals = checkpoint(
        by_day.agg(*sums_or_zero("tests", "all_positives"), *strict_sums("positives"))
    )
    return daily_totals, sorted(
        day for (day,) in daily_totals.select("report_date").collect()
    )


def _build_cohort_and_total(
    all_areas: DataFrame, calendar: list[date], settings: Settings
) -> DataFrame:
    cohort = _build_cohort_rows(all_areas.sparkSession, calendar, settings.cohort)
    total = (
        _with_running_totals(all_areas)
        .unionByName(cohort, allowMissingColumns=True)
        .groupBy("report_date")
        .agg(*strict_sums("tests", "positives", "cum_tests", "cum_positives"))
        .withColumns(
            {
                "entity": F.lit(settings.total_name),
                "percent_positive": percent_positive(),
            }
        )
    )
    return cohort.unionByName(total, allowMissingColumns=True)


def _get_cohort_days(calendar: list[date], cohort: Cohort) -> list[date]:
    return sorted({*calendar, cohort.tested_on} - {None})


def _build_cohort_rows(
    spark: SparkSession, calendar: list[date], cohort: Cohort
) -> DataFrame:
    """Build the cohort's rows: daily counts on its test date, and constant cumulative totals on every date."""
    days = array_literal(_get_cohort_days(calendar, cohort), "date")
    is_test_day = F.col("report_date").eqNullSafe(cohort.tested_on)
    return (
        spark.range(1, numPartitions=1)
        .select(
            F.lit(cohort.lab_name).alias("entity"), F.explode(days).alias("report_date")
        )
        .withColumns(
            {
                "tests": F.when(is_test_day, cohort.tests).otherwise(0),
                "positives": F.when(is_test_day, cohort.positives).otherwise(0),
                "cum_tests": F.lit(cohort.tests),
                "cum_positives": F.lit(cohort.positives),
                "carried_forward": F.when(~is_test_day, 1),
            }
        )
        .withColumn(
            "percent_positive", F.when(is_test_day, percent_positive()).otherwise(0.0)
        )
    )


def daily_testing_panel(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return testing metrics per area and report date, with gaps flagged and running totals forward-filled."""
    clamped = clamp_corrections(spark, input_dir, settings)
    return build_entity_panel(clamped, observed_days(clamped))


@returns_stored_rows
def daily_testing_with_total(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the full daily panel with the cohort, a national row per day and the display order."""
    panel = build_ordered_panel(
        clamp_corrections(spark, input_dir, settings),
        ENTITIES.read(spark, input_dir),
        settings,
    )
    return store(
        panel, f"{resolve_output_folder(spark, output_dir)}/daily_testing_with_total"
    )


@returns_stored_rows
def daily_incremental_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write daily tests, positives and percent positive for the last `extract_days` days."""
    panel = build_recent_panel(clamp_corrections(spark, input_dir, settings), settings)
    extract = panel.select(
        "entity", "tests", "positives", "percent_positive", "report_date"
    )
    return store(
        extract, f"{resolve_output_folder(spark, output_dir)}/daily_incremental_extract"
    )


@returns_stored_rows
def daily_cumulative_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write running totals for the same entities and days as the incremental extract."""
    panel = build_recent_panel(clamp_corrections(spark, input_dir, settings), settings)
    extract = panel.select(
        "entity", "cum_tests", "cum_positives", "report_date", "carried_forward"
    )
    return store(
        extract, f"{resolve_output_folder(spark, output_dir)}/daily_cumulative_extract"
    )
