"""Audits of reporting completeness, reporting gaps and feed freshness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.numbers import count_rows, sum_or_zero, ratio
from epibrief.operators.joins import side_by_side
from epibrief.operators.panel import observed_days, entity_window
from epibrief.operators.selection import last_day, global_aggregate
from epibrief.plans.cases.feed import dated_cases
from epibrief.plans.entities.dimension import get_listed_areas
from epibrief.plans.lab.submissions import filter_dated_reports
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import DAILY_CASES, ENTITIES, LAB_REPORTS, POPULATION
from epibrief.sources.workspace import checkpoint


def compute_daily_coverage(reports: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the count and population of `areas` that reported tests per calendar day, including days with no reports."""
    calendar = reports.agg(
        F.sequence(F.min("report_date"), F.max("report_date")).alias("days")
    ).select(F.explode("days").alias("report_date"))
    daily_counts = (
        _get_days_with_tests(reports)
        .join(areas, "entity")
        .groupBy("report_date")
        .agg(
            count_rows().alias("areas_reporting"),
            sum_or_zero("population").alias("population_covered"),
        )
    )
    return (
        calendar.join(daily_counts, "report_date", "left")
        .fillna(0)
        .select(
            "report_date",
            "areas_reporting",
            (global_aggregate(areas, count_rows()) - F.col("areas_reporting")).alias(
                "areas_missing"
            ),
            "population_covered",
            ratio(
                "population_covered", global_aggregate(areas, sum_or_zero("population"))
            ).alias("coverage"),
        )
    )


def find_gap_periods(reports: DataFrame) -> DataFrame:
    """Return each run of observed days that an entity missed, between two of its reports or after its last.

    Gaps are derived from the reports' positions in the array of observed days, without a row per missing day.
    """
    days = observed_days(reports)
    end_sentinel = F.array_size(days) + 1
    position = F.col("place")
    next_position = F.col("next_place")
    return (
        _get_days_with_tests(reports)
        .withColumn("place", F.array_position(days, F.col("report_date")).cast("int"))
        .withColumn(
            "next_place",
            F.coalesce(F.lead("place").over(entity_window()), end_sentinel),
        )
        .filter(next_position - position > 1)
        .select(
            "entity",
            F.element_at(days, position + 1).alias("gap_start"),
            F.element_at(days, next_position - 1).alias("gap_end"),
            (next_position - position - 1).cast("bigint").alias("days_missed"),
            (next_position == end_sentinel).alias("is_open"),
        )
    )


def _get_days_with_tests(reports: DataFrame) -> DataFrame:
    return (
        reports.filter("tests is not null").select("entity", "report_date").distinct()
    )


def _get_last_report_dates(cases: DataFrame, lab: DataFrame) -> DataFrame:
    """Return each entity's latest report date per feed, and its lag in days behind that feed's latest date."""
    feeds = {"case": cases, "lab": lab}
    latest_per_feed = [
        df.groupBy("entity").agg(F.max("report_date").alias(feed))
        for feed, df in feeds.items()
    ]
    latest_dates = checkpoint(side_by_side(latest_per_feed, ["entity"]))
    columns = []
    for feed in feeds:
        columns.append(F.col(feed).alias(f"last_{feed}_date"))
        columns.append(
            F.datediff(last_day(latest_dates, feed), feed).alias(f"{feed}_days_behind")
        )
    return latest_dates.select("entity", *columns)


def reporting_completeness(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the daily count of listed areas that reported tests, and the share of the population they cover."""
    areas = get_listed_areas(ENTITIES.read(spark, input_dir), settings)
    areas_with_population = areas.join(
        POPULATION.read(spark, input_dir), "entity", "left"
    )
    return compute_daily_coverage(
        filter_dated_reports(LAB_REPORTS.read(spark, input_dir)), areas_with_population
    )


def reporting_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each period in which an entity's totals were forward-filled, and whether the gap is still open."""
    return find_gap_periods(filter_dated_reports(LAB_REPORTS.read(spark, input_dir)))


def lagging_entities(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the areas that would drop out of the brief, or show stale testing figures, because a feed lags.

    The brief uses the latest case date but the second-latest lab date, so lab reports may be one day behind.
    """
    cases = dated_cases(DAILY_CASES.read(spark, input_dir))
    lab = filter_dated_reports(LAB_REPORTS.read(spark, input_dir))
    return (
        get_listed_areas(ENTITIES.read(spark, input_dir), settings)
        .join(_get_last_report_dates(cases, lab), "entity", "left")
        .filter("(case_days_behind = 0 and lab_days_behind <= 1) is not true")
    )
