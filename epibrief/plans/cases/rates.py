"""New cases per 100,000 people: latest snapshot, daily time series and weekly rankings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epibrief.functions.dates import week_start
from epibrief.functions.numbers import ratio, round_even
from epibrief.operators.panel import day_range_window
from epibrief.operators.selection import filter_closed_weeks, last_day
from epibrief.plans.cases.clean import CaseSource
from epibrief.plans.cases.feed import case_days, dated_cases
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import DAILY_CASES, POPULATION

_RATE_BASE_POPULATION = 100_000


def per_100k(count_col: str) -> Column:
    """Return `count_col` as a rate per 100,000 of `population`, rounded to one decimal place."""
    return round_even(ratio(count_col, "population", per=_RATE_BASE_POPULATION), 1)


def with_case_rate(cases: DataFrame, population: DataFrame) -> DataFrame:
    """Add `population` and `new_cases_per_100k`."""
    return cases.join(population, "entity", "left").withColumn(
        "new_cases_per_100k", per_100k("new_cases")
    )


def case_snapshot_rates(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the case counts for the latest report date, with new cases per 100,000 people."""
    snapshot = with_case_rate(
        CaseSource(spark, input_dir, settings).snapshot(),
        POPULATION.read(spark, input_dir),
    )
    measure_cols = [
        "total_cases",
        "new_cases",
        "active_cases",
        "total_deaths",
        "new_deaths",
    ]
    return snapshot.select(
        "row_id",
        "entity",
        "report_date",
        *measure_cols,
        "population",
        "new_cases_per_100k",
    )


def rolling_case_incidence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute daily and rolling seven-day new cases per 100,000 people over each entity's full history."""
    window_7d = day_range_window(-6, 0)
    return (
        case_days(DAILY_CASES.read(spark, input_dir))
        .select(
            "entity",
            "report_date",
            "new_cases",
            F.sum("new_cases").over(window_7d).alias("cases_7d"),
            F.count("new_cases").over(window_7d).cast("int").alias("days_known"),
        )
        .join(POPULATION.read(spark, input_dir), "entity", "left")
        .withColumns(
            {
                "daily_per_100k": per_100k("new_cases"),
                "weekly_per_100k": per_100k("cases_7d"),
            }
        )
        .drop("population")
    )


def weekly_hotspots(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS, top_n: int = 10
) -> DataFrame:
    """Rank the areas with the most new cases per 100,000 people in each closed week.

    Each task keeps only its local `top_n` rows per week before the ranking shuffle.
    """
    cases = DAILY_CASES.read(spark, input_dir)
    population = POPULATION.read(spark, input_dir).filter("population > 0")
    rank_window = Window.partitionBy("week_start").orderBy(
        F.desc("cases_per_100k"), "entity"
    )
    return (
        filter_closed_weeks(case_days(cases), last_day(dated_cases(cases)))
        .filter((F.col("entity") != settings.total_name) & F.isnotnull("new_cases"))
        .groupBy("entity", week_start("report_date").alias("week_start"))
        .agg(F.sum("new_cases").alias("cases"))
        .join(population, "entity")
        .withColumn(
            "cases_per_100k", ratio("cases", "population", per=_RATE_BASE_POPULATION)
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "week_start", "place", "entity", "cases", "population", "cases_per_100k"
        )
    )
