"""Testing metrics for the reporting window: the seven days ending two days before a run date.

The window is anchored to the run date rather than the feed's latest date. Otherwise, a single area with
same-day reporting would shift it forward to dates that the other areas haven't reported yet.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.columns import array_literal
from epibrief.functions.dates import is_on_or_after
from epibrief.functions.numbers import ratio, round_even, sum_of_rounded
from epibrief.operators.totals import with_total_rows
from epibrief.plans.lab.submissions import read_submissions
from epibrief.plans.lab.tallies import to_partial_aggregates, net_sums
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import POPULATION

SUMMARY_SCHEMA = (
    "run_date date, entity string, population bigint, days_reported bigint, tests bigint, positives bigint, "
    "positivity double, negatives_per_positive double, tests_per_day double, tests_per_1000 double"
)
_DIGITS = 4


def covering_run_dates(settings: Settings = DEFAULTS) -> Column:
    """Return an array of all run dates whose window contains the row's `report_date`."""
    return F.array(*(F.date_add("report_date", age) for age in settings.window_ages))


def in_window(run_date: Column, settings: Settings = DEFAULTS) -> Column:
    """Return whether the row's `report_date` falls within the run date's window."""
    return F.datediff(run_date, "report_date").isin(*settings.window_ages)


def get_window_bounds(
    run_dates: Sequence[date], settings: Settings = DEFAULTS
) -> tuple[date, date]:
    """Return the inclusive start and exclusive end of the date range covering all the run dates' windows."""
    start_date = min(run_dates) - timedelta(days=max(settings.window_ages))
    return start_date, max(run_dates) - timedelta(days=min(settings.window_ages) - 1)


def prefilter_to_windows(
    reports: DataFrame, run_dates: Sequence[date], settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter raw rows, before parsing, to the date range covering all the run dates' windows."""
    start_date, end_exclusive = get_window_bounds(run_dates, settings)
    return reports.filter(
        is_on_or_after("reported_at", start_date)
        & ~is_on_or_after("reported_at", end_exclusive)
    )


def summarize_windows(
    partial_aggs: DataFrame,
    population: DataFrame,
    run_dates: Sequence[date],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarize each run date's window per entity and nationally. `partial_aggs` must have a `run_date` column.

    `days_reported` counts submissions. The national `tests_per_day` is the sum of the per-area averages, so an
    area that reported on three days is not averaged over seven. The national population is looked up, since
    a sum would omit non-reporting areas. Only area-level ratios are rounded.
    """
    areas = (
        partial_aggs.filter(in_window(F.col("run_date"), settings))
        .groupBy("run_date", "entity")
        .agg(*net_sums())
        .withColumn("tests_per_day", round_even(ratio("tests", "submissions"), _DIGITS))
    )
    agg_exprs = [
        *net_sums(),
        sum_of_rounded("tests_per_day", _DIGITS).alias("tests_per_day"),
    ]
    summary = with_total_rows(
        _with_zero_rows(areas, run_dates, settings),
        ["run_date"],
        agg_exprs,
        settings.total_name,
    )

    def round_unless_total(value: Column) -> Column:
        return F.when(F.col("entity") == settings.total_name, value).otherwise(
            round_even(value, _DIGITS)
        )

    return summary.join(population, "entity", "left").select(
        "run_date",
        "entity",
        "population",
        F.col("submissions").alias("days_reported"),
        "tests",
        "positives",
        round_unless_total(ratio("positives", "tests")).alias("positivity"),
        round_unless_total(
            ratio(F.col("tests") - F.col("positives"), "positives")
        ).alias("negatives_per_positive"),
        "tests_per_day",
        round_unless_total(ratio("tests_per_day", "population", per=1000)).alias(
            "tests_per_1000"
        ),
    )


def _with_zero_rows(
    areas: DataFrame, run_dates: Sequence[date], settings: Settings
) -> DataFrame:
    """Append a row of zeros per run date so that an empty window still produces a total."""
    zero_rows = areas.sparkSession.range(1, numPartitions=1).select(
        F.explode(array_literal(run_dates, "date")).alias("run_date"),
        F.lit(settings.total_name).alias("entity"),
        *(
            F.lit(0).alias(name)
            for name in ("submissions", "tests", "positives", "tests_per_day")
        ),
    )
    return areas.unionByName(zero_rows)


def seven_day_testing_summary(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return test volume, positivity and per-capita testing for the run date's window, by area and nationally."""
    run_dates = [settings.run_date]
    submissions = read_submissions(
        spark, input_dir, settings, *get_window_bounds(run_dates, settings)
    )
    partial_aggs = to_partial_aggregates(submissions).withColumn(
        "run_date", F.lit(settings.run_date)
    )
    return summarize_windows(
        partial_aggs, POPULATION.read(spark, input_dir), run_dates, settings
    ).drop("run_date")
