"""Cumulative, seven-day and weekly testing metrics for one or more run dates, computed from a single scan."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from epibrief.functions.columns import array_literal
from epibrief.functions.dates import is_in_dates, week_start
from epibrief.operators.joins import side_by_side
from epibrief.operators.selection import filter_closed_weeks
from epibrief.plans.lab.cumulative import compute_cumulative_indicators, cut_off_day
from epibrief.plans.lab.seven_day import summarize_windows
from epibrief.plans.lab.tallies import to_partial_aggregates, partial_aggregate_sums
from epibrief.plans.lab.weekly import get_latest_weeks, build_weekly_summary
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.workspace import checkpoint

_KEYS = ["run_date", "entity"]


def aggregate_by_run_date(
    submissions: DataFrame, run_dates: Sequence[date], settings: Settings = DEFAULTS
) -> DataFrame:
    """Pre-aggregate the feed per entity and replicate each row for every run date on or after its `known_from`.

    Each row gets its `run_date`, plus the feed's `last_day` and `cut_off` as of that date. Daily grain is only
    needed from the earliest reporting window or cut-off onward. The window normally comes first; a second scan
    is required only if the cut-off precedes it.
    """
    window_start = min(run_dates) - timedelta(days=max(settings.window_ages))
    partial_aggs = checkpoint(
        _preaggregate_submissions(submissions, window_start, settings)
    )
    runs = _collect_feed_end_dates(partial_aggs, run_dates)
    first_cut_off = min(
        (run.last_day - timedelta(days=1) for run in runs), default=window_start
    )
    if first_cut_off < window_start:
        partial_aggs = checkpoint(
            _preaggregate_submissions(submissions, first_cut_off, settings)
        )
        runs = _collect_feed_end_dates(partial_aggs, run_dates)

    date_columns = ("run_date", "last_day", "cut_off")
    date_arrays = (
        array_literal((run[name] for run in runs), "date") for name in date_columns
    )
    return partial_aggs.select(
        "*", F.inline(F.arrays_zip(*date_arrays)).alias(*date_columns)
    ).filter("known_from <= run_date")


def compute_lab_metrics(
    partial_aggs: DataFrame,
    population: DataFrame,
    run_dates: Sequence[date],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute one row of testing metrics per entity and run date from the output of `aggregate_by_run_date`."""
    partial_aggs = partial_aggs.filter(is_in_dates("run_date", run_dates))
    cumulative = compute_cumulative_indicators(
        partial_aggs, F.col("cut_off"), population, settings, by=["run_date"]
    ).select(
        *_KEYS,
        "cum_tests",
        F.col("positivity").alias("cum_positivity"),
        F.col("tests_per_1000").alias("cum_tests_per_1000"),
    )
    window_summary = summarize_windows(
        partial_aggs, population, run_dates, settings
    ).select(*_KEYS, "negatives_per_positive", "tests_per_day", "tests_per_1000")
    weekly_summary = build_weekly_summary(
        filter_closed_weeks(partial_aggs, F.col("last_day")), settings, by=["run_date"]
    )
    latest_weeks = get_latest_weeks(weekly_summary, by=["run_date"]).withColumnRenamed(
        "positivity", "week_positivity"
    )
    return side_by_side([cumulative, window_summary, latest_weeks], _KEYS)


def compute_current_lab_metrics(
    submissions: DataFrame, population: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute testing metrics per entity for the configured run date from all clean submissions."""
    run_dates = [settings.run_date]
    partial_aggs = aggregate_by_run_date(
        submissions.withColumn("known_from", F.lit(settings.run_date)),
        run_dates,
        settings,
    )
    return compute_lab_metrics(partial_aggs, population, run_dates, settings).drop(
        "run_date"
    )


def _collect_feed_end_dates(
    partial_aggs: DataFrame, run_dates: Sequence[date]
) -> list[Row]:
    """Collect the feed's `last_day` and `cut_off` as of each run date, omitting run dates with no data yet."""
    return (
        partial_aggs.withColumn("run_date", F.explode(array_literal(run_dates, "date")))
        .filter("known_from <= run_date")
        .groupBy("run_date")
        .agg(F.max("report_date").alias("last_day"), cut_off_day().alias("cut_off"))
        .collect()
    )


def _preaggregate_submissions(
    submissions: DataFrame, daily_from: date, settings: Settings
) -> DataFrame:
    """Aggregate by day from `daily_from` onward. Earlier rows are grouped by week, or in one bucket before `history_start`."""
    day = F.col("report_date")
    period = F.when(day >= daily_from, day).when(
        day >= settings.history_start, week_start(day)
    )
    return (
        to_partial_aggregates(submissions)
        .groupBy("entity", "known_from", period.alias("period"))
        .agg(F.max(day).alias("report_date"), *partial_aggregate_sums())
        .drop("period")
    )
