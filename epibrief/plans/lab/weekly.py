"""Testing metrics for closed weeks starting on Sunday: summaries, per-entity history and the latest weeks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epibrief.functions.columns import ColumnOrName
from epibrief.functions.dates import is_on_or_after, week_start
from epibrief.functions.display import format_percent, week_label
from epibrief.functions.numbers import (
    count_rows,
    ratio,
    relative_change,
    round_even,
    round_whole,
    strict_sums,
)
from epibrief.operators.panel import entity_window
from epibrief.operators.reshape import select_with_headers
from epibrief.operators.selection import filter_closed_weeks, last_day
from epibrief.operators.totals import with_total_rows
from epibrief.plans.lab.submissions import filter_dated_reports, read_submissions
from epibrief.plans.lab.tallies import to_partial_aggregates, net_sums
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import LAB_REPORTS
from epibrief.sources.store import returns_stored_rows, store, store_csv
from epibrief.sources.workspace import checkpoint, resolve_output_folder

_METRICS = ("tests", "positives", "negatives", "positivity", "tests_per_day")


def aggregate_entity_weeks(
    partial_aggs: DataFrame, by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Aggregate a batch or streaming DataFrame by entity and week. `days_reported` counts submissions."""
    return (
        partial_aggs.groupBy(
            *by, "entity", week_start("report_date").alias("week_start")
        )
        .agg(*net_sums())
        .withColumnRenamed("submissions", "days_reported")
        .withColumn("positivity", _rounded_positivity())
        .withColumn("tests_per_day", round_whole(ratio("tests", "days_reported")))
    )


def build_weekly_summary(
    closed_week_aggs: DataFrame, settings: Settings = DEFAULTS, by: Sequence[str] = ()
) -> DataFrame:
    """Summarize the partial aggregates of closed weeks since `history_start`, per entity and nationally.

    The national row sums the areas' rounded daily averages, and its positivity is not rounded. Each group
    defined by the `by` columns is summarized separately.
    """
    areas = aggregate_entity_weeks(
        closed_week_aggs.filter(F.col("report_date") >= settings.history_start), by
    )
    agg_exprs = strict_sums("days_reported", "tests", "positives", "tests_per_day")
    is_total = F.col("entity") == settings.total_name
    return with_total_rows(
        areas, [*by, "week_start"], agg_exprs, settings.total_name
    ).withColumns(
        {
            "week_label": week_label("week_start"),
            "negatives": F.col("tests") - F.col("positives"),
            "positivity": F.when(is_total, ratio("positives", "tests")).otherwise(
                _rounded_positivity()
            ),
        }
    )


def filter_usable_weeks(summary: DataFrame) -> DataFrame:
    """Keep weeks with no null metrics. Positivity is null whenever any other metric is."""
    return summary.filter("positivity is not null")


def build_weekly_history(
    summary: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Number each entity's usable weeks from 1 as `week_no`, then keep its last `history_weeks`."""
    numbered = filter_usable_weeks(summary).withColumns(
        {
            "week_no": F.row_number().over(entity_window("week_start")),
            "weeks": count_rows().over(Window.partitionBy("entity")),
        }
    )
    return numbered.filter(
        F.col("weeks") - F.col("week_no") < settings.history_weeks
    ).select(
        "entity", "week_no", "week_start", "week_label", *_METRICS, "days_reported"
    )


def get_latest_weeks(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `week_no`, `week_start` and `positivity` for each entity's latest usable week, regardless of age."""
    return (
        filter_usable_weeks(summary)
        .groupBy(*by, "entity")
        .agg(
            count_rows().alias("week_no"),
            F.max("week_start").alias("week_start"),
            F.max_by("positivity", "week_start").alias("positivity"),
        )
    )


def format_positivity_header(weeks: DataFrame) -> str:
    """Format the positivity header for the week with the highest `week_no`, breaking ties by latest start date."""
    current_week_start = F.max(F.struct("week_no", "week_start"))["week_start"]
    label = weeks.agg(week_label(current_week_start)).first()[0]
    return f"Percent Positivity ({label})" if label else "Percent Positivity"


def compare_last_two_weeks(history: DataFrame) -> DataFrame:
    """Compare each entity's last two weeks in `history`, which may not be consecutive calendar weeks."""

    def lag_by_week(name: str) -> Column:
        return F.lag(name).over(entity_window("week_start"))

    week_pairs = history.select(
        "entity",
        F.col("week_start").alias("this_week_start"),
        lag_by_week("week_start").alias("last_week_start"),
        F.col("tests_per_day").alias("tests_per_day_thisweek"),
        lag_by_week("tests_per_day").alias("tests_per_day_lastweek"),
        F.col("positivity").alias("positivity_thisweek"),
        lag_by_week("positivity").alias("positivity_lastweek"),
        F.isnull(F.lead("week_start").over(entity_window("week_start"))).alias(
            "is_last"
        ),
    )
    changes = {
        "change_in_tests": relative_change(
            "tests_per_day_thisweek", "tests_per_day_lastweek"
        ),
        "change_in_positivity": relative_change(
            "positivity_thisweek", "positivity_lastweek"
        ),
    }
    return week_pairs.filter("is_last").drop("is_last").withColumns(changes)


def get_current_periods(history: DataFrame) -> DataFrame:
    """Return the 'thisweek' and 'lastweek' header periods: the highest week number and the one before it."""
    # The number of distinct (week_no, week_start) pairs is bounded by the calendar, regardless of entity count.
    weeks = history.agg(F.collect_set(F.struct("week_no", "week_start")).alias("weeks"))
    current_week = F.col("thisweek")

    def is_previous_week(week: Column) -> Column:
        return (week["week_no"] == current_week["week_no"] - 1) & (
            week["week_start"] < current_week["week_start"]
        )

    return (
        weeks.withColumn("thisweek", F.array_max("weeks"))
        .withColumn("lastweek", F.array_max(F.filter("weeks", is_previous_week)))
        .unpivot([], ["thisweek", "lastweek"], "period", "week")
        .filter("week is not null")
        .select("period", "week.*", week_label("week.week_start").alias("week_label"))
    )


def _rounded_positivity() -> Column:
    return round_even(ratio("positives", "tests"), 4)


def weekly_testing_summary(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize testing by closed week (starting on Sunday), per area and nationally."""
    partial_aggs = to_partial_aggregates(
        read_submissions(spark, input_dir, settings, first=settings.history_start)
    )
    summary = build_weekly_summary(
        filter_closed_weeks(partial_aggs, last_day(partial_aggs)), settings
    )
    return summary.select(
        "entity", "week_start", "week_label", "days_reported", *_METRICS
    )


@returns_stored_rows
def weekly_testing_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the numbered history of each entity's most recent usable weeks."""
    history = build_weekly_history(
        weekly_testing_summary(spark, input_dir, settings), settings
    )
    return store(
        history, f"{resolve_output_folder(spark, output_dir)}/weekly_testing_history"
    )


def week_over_week(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each entity's relative change in daily tests and positivity between its last two usable weeks."""
    return compare_last_two_weeks(
        build_weekly_history(
            weekly_testing_summary(spark, input_dir, settings), settings
        )
    )


def period_labels(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the labels of the current and previous reporting weeks for table headers."""
    return get_current_periods(
        build_weekly_history(
            weekly_testing_summary(spark, input_dir, settings), settings
        )
    )


def latest_week_positivity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each entity's latest weekly positivity to CSV, with the current week in the column header.

    The returned DataFrame holds the header as a column value so that its schema is stable across weeks.
    """
    latest_weeks = checkpoint(
        get_latest_weeks(weekly_testing_summary(spark, input_dir, settings))
    )
    header = format_positivity_header(latest_weeks)
    formatted = latest_weeks.select(
        "entity",
        "week_start",
        format_percent("positivity").alias("positivity_text"),
        F.lit(header).alias("header"),
    )
    display_table = select_with_headers(
        formatted, {"entity": "Jurisdiction", "positivity_text": header}
    )
    store_csv(
        display_table,
        f"{resolve_output_folder(spark, output_dir)}/latest_week_positivity",
    )
    return formatted


def bucket_weeks(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Tag each submission in a closed week with its week, and flag the last seven days of the filtered data."""
    dated_reports = filter_dated_reports(
        LAB_REPORTS.read(spark, input_dir).filter(
            is_on_or_after("reported_at", settings.history_start)
        )
    )
    days = checkpoint(dated_reports.select("report_date").distinct())
    is_current = (
        F.datediff(last_day(filter_closed_weeks(days, last_day(days))), "report_date")
        < 7
    )
    return (
        filter_closed_weeks(dated_reports, last_day(days))
        .select(
            "submission_id",
            "entity",
            "report_date",
            week_start("report_date").alias("week_start"),
        )
        .withColumns(
            {
                "week_end": F.date_add("week_start", 6),
                "week_label": week_label("week_start"),
                "previous_week_label": week_label(F.date_sub("week_start", 7)),
                "current_week": F.when(is_current, "Yes").otherwise("No"),
            }
        )
    )
