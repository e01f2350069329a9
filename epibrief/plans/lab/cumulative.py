"""Cumulative testing metrics as of the day before the lab feed's latest date, since that date is usually incomplete."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.numbers import sum_or_zero, sums_or_zero, ratio, round_whole
from epibrief.operators.selection import global_aggregate
from epibrief.operators.totals import with_total_rows
from epibrief.plans.lab.submissions import read_submissions
from epibrief.plans.lab.tallies import to_partial_aggregates
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import POPULATION


def cut_off_day() -> Column:
    """Return an aggregate expression for the day before the latest `report_date`, or null if that day has no rows."""
    previous_day = F.date_sub(F.max("report_date"), 1)
    return F.when(
        F.array_contains(F.collect_set("report_date"), previous_day), previous_day
    )


def compute_cumulative_indicators(
    partial_aggregates: DataFrame,
    cut_off: Column,
    population: DataFrame,
    settings: Settings = DEFAULTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute totals, positivity and tests per 1,000 people as of `cut_off` for each area, the cohort and the nation.

    A null cut-off returns no rows. Totals as of a single date only need a sum, so the daily panel is not built.
    The `by` columns are additional grouping keys.
    """
    is_within_cut_off = F.col("report_date") <= F.col("cut_off")
    area_totals = (
        partial_aggregates.withColumn("cut_off", cut_off)
        .filter("cut_off is not null")
        .groupBy(*by, "cut_off", "entity")
        .agg(
            sum_or_zero(F.when(is_within_cut_off, F.col("counted_tests"))).alias(
                "cum_tests"
            ),
            sum_or_zero(F.when(is_within_cut_off, F.col("counted_positives"))).alias(
                "cum_positives"
            ),
        )
    )
    totals = with_total_rows(
        area_totals,
        [*by, "cut_off"],
        sums_or_zero("cum_tests", "cum_positives"),
        settings.total_name,
    )
    return (
        _with_cohort(totals, settings)
        .join(population, "entity", "left")
        .select(
            *by,
            "entity",
            F.col("cut_off").alias("report_date"),
            "cum_tests",
            "cum_positives",
            ratio("cum_positives", "cum_tests").alias("positivity"),
            round_whole(ratio("cum_tests", "population", per=1000)).alias(
                "tests_per_1000"
            ),
        )
    )


def _with_cohort(df: DataFrame, settings: Settings) -> DataFrame:
    """Add a cohort row for each total row, and include the cohort's counts in the total."""
    cohort, entity = settings.cohort, F.col("entity")
    is_total = entity == settings.total_name
    entity_names = F.when(is_total, F.array(entity, F.lit(cohort.lab_name))).otherwise(
        F.array(entity)
    )
    adjusted_totals = {
        name: F.when(entity == cohort.lab_name, cohort_count)
        .when(is_total, F.col(name) + cohort_count)
        .otherwise(F.col(name))
        for name, cohort_count in (
            ("cum_tests", cohort.tests),
            ("cum_positives", cohort.positives),
        )
    }
    return df.withColumn("entity", F.explode(entity_names)).withColumns(adjusted_totals)


def cumulative_testing_indicators(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return cumulative tests, positivity and tests per 1,000 people as of the feed's last complete day."""
    partial_aggregates = to_partial_aggregates(
        read_submissions(spark, input_dir, settings)
    )
    cut_off = global_aggregate(
        partial_aggregates.select("report_date").distinct(), cut_off_day()
    )
    return compute_cumulative_indicators(
        partial_aggregates, cut_off, POPULATION.read(spark, input_dir), settings
    )
