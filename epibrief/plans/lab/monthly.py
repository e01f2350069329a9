"""Testing rollup by entity and month, with subtotals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.dates import month_start
from epibrief.functions.numbers import sum_or_zero, sums_or_zero, ratio
from epibrief.plans.lab.submissions import dated_submissions
from epibrief.plans.lab.tallies import to_partial_aggregates, net_sums
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import LAB_REPORTS


def build_monthly_rollup(
    submissions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate submissions at the 'entity_month', 'entity', 'month' and 'total' grains.

    `tests` and `positives` are null if any input is null; the `known_` sums ignore nulls. Subtotals are
    computed from the entity-month aggregates to avoid expanding the feed once per grain.
    """
    entity_months = (
        to_partial_aggregates(submissions)
        .groupBy("entity", month_start("report_date").alias("month"))
        .agg(
            *net_sums(),
            sum_or_zero("tests").alias("known_tests"),
            sum_or_zero("positives").alias("known_positives")
        )
    )
    agg_exprs = [*net_sums(), *sums_or_zero("known_tests", "known_positives")]
    grouped = entity_months.groupingSets(
        [["entity", "month"], ["entity"], ["month"]], "entity", "month"
    ).agg(*agg_exprs)
    # Compute the grand total outside the grouping sets so that it exists even for an empty feed.
    rollup = grouped.unionByName(
        entity_months.agg(*agg_exprs), allowMissingColumns=True
    )

    has_entity = F.isnotnull("entity")
    has_month = F.isnotnull("month")
    grain = (
        F.when(has_entity & has_month, "entity_month")
        .when(has_entity, "entity")
        .when(has_month, "month")
    )
    return rollup.select(
        grain.otherwise("total").alias("grain"),
        F.coalesce("entity", F.lit(settings.total_name)).alias("entity"),
        F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("all")).alias("period"),
        "submissions",
        "tests",
        "positives",
        "known_tests",
        "known_positives",
        ratio("positives", "tests").alias("positivity"),
    )


def monthly_testing_rollup(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up testing metrics by entity and month, with labelled subtotals and a grand total."""
    return build_monthly_rollup(
        dated_submissions(LAB_REPORTS.read(spark, input_dir)), settings
    )
