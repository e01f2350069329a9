"""Build a panel from the manually maintained case sheet, which already includes the published national total."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.operators.panel import densify, forward_fill, observed_days
from epibrief.operators.reshape import unpivot_numbered
from epibrief.operators.selection import last_day, get_latest_per_key
from epibrief.sources.feeds import DAILY_CASES

MEASURES = (
    "total_cases",
    "total_recovered",
    "total_deaths",
    "new_cases",
    "new_deaths",
    "active_cases",
)


def with_report_date(cases: DataFrame) -> DataFrame:
    """Add `report_date` by casting `dated_at` to a date."""
    return cases.withColumn("report_date", F.col("dated_at").cast("date"))


def dated_cases(cases: DataFrame) -> DataFrame:
    """Return the rows with a non-null entity and date, without deduplicating them.

    Rows from the clean table already have a `report_date` and are returned unchanged.
    """
    if "report_date" in cases.columns:
        return cases
    return with_report_date(cases.filter("entity is not null and dated_at is not null"))


def rejected_cases(cases: DataFrame) -> DataFrame:
    """Return the rows that `dated_cases` filters out, each with the first applicable `reason`."""
    reason = F.when(F.isnull("entity"), "no_entity").otherwise("no_date")
    return cases.filter("entity is null or dated_at is null").withColumn(
        "reason", reason
    )


def get_last_day_cases(cases: DataFrame) -> DataFrame:
    """Return the rows for the feed's latest date. Late-reporting entities are absent and duplicates are kept."""
    valid_cases = dated_cases(cases)
    # The result is small. Rebalancing gives Spark its actual size and stops a later sort from rescanning the feed.
    return valid_cases.filter(F.col("report_date") == last_day(valid_cases)).hint(
        "rebalance"
    )


def case_days(cases: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Deduplicate to the latest row per entity and date, keeping the measures and any columns in `also`."""
    keys = ["entity", "report_date"]
    valid_cases = dated_cases(cases).select(*keys, "row_id", *MEASURES, *also)
    return get_latest_per_key(valid_cases, keys, ["row_id"]).drop("row_id")


def forward_fill_case_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forward-fill each entity's case counts across all report dates so late-reporting entities still appear."""
    cases = DAILY_CASES.read(spark, input_dir)
    fill_cols = ["total_cases", "total_deaths", "active_cases"]
    filled = forward_fill(
        case_days(cases).select("entity", "report_date", *fill_cols), fill_cols
    )
    return densify(filled, observed_days(dated_cases(cases)), carry=fill_cols)


def unpivot_case_measures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot the full case feed to long format, with one labelled row per measure, for charts and dashboards."""
    cases = with_report_date(DAILY_CASES.read(spark, input_dir))
    return unpivot_numbered(cases, ["row_id", "entity", "report_date"], MEASURES)
