"""Joins of the case feed with lab results and care-home returns. Each side is aggregated before the join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.dates import week_start
from epibrief.functions.numbers import ratio, strict_sum, strict_sums
from epibrief.operators.joins import asof_join
from epibrief.operators.selection import get_latest_per_key
from epibrief.plans.cases.feed import case_days
from epibrief.plans.ingest.workbooks import care_returns
from epibrief.plans.lab.submissions import dated_submissions
from epibrief.plans.lab.tallies import aggregate_daily_counts
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import DAILY_CASES, ENTITIES, LAB_REPORTS, SHEET_EXPORTS


def join_cases_and_tests(panel: DataFrame, submissions: DataFrame) -> DataFrame:
    """Full outer join case and lab totals on entity and week. `found_in` records which feeds contain the key."""
    week = week_start("report_date").alias("week_start")
    cases = panel.groupBy("entity", week).agg(
        strict_sum("new_cases").alias("cases"), F.lit(True).alias("in_cases")
    )
    lab = submissions.groupBy("entity", week).agg(
        *strict_sums("tests", "positives"), F.lit(True).alias("in_lab")
    )
    found_in = (
        F.when(F.isnull("in_lab"), "cases")
        .when(F.isnull("in_cases"), "lab")
        .otherwise("both")
    )
    return cases.join(lab, ["entity", "week_start"], "full").select(
        "entity",
        "week_start",
        found_in.alias("found_in"),
        "cases",
        "tests",
        "positives",
        ratio("cases", "positives").alias("cases_per_positive"),
    )


def with_earlier_testing(panel: DataFrame, submissions: DataFrame) -> DataFrame:
    """As-of join each panel row to the entity's cumulative test counts at the latest strictly earlier `lab_date`."""
    testing = aggregate_daily_counts(submissions).withColumnRenamed(
        "report_date", "lab_date"
    )
    cumulative_aggs = {
        "lab_date": F.max("lab_date"),
        "cum_tests": F.sum("tests"),
        "cum_positives": F.sum("positives"),
    }
    joined = asof_join(
        panel,
        testing,
        "entity",
        "report_date",
        "lab_date",
        cumulative_aggs,
        same_day=False,
    )
    return joined.withColumn("positivity", ratio("cum_positives", "cum_tests"))


def compute_care_death_shares(
    returns: DataFrame, entities: DataFrame, panel: DataFrame
) -> DataFrame:
    """Divide care-home deaths in the latest return per entity and day by the total deaths known as of that day."""
    dated_returns = returns.withColumn("return_date", F.col("exported_at").cast("date"))
    latest_returns = (
        get_latest_per_key(
            dated_returns, ["code", "return_date"], ["export_id", "sheet_row"]
        )
        .join(entities, "code")
        .select("entity", "return_date", "care_deaths")
    )
    deaths = panel.filter("total_deaths is not null").select(
        "entity", F.col("report_date").alias("deaths_date"), "total_deaths"
    )
    latest_aggs = {
        "deaths_date": F.max("deaths_date"),
        "total_deaths": F.max_by("total_deaths", "deaths_date"),
    }
    joined = asof_join(
        latest_returns, deaths, "entity", "return_date", "deaths_date", latest_aggs
    )
    return joined.withColumn("care_share", ratio("care_deaths", "total_deaths"))


def weekly_cases_and_tests(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare reported cases with positive tests, by entity and week."""
    joined = join_cases_and_tests(
        case_days(DAILY_CASES.read(spark, input_dir)),
        dated_submissions(LAB_REPORTS.read(spark, input_dir)),
    )
    return joined.filter(F.col("entity") != settings.total_name)


def cases_with_latest_testing(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each day's total cases with the entity's cumulative test counts as of its latest prior lab report."""
    panel = case_days(DAILY_CASES.read(spark, input_dir)).filter(
        F.col("entity") != settings.total_name
    )
    submissions = dated_submissions(LAB_REPORTS.read(spark, input_dir))
    return with_earlier_testing(
        panel.select("entity", "report_date", "total_cases"), submissions
    )


def care_death_share_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the care-home share of each entity's deaths over time, from the archived weekly sheet exports."""
    returns = care_returns(SHEET_EXPORTS.read(spark, input_dir))
    return compute_care_death_shares(
        returns,
        ENTITIES.read(spark, input_dir),
        case_days(DAILY_CASES.read(spark, input_dir)),
    )
