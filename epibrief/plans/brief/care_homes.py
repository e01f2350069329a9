"""The brief's table of deaths in long-term care homes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.display import format_count
from epibrief.operators.joins import join_lookups, find_unmatched_rows
from epibrief.operators.reshape import select_with_headers
from epibrief.plans.brief.display_table import DisplayTable
from epibrief.plans.cases.clean import CaseSource
from epibrief.plans.entities.dimension import with_display_position
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import CARE_DEATHS, ENTITIES, POPULATION
from epibrief.sources.store import store_csv
from epibrief.sources.workspace import checkpoint, resolve_output_folder

# The published column headers, in order.
HEADERS = {
    "province": "Province",
    "population": "Population",
    "total_deaths": "Total Deaths",
    "care_deaths": "Total Deaths in LTC Facilities",
}


def build_care_home_table(
    snapshot: DataFrame,
    population: DataFrame,
    entities: DataFrame,
    returns: DataFrame,
    settings: Settings = DEFAULTS,
) -> DisplayTable:
    """Build the table of population, deaths and care-home deaths from the latest case snapshot, excluding the cohort.

    The join key for returns is the entity's code, falling back to its name. Conflicting returns for the same code
    are all kept, since there is no way to tell which is correct.
    """
    metric_cols = ("population", "total_deaths", "care_deaths")
    deaths = snapshot.filter(F.col("entity") != settings.cohort.case_name).select(
        "entity", "row_id", "total_deaths"
    )
    enriched = join_lookups(
        deaths, [entities.withColumnRenamed("code", "province"), population], ["entity"]
    )
    keyed = checkpoint(enriched.withColumn("code", F.coalesce("province", "entity")))
    # Left join as inner join plus unmatched rows: Spark can only split a skewed key in `returns` in an inner join.
    joined = keyed.join(returns, "code").unionByName(
        find_unmatched_rows(keyed, returns, ["code"]), allowMissingColumns=True
    )
    rows = with_display_position(
        joined, settings, then_by=["row_id", "care_deaths"]
    ).select(
        "position",
        "entity",
        "province",
        *(format_count(name).alias(name) for name in metric_cols),
    )
    return DisplayTable(rows, select_with_headers(rows, HEADERS))


def care_home_deaths_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the table of population, total deaths and care-home deaths by code, and write it as CSV."""
    lookups = (
        feed.read(spark, input_dir) for feed in (POPULATION, ENTITIES, CARE_DEATHS)
    )
    table = build_care_home_table(
        CaseSource(spark, input_dir, settings).snapshot(), *lookups, settings
    )
    store_csv(
        table.display,
        f"{resolve_output_folder(spark, output_dir)}/care_home_deaths_table",
    )
    return table.rows
