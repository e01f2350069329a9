"""The entity dimension: names, populations and display order."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.operators.ordering import number_rows
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import ENTITIES, POPULATION
from epibrief.sources.store import returns_stored_rows, store
from epibrief.sources.workspace import resolve_output_folder

logger = logging.getLogger(__name__)


def get_listed_areas(entities: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the areas expected to report: all listed entities except the total and the cohort."""
    return entities.filter(
        ~F.col("entity").isin(settings.total_name, settings.cohort.case_name)
    ).select("entity")


def with_sort_rank(df: DataFrame, entities: DataFrame) -> DataFrame:
    """Add each row's `sort_rank` from the display list; null for unlisted names."""
    return df.join(entities.select("entity", "sort_rank"), "entity", "left")


def with_display_position(
    df: DataFrame, settings: Settings = DEFAULTS, then_by: Sequence[str] = ()
) -> DataFrame:
    """Add a `position` ordered by `sort_rank`, with unranked names next and the total last. Break ties by name."""
    return number_rows(
        df, [F.col("entity") == settings.total_name, "sort_rank", "entity", *then_by]
    )


def entity_dimension(
    entities: DataFrame, population: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per entity in either table, with `is_listed` and `has_population` (per-capita rates) flags."""
    joined = entities.withColumn("is_listed", F.lit(True)).join(
        population, "entity", "full"
    )
    dimension = joined.select(
        "entity",
        "code",
        "sort_rank",
        "population",
        F.isnotnull("is_listed").alias("is_listed"),
        F.coalesce(F.col("population") > 0, F.lit(False)).alias("has_population"),
    )
    return with_display_position(dimension, settings)


@returns_stored_rows
def load_entity_dimension(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store the display list and populations as one dimension table, and warn if the total has no population."""
    dimension = entity_dimension(
        ENTITIES.read(spark, input_dir), POPULATION.read(spark, input_dir), settings
    )
    stored = store(
        dimension, f"{resolve_output_folder(spark, output_dir)}/entity_dimension"
    )
    if stored.filter(
        (F.col("entity") == settings.total_name) & F.col("has_population")
    ).isEmpty():
        logger.warning(
            "%s has no population, so national rates per head will be empty.",
            settings.total_name,
        )
    return stored
