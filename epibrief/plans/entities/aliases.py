"""Resolve former names and spelling variants that the reports' exact-match joins would miss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.names import normalize_name
from epibrief.functions.numbers import (
    count_rows,
    non_negative_or_zero,
    sums_or_zero,
    ratio,
    round_whole,
)
from epibrief.operators.chains import resolve_chains
from epibrief.operators.joins import broadcast_if_small, join_lookups
from epibrief.plans.lab.submissions import dated_submissions
from epibrief.sources.feeds import (
    DAILY_CASES,
    ENTITIES,
    ENTITY_ALIASES,
    LAB_REPORTS,
    POPULATION,
)
from epibrief.sources.workspace import checkpoint

_ROW_BYTES = 48


def resolve_current_names(aliases: DataFrame) -> DataFrame:
    """Resolve each `old_name` to its `current_name` and the number of `hops`. Both are null for a cycle."""
    return resolve_chains(aliases, "old_name", "new_name").withColumnRenamed(
        "new_name", "current_name"
    )


def compute_totals_by_current_name(
    submissions: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Aggregate cumulative tests and positives by current name. Unresolved names are left unchanged."""
    totals_by_source_name = submissions.groupBy(F.col("entity").alias("old_name")).agg(
        F.sum(non_negative_or_zero("tests")).alias("cum_tests"),
        F.sum(non_negative_or_zero("positives")).alias("cum_positives"),
    )
    return (
        totals_by_source_name.join(resolve_current_names(aliases), "old_name", "left")
        .groupBy(F.coalesce("current_name", "old_name").alias("entity"))
        .agg(
            count_rows().alias("names_merged"),
            *sums_or_zero("cum_tests", "cum_positives")
        )
    )


def suggest_listed_names(names: DataFrame, entities: DataFrame) -> DataFrame:
    """Return the rows for unlisted entities, adding as `suggestion` a listed name with the same normalized form."""
    join_key = normalize_name("entity").alias("key")
    suggestions = (
        entities.select(join_key, "entity")
        .groupBy("key")
        .agg(F.min("entity").alias("suggestion"))
    )
    return join_lookups(
        names.join(entities, "entity", "left_anti").select("*", join_key),
        [suggestions],
        ["key"],
    ).drop("key")


def resolve_listed_names(
    names: DataFrame, aliases: DataFrame, entities: DataFrame
) -> DataFrame:
    """Map each unlisted entity to a `listed_name` via its alias chain, falling back to a normalized name match."""
    listed_names = entities.select(F.col("entity").alias("current_name"))
    renames = (
        resolve_current_names(aliases)
        .join(listed_names, "current_name")
        .withColumnRenamed("old_name", "entity")
    )
    return (
        suggest_listed_names(names.select("entity").distinct(), entities)
        .join(renames, "entity", "left")
        .select("entity", F.coalesce("current_name", "suggestion").alias("listed_name"))
    )


def rename_entities(df: DataFrame, replacements: DataFrame) -> DataFrame:
    """Replace each entity with its `listed_name`, if any. A small lookup table is broadcast to avoid a shuffle."""
    lookup = checkpoint(replacements.filter("listed_name is not null"))
    lookup = broadcast_if_small(
        lookup, _ROW_BYTES + F.octet_length("entity") + F.octet_length("listed_name")
    )
    renamed = join_lookups(df, [lookup], ["entity"]).withColumn(
        "entity", F.coalesce("listed_name", "entity")
    )
    return renamed.select(df.columns)


def resolve_entity_aliases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each alias chain and report whether it ends in a listed name, an unlisted name or a cycle."""
    listed_names = ENTITIES.read(spark, input_dir).select(
        F.col("entity").alias("current_name"), F.lit(True).alias("listed")
    )
    status = (
        F.when(F.isnull("hops"), "loop")
        .when(F.col("listed"), "listed")
        .otherwise("unlisted")
    )
    return (
        resolve_current_names(ENTITY_ALIASES.read(spark, input_dir))
        .join(listed_names, "current_name", "left")
        .select(
            "old_name",
            "current_name",
            F.col("hops").cast("int"),
            status.alias("status"),
        )
    )


def testing_by_current_name(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge the testing history of renamed entities and compute cumulative tests per 1,000 people."""
    submissions = dated_submissions(LAB_REPORTS.read(spark, input_dir))
    return (
        compute_totals_by_current_name(
            submissions, ENTITY_ALIASES.read(spark, input_dir)
        )
        .join(POPULATION.read(spark, input_dir), "entity", "left")
        .withColumn(
            "tests_per_1000", round_whole(ratio("cum_tests", "population", per=1000))
        )
        .drop("population")
    )


def unmatched_entity_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the names in the lab and case feeds that are not on the display list, with suggested matches."""
    lab_names, case_names = (
        feed.read(spark, input_dir).select(F.lit(feed.name).alias("feed"), "entity")
        for feed in (LAB_REPORTS, DAILY_CASES)
    )
    name_counts = (
        lab_names.unionByName(case_names)
        .filter("entity is not null")
        .groupBy("feed", "entity")
        .agg(count_rows().alias("row_count"))
    )
    unmatched = suggest_listed_names(name_counts, ENTITIES.read(spark, input_dir))
    return unmatched.select("feed", "entity", "row_count", "suggestion")
