"""Data quality checks for the regional workbooks: care-home returns and restated case metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.numbers import count_rows
from epibrief.operators.joins import join_lookups, find_unmatched_rows
from epibrief.operators.selection import get_latest_per_key
from epibrief.plans.cases.clean import CaseSource
from epibrief.plans.cases.feed import MEASURES
from epibrief.plans.ingest.workbooks import RECORD_ORDER, extract_case_sheet_records
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import CARE_DEATHS, ENTITIES, SHEET_EXPORTS


def validate_care_return(
    care_deaths: DataFrame, entities: DataFrame, deaths: DataFrame
) -> DataFrame:
    """Return one row per entity or unmatched code that fails validation. `problem` names the first failed check."""
    expected = entities.join(deaths, "entity", "left").withColumn(
        "code", F.coalesce("code", "entity")
    )
    stats_by_code = care_deaths.groupBy("code").agg(
        count_rows().alias("returns"),
        F.min("care_deaths").alias("lowest"),
        F.max("care_deaths").alias("highest"),
    )
    matched = join_lookups(expected, [stats_by_code], ["code"]).fillna({"returns": 0})
    problem = (
        F.when(F.isnull("entity"), "unknown_code")
        .when(F.col("returns") == 0, "no_return")
        .when(F.isnull("highest"), "no_count")
        .when(F.col("lowest") < F.col("highest"), "conflicting")
        .when(F.col("highest") > F.col("total_deaths"), "above_total_deaths")
        .when(F.col("returns") > 1, "repeated")
    )
    return (
        matched.unionByName(
            find_unmatched_rows(stats_by_code, expected, ["code"]),
            allowMissingColumns=True,
        )
        .select(
            "entity",
            "code",
            problem.alias("problem"),
            "returns",
            "lowest",
            "highest",
            "total_deaths",
        )
        .filter("problem is not null")
    )


def find_restated_metrics(records: DataFrame) -> DataFrame:
    """Return metrics whose last exported value differs from the first, ignoring empty and unparseable cells."""

    def first_and_last_version(measure: str) -> Column:
        version = F.when(
            F.isnotnull(measure),
            F.struct(*RECORD_ORDER, F.col(measure).alias("amount")),
        )
        return F.struct(
            F.min(version).alias("first"), F.max(version).alias("last")
        ).alias(measure)

    return (
        records.groupBy("entity", "report_date")
        .agg(*map(first_and_last_version, MEASURES))
        .unpivot(["entity", "report_date"], MEASURES, "measure", "versions")
        .select(
            "entity",
            "report_date",
            "measure",
            F.col("versions.first.amount").alias("first_amount"),
            F.col("versions.last.amount").alias("last_amount"),
            F.col("versions.last.export_id").alias("last_export_id"),
        )
        .filter("first_amount != last_amount")
    )


def care_return_audit(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the care-home returns that would produce an empty, duplicated or implausible row in the brief."""
    snapshot = CaseSource(spark, input_dir, settings).snapshot()
    deaths = get_latest_per_key(snapshot, ["entity"], ["row_id"]).select(
        "entity", "total_deaths"
    )
    entities = ENTITIES.read(spark, input_dir).filter(
        F.col("entity") != settings.cohort.case_name
    )
    return validate_care_return(CARE_DEATHS.read(spark, input_dir), entities, deaths)


def case_sheet_restatements(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the case metrics that a later workbook export restated and that may differ from an earlier brief."""
    return find_restated_metrics(
        extract_case_sheet_records(SHEET_EXPORTS.read(spark, input_dir)).filter(
            "reason is null"
        )
    )
