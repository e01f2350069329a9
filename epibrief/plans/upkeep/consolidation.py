"""Consolidation of all ingested data into the brief's input feeds.

The brief uses its feeds as is. Consolidated feeds have the same schemas, but also include revisions, uploads and
sheet exports, are deduplicated, and use each entity's canonical name where one is listed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.operators.joins import (
    find_duplicate_keys,
    split_by_keys,
    find_unmatched_rows,
)
from epibrief.operators.ordering import number_rows
from epibrief.operators.selection import get_latest_per_key, global_aggregate
from epibrief.operators.totals import count_rows_per_frame
from epibrief.plans.cases.feed import dated_cases, rejected_cases
from epibrief.plans.entities.aliases import resolve_listed_names, rename_entities
from epibrief.plans.ingest.lab_files import (
    accepted_records,
    quarantined_records,
    find_duplicate_files,
    validate_uploads,
)
from epibrief.plans.ingest.workbooks import RECORD_ORDER, extract_case_sheet_records
from epibrief.plans.upkeep.revisions import get_latest_revisions
from epibrief.sources.feeds import (
    CARE_DEATHS,
    DAILY_CASES,
    ENTITIES,
    ENTITY_ALIASES,
    LAB_FILES,
    LAB_REPORTS,
    LAB_REVISIONS,
    POPULATION,
    SHEET_EXPORTS,
)
from epibrief.sources.store import VersionedFolder
from epibrief.sources.workspace import resolve_output_folder


def get_current_submissions(reports: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return each submission's current version, deduplicated. Rows without revisions or duplicates are not shuffled."""
    keys = ["submission_id"]
    revised = (
        get_latest_revisions(revisions)
        .filter(~F.col("withdrawn"))
        .select(reports.columns)
    )
    affected, unaffected = split_by_keys(
        reports,
        find_duplicate_keys(reports, keys).unionByName(revisions.select(keys)),
        keys,
    )
    return unaffected.unionByName(
        find_unmatched_rows(affected.distinct(), revisions, keys)
    ).unionByName(revised)


def uploaded_submissions(files: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the accepted records of each distinct upload, assigning submission ids after the maximum in `existing`."""
    unique_files = files.join(find_duplicate_files(files), "file_id", "left_anti")
    records = number_rows(
        accepted_records(validate_uploads(unique_files), "record_no"),
        ["file_id", "record_no"],
    )
    max_id = global_aggregate(existing, F.coalesce(F.max("submission_id"), F.lit(0)))
    return LAB_REPORTS.conform(
        records.withColumn("submission_id", max_id + F.col("position"))
    )


def union_case_rows(cases: DataFrame, exports: DataFrame) -> DataFrame:
    """Union the valid rows from the case feed and the exported case sheets."""
    records = (
        extract_case_sheet_records(exports)
        .filter("reason is null")
        .drop("reason", "raw_text")
    )
    return (
        dated_cases(cases)
        .drop("dated_at")
        .unionByName(records, allowMissingColumns=True)
    )


def get_latest_case_rows(case_rows: DataFrame) -> DataFrame:
    """Return the latest row per entity and day in the case feed schema. Exports supersede the original feed."""
    latest = get_latest_per_key(
        case_rows, ["entity", "report_date"], [*RECORD_ORDER, "row_id"]
    )
    numbered = number_rows(latest, ["report_date", "entity"], name="row_id")
    return DAILY_CASES.conform(numbered.withColumnRenamed("report_date", "dated_at"))


def consolidated_feeds_folder(spark: SparkSession, output_dir: str) -> VersionedFolder:
    """Return the output folder of `consolidate_feeds`. Its `newest()` can be used as the brief's `input_dir`."""
    return VersionedFolder(spark, f"{output_dir}/feeds")


def consolidated_lab_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the lab feed with revisions applied, uploads appended, duplicates removed and entity aliases resolved."""
    reports, revisions, files, aliases, entities = (
        feed.read(spark, input_dir)
        for feed in (LAB_REPORTS, LAB_REVISIONS, LAB_FILES, ENTITY_ALIASES, ENTITIES)
    )
    versions = reports.unionByName(revisions.select(reports.columns))
    uploaded = uploaded_submissions(files, versions)
    name_mapping = resolve_listed_names(
        versions.unionByName(uploaded), aliases, entities
    )
    return rename_entities(
        get_current_submissions(reports, revisions).unionByName(uploaded), name_mapping
    )


def consolidated_daily_cases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the case feed with sheet exports applied and entity aliases resolved, one row per entity and day."""
    cases, exports, aliases, entities = (
        feed.read(spark, input_dir)
        for feed in (DAILY_CASES, SHEET_EXPORTS, ENTITY_ALIASES, ENTITIES)
    )
    case_rows = union_case_rows(cases, exports)
    return get_latest_case_rows(
        rename_entities(case_rows, resolve_listed_names(case_rows, aliases, entities))
    )


def consolidate_feeds(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a consolidated version of the brief's five feeds and return their row counts.

    Invalid files, records and rows are written to `quarantine/` in the same version, each with a rejection reason.
    """
    rejects_by_source = {
        "lab_files": quarantined_records(
            validate_uploads(LAB_FILES.read(spark, input_dir))
        ),
        "case_sheets": extract_case_sheet_records(
            SHEET_EXPORTS.read(spark, input_dir)
        ).filter("reason is not null"),
        "daily_cases": rejected_cases(DAILY_CASES.read(spark, input_dir)),
    }
    feeds = {
        LAB_REPORTS: consolidated_lab_reports(spark, input_dir),
        DAILY_CASES: consolidated_daily_cases(spark, input_dir),
        **{
            feed: feed.read(spark, input_dir)
            for feed in (POPULATION, ENTITIES, CARE_DEATHS)
        },
    }
    with consolidated_feeds_folder(
        spark, resolve_output_folder(spark, output_dir)
    ).new_version() as version_dir:
        for feed, df in feeds.items():
            df.write.parquet(feed.path(version_dir))
        for name, rejects in rejects_by_source.items():
            rejects.write.parquet(f"{version_dir}/quarantine/{name}")
    return count_rows_per_frame(
        {feed.name: feed.read(spark, version_dir) for feed in feeds}, "feed"
    )
