"""Weekly testing totals table, updated incrementally from revisions without re-aggregating any week.

A total that is null because of one null count can't be corrected by subtraction. Each stored row therefore also
keeps its `unrevised` components: the sums of the non-null counts and the number of nulls. The current totals are
those components plus the net delta of all revisions, which makes a refresh idempotent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epibrief.functions.dates import month_start, week_start
from epibrief.functions.numbers import sums_or_zero
from epibrief.plans.lab.submissions import dated_submissions
from epibrief.plans.upkeep.revisions import (
    COUNTED_COLUMNS,
    get_latest_revisions,
    get_original_submissions,
)
from epibrief.sources.derived import has_loaded, read_with_digest
from epibrief.sources.feeds import LAB_REPORTS, LAB_REVISIONS
from epibrief.sources.store import StoredTable
from epibrief.sources.workspace import checkpoint, resolve_output_folder

_KEYS = ["entity", "week_start"]
_TOTALS = ("submissions", "tests", "positives")
_COMPONENTS = (*_TOTALS, "unknown_tests", "unknown_positives")


def get_weekly_totals_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the weekly totals table, partitioned by month. Entity-weeks with no submissions left remain as zeros."""
    totals_ddl, components_ddl = (
        ", ".join(f"{name} bigint" for name in names)
        for names in (_TOTALS, _COMPONENTS)
    )
    schema = f"entity string, week_start date, {totals_ddl}, unrevised struct<{components_ddl}>, month date"
    return StoredTable(
        spark, f"{output_dir}/weekly_totals", schema, partition_by="month"
    )


def compute_unrevised_totals(reports: DataFrame) -> DataFrame:
    """Aggregate deduplicated submissions into weekly totals, before any revisions."""
    weekly = _sum_components(
        _to_weighted_components(_select_weekly_counts(reports).distinct(), weight=1),
        "unrevised",
    )
    return _to_table_schema(
        weekly.withColumn("totals", _totals_from_components(F.col("unrevised")))
    )


def compute_weekly_revision_deltas(
    reports: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Compute the net delta (`effect`) for every entity-week that contains any version of a revised submission.

    Superseded revisions are included with zero weight, because an earlier refresh may have counted them.
    """
    latest_revisions = get_latest_revisions(revisions)
    components = (
        _to_weighted_components(
            _select_weekly_counts(latest_revisions.filter(~F.col("withdrawn"))),
            weight=1,
        )
        .unionByName(
            _to_weighted_components(
                _select_weekly_counts(
                    get_original_submissions(
                        reports.select(*COUNTED_COLUMNS), latest_revisions
                    )
                ),
                weight=-1,
            )
        )
        .unionByName(
            _to_weighted_components(_select_weekly_counts(revisions), weight=0)
        )
    )
    return _sum_components(components, "effect")


def apply_revision_deltas(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return each affected entity-week with its unrevised totals (`before`) and its current `totals`."""
    zeros = F.struct(*(F.lit(0).cast("bigint").alias(name) for name in _COMPONENTS))
    revised = F.struct(
        *(
            (F.col(f"unrevised.{name}") + F.col(f"effect.{name}")).alias(name)
            for name in _COMPONENTS
        )
    )
    return (
        deltas.join(stored.select(*_KEYS, "unrevised"), _KEYS, "left")
        .withColumn("unrevised", F.coalesce("unrevised", zeros))
        .select(
            *_KEYS,
            "unrevised",
            _totals_from_components(F.col("unrevised")).alias("before"),
            _totals_from_components(revised).alias("totals"),
        )
    )


def _select_weekly_counts(submissions: DataFrame) -> DataFrame:
    week = week_start("report_date").alias("week_start")
    return dated_submissions(submissions).select(
        "submission_id", "entity", week, "tests", "positives"
    )


def _to_weighted_components(submissions: DataFrame, weight: int) -> DataFrame:
    count_columns = ("tests", "positives")
    values = [
        F.lit(1),
        *map(F.col, count_columns),
        *(F.isnull(name).cast("int") for name in count_columns),
    ]
    return submissions.select(*_KEYS, *(value * weight for value in values)).toDF(
        *_KEYS, *_COMPONENTS
    )


def _sum_components(components: DataFrame, output_column: str) -> DataFrame:
    return components.groupBy(_KEYS).agg(
        F.struct(*sums_or_zero(*_COMPONENTS)).alias(output_column)
    )


def _totals_from_components(components: Column) -> Column:
    counts = (
        F.when(components[f"unknown_{name}"] == 0, components[name]).alias(name)
        for name in ("tests", "positives")
    )
    return F.struct(components["submissions"].alias("submissions"), *counts)


def _to_table_schema(weekly: DataFrame) -> DataFrame:
    return weekly.select(
        *_KEYS, "totals.*", "unrevised", month_start("week_start").alias("month")
    )


def refresh_weekly_totals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the weekly totals affected by revisions, and return those that differ from the unrevised feed.

    Every run returns the same result, even after an interruption, but writes only new or changed totals. Weeks are
    aggregated from the lab feed on the first run, and again only if its files have changed.
    """
    reports, digest = read_with_digest(spark, LAB_REPORTS, input_dir)
    revisions = LAB_REVISIONS.read(spark, input_dir)
    table = get_weekly_totals_table(spark, resolve_output_folder(spark, output_dir))
    if not has_loaded(table, digest):
        table.write(
            compute_unrevised_totals(reports),
            {"feed_digest": digest},
            replacing=table.partitions(),
        )

    affected = checkpoint(
        apply_revision_deltas(
            table.read(), compute_weekly_revision_deltas(reports, revisions)
        )
    )
    table.upsert(_to_table_schema(affected), _KEYS)
    changed = affected.filter(~F.equal_null("before", "totals"))
    totals = {"before": F.col("before"), "after": F.col("totals")}
    return changed.select(
        *_KEYS,
        *(
            totals[suffix][name].alias(f"{name}_{suffix}")
            for name in _TOTALS
            for suffix in totals
        ),
    )
