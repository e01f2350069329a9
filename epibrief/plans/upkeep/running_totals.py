"""Running totals table, updated incrementally one daily load at a time.

A load contains the submissions entered on one day, regardless of their report date. A late-arriving submission
increases its entity's totals from its report date onward, so a load can restate history. Only the affected rows are
written, as a new layer on top of the existing data.

Rows can also be added to a load that was already applied, or be deleted from the feed. Each stored row therefore tracks
the delta applied by every load, and a run applies the difference between those deltas and the feed.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epibrief.functions.dates import date_literal, month_start, parse_date
from epibrief.functions.numbers import non_negative_or_zero, sums_or_zero
from epibrief.operators.joins import broadcast_if_small
from epibrief.operators.panel import cumulative_window
from epibrief.plans.lab.submissions import dated_submissions
from epibrief.sources.derived import FeedState, get_feed_state, read_rows_since
from epibrief.sources.feeds import LAB_REPORTS
from epibrief.sources.layers import LayeredTable
from epibrief.sources.store import returns_stored_rows
from epibrief.sources.workspace import checkpoint, resolve_output_folder

FIRST_LOAD = date(2021, 5, 17)

_KEYS = ("entity", "report_date")
_AMOUNTS = ("submissions", "tests", "positives")
_MAX_PUSHDOWN_ENTITIES = 200
_SCHEMA = (
    "entity string, report_date date, tests bigint, positives bigint, cum_tests bigint, cum_positives bigint, "
    "last_load date, applied array<struct<load date, submissions bigint, tests bigint, positives bigint>>, month date"
)


def get_running_totals_table(spark: SparkSession, output_dir: str) -> LayeredTable:
    """Return the running totals table, partitioned by month. Its `loads` metadata lists the applied loads."""
    return LayeredTable(
        spark, f"{output_dir}/running_totals", _SCHEMA, _KEYS, partition_by="month"
    )


def build_load_deltas(reports: DataFrame, first_load: date) -> DataFrame:
    """Return one delta per submission, with its entity, date and `load`. Earlier and undated rows go to `first_load`."""
    load_date = F.greatest(parse_date("updated_at"), F.lit(first_load))
    amounts = (
        F.lit(1),
        non_negative_or_zero("tests"),
        non_negative_or_zero("positives"),
    )
    return (
        dated_submissions(reports)
        .select(*_KEYS, load_date, *amounts)
        .toDF(*_KEYS, "load", *_AMOUNTS)
    )


def compute_pending_deltas(deltas: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the nonzero differences between `deltas` and those already applied, by entity, date and load."""
    reversals = _explode_applied_deltas(stored).withColumns(
        {name: -F.col(name) for name in _AMOUNTS}
    )
    return _sum_deltas(deltas.unionByName(reversals)).filter(
        " or ".join(f"{name} != 0" for name in _AMOUNTS)
    )


def get_applied_deltas_since(
    stored: DataFrame, entities: DataFrame, start_date: date
) -> DataFrame:
    """Return the deltas applied to the checkpointed `entities` from `start_date` on, plus an opening balance for each.

    The opening balance aggregates all earlier dates before the shuffle. Its date is null, so it sorts first. Layers are
    sorted by entity, so a short entity list is also pushed down to the scan to skip the pages of other entities.
    """
    if (
        len(entity_rows := entities.take(_MAX_PUSHDOWN_ENTITIES + 1))
        <= _MAX_PUSHDOWN_ENTITIES
    ):
        stored = stored.filter(F.col("entity").isin([name for (name,) in entity_rows]))
    report_date = F.when(
        F.col("report_date") >= date_literal(start_date), F.col("report_date")
    )
    return (
        _explode_applied_deltas(stored)
        .groupBy(
            "entity",
            report_date.alias("report_date"),
            F.when(F.isnotnull(report_date), F.col("load")),
        )
        .agg(F.max("load").alias("load"), *sums_or_zero(*_AMOUNTS))
        .join(
            broadcast_if_small(entities, F.octet_length("entity") + 24),
            "entity",
            "left_semi",
        )
        .select(*_KEYS, "load", *_AMOUNTS)
    )


def get_deltas_for_later_loads(
    deltas: DataFrame, start_dates: DataFrame, load_date: date
) -> DataFrame:
    """Prune the deltas to the entities in loads after `load_date`, each from its first changed date onward.

    Earlier dates are aggregated into opening balances with a null date. These stay grouped by load, so that a load
    whose submissions were all reversed doesn't count as the entity's last load.
    """
    later_starts = start_dates.filter(F.col("load") > date_literal(load_date))
    entity_starts = checkpoint(
        later_starts.groupBy("entity").agg(F.min("first_day").alias("first_day"))
    )
    report_date = F.when(
        F.col("report_date") >= F.col("first_day"), F.col("report_date")
    )
    return (
        deltas.join(
            broadcast_if_small(entity_starts, F.octet_length("entity") + 32), "entity"
        )
        .groupBy("entity", report_date.alias("report_date"), "load", "due")
        .agg(*sums_or_zero(*_AMOUNTS))
    )


def compute_restated_rows(deltas: DataFrame, load_date: date) -> DataFrame:
    """Recompute the rows for each entity in a load, from that entity's first changed date onward.

    A delta takes effect from the load in its `due` column, which is null if an earlier run already applied it.
    """
    due = F.col("due")
    current_load = date_literal(load_date)
    deltas = deltas.filter(F.isnull(due) | (due <= current_load)).withColumn(
        "is_changed", due == current_load
    )
    is_changed = F.max("is_changed").alias("is_changed")
    has_submissions = F.col("submissions") > 0
    applied = F.sort_array(
        F.collect_list(F.when(has_submissions, F.struct("load", *_AMOUNTS)))
    ).alias("applied")
    return (
        deltas.repartition("entity")
        .groupBy(*_KEYS, "load")
        .agg(*sums_or_zero(*_AMOUNTS), is_changed)
        .groupBy(*_KEYS)
        .agg(*sums_or_zero("tests", "positives"), applied, is_changed)
        .withColumns(
            {
                "cum_tests": F.sum("tests").over(cumulative_window()),
                "cum_positives": F.sum("positives").over(cumulative_window()),
                "last_load": F.max(F.array_max("applied.load")).over(
                    cumulative_window()
                ),
                "is_changed": F.max("is_changed").over(cumulative_window()),
                "is_deleted": F.size("applied") == 0,
                "month": month_start("report_date"),
            }
        )
        .filter("is_changed")
        .drop("is_changed")
    )


def reconstruct_restatements(stored: DataFrame) -> DataFrame:
    """Return each row's totals before and after every load that increased them since the row was first stored.

    The values are derived backwards from the current totals. Only late-arriving deltas are propagated to an entity's
    later dates: those loaded when their report date, or a later one, was already in the table.
    """
    first_load = F.array_min("applied.load")
    date_desc_window = Window.partitionBy("entity").orderBy(F.desc("report_date"))
    load_desc_window = Window.partitionBy(*_KEYS).orderBy(F.desc("load_date"))
    late = F.filter("applied", lambda delta: delta["load"] > F.col("first_seen"))

    def build_old_and_new_totals(name: str) -> list[Column]:
        old_total = F.col(f"cum_{name}") - F.sum(name).over(load_desc_window)
        return [
            old_total.alias(f"old_cum_{name}"),
            (old_total + F.col(name)).alias(f"new_cum_{name}"),
        ]

    return (
        stored.withColumn("first_seen", F.min(first_load).over(date_desc_window))
        .withColumn(
            "late",
            F.flatten(
                F.collect_list(F.when(F.size(late) > 0, late)).over(cumulative_window())
            ),
        )
        .select(
            *_KEYS,
            "cum_tests",
            "cum_positives",
            F.inline(F.filter("late", lambda delta: delta.load > first_load)),
        )
        .groupBy(*_KEYS, "cum_tests", "cum_positives", F.col("load").alias("load_date"))
        .agg(*sums_or_zero("tests", "positives"))
        .filter("tests != 0 or positives != 0")
        .select(
            *_KEYS,
            "load_date",
            *build_old_and_new_totals("tests"),
            *build_old_and_new_totals("positives"),
        )
    )


def _explode_applied_deltas(stored: DataFrame) -> DataFrame:
    return stored.select(*_KEYS, F.inline("applied"))


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*_KEYS, "load").agg(*sums_or_zero(*_AMOUNTS))


@returns_stored_rows
def extend_running_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_load: date = FIRST_LOAD,
    last_load: date = date.max,
) -> DataFrame:
    """Apply the pending deltas of each daily load up to `last_load` to the running totals table, in date order.

    The result equals a full rebuild, regardless of interruptions, reruns or which loads new rows belong to. If the
    last run left nothing pending and files have only been added to the feed since, only the new files are read.
    """
    table = get_running_totals_table(spark, resolve_output_folder(spark, output_dir))
    metadata = table.notes()
    current_state = get_feed_state(spark, LAB_REPORTS, input_dir)
    previous_state = (
        FeedState(*metadata["feed"])
        if metadata.get("feed") and metadata["first_load"] == first_load.isoformat()
        else None
    )
    reports, is_incremental = read_rows_since(
        spark, LAB_REPORTS, input_dir, previous_state, current_state
    )
    deltas = build_load_deltas(reports, first_load)
    pending = checkpoint(
        _sum_deltas(deltas)
        if is_incremental
        else compute_pending_deltas(deltas, table.read())
    )
    start_dates = checkpoint(
        pending.groupBy("entity", "load").agg(F.min("report_date").alias("first_day"))
    )

    # Safe to collect: one row per load, so at most one per calendar day.
    start_by_load = dict(start_dates.groupBy("load").agg(F.min("first_day")).collect())
    if load_dates := sorted(
        load_date for load_date in start_by_load if load_date <= last_load
    ):
        entities = checkpoint(start_dates.select("entity").distinct())
        history = checkpoint(
            get_applied_deltas_since(
                table.read(), entities, min(start_by_load.values())
            )
        )
        deltas = history.unionByName(
            pending.withColumn("due", F.col("load")), allowMissingColumns=True
        )
        for load_date in load_dates:
            metadata = {
                "loads": sorted({*metadata.get("loads", ()), load_date.isoformat()}),
                "first_load": first_load.isoformat(),
                "feed": current_state if load_date == max(start_by_load) else None,
            }
            table.apply(compute_restated_rows(deltas, load_date), metadata)
            # The earliest load contains the backlog. Later loads restate little of it, so prune the deltas.
            if load_date == load_dates[0] and len(load_dates) > 1:
                deltas = checkpoint(
                    get_deltas_for_later_loads(deltas, start_dates, load_date)
                )
    table.compact()
    return table.read().drop("applied", "month")


def running_total_restatements(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_load: date = FIRST_LOAD,
) -> DataFrame:
    """List every stored running total that a later load increased, with its values before and after that load.

    The table is refreshed first. The result is derived from its current rows, so compaction does not affect it.
    """
    resolved_dir = resolve_output_folder(spark, output_dir)
    extend_running_totals(spark, input_dir, resolved_dir, first_load)
    return reconstruct_restatements(
        get_running_totals_table(spark, resolved_dir).read()
    )
