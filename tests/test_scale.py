"""Test how jobs distribute work across tasks, using skewed feeds and settings that simulate a much larger run."""

from datetime import datetime
from random import Random

import pytest

from epibrief.catalog import all_jobs
from epibrief.definitions import definition_files, build_sql_definition
from epibrief.sources.feeds import DAILY_CASES, LAB_REPORTS
from tests.event_log import EventLog
from tests.made_up import SKEWED_ENTITY, case_row, lab_row, generate_dirty_feeds
from tests.support import (
    CLUSTER_LIKE_CONF,
    FEEDS,
    assert_matches_sql,
    assert_same_rows,
    configured,
    append_feed_file,
    read_feed_rows,
    rows_of,
)

HOT_KEY_ROWS = 12_000
NUM_FILES = 8

# Scale Spark's partition split thresholds down to the test feeds, and disable the project's session tuning.
LARGE_RUN_CONF = {
    **CLUSTER_LIKE_CONF,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}

# Jobs that explicitly request a broadcast, mapped to the bound on its size.
BOUNDED_BROADCASTS = {
    "running_sum_by_submission": "one row per shuffle partition",
    "backfill_situation_figures": "one row per run date",
    "nowcast_daily_tests": "one row per day of age",
    "predict_missed_reports": "one row per combination of three fixed scales",
    "cluster_incidence_curves": "one row per cluster",
}

# Jobs that filter aggregated rows with a join, which Spark may push down below the aggregate.
JOBS_WITH_FILTERING_JOINS = [
    "care_return_audit",
    "consolidated_lab_reports",
    "merge_lab_revisions",
    "refresh_weekly_totals",
    "stream_distinct_submissions",
    "stream_revised_totals",
    "unmatched_entity_names",
]


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory) -> str:
    """Write skewed, multi-file feeds in which most rows share a hot key: one entity-day, ID or name."""
    feeds = generate_dirty_feeds(seed=4)
    hot_key_indices = range(HOT_KEY_ROWS)
    duplicate_row = lab_row("Ashby", "2021-05-12", 30, 3)
    revision = {
        "submission_id": duplicate_row["submission_id"],
        "received_at": datetime(2021, 5, 21),
        "withdrawn": False,
    }
    same_day_csv = f"prname,date,numtotal\n{SKEWED_ENTITY},2021-06-01,5\n"
    feeds["lab_reports"] += [
        lab_row(SKEWED_ENTITY, "2021-05-14", 10, n % 3, updated_at="2021-05-19")
        for n in hot_key_indices
    ]
    feeds["lab_reports"] += [duplicate_row] * HOT_KEY_ROWS
    feeds["lab_revisions"] += [
        {**duplicate_row, **revision, "revision_id": 1000 + n, "tests": n}
        for n in hot_key_indices
    ]
    feeds["daily_cases"] += [
        case_row("Silent", "2021-05-20", new_cases=n, total_deaths=n)
        for n in hot_key_indices
    ]
    feeds["lab_files"] += [
        (1000 + n, "again.csv", datetime(2021, 5, 23), "Day,Site")
        for n in hot_key_indices
    ]
    feeds["care_deaths"] += [
        (code, n) for code in ("XX", "AS") for n in hot_key_indices
    ]
    feeds["sheet_exports"] += [
        (1000 + n, "book", "PT Data", datetime(2021, 6, 9), same_day_csv * 100)
        for n in range(120)
    ]
    feeds["entity_aliases"] += [(f"Spelling {n}", "Old Ashby") for n in hot_key_indices]

    data_dir = tmp_path_factory.mktemp("lopsided")
    for feed in FEEDS:
        Random(0).shuffle(rows := feeds[feed.name])
        for file_index in range(NUM_FILES):
            append_feed_file(data_dir, feed, rows[file_index::NUM_FILES])
    return str(data_dir)


@pytest.fixture(scope="module")
def event_log(spark) -> EventLog:
    return EventLog(spark)


def run(df) -> None:
    df.write.format("noop").mode("append").save()


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", all_jobs())
def test_jobs_avoid_task_skew_and_unscalable_operators(
    spark, lopsided, event_log, name
):
    with configured(spark, LARGE_RUN_CONF), event_log.recorded() as metrics:
        result_df = all_jobs()[name](spark, lopsided)
        if name in definition_files():
            assert_matches_sql(result_df, build_sql_definition(name), lopsided)
        else:
            run(result_df)

    assert metrics.most_records_shuffled_to_one_task() < HOT_KEY_ROWS
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert not metrics.operators(forbidden_operator)
    assert not metrics.single_task_windows()
    assert name in BOUNDED_BROADCASTS or not metrics.operators("BroadcastExchange")


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", JOBS_WITH_FILTERING_JOINS)
def test_jobs_avoid_task_skew_when_planned_broadcast_is_too_large(
    spark, lopsided, event_log, name
):
    broadcast_fallback_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "10m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    with configured(
        spark, {**LARGE_RUN_CONF, **broadcast_fallback_conf}
    ), event_log.recorded() as metrics:
        run(all_jobs()[name](spark, lopsided))
    assert metrics.most_records_shuffled_to_one_task() < HOT_KEY_ROWS


@pytest.mark.parametrize(
    "name",
    ["running_sum_by_submission", "frozen_cumulative_panel", "situation_figures"],
)
def test_results_are_unchanged_after_losing_all_shuffle_output(
    spark, lopsided, event_log, name
):
    with configured(spark, LARGE_RUN_CONF):
        result_df = all_jobs()[name](spark, lopsided)
        expected = rows_of(result_df)
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        with event_log.recorded() as metrics:
            assert_same_rows(result_df, expected)
    assert any(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in metrics.tasks
    )


def test_plan_checks_detect_unpartitioned_window(spark, lopsided, event_log):
    reports_df = LAB_REPORTS.read(spark, lopsided)
    with event_log.recorded() as metrics:
        run(reports_df.selectExpr("row_number() over (order by entity)"))
    assert (
        metrics.single_task_windows()
        and metrics.most_records_shuffled_to_one_task() >= HOT_KEY_ROWS
    )


def test_situation_table_scans_lab_feed_once_and_prunes_columns(
    spark, sample, event_log
):
    with event_log.recorded() as metrics:
        all_jobs()["situation_table"](spark, sample)

    lab_row_count, case_row_count = (
        len(read_feed_rows(sample, feed)) for feed in (LAB_REPORTS, DAILY_CASES)
    )
    assert metrics.records_scanned() < 1.5 * lab_row_count + 2 * case_row_count
    read_schemas = " ".join(
        scan["metadata"]["ReadSchema"] for scan in metrics.operators("Scan parquet")
    )
    assert (
        "reported_at" in read_schemas
        and "note" not in read_schemas
        and "total_recovered" not in read_schemas
    )


def test_reporting_window_filter_is_pushed_down_to_scan(spark, sample, event_log):
    with event_log.recorded() as metrics:
        run(all_jobs()["seven_day_testing_summary"](spark, sample))
    pushed_filters = " ".join(
        scan["metadata"]["PushedFilters"] for scan in metrics.operators("Scan parquet")
    )
    assert "GreaterThanOrEqual(reported_at,2021-05-12)" in pushed_filters
