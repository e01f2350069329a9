"""Test that clean tables stay in sync with their feeds and downstream jobs get the same results without reparsing."""

from dataclasses import replace
from datetime import date

import pytest

from epibrief.catalog import all_jobs
from epibrief.definitions import build_sql_definition
from epibrief.plans.brief.publish import publish_daily_brief
from epibrief.plans.cases.clean import clean_case_feed
from epibrief.plans.lab.daily import (
    daily_cumulative_extract,
    daily_incremental_extract,
    daily_testing_with_total,
)
from epibrief.plans.lab.submissions import clean_lab_reports
from epibrief.settings import DEFAULTS, Settings
from epibrief.sources.feeds import DAILY_CASES, LAB_REPORTS
from epibrief.sources.store import StoredTable
from tests.event_log import EventLog
from tests.made_up import case_row, lab_row, generate_dirty_feeds
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    append_feed_file,
    read_feed_rows,
    rows_of,
    write_feeds,
)

pytestmark = pytest.mark.side_by_side

READER_JOBS = [
    "care_home_deaths_table",
    "case_snapshot_rates",
    "cumulative_testing_indicators",
    "daily_testing_with_total",
    "national_trend_series",
    "recent_days_matrix",
    "seven_day_testing_summary",
    "situation_table",
    "weekly_testing_history",
]


@pytest.fixture(scope="module")
def event_log(spark) -> EventLog:
    return EventLog(spark)


@pytest.fixture(scope="module")
def cleaned(spark, sample, tmp_path_factory) -> Settings:
    clean_dir = str(tmp_path_factory.mktemp("clean"))
    clean_lab_reports(spark, sample, clean_dir)
    clean_case_feed(spark, sample, clean_dir)
    return replace(DEFAULTS, clean_dir=clean_dir)


@pytest.mark.parametrize("name", READER_JOBS)
def test_jobs_read_clean_tables_instead_of_raw_feeds(
    spark, sample, cleaned, event_log, name
):
    with event_log.recorded() as metrics:
        assert_matches_sql(
            all_jobs()[name](spark, sample, settings=cleaned),
            build_sql_definition(name),
            sample,
        )
    assert (
        metrics.rows_read("/lab_reports.parquet")
        == metrics.rows_read("/daily_cases.parquet")
        == 0
    )
    if name in ("care_home_deaths_table", "case_snapshot_rates", "situation_table"):
        assert (
            0
            < metrics.rows_read("/clean_case_feed/")
            < len(read_feed_rows(sample, DAILY_CASES)) / 50
        )


def test_daily_job_scans_raw_feed_once(spark, sample, event_log):
    with event_log.recorded() as metrics:
        daily_testing_with_total(spark, sample)
    assert metrics.rows_read("/lab_reports.parquet") == len(
        read_feed_rows(sample, LAB_REPORTS)
    )


def test_publish_scans_each_raw_feed_at_most_twice_and_never_on_rerun(
    spark, sample, event_log, tmp_path
):
    for max_scans in (2, 0):
        with event_log.recorded() as metrics:
            publish_daily_brief(spark, sample, str(tmp_path))
        for feed in (LAB_REPORTS, DAILY_CASES):
            scans = metrics.rows_read(f"/{feed.name}.parquet") / len(
                read_feed_rows(sample, feed)
            )
            assert min(max_scans, 1) <= scans <= max_scans


@pytest.mark.parametrize(
    ("job", "feed"), [(clean_lab_reports, LAB_REPORTS), (clean_case_feed, DAILY_CASES)]
)
def test_incremental_load_rewrites_only_affected_partitions(
    spark, tmp_path, event_log, stop_at_write, job, feed
):
    input_dir = write_feeds(tmp_path / "in", **generate_dirty_feeds(seed=6))
    output_dir = tmp_path / "out"
    job(spark, input_dir, str(output_dir))
    table = StoredTable(spark, f"{output_dir}/{job.__name__}")
    partitions_before = table.partitions()

    append_feed_file(
        input_dir,
        LAB_REPORTS,
        [lab_row("Ashby", "2021-05-01", 5), lab_row(None, "2021-03-01", 5)],
    )
    append_feed_file(
        input_dir,
        DAILY_CASES,
        [case_row("Nationwide", "2021-05-01", new_cases=5), case_row("Ashby", None)],
    )
    stop_at_write(output_dir, 2)
    with pytest.raises(Stopped):
        job(spark, input_dir, str(output_dir))
    with event_log.recorded() as metrics:
        valid_df = job(spark, input_dir, str(output_dir))

    assert metrics.rows_read(f"/{feed.name}.parquet") == 2
    assert [
        value
        for value, path in table.partitions().items()
        if partitions_before[value] != path
    ] == ["2021-05-01"]
    assert_matches_sql(valid_df, build_sql_definition(job.__name__), input_dir)
    rejected_df = StoredTable(spark, f"{output_dir}/quarantine/{feed.name}").read()
    assert valid_df.count() + rejected_df.count() == len(
        read_feed_rows(input_dir, feed)
    )


def test_replaced_feed_triggers_full_refresh(spark, rough, empty, tmp_path):
    replacement_dir = write_feeds(
        tmp_path / "in", daily_cases=[case_row("A", "0221-05-01")]
    )
    for input_dir in (rough, replacement_dir, empty):
        assert_matches_sql(
            clean_case_feed(spark, input_dir, str(tmp_path)),
            build_sql_definition("clean_case_feed"),
            input_dir,
        )


def test_clean_table_is_ignored_when_feed_or_cleaning_rules_change(spark, tmp_path):
    input_dir = write_feeds(
        tmp_path / "in",
        lab_reports=[lab_row(name, "2021-05-01", 5) for name in ("A", "Nationwide")],
    )
    clean_lab_reports(spark, input_dir, str(tmp_path))
    clamp_job = all_jobs()["clamp_corrections"]
    settings = replace(DEFAULTS, clean_dir=str(tmp_path))
    assert clamp_job(spark, input_dir, replace(settings, total_name="All")).count() == 2
    append_feed_file(input_dir, LAB_REPORTS, [lab_row("B", "2021-05-02", 5)])
    assert_same_rows(
        clamp_job(spark, input_dir, settings).select("entity"), [("A",), ("B",)]
    )


def test_both_extracts_include_cohort_row_when_its_date_is_recent(spark, tmp_path):
    input_dir = write_feeds(tmp_path, lab_reports=[lab_row("A", "2020-01-31", 10, 1)])
    cumulative_df = daily_cumulative_extract(spark, input_dir)
    keys = ["entity", "report_date"]
    assert ("Repatriated", 76, 13, date(2020, 1, 1), None) in rows_of(cumulative_df)
    assert_same_rows(
        cumulative_df.select(keys),
        daily_incremental_extract(spark, input_dir).select(keys),
    )
