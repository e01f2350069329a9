"""Test scan volume and restatement history when late-arriving data updates the layered running totals."""

from datetime import date

import pytest

from epibrief.cli import main
from epibrief.definitions import build_sql_definition
from epibrief.plans.upkeep.running_totals import (
    extend_running_totals,
    running_total_restatements,
    get_running_totals_table,
)
from epibrief.sources.feeds import LAB_REPORTS
from tests.event_log import EventLog
from tests.made_up import days, lab_row
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    configured,
    append_feed_file,
    write_feeds,
)

LATE_REPORTS = [
    lab_row("A", "2021-04-30", 10, 1),
    lab_row("A", "2021-05-02", 20, 2),
    lab_row("A", "2021-05-01", 5, 0, updated_at="2021-05-18"),
    lab_row("A", "2021-05-18", 40, 4, updated_at="2021-05-18"),
    lab_row("A", "2021-05-02", 3, 3, updated_at="2021-05-19"),
    lab_row("A", "2021-04-30", -7, -1, updated_at="2021-05-20"),
    *(lab_row("B", day, 1, 0) for day in days("2021-04-20", "2021-05-16")),
]
# Inserting a new day is not itself a restatement, and negative corrections are treated as 0.
EXPECTED_RESTATEMENTS = [
    ("A", date(2021, 5, 2), date(2021, 5, 18), 30, 35, 3, 3),
    ("A", date(2021, 5, 2), date(2021, 5, 19), 35, 38, 3, 6),
    ("A", date(2021, 5, 18), date(2021, 5, 19), 75, 78, 7, 10),
]


def test_full_compaction_preserves_restatements(spark, tmp_path):
    data_dir = write_feeds(tmp_path, lab_reports=LATE_REPORTS)
    assert_same_rows(
        running_total_restatements(spark, data_dir, data_dir), EXPECTED_RESTATEMENTS
    )
    assert (
        max(map(len, get_running_totals_table(spark, data_dir).partitions().values()))
        > 1
    )

    with configured(spark, {"spark.sql.session.timeZone": "UTC"}):
        main(["compact", "--output", data_dir])
    assert set(
        map(len, get_running_totals_table(spark, data_dir).partitions().values())
    ) == {1}
    assert_same_rows(
        running_total_restatements(spark, data_dir, data_dir), EXPECTED_RESTATEMENTS
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("n_late", [1, 12, 201])
def test_small_load_skips_parquet_pages_of_unaffected_entities(spark, tmp_path, n_late):
    reports = [
        lab_row(f"Area {n:03}", day, 10, 1)
        for n in range(250)
        for day in days("2021-04-15", "2021-05-16")
    ]
    data_dir = write_feeds(tmp_path, lab_reports=reports)
    with configured(spark, {"parquet.page.row.count.limit": "100"}):
        extend_running_totals(spark, data_dir, data_dir)

    late_reports = [
        lab_row(f"Area {n:03}", "2021-05-15", 5, 2, updated_at="2021-05-19")
        for n in range(n_late)
    ]
    append_feed_file(tmp_path, LAB_REPORTS, late_reports)
    with EventLog(spark).recorded() as metrics:
        totals_df = extend_running_totals(spark, data_dir, data_dir)
    assert metrics.records_written() == 2 * n_late
    assert (
        0
        < metrics.rows_read("running_totals")
        <= len(reports) / (10 if n_late < 200 else 1)
    )
    assert_matches_sql(
        totals_df, build_sql_definition("extend_running_totals"), data_dir
    )


@pytest.mark.side_by_side
def test_incremental_loads_do_not_reshuffle_backlog(spark, tmp_path):
    areas = [f"Area {n}" for n in range(10)]
    backlog = [
        lab_row(area, day, 10, 1)
        for area in areas
        for day in days("2021-02-01", "2021-05-16")
    ]
    load_dates = days("2021-05-18", "2021-05-20")
    daily_reports = [
        lab_row(area, day, 5, 1, updated_at=str(day))
        for area in areas
        for day in load_dates
    ]
    late_report = lab_row("Area 3", "2021-02-02", 7, 7, updated_at="2021-05-20")
    data_dir = write_feeds(
        tmp_path, lab_reports=[*backlog, *daily_reports, late_report]
    )
    with EventLog(spark).recorded() as metrics:
        totals_df = extend_running_totals(spark, data_dir, data_dir)
    # Allow one backlog shuffle each for aggregation, running totals and output file layout.
    assert (
        sum(
            sum(stage) > len(backlog) / 2
            for stage in metrics.records_shuffled_by_stage()
        )
        <= 3
    )
    assert_matches_sql(
        totals_df, build_sql_definition("extend_running_totals"), data_dir
    )


def test_retracts_deleted_rows_across_loads_with_duplicate_and_invalid_rows(
    spark, tmp_path
):
    retained_rows = [
        lab_row("A", "2021-05-01", 5, 1),
        lab_row("A", "2021-05-10", None),
        lab_row("B", "2021-05-03", 2, 0),
    ]
    retained_rows += [
        retained_rows[0],
        lab_row(None, "2021-05-02", 9, updated_at="2021-05-19"),
        lab_row("A", None, 9),
    ]
    deleted_rows = [
        lab_row("A", "2021-05-02", 30, 3, updated_at="2021-05-18"),
        lab_row("A", "2021-05-09", 400, 4, updated_at="2021-05-19"),
    ]
    inserted_rows = [lab_row("C", "2021-05-04", 1, 1, updated_at="2021-05-20")]
    extend_running_totals(
        spark,
        write_feeds(tmp_path / "before", lab_reports=retained_rows + deleted_rows),
        str(tmp_path),
    )

    data_dir = write_feeds(
        tmp_path / "after", lab_reports=retained_rows + inserted_rows
    )
    totals_df = extend_running_totals(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        totals_df, build_sql_definition("extend_running_totals"), data_dir
    )
