"""Test that stored tables reach the same state after out-of-order updates and interrupted runs."""

from datetime import date, datetime
from pathlib import Path

import pytest

from epibrief.definitions import build_sql_definition
from epibrief.plans.ingest.workbooks import load_case_sheets
from epibrief.plans.upkeep.backfills import (
    backfill_seven_day_summaries,
    backfill_situation_figures,
)
from epibrief.plans.upkeep.case_exports import CaseTable, merge_case_exports
from epibrief.plans.upkeep.history import SubmissionHistory, lab_submission_history
from epibrief.plans.upkeep.revisions import SubmissionTable, merge_lab_revisions
from epibrief.plans.upkeep.running_totals import (
    extend_running_totals,
    get_running_totals_table,
)
from epibrief.plans.upkeep.weekly_totals import (
    refresh_weekly_totals,
    compute_unrevised_totals,
    get_weekly_totals_table,
)
from epibrief.sources.feeds import (
    DAILY_CASES,
    LAB_REPORTS,
    LAB_REVISIONS,
    POPULATION,
    SHEET_EXPORTS,
)
from epibrief.sources.store import StoredTable
from tests.event_log import EventLog
from tests.made_up import case_row, days, lab_row, generate_dirty_feeds
from tests.plain_csv import leading_day
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    append_feed_file,
    read_feed_rows,
    make_df,
    rows_of,
    write_feeds,
)

pytestmark = pytest.mark.side_by_side


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


@pytest.mark.parametrize(
    ("job", "write", "finished"),
    [
        (merge_lab_revisions, 1, False),
        (merge_lab_revisions, 2, False),
        (merge_lab_revisions, 2, True),
        (lab_submission_history, 2, False),
        (refresh_weekly_totals, 2, False),
        (refresh_weekly_totals, 2, True),
        (extend_running_totals, 2, False),
        (extend_running_totals, 3, True),
    ],
)
def test_rerun_completes_interrupted_run(
    spark, rough, tmp_path, stop_at_write, job, write, finished
):
    stop_at_write(tmp_path, write, finished)
    with pytest.raises(Stopped):
        job(spark, rough, str(tmp_path))
    assert_matches_sql(
        job(spark, rough, str(tmp_path)), build_sql_definition(job.__name__), rough
    )


@pytest.mark.parametrize("job", [extend_running_totals, backfill_seven_day_summaries])
def test_partitioning_handles_mistyped_years(spark, tmp_path, job):
    reports = [
        lab_row("A", f"{year}-05-01", 10, 1) for year in ("0221", "2021", "2201")
    ]
    feed_dir = write_feeds(tmp_path, lab_reports=reports)
    assert_matches_sql(
        job(spark, feed_dir), build_sql_definition(job.__name__), feed_dir
    )


def test_revision_merge_is_order_independent_and_idempotent(spark, rough, tmp_path):
    table = SubmissionTable(spark, str(tmp_path))
    table.seed(LAB_REPORTS.read(spark, rough), ids_per_shard=400)
    revisions_df = LAB_REVISIONS.read(spark, rough)
    for batch_filter in (
        "revision_id >= 100",
        "revision_id < 50",
        "revision_id between 30 and 120",
    ):
        table.merge(revisions_df.filter(batch_filter))
    assert_matches_sql(table.read(), build_sql_definition("merge_lab_revisions"), rough)


def test_late_revision_restates_submission_history(spark, tmp_path):
    def make_revision(revision_id: int, day: int) -> dict:
        return {
            "revision_id": revision_id,
            "submission_id": 1,
            "received_at": may(day),
            "withdrawn": day == 23,
        }

    def may(day: int) -> datetime:
        return datetime(2021, 5, day)

    history = SubmissionHistory(spark, str(tmp_path))
    history.add_originals(
        make_df(spark, LAB_REPORTS, [lab_row("A", None, 1, submission_id=1)] * 2)
    )
    for batch in (
        [make_revision(9_000, 23), make_revision(5_000, 22)],
        [make_revision(7, 21), make_revision(8, 24), make_revision(5_000, 22)],
    ):
        feed_dir = write_feeds(tmp_path / f"batch of {len(batch)}", lab_revisions=batch)
        history.add_revisions(LAB_REVISIONS.read(spark, feed_dir))
    assert_same_rows(
        history.read().select(
            "version_no",
            "revision_id",
            "withdrawn",
            "known_from",
            "known_until",
            "was_current",
        ),
        [
            (1, None, False, None, may(21), True),
            (2, 7, False, may(21), may(22), True),
            (3, 8, False, may(24), may(22), False),
            (4, 5_000, False, may(22), may(23), True),
            (5, 9_000, True, may(23), None, True),
        ],
    )


def test_merge_rewrites_only_affected_shards(spark, tmp_path):
    table = SubmissionTable(spark, str(tmp_path))
    table.seed(
        make_df(
            spark,
            LAB_REPORTS,
            [lab_row("A", None, 1, submission_id=n) for n in range(40)],
        ),
        ids_per_shard=10,
    )
    initial_revisions = [
        {"revision_id": n, "submission_id": n, "withdrawn": False}
        for n in range(0, 40, 3)
    ]
    table.merge(make_df(spark, LAB_REVISIONS, initial_revisions))
    partitions_before = StoredTable(spark, str(tmp_path)).partitions()
    table.merge(
        make_df(
            spark,
            LAB_REVISIONS,
            [
                *initial_revisions,
                {"revision_id": 99, "submission_id": 35, "withdrawn": True},
            ],
        )
    )
    partitions_after = StoredTable(spark, str(tmp_path)).partitions()
    assert [
        shard
        for shard in partitions_after
        if partitions_after[shard] != partitions_before[shard]
    ] == ["3"]
    assert table.read().count() == 39


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (merge_lab_revisions, "lab_submissions"),
        (lab_submission_history, "lab_submission_history"),
        (merge_case_exports, "case_days"),
        (refresh_weekly_totals, "weekly_totals"),
        (extend_running_totals, "running_totals"),
    ],
)
def test_rerun_writes_no_rows_until_new_data_arrives(spark, tmp_path, job, table):
    feed_dir = write_feeds(tmp_path / "in", **generate_dirty_feeds(seed=5))
    output_dir = tmp_path / "out"
    first_run_df = job(spark, feed_dir, str(output_dir))
    initial_files = list_data_files(output_dir / table)
    assert_same_rows(job(spark, feed_dir, str(output_dir)), first_run_df)
    assert list_data_files(output_dir / table) == initial_files != set()

    append_feed_file(feed_dir, LAB_REPORTS, [lab_row("Ashby", "2021-03-03", 7, 1)])
    append_feed_file(
        feed_dir,
        DAILY_CASES,
        [case_row("Ashby", day, total_cases=7) for day in ("2021-05-01", "2021-05-20")],
    )
    assert_same_rows(job(spark, feed_dir, str(output_dir)), job(spark, feed_dir))


@pytest.mark.parametrize(
    "job",
    [
        merge_lab_revisions,
        lab_submission_history,
        merge_case_exports,
        refresh_weekly_totals,
    ],
)
def test_reloads_changed_feed_with_same_row_count(spark, tmp_path, job):
    first_report = lab_row("A", "2021-05-03", 10, 1)
    second_report = lab_row("A", "2021-05-04", 100, 2)
    case_record = case_row("A", "2021-05-03", total_cases=5)
    withdrawal = {
        "revision_id": 1,
        "submission_id": first_report["submission_id"],
        "withdrawn": True,
    }
    revisions = [withdrawal | {"received_at": datetime(2021, 5, 21)}]
    original_dir = write_feeds(
        tmp_path / "a",
        lab_reports=[first_report, first_report],
        lab_revisions=revisions,
        daily_cases=[case_record],
    )
    corrected_cases = [case_record | {"total_cases": 7}]
    updated_dir = write_feeds(
        tmp_path / "b",
        lab_reports=[first_report, second_report],
        lab_revisions=revisions,
        daily_cases=corrected_cases,
    )

    stale_rows = set(rows_of(job(spark, original_dir, str(tmp_path))))
    assert (
        stale_rows
        != set(rows_of(job(spark, updated_dir, str(tmp_path))))
        == set(rows_of(job(spark, updated_dir)))
    )


def test_seed_loads_distinct_batches_of_equal_size(spark, tmp_path):
    table = SubmissionTable(spark, str(tmp_path))
    for num_tests in (1, 2):
        table.seed(make_df(spark, LAB_REPORTS, [lab_row("A", None, num_tests)]))
    assert_same_rows(table.read().select("tests"), [(1,), (2,)])


def test_export_merge_is_order_independent_and_idempotent(spark, rough, tmp_path):
    table = CaseTable(spark, f"{tmp_path}/cases")
    table.seed(DAILY_CASES.read(spark, rough))
    records_df = load_case_sheets(SHEET_EXPORTS.read(spark, rough), str(tmp_path))
    for batch_filter in (
        "month(exported_at) = 6",
        "record_no > 10",
        "month(exported_at) < 6",
    ):
        table.merge(records_df.filter(batch_filter))
    assert_same_rows(table.read(), merge_case_exports(spark, rough))


def test_incremental_refresh_matches_full_rebuild(spark, tmp_path):
    feeds = generate_dirty_feeds(seed=3)
    revisions = feeds.pop("lab_revisions")
    data_dir = write_feeds(tmp_path, **feeds)
    for batch in (revisions[:80], revisions[80:], []):
        append_feed_file(tmp_path, LAB_REVISIONS, batch)
        changes_df = refresh_weekly_totals(spark, data_dir, data_dir)
        assert_matches_sql(
            changes_df, build_sql_definition("refresh_weekly_totals"), data_dir
        )

    stored_df = (
        get_weekly_totals_table(spark, data_dir).read().filter("submissions > 0")
    )
    rebuilt_df = compute_unrevised_totals(merge_lab_revisions(spark, data_dir))
    assert_same_rows(stored_df.drop("unrevised"), rebuilt_df.drop("unrevised"))


def test_loads_are_recorded_and_restate_only_from_earliest_affected_month(
    spark, tmp_path
):
    entries = [
        ("2021-03-01", 1, None),
        ("2021-05-16", 10, "2021-05-17"),
        ("2021-04-02", 100, "2021-05-18"),
    ]
    data_dir = write_feeds(
        tmp_path,
        lab_reports=[
            lab_row("A", day, num_tests, updated_at=updated_at)
            for day, num_tests, updated_at in entries
        ],
    )
    table = get_running_totals_table(spark, data_dir)

    extend_running_totals(spark, data_dir, data_dir, last_load=date(2021, 5, 17))
    march_partition = table.partitions()["2021-03-01"]
    totals_df = extend_running_totals(spark, data_dir, data_dir).select(
        "cum_tests", "last_load"
    )

    assert_same_rows(
        totals_df,
        [(1, date(2021, 5, 17)), (101, date(2021, 5, 18)), (111, date(2021, 5, 18))],
    )
    assert table.notes()["loads"] == ["2021-05-17", "2021-05-18"]
    assert table.partitions()["2021-03-01"] == march_partition


@pytest.mark.parametrize("finished", [False, True])
def test_late_rows_for_completed_load_are_counted_once(
    spark, tmp_path, stop_at_write, finished
):
    initial_rows = [
        lab_row("A", "2021-05-16", 6, 1, updated_at="2021-05-17"),
        lab_row("A", "2021-05-17", 10, 2),
    ]
    initial_rows += [lab_row("A", "2021-05-18", 0, 0, updated_at="2021-05-18")]
    data_dir = write_feeds(tmp_path, lab_reports=initial_rows)
    extend_running_totals(spark, data_dir, data_dir)

    undated_row = lab_row("A", "2021-04-01", 1_000)
    late_row = lab_row("A", "2021-05-16", 100, 5, updated_at="2021-05-18")
    append_feed_file(
        tmp_path,
        LAB_REPORTS,
        [
            undated_row,
            late_row,
            initial_rows[0],
            lab_row("B", "2021-05-01", None, updated_at="junk"),
        ],
    )
    stop_at_write(tmp_path, 1, finished)
    with pytest.raises(Stopped):
        extend_running_totals(spark, data_dir, data_dir)
    totals_df = extend_running_totals(spark, data_dir, data_dir)

    assert_same_rows(
        totals_df.select("cum_tests"), [(1_000,), (1_112,), (1_122,), (1_122,), (0,)]
    )
    assert_matches_sql(
        totals_df, build_sql_definition("extend_running_totals"), data_dir
    )


def test_late_row_load_reads_only_new_file_and_rewrites_only_affected_rows(
    spark, tmp_path
):
    reports = [
        lab_row(f"Area {n}", day, 10, 1)
        for n in range(60)
        for day in days("2021-02-01", "2021-05-16")
    ]
    data_dir = write_feeds(tmp_path, lab_reports=reports)
    extend_running_totals(spark, data_dir, data_dir)

    append_feed_file(
        tmp_path,
        LAB_REPORTS,
        [lab_row("Area 7", "2021-04-27", 5, 2, updated_at="2021-05-19")],
    )
    with EventLog(spark).recorded() as metrics:
        totals_df = extend_running_totals(spark, data_dir, data_dir)
    assert metrics.records_written() == 20 and metrics.rows_read("lab_reports") == 1
    assert max(map(sum, metrics.records_shuffled_by_stage())) < 30
    assert_matches_sql(
        totals_df, build_sql_definition("extend_running_totals"), data_dir
    )


def test_running_totals_exclude_rows_deleted_from_feed(spark, tmp_path):
    rows = [lab_row("A", "2021-03-01", 5), lab_row("A", "2021-05-01", 7)]
    extend_running_totals(
        spark, write_feeds(tmp_path / "full", lab_reports=rows), str(tmp_path)
    )
    totals_df = extend_running_totals(
        spark, write_feeds(tmp_path / "cut", lab_reports=rows[1:]), str(tmp_path)
    )
    assert_same_rows(
        totals_df.select("report_date", "cum_tests"), [(date(2021, 5, 1), 7)]
    )


def test_restarted_backfill_preserves_completed_partitions(
    spark, rough, tmp_path, stop_at_write
):
    table = StoredTable(spark, f"{tmp_path}/seven_day_summaries")
    stop_at_write(tmp_path, 2)
    with pytest.raises(Stopped):
        backfill_seven_day_summaries(spark, rough, str(tmp_path), dates_per_write=10)
    completed_partitions = table.partitions()

    result_df = backfill_seven_day_summaries(spark, rough, str(tmp_path))
    assert_matches_sql(
        result_df, build_sql_definition("backfill_seven_day_summaries"), rough
    )
    assert (
        len(completed_partitions) == 10
        and completed_partitions.items() <= table.partitions().items()
    )


@pytest.mark.parametrize(
    ("input_dir", "first", "last"),
    [
        ("sample", "2021-05-07", "2021-05-20"),
        ("rough", "2021-02-18", "2021-03-06"),
        ("rough", "2021-05-18", "2021-05-31"),
        ("empty", "2021-05-07", "2021-05-20"),
    ],
    indirect=["input_dir"],
)
def test_backfilled_figures_are_point_in_time_correct(
    spark, input_dir, first, last, tmp_path, stop_at_write
):
    run_dates = list(days(first, last))
    backfill_kwargs = {
        "output_dir": str(tmp_path),
        "first_run_date": run_dates[0],
        "last_run_date": run_dates[-1],
    }
    stop_at_write(tmp_path, 2)
    with pytest.raises(Stopped):
        backfill_situation_figures(spark, input_dir, **backfill_kwargs)
    result_df = backfill_situation_figures(spark, input_dir, **backfill_kwargs)

    reports, cases, population = (
        read_feed_rows(input_dir, feed)
        for feed in (LAB_REPORTS, DAILY_CASES, POPULATION)
    )
    known_from_dates = [
        max(
            leading_day(row[column]) or date.min
            for column in ("reported_at", "updated_at")
        )
        for row in reports
    ]
    for run_date in run_dates:
        snapshot_dir = write_feeds(
            tmp_path / str(run_date),
            lab_reports=[
                row
                for row, day in zip(reports, known_from_dates, strict=True)
                if day <= run_date
            ],
            daily_cases=[
                row
                for row in cases
                if row["dated_at"] and row["dated_at"].date() <= run_date
            ],
            population=population,
        )
        sql = build_sql_definition("situation_figures").replace(
            "2021-05-20", str(run_date)
        )
        assert_matches_sql(
            result_df.filter(result_df.run_date == run_date).drop("run_date"),
            sql,
            snapshot_dir,
        )
