"""Test that each week is published exactly once and the watermark drops no submissions. All data is synthetic."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from epibrief.definitions import build_sql_definition
from epibrief.settings import DEFAULTS
from epibrief.sources.feeds import LAB_REPORTS
from epibrief.sources.store import StoredTable
from epibrief.streaming.closed_weeks import stream_closed_weeks
from tests.made_up import lab_row
from tests.plain_csv import leading_day
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    append_feed_file,
    read_feed_rows,
)

pytestmark = pytest.mark.side_by_side


def run(spark, base_dir: Path):
    return stream_closed_weeks(
        spark, str(base_dir), str(base_dir), replace(DEFAULTS, state_partitions=2)
    )


def list_written_weeks(base_dir: Path) -> list[str]:
    """Return the week of each distinct partition directory in the manifests of committed writes."""
    markers = base_dir.glob("stream_closed_weeks/final/*/_FINISHED")
    manifests = (
        json.loads(marker.with_name("_MANIFEST.json").read_text()) for marker in markers
    )
    return [
        week
        for week, _ in {
            entry for manifest in manifests for entry in manifest["partitions"].items()
        }
    ]


@pytest.mark.parametrize(
    ("write", "finished"), [(1, True), (2, True), (4, False), (4, True)]
)
def test_ordered_input_publishes_each_week_once_across_restarts(
    spark, rough, tmp_path, stop_at_write, write, finished
):
    def get_arrival_date(row: dict) -> date:
        return max(
            leading_day(row[column]) or date.min
            for column in ("reported_at", "updated_at")
        )

    rows = sorted(read_feed_rows(rough, LAB_REPORTS), key=get_arrival_date)
    batch_size = len(rows) // 3
    append_feed_file(tmp_path, LAB_REPORTS, rows[:batch_size])
    run(spark, tmp_path)
    append_feed_file(tmp_path, LAB_REPORTS, rows[batch_size : 2 * batch_size])
    stop_at_write(tmp_path, write, finished)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run(spark, tmp_path)
    append_feed_file(tmp_path, LAB_REPORTS, rows[2 * batch_size :])

    assert_matches_sql(
        run(spark, tmp_path), build_sql_definition("stream_closed_weeks"), rough
    )
    assert len(weeks := list_written_weeks(tmp_path)) == len(set(weeks)) > 3


def test_week_closes_after_deadline_and_is_unchanged_by_late_data(spark, tmp_path):
    def process_batch(*rows: dict):
        append_feed_file(tmp_path, LAB_REPORTS, rows)
        return (
            run(spark, tmp_path)
            .filter("week_start = '2021-05-02'")
            .select("entity", "status", "tests")
        )

    deadline_row = lab_row("A", "2021-05-02", 10, updated_at="2021-05-10")
    assert_same_rows(
        process_batch(lab_row("A", "2021-05-08", 1), lab_row("B", "2021-05-10", 5)), []
    )
    # The row that closes this week is itself late for its own week.
    closing_row = lab_row("B", "2021-05-11", 5, updated_at="2021-06-01")
    assert_same_rows(process_batch(closing_row, deadline_row), [("A", "final", 11)])

    late_entry = lab_row("A", "2021-05-03", 100, updated_at="2021/05/11")
    delayed = [lab_row("A", "2021-05-04", 1_000), lab_row("C", "2021-05-04", 7)]
    assert_same_rows(
        process_batch(late_entry, *delayed),
        [("A", "final", 11), ("A", "late", 1_100), ("C", "late", 7)],
    )
    late_df = (
        StoredTable(spark, f"{tmp_path}/stream_closed_weeks/late")
        .read()
        .select("submission_id")
    )
    assert_same_rows(
        late_df,
        [(row["submission_id"],) for row in (closing_row, late_entry, *delayed)],
    )


def test_mistyped_years_are_aggregated_as_regular_weeks(spark, tmp_path):
    append_feed_file(
        tmp_path,
        LAB_REPORTS,
        [lab_row("A", f"{year}-05-01", int(year)) for year in ("0221", "2021", "9021")],
    )
    assert_same_rows(
        run(spark, tmp_path).select("status", "tests"),
        [("final", 221), ("final", 2021)],
    )
