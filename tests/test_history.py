"""Test scan volume and edge-case handling of the submission history job. All test data is synthetic."""

from datetime import datetime

import pytest

from epibrief.definitions import build_sql_definition
from epibrief.plans.upkeep.history import lab_submission_history
from epibrief.sources.feeds import LAB_REPORTS
from tests.event_log import EventLog
from tests.made_up import lab_row
from tests.support import assert_matches_sql, append_feed_file, write_feeds

pytestmark = pytest.mark.side_by_side


def make_revision(revision_id: int, submission_id: int) -> dict:
    received_at = datetime(2021, 5, 25 - revision_id)
    return {
        "revision_id": revision_id,
        "submission_id": submission_id,
        "received_at": received_at,
        "withdrawn": False,
    }


def test_versions_affected_by_revisions_are_looked_up_once(spark, tmp_path):
    reports = [lab_row("A", "2021-05-03", 10, 1, submission_id=n) for n in range(500)]
    reports.append(reports[7])
    data_dir = write_feeds(
        tmp_path,
        lab_reports=reports,
        lab_revisions=[make_revision(1, 7), make_revision(2, 8)],
    )
    with EventLog(spark).recorded() as metrics:
        history_df = lab_submission_history(spark, data_dir, data_dir)
    assert 0 < metrics.rows_read("/lab_reports.parquet") <= 4 * len(reports)
    assert 0 < metrics.rows_read("/lab_submission_history/") <= 4 * len(reports)
    assert_matches_sql(
        history_df, build_sql_definition("lab_submission_history"), data_dir
    )


def test_merges_late_duplicate_and_null_submissions_into_existing_history(
    spark, tmp_path
):
    initial_row = lab_row("A", "2021-05-03", 10, 1, submission_id=1)
    null_row = lab_row(None, None, None, submission_id=2)
    data_dir = write_feeds(
        tmp_path,
        lab_reports=[initial_row],
        lab_revisions=[make_revision(1, 2), make_revision(1, 2), make_revision(2, 2)],
    )
    lab_submission_history(spark, data_dir, data_dir)

    append_feed_file(tmp_path, LAB_REPORTS, [initial_row, null_row, null_row])
    assert_matches_sql(
        lab_submission_history(spark, data_dir, data_dir),
        build_sql_definition("lab_submission_history"),
        data_dir,
    )
