"""Test that a few duplicates, revisions or renames do not trigger a full feed shuffle. All test data is synthetic."""

from datetime import datetime
from random import Random

import pytest

from epibrief.definitions import build_sql_definition
from epibrief.operators.joins import split_by_keys
from epibrief.plans.entities.aliases import rename_entities
from epibrief.plans.upkeep.consolidation import get_current_submissions
from epibrief.plans.upkeep.history import lab_submission_history
from epibrief.plans.upkeep.revisions import merge_lab_revisions
from epibrief.sources.feeds import LAB_REPORTS, LAB_REVISIONS
from tests.event_log import EventLog
from tests.made_up import lab_row
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    configured,
    make_df,
    rows_of,
    write_feeds,
)

pytestmark = pytest.mark.side_by_side

ROWS, NOTE_BYTES = 3_000, 1_000
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1"}


@pytest.fixture(scope="module")
def wordy(tmp_path_factory) -> str:
    """Write feeds whose size is dominated by incompressible notes."""
    notes = (Random(n).randbytes(NOTE_BYTES // 2).hex() for n in range(ROWS))
    reports = [
        lab_row("A", "2021-05-03", 10, 1, submission_id=n, note=note)
        for n, note in enumerate(notes)
    ]
    revisions = [
        {
            "revision_id": n,
            "submission_id": n * 200,
            "received_at": datetime(2021, 5, 21),
            "withdrawn": n % 3 == 0,
        }
        for n in range(20)
    ]
    return write_feeds(
        tmp_path_factory.mktemp("wordy"),
        lab_reports=reports + reports[::300],
        lab_revisions=revisions,
    )


@pytest.mark.parametrize("threshold", ["1", "-1"])
def test_split_by_keys_preserves_all_rows_and_has_no_false_negatives(spark, threshold):
    keys = [(None,), *((n,) for n in range(-500, 500))]
    lookup_keys = [(None,), (-7,), (7,), (7,)]
    df = make_df(spark, "key bigint", keys * 2)
    lookup_df = make_df(spark, "key int", lookup_keys)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        candidate_rows, unmatched_rows = map(
            rows_of, split_by_keys(df, lookup_df, ["key"])
        )
    assert_same_rows(candidate_rows + unmatched_rows, keys * 2)
    assert not set(lookup_keys) & set(unmatched_rows)


def test_history_is_shuffled_only_to_partition_its_two_writes(spark, wordy):
    with configured(spark, NO_AUTO_BROADCAST_CONF), EventLog(
        spark
    ).recorded() as metrics:
        assert_matches_sql(
            lab_submission_history(spark, wordy),
            build_sql_definition("lab_submission_history"),
            wordy,
        )
    assert metrics.bytes_shuffled() < 2.6 * ROWS * NOTE_BYTES


def test_merged_table_is_shuffled_only_to_partition_its_two_writes(spark, wordy):
    with configured(spark, NO_AUTO_BROADCAST_CONF), EventLog(
        spark
    ).recorded() as metrics:
        assert_matches_sql(
            merge_lab_revisions(spark, wordy),
            build_sql_definition("merge_lab_revisions"),
            wordy,
        )
    assert metrics.bytes_shuffled() < 2.6 * ROWS * NOTE_BYTES


def test_get_current_submissions_shuffles_only_revised_and_duplicate_rows(spark, wordy):
    reports_df, revisions_df = (
        feed.read(spark, wordy) for feed in (LAB_REPORTS, LAB_REVISIONS)
    )
    expected = rows_of(merge_lab_revisions(spark, wordy), *reports_df.columns)
    with configured(spark, NO_AUTO_BROADCAST_CONF), EventLog(
        spark
    ).recorded() as metrics:
        assert_same_rows(get_current_submissions(reports_df, revisions_df), expected)
    assert metrics.bytes_shuffled() < 0.2 * ROWS * NOTE_BYTES


def test_rename_entities_with_small_mapping_does_not_shuffle_reports(spark, wordy):
    reports_df = LAB_REPORTS.read(spark, wordy).select("entity", "note")
    name_mapping_df = make_df(
        spark, "entity string, listed_name string", [("A", "Ashby"), ("B", None)]
    )
    with configured(spark, NO_AUTO_BROADCAST_CONF), EventLog(
        spark
    ).recorded() as metrics:
        assert_same_rows(
            rename_entities(reports_df, name_mapping_df),
            [("Ashby", note) for _, note in rows_of(reports_df)],
        )
    assert metrics.bytes_shuffled() < 0.2 * ROWS * NOTE_BYTES
