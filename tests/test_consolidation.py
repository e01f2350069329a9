"""Test that consolidated feeds are complete and deduplicated, use canonical names, and can be used for the brief."""

from collections.abc import Callable
from datetime import datetime, time
from unicodedata import normalize

import pytest

from epibrief.definitions import build_sql_definition
from epibrief.plans.brief.situation import situation_table
from epibrief.plans.upkeep import consolidation
from epibrief.sources.feeds import (
    ENTITIES,
    LAB_CSV_HEADERS,
    LAB_FILES,
    LAB_REPORTS,
    LAB_REVISIONS,
    SHEET_EXPORTS,
)
from tests import plain_csv
from tests.support import (
    FEEDS,
    assert_matches_sql,
    assert_same_records,
    assert_same_rows,
    run_reference_sql,
    append_feed_file,
    read_feed_rows,
    rows_of,
)

pytestmark = pytest.mark.side_by_side

parametrize_all_feeds = pytest.mark.parametrize(
    "input_dir", ["sample", "rough", "empty"], indirect=True
)


def make_name_resolver(input_dir: str) -> Callable[[str | None], str | None]:
    def normalize_name(name: str) -> str:
        return normalize("NFC", name).strip(" ").lower()

    canonical_names = {row["entity"] for row in read_feed_rows(input_dir, ENTITIES)}
    normalized_map = {
        normalize_name(name): name for name in sorted(canonical_names, reverse=True)
    }
    resolved_aliases = run_reference_sql("resolve_entity_aliases", input_dir)
    alias_map = {
        row["old_name"]: row["current_name"]
        for row in resolved_aliases
        if row["status"] == "listed"
    }
    exact_map = {**alias_map, **{name: name for name in canonical_names}, None: None}
    return lambda name: (
        exact_map[name]
        if name in exact_map
        else normalized_map.get(normalize_name(name), name)
    )


@parametrize_all_feeds
def test_consolidated_lab_reports_match_reference(spark, input_dir):
    duplicate_ids = {
        row["file_id"] for row in run_reference_sql("repeated_uploads", input_dir)
    }
    files = sorted(
        (file["file_id"], file["body"]) for file in read_feed_rows(input_dir, LAB_FILES)
    )
    records = [
        record
        for file_id, body in files
        if file_id not in duplicate_ids
        for record in plain_csv.parse_lab_upload(body)[1]
    ]
    ids = [
        row["submission_id"]
        for feed in (LAB_REPORTS, LAB_REVISIONS)
        for row in read_feed_rows(input_dir, feed)
    ]

    rows = run_reference_sql("merge_lab_revisions", input_dir)
    for submission_id, record in enumerate(records, start=max(ids, default=0) + 1):
        rows.append(
            {
                "submission_id": submission_id,
                **dict(zip(LAB_CSV_HEADERS, record, strict=True)),
            }
        )
    resolve_name = make_name_resolver(input_dir)
    expected = [{**row, "entity": resolve_name(row["entity"])} for row in rows]
    assert_same_records(
        consolidation.consolidated_lab_reports(spark, input_dir), expected
    )


@parametrize_all_feeds
def test_consolidated_daily_cases_match_reference(spark, input_dir):
    rows = sorted(
        run_reference_sql("dated_cases", input_dir), key=lambda row: row["row_id"]
    )
    rows += plain_csv.parse_case_records(read_feed_rows(input_dir, SHEET_EXPORTS))
    resolve_name = make_name_resolver(input_dir)
    latest_by_key = {
        (row["report_date"], resolve_name(row["entity"])): row for row in rows
    }
    expected = [
        {
            **latest_by_key[day, entity],
            "row_id": row_id,
            "entity": entity,
            "dated_at": datetime.combine(day, time()),
        }
        for row_id, (day, entity) in enumerate(sorted(latest_by_key), start=1)
    ]
    assert_same_records(
        consolidation.consolidated_daily_cases(spark, input_dir), expected
    )


def test_all_rejected_records_are_quarantined(spark, rough, tmp_path):
    consolidation.consolidate_feeds(spark, rough, str(tmp_path))
    version_dir = consolidation.consolidated_feeds_folder(spark, str(tmp_path)).newest()
    rejects = list(plain_csv.find_rejected_records(rough))
    for name, source, cols in (
        ("lab_files", "lab_files", ("file_id", "record_no")),
        ("case_sheets", "sheet_exports", ("export_id", "record_no")),
        ("daily_cases", "daily_cases", ("row_id", "cast(null as int)")),
    ):
        expected = [
            row[1:]
            for row in rejects
            if row[0] == source and (row[2] or name != "case_sheets")
        ]
        assert expected
        assert_same_rows(
            spark.read.parquet(f"{version_dir}/quarantine/{name}").selectExpr(
                *cols, "reason"
            ),
            expected,
        )


def test_brief_runs_on_consolidated_feeds(spark, rough, tmp_path):
    row_counts = dict(
        rows_of(consolidation.consolidate_feeds(spark, rough, str(tmp_path)))
    )
    feeds_dir = (
        consolidation.consolidated_feeds_folder(spark, str(tmp_path))
        .newest()
        .removeprefix("file:")
    )
    for feed in FEEDS:
        if feed.name in row_counts:
            assert len(read_feed_rows(feeds_dir, feed)) == row_counts[feed.name] > 0
        else:
            append_feed_file(feeds_dir, feed, [])
    assert_matches_sql(
        situation_table(spark, feeds_dir),
        build_sql_definition("situation_table"),
        feeds_dir,
    )
