"""Test the errata against a cell-level diff of two situation tables computed with the reference SQL."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from epibrief.plans.brief.errata import brief_errata
from epibrief.plans.upkeep.consolidation import (
    consolidated_daily_cases,
    consolidated_lab_reports,
)
from epibrief.settings import DEFAULTS
from epibrief.sources.feeds import DAILY_CASES, ENTITIES, LAB_REPORTS, POPULATION
from tests.made_up import case_row, lab_row
from tests.plain_csv import leading_day
from tests.support import (
    Stopped,
    assert_same_rows,
    run_reference_sql,
    append_feed_file,
    read_feed_rows,
    write_feeds,
)

pytestmark = pytest.mark.side_by_side

FORMATS = {"new_cases_per_100k": "z.1f", "tests_per_1000": "z.2f"}


def get_published_cells(
    work_dir: Path, input_dir: str, reports: list[dict], cases: list[dict]
) -> dict[str, dict[str, str]]:
    snapshot_dir = write_feeds(
        work_dir,
        lab_reports=[
            row
            for row in reports
            if (leading_day(row["reported_at"]) or date.min) <= DEFAULTS.run_date
        ],
        daily_cases=[
            row
            for row in cases
            if row["dated_at"] and row["dated_at"].date() <= DEFAULTS.run_date
        ],
        **{
            feed.name: read_feed_rows(input_dir, feed)
            for feed in (POPULATION, ENTITIES)
        },
    )
    cells = {}
    for row in sorted(
        run_reference_sql("situation_table", snapshot_dir),
        key=lambda row: row.pop("position"),
    ):
        location = row.pop("location")
        formatted = {
            name: format(value, FORMATS.get(name, ""))
            for name, value in row.items()
            if value is not None
        }
        cells["Nationwide" if location == "Total" else location] = formatted
    return cells


@pytest.mark.parametrize("input_dir", ["sample", "rough", "empty"], indirect=True)
def test_errata_lists_every_changed_cell(spark, input_dir, tmp_path):
    consolidated = (
        job(spark, input_dir).toArrow()
        for job in (consolidated_lab_reports, consolidated_daily_cases)
    )
    old = get_published_cells(
        tmp_path / "old",
        input_dir,
        *(read_feed_rows(input_dir, f) for f in (LAB_REPORTS, DAILY_CASES)),
    )
    new = get_published_cells(
        tmp_path / "new", input_dir, *(table.to_pylist() for table in consolidated)
    )
    expected = []
    for entity in old | new:
        status = (
            "added"
            if entity not in old
            else "removed" if entity not in new else "changed"
        )
        before, after = old.get(entity, {}), new.get(entity, {})
        cells = (
            (entity, name, status, before.get(name), after.get(name))
            for name in before | after
        )
        expected += [cell for cell in cells if cell[-2] != cell[-1]]
    assert_same_rows(brief_errata(spark, input_dir), expected)


def test_published_edition_is_unchanged_by_restarts_and_late_data(
    spark, tmp_path, stop_at_write
):
    # Synthetic feeds: one entity was renamed, and the published submission was later revised upward.
    report = lab_row("Ashby", "2021-03-01", 1_000, 10)
    revision = {
        "revision_id": 1,
        "received_at": datetime(2021, 6, 1),
        "withdrawn": False,
        "tests": 2_000,
    }
    base_dir = write_feeds(
        tmp_path,
        lab_reports=[report, lab_row("Ashby", "2021-03-04", 9_000, 10)],
        lab_revisions=[report | revision],
        daily_cases=[
            case_row(name, "2021-03-03", total_cases=5) for name in ("Ashby", "Oldham")
        ],
        entities=[("Ashby", "AS", 1), ("Newham", "NE", 2)],
        entity_aliases=[("Oldham", "Newham")],
    )
    settings = replace(DEFAULTS, run_date=date(2021, 3, 3))
    stop_at_write(tmp_path, 2)
    with pytest.raises(Stopped):
        brief_errata(spark, base_dir, base_dir, settings)
    published_paths = set(
        tmp_path.glob("brief_errata/run_date=2021-03-03/published/*/*")
    )

    append_feed_file(
        tmp_path,
        DAILY_CASES,
        [case_row("Ashby", f"2021-03-0{day}", total_cases=2 * day) for day in (3, 4)],
    )
    assert_same_rows(
        brief_errata(spark, base_dir, base_dir, settings),
        [
            ("Ashby", "total_cases", "changed", "5", "6"),
            ("Ashby", "negatives_per_positive", "changed", "99.0", "199.0"),
            ("Ashby", "tests_per_day", "changed", "1,000", "2,000"),
            ("Oldham", "total_cases", "removed", "5", None),
            ("Newham", "total_cases", "added", None, "5"),
        ],
    )
    assert (
        set(tmp_path.glob("brief_errata/run_date=2021-03-03/published/*/*"))
        == published_paths
        != set()
    )
