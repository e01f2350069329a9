"""Tests for the published brief: table layout, handling of late or invalid feed data, and reruns."""

from dataclasses import replace
from datetime import date

import pytest

from epibrief.definitions import build_sql_definition
from epibrief.plans.brief.publish import (
    get_editions_folder,
    publish_daily_brief,
    read_published,
)
from epibrief.plans.brief.situation import situation_figures
from epibrief.settings import DEFAULTS
from epibrief.sources.feeds import POPULATION, Feed, SchemaMismatch
from tests.made_up import case_row, days, lab_row, generate_dirty_feeds
from tests.support import (
    CLUSTER_LIKE_CONF,
    FEEDS,
    Stopped,
    assert_matches_sql,
    configured,
    append_feed_file,
    read_csv_parts,
    rows_of,
    write_feeds,
)

pytestmark = pytest.mark.side_by_side

AREAS = [f"Area {letter}" for letter in "MLKJIHGFEDCBA"]
RUN_DATE = DEFAULTS.run_date


def make_clean_feeds() -> dict[str, list]:
    """Build 40 days of valid feed data for 13 areas, the repatriated cohort and the national total."""
    period = list(days("2021-04-11", "2021-05-20"))
    measures = {
        "total_cases": 12_000,
        "new_cases": 30,
        "total_deaths": 1500,
        "new_deaths": 1,
        "active_cases": 400,
    }
    names = [*AREAS, "Repatriated travellers", "Nationwide"]
    return {
        "lab_reports": [
            lab_row(area, day, 1000, 50) for area in AREAS for day in period
        ],
        "daily_cases": [
            case_row(name, day, **measures) for name in names for day in period
        ],
        "population": [(area, 200_000) for area in AREAS] + [("Nationwide", 2_600_000)],
        "entities": [(area, area[-1], rank) for rank, area in enumerate(AREAS)]
        + [("Repatriated travellers", None, 99), ("Nationwide", "ALL", None)],
        "care_deaths": [("M", 1100), ("ALL", 1204)],
    }


def publish_and_read_tables(
    spark, base_dir, feeds: dict[str, list], settings=DEFAULTS
) -> list[list[list[str]]]:
    publish_daily_brief(
        spark, write_feeds(base_dir / "in", **feeds), str(base_dir), settings
    )
    edition_dir = get_editions_folder(spark, str(base_dir), RUN_DATE).newest()
    names = ("situation_table", "recent_days_matrix", "care_home_deaths_table")
    return [read_csv_parts(f"{edition_dir}/csv/{name}") for name in names]


def shape(table: list[list[str]]) -> tuple[int, int]:
    return len(table) - 1, len(table[0])


def test_publishes_all_three_tables_from_clean_feeds(spark, tmp_path):
    with configured(spark, CLUSTER_LIKE_CONF):
        situation, recent, care = tables = publish_and_read_tables(
            spark, tmp_path, make_clean_feeds()
        )
    assert list(map(shape, tables)) == [(15, 13), (15, 15), (14, 4)]

    locations = ["Location", *AREAS, "Repatriated travellers", "Total"]
    assert [row[0] for row in situation] == [row[0] for row in recent] == locations
    assert situation[0][-1] == "Percent Positivity (May 9-15)"
    assert situation[1][1:6] == ["12,000", "30", "15.0", "400", "1,500"]
    assert situation[1][6:] == ["39,000", "5.0%", "195", "19.0", "1,000", "5.0", "5.0%"]
    # The cohort has a different name in the lab panel, so its cells are empty, but the total includes its 76 tests.
    assert situation[-2][6:] == [""] * 7
    assert situation[-1][6] == "507,076"

    assert recent[0][1:4] == [
        "Total cases, May 14, 2021",
        "Total new cases, May 14, 2021",
        "Total cases, May 15, 2021",
    ]
    assert recent[1][1:] == ["12,000", "30"] * 7
    assert care[0] == [
        "Province",
        "Population",
        "Total Deaths",
        "Total Deaths in LTC Facilities",
    ]
    assert care[1:3] == [
        ["M", "200,000", "1,500", "1,100"],
        ["L", "200,000", "1,500", ""],
    ]
    assert care[-1] == ["ALL", "2,600,000", "1,500", "1,204"]


def test_window_settings_change_values_and_headers(spark, tmp_path):
    feeds = make_clean_feeds()
    feeds["lab_reports"].append(lab_row(AREAS[0], "2021-05-07", 16_000, 50))
    settings = replace(
        DEFAULTS, window_days=14, window_lag=0, recent_days=3, total_label="All"
    )

    situation, recent, _ = publish_and_read_tables(spark, tmp_path, feeds, settings)
    assert (
        situation[0][10] == "Average number of tests performed per day for last 14 days"
    )
    assert situation[1][10] == "2,000"
    assert (situation[-1][0], shape(recent)) == ("All", (15, 7))


def test_late_reporting_area_is_dropped_from_two_tables_and_widens_recent_days_matrix(
    spark, tmp_path
):
    feeds = make_clean_feeds()
    latest_row = max(
        (row for row in feeds["daily_cases"] if row["entity"] == AREAS[0]),
        key=lambda row: row["dated_at"],
    )
    feeds["daily_cases"].remove(latest_row)

    _, recent, _ = tables = publish_and_read_tables(spark, tmp_path, feeds)
    assert list(map(shape, tables)) == [(14, 13), (15, 17), (13, 4)]
    assert recent[1][1:] == ["12,000", "30"] * 7 + ["", ""]
    assert recent[2][1:] == ["", ""] + ["12,000", "30"] * 7


def test_missing_lab_data_makes_only_affected_metrics_null_or_stale(spark, tmp_path):
    feeds = make_clean_feeds()
    feeds["lab_reports"] = [
        row for row in feeds["lab_reports"] if row["reported_at"] != "2021-05-19"
    ]
    feeds["lab_reports"].append(lab_row(AREAS[0], "2021-05-10", 10))
    result = situation_figures(spark, write_feeds(tmp_path, **feeds))

    rows = {
        entity: values
        for entity, *values in rows_of(
            result, "entity", "cum_tests", "week_start", "tests_per_day"
        )
    }
    assert rows[AREAS[0]] == [None, date(2021, 5, 2), 1000.0]
    assert rows[AREAS[1]] == [None, date(2021, 5, 9), 1000.0]
    assert rows["Nationwide"] == [None, date(2021, 5, 2), 13000.0]


@pytest.mark.parametrize("last_day", ["2021-05-13", "2021-05-12", "2021-03-04"])
def test_situation_figures_match_reference_sql_for_stale_feeds(
    spark, tmp_path, last_day
):
    input_dir = write_feeds(tmp_path, **generate_dirty_feeds(seed=2, last_day=last_day))
    assert_matches_sql(
        situation_figures(spark, input_dir),
        build_sql_definition("situation_figures"),
        input_dir,
    )


def test_rerun_atomically_replaces_only_its_own_run_date(
    spark, rough, tmp_path, stop_at_write
):
    output_dir = str(tmp_path / "out")
    previous_date = date(2021, 5, 19)
    clean_input_dir = write_feeds(tmp_path / "in", **make_clean_feeds())
    publish_daily_brief(
        spark, clean_input_dir, output_dir, replace(DEFAULTS, run_date=previous_date)
    )
    publish_daily_brief(spark, clean_input_dir, output_dir)

    stop_at_write(tmp_path, 1)
    with pytest.raises(Stopped):
        publish_daily_brief(spark, rough, output_dir)
    published_after_failure = read_published(
        spark, output_dir, RUN_DATE, "situation_table"
    )
    assert_matches_sql(
        published_after_failure,
        build_sql_definition("situation_table"),
        clean_input_dir,
    )

    for (dataset,) in rows_of(publish_daily_brief(spark, rough, output_dir), "dataset"):
        assert_matches_sql(
            read_published(spark, output_dir, RUN_DATE, dataset),
            build_sql_definition(dataset),
            rough,
        )
    for feed in ("lab_reports", "daily_cases"):
        assert ("no_entity",) in rows_of(
            read_published(spark, output_dir, RUN_DATE, f"quarantine/{feed}"), "reason"
        )
    assert (
        read_published(spark, output_dir, previous_date, "situation_table").count()
        == 15
    )


def test_schema_mismatch_prevents_publishing(spark, tmp_path):
    for feed in FEEDS:
        append_feed_file(
            tmp_path,
            (
                Feed(feed.name, "entity string, population string")
                if feed is POPULATION
                else feed
            ),
            [],
        )
    with pytest.raises(SchemaMismatch, match="population"):
        publish_daily_brief(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
