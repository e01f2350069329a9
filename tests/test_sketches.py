"""Test that sketch estimates match the exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from epibrief.plans.analysis import sketches
from epibrief.plans.lab.submissions import filter_dated_reports
from epibrief.sources.feeds import LAB_REPORTS
from epibrief.sources.store import StoredTable
from tests.made_up import days, lab_row
from tests.support import assert_same_rows, run_reference_sql, rows_of, write_feeds

pytestmark = pytest.mark.parametrize(
    "input_dir", ["crowded", "rough", "empty"], indirect=True
)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write a feed with more entities than any sketch can track exactly, some near the heavy-hitter threshold."""
    rng, report_dates = Random(0), list(days("2021-03-10", "2021-04-12"))
    report_dates += report_dates[-1:] * 5
    entities = [f"small {n}" for n in range(40_000)]
    entities += [
        f"large {row_count}"
        for row_count in range(150, 900, 50)
        for _ in range(row_count)
    ]
    rng.shuffle(entities)
    reports = [
        lab_row(
            entity, rng.choice(report_dates), 1000, percent=rng.betavariate(1, 9) * 100
        )
        for entity in entities
    ]
    return write_feeds(tmp_path_factory.mktemp("crowded"), lab_reports=reports)


def read_dated_rows(input_dir: str) -> list[dict]:
    rows = run_reference_sql("parsed_lab_reports", input_dir)
    return [row for row in rows if row["entity"] is not None and row["report_date"]]


def test_quantiles(spark, input_dir):
    positivity_by_week = defaultdict(list)
    for row in read_dated_rows(input_dir):
        tests = row["tests"] or 0
        positives = row["positives"]
        percent = row["percent_positive"]
        if percent is None and positives is not None and tests > 0:
            percent = positives / tests * 100
        if tests > 0 and percent is not None and 0 <= percent <= 100:
            positivity_by_week[row["week_start"]].append(percent)

    result = rows_of(sketches.approx_positivity_quantiles(spark, input_dir))
    assert {week: row_count for week, row_count, *_ in result} == {
        week: len(values) for week, values in positivity_by_week.items()
    }
    for week, row_count, *estimates in result:
        values = sorted(positivity_by_week[week])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            assert bisect_left(values, estimate) <= (quantile + 0.005) * row_count + 1
            assert bisect_right(values, estimate) >= (quantile - 0.005) * row_count - 1


def test_distinct_entities(spark, input_dir, tmp_path):
    entities_by_day = defaultdict(list)
    for row in read_dated_rows(input_dir):
        entities_by_day[row["report_date"]].append(row["entity"])

    result = rows_of(
        sketches.approx_reporting_entities(spark, input_dir, str(tmp_path))
    )
    assert {day: row_count for day, row_count, *_ in result} == {
        day: len(entities) for day, entities in entities_by_day.items()
    }
    assert StoredTable(
        spark, f"{tmp_path}/daily_entity_sketches"
    ).read().count() == len(result)
    for day, _, *estimates in result:
        for window_days, estimate in zip((1, 7, 31), estimates, strict=True):
            exact_count = len(
                {
                    entity
                    for lag in range(window_days)
                    for entity in entities_by_day.get(day - timedelta(days=lag), [])
                }
            )
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_distinct_estimates_are_invariant_to_duplicates_and_row_order(spark, input_dir):
    dated_df = filter_dated_reports(LAB_REPORTS.read(spark, input_dir))
    variant_dfs = (
        dated_df,
        dated_df.orderBy("entity").coalesce(1),
        dated_df.union(dated_df).repartition(5),
    )
    estimate_dfs = (
        sketches.estimate_trailing_entity_counts(sketches.daily_entity_sketches(df))
        for df in variant_dfs
    )
    expected, *variant_results = (
        rows_of(df.drop("submissions")) for df in estimate_dfs
    )
    for result in variant_results:
        assert_same_rows(result, expected)


def test_heavy_submitters(spark, input_dir):
    exact_counts = Counter(
        (row["report_date"].replace(day=1), row["entity"])
        for row in read_dated_rows(input_dir)
    )
    monthly_totals = Counter(month for month, _ in exact_counts.elements())

    result = rows_of(sketches.approx_heavy_submitters(spark, input_dir))
    assert {
        key
        for key, row_count in exact_counts.items()
        if row_count >= 0.01 * monthly_totals[key[0]]
    } <= {row[:2] for row in result}
    for month, entity, total, estimate in result:
        assert total == monthly_totals[month]
        assert (
            abs(estimate - exact_counts[month, entity])
            <= 0.005 * total
            <= exact_counts[month, entity]
        )
