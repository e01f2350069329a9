"""Test the generic operators against plain Python references, with data spread over many partitions."""

from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from epibrief.functions.numbers import strict_sums
from epibrief.operators.chains import resolve_chains
from epibrief.operators.joins import asof_join, join_lookups, salted_join
from epibrief.operators.ordering import fill_down, number_rows, add_running_sums
from epibrief.operators.panel import densify, find_missing_entity_days, observed_days
from epibrief.operators.reshape import unpivot_numbered
from epibrief.operators.selection import (
    last_n_per_group,
    last_n_rows,
    get_latest_per_key,
    filter_newer_rows,
)
from epibrief.operators.totals import with_total_rows
from tests.support import assert_same_rows, make_df, rows_of

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def day(offset: int) -> date:
    return date(2021, 2, 1) + timedelta(days=offset)


@pytest.mark.parametrize("size", [0, 3, 500])
def test_number_rows(spark, size):
    rng = Random(size)
    values = [rng.choice([None, 7, 7, rng.randrange(100)]) for _ in range(size)]
    sorted_values = sorted(values, key=lambda value: (value is None, value))
    numbered_df = number_rows(make_df(spark, "x bigint", zip(values)), ["x"])
    assert rows_of(numbered_df, "position", "x") == list(
        enumerate(sorted_values, start=1)
    )


def test_running_sums_span_partitions_and_reset_per_group(spark):
    rng = Random(0)
    rows = [
        (rng.choice("abbbbbbc"), step, rng.choice([None, -2, 5])) for step in range(600)
    ]
    totals, expected = Counter(), []
    for group, step, amount in rows:
        totals[group] += amount or 0
        expected.append((group, step, amount, totals[group]))
    df = make_df(
        spark, "key string, step bigint, amount bigint", rng.sample(rows, len(rows))
    )
    assert_same_rows(
        add_running_sums(df, ["key"], ["step"], {"total": F.col("amount")}), expected
    )


def test_fill_down_forward_fills_across_all_null_partitions(spark):
    df = make_df(
        spark,
        "step bigint, x bigint",
        [(step, {90: 5, 100: 0}.get(step)) for step in range(400)],
    )
    expected = [
        (step, None if step < 90 else 5 if step < 100 else 0) for step in range(400)
    ]
    assert_same_rows(fill_down(df, ["step"], ["x"]), expected)


def test_densify_fills_observed_days_only(spark):
    rows = [("a", day(0), 1, 10), ("a", day(5), 2, 20), ("b", day(1), 3, 30)]
    panel_df = make_df(
        spark, "entity string, report_date date, flow bigint, stock bigint", rows
    )
    expected = [
        ("a", day(0), True, 1, 10),
        ("a", day(1), False, None, 10),
        ("a", day(5), True, 2, 20),
        ("b", day(0), False, None, None),
        ("b", day(1), True, 3, 30),
        ("b", day(5), False, None, 30),
    ]
    assert_same_rows(
        densify(panel_df, observed_days(panel_df), carry=["stock"]), expected
    )


def test_find_missing_entity_days_is_null_safe(spark):
    df = make_df(
        spark,
        "entity string, report_date date",
        [("a", day(0)), ("a", day(0)), (None, None)],
    )
    assert_same_rows(find_missing_entity_days(df), [("a", None), (None, day(0))])


@pytest.mark.parametrize("same_day", [True, False])
def test_asof_join(spark, same_day):
    rng = Random(1)
    left_rows = [(key, day(n)) for key in "abc" for n in rng.sample(range(30), 12)]
    right_rows = [
        (key, day(n), rng.choice([None, n]))
        for key in "abd"
        for n in rng.sample(range(30), 12)
    ]

    def find_latest_match(key, as_of_date):
        candidates = [
            row[1:]
            for row in right_rows
            if row[0] == key
            and (row[1] <= as_of_date if same_day else row[1] < as_of_date)
        ]
        return max(candidates, default=(None, None))

    input_dfs = make_df(spark, "key string, asked date", left_rows), make_df(
        spark, "key string, found date, x bigint", right_rows
    )
    joined_df = asof_join(
        *input_dfs,
        "key",
        "asked",
        "found",
        {"on": F.max("found"), "x": F.max_by("x", "found")},
        same_day,
    )
    assert_same_rows(joined_df, [row + find_latest_match(*row) for row in left_rows])


def test_salted_join_and_join_lookups_match_standard_joins(spark):
    df = make_df(
        spark,
        "key string, n bigint",
        [(["a", "a", "b", "c", None][n % 5], n) for n in range(100)],
    )
    x_lookup_df = make_df(
        spark, "key string, x bigint", [("a", 1), ("b", None), ("z", 3)]
    )
    y_lookup_df = make_df(spark, "key string, y string", [("b", "two"), ("c", "three")])
    for how in ("inner", "left"):
        assert_same_rows(
            salted_join(df, x_lookup_df.union(x_lookup_df), ["key"], how),
            df.join(x_lookup_df.union(x_lookup_df), "key", how),
        )
    expected_df = df.join(x_lookup_df, "key", "left").join(y_lookup_df, "key", "left")
    assert_same_rows(join_lookups(df, [x_lookup_df, y_lookup_df], ["key"]), expected_df)


def test_get_latest_per_key_preserves_nulls(spark):
    rows = [
        ("a", 1, 9, 5),
        ("a", 2, 1, None),
        ("a", 2, 1, None),
        ("b", None, 1, 7),
        ("b", 0, 0, 8),
    ]
    df = make_df(spark, "key string, major bigint, minor bigint, x bigint", rows)
    for order_by in (["major"], ["major", "minor"]):
        assert_same_rows(
            get_latest_per_key(df, ["key"], order_by),
            [("a", 2, 1, None), ("b", 0, 0, 8)],
        )


def test_filter_newer_rows(spark):
    existing_df = make_df(
        spark,
        "key string, version bigint",
        [("older", 1), ("same", 2), ("newer", 3), ("unset", None)],
    )
    keys = ("older", "same", "newer", "unset", "new")
    changes_df = make_df(
        spark, "key string, version bigint", [(key, 2) for key in keys]
    )
    assert_same_rows(
        filter_newer_rows(changes_df, existing_df, ["key"], ["version"]),
        [("older", 2), ("unset", 2), ("new", 2)],
    )


def test_last_n_rows_per_group_and_overall(spark):
    df = make_df(
        spark, "key string, step bigint", [("a", 1), ("a", 4), ("a", 3), ("b", 2)]
    )
    assert_same_rows(
        last_n_per_group(df, ["key"], "step", 2), [("a", 3), ("a", 4), ("b", 2)]
    )
    assert_same_rows(
        last_n_rows(df, ["step"], 3, number="n"),
        [(1, 2, "b"), (2, 3, "a"), (3, 4, "a")],
    )


def test_null_propagates_only_to_its_group_total(spark):
    df = make_df(
        spark,
        "week int, entity string, x bigint",
        [(1, "a", 1), (1, "b", 2), (2, "a", None), (2, "b", 4)],
    )
    expected = [*rows_of(df), (1, "all", 3), (2, "all", None)]
    assert_same_rows(with_total_rows(df, ["week"], strict_sums("x"), "all"), expected)


def test_unpivot_and_pivot_round_trip(spark):
    df = make_df(
        spark, "id bigint, x bigint, y bigint", [(1, 2, None), (2, None, None)]
    )
    assert_same_rows(
        unpivot_numbered(df, ["id"], ["x", "y"])
        .groupBy("id")
        .pivot("measure")
        .max("amount"),
        df,
    )


def test_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain_edges = [(f"n{n}", f"n{n + 1}") for n in range(300)]
    cycle_edges = [(f"c{n}", f"c{(n + 1) % 7}") for n in range(7)] + [
        ("self", "self"),
        ("tail", "c0"),
    ]
    expected = [(f"n{n}", "n300", 300 - n) for n in range(300)] + [
        (node, None, None) for node, _ in cycle_edges
    ]
    assert_same_rows(
        resolve_chains(
            make_df(spark, "old string, new string", chain_edges + cycle_edges),
            "old",
            "new",
        ),
        expected,
    )
