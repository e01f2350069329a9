"""Test column functions against known examples and Python's built-in parsers."""

from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epibrief.functions import csv_text, dates, display, numbers
from epibrief.functions.columns import array_literal
from epibrief.functions.names import clean_names, normalize_name, to_snake_case
from tests import made_up
from tests.plain_csv import leading_day
from tests.support import make_df, rows_of

batch_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, data_type, values, expression) -> list:
    """Evaluate `expression` on a DataFrame with `values` in column `x` and return the results."""
    return [
        result
        for (result,) in rows_of(
            make_df(spark, f"x {data_type}", zip(values)).select(expression)
        )
    ]


date_like_strings = st.tuples(
    st.sampled_from(
        ["2021", "2020", "0000", "1999", " 202", "+202", "20211", "２０２１"]
    ),
    st.sampled_from("--//. "),
    st.sampled_from(["02", "12", "13", "2", "00"]),
    st.sampled_from("--//"),
    st.sampled_from(["01", "28", "29", "31", "1", "1T", "1 "]),
    st.text(max_size=3),
).map("".join)


@batch_settings
@given(st.lists(date_like_strings, min_size=100, max_size=200))
def test_parse_date_matches_python(spark, texts):
    assert evaluate(spark, "string", texts, dates.parse_date("x")) == list(
        map(leading_day, texts)
    )


@pytest.mark.parametrize(
    "first", [date(2020, 12, 29), date(2021, 1, 1), date(2021, 1, 5)]
)
def test_string_comparison_matches_parsed_date_comparison(spark, first):
    date_range = list(made_up.days("2020-12-20", "2021-01-12"))
    texts = [
        day.strftime(fmt)
        for day in date_range
        for fmt in ("%Y-%m-%d", "%Y/%m/%d, 23:59:59", "%Y-%m-%d~")
    ]
    expected = [leading_day(text) >= first for text in texts]
    assert (
        evaluate(spark, "string", texts, dates.is_on_or_after("x", first)) == expected
    )


def test_parse_second_of_day_uses_first_time_after_date(spark):
    cases = {
        "2021-02-03, 14:30:05": 52205,
        "2021-02-03T00:00:00": 0,
        "no date at 23:59:59": 86399,
        "2021-02-03 24:00:00 then 01:00:00": None,
        "2021-02-03 10:60:00": None,
        "2021-02-03 10:00:60": None,
        "2021-02-03 9:00:00": None,
        "10:00:00": None,
        None: None,
    }
    assert evaluate(spark, "string", cases, dates.parse_second_of_day("x")) == list(
        cases.values()
    )


def test_time_in_dst_gap_is_preserved(spark):
    combined = dates.combine_date_and_time("x", F.lit(9000))
    assert evaluate(spark, "date", [date(2021, 3, 14), None], combined) == [
        datetime(2021, 3, 14, 2, 30),
        None,
    ]


def test_weeks_start_on_sunday(spark):
    input_dates = [*made_up.days("2020-12-25", "2021-01-11"), date(1969, 12, 30)]
    expected = [day - timedelta(days=day.isoweekday() % 7) for day in input_dates]
    assert evaluate(spark, "date", input_dates, dates.week_start("x")) == expected


def test_date_labels(spark):
    labels = F.array(
        *(
            formatter("x")
            for formatter in (display.week_label, display.long_date, display.axis_label)
        )
    )
    assert evaluate(
        spark, "date", [date(2021, 1, 31), date(2021, 2, 7), None], labels
    ) == [
        ["Jan 31-6", "January 31, 2021", "Jan-31"],
        ["Feb 7-13", "February 07, 2021", "Feb-07"],
        [None, None, None],
    ]
    assert evaluate(
        spark, "date", [date(2021, 2, 3)], display.format_date_stamp("x")
    ) == ["03FEB2021"]


def test_rounds_half_to_even(spark):
    assert evaluate(
        spark, "double", [2.5, 3.5, -0.5, 1e30, None], numbers.round_whole("x")
    ) == [2, 4, 0, None, None]
    assert evaluate(spark, "double", [0.125, 0.375], numbers.round_even("x", 2)) == [
        0.12,
        0.38,
    ]


def test_division_by_zero_returns_null(spark):
    assert evaluate(
        spark, "bigint", [4, 0, None], numbers.ratio(F.lit(1), "x", per=100)
    ) == [25.0, None, None]


@pytest.mark.parametrize(
    ("values", "strict", "known"), [([1, -4], -3, -3), ([1, None], None, 1), ([], 0, 0)]
)
def test_sums_handle_nulls_and_empty_input(spark, values, strict, known):
    sums = F.array(numbers.strict_sum("x"), numbers.sum_or_zero("x"))
    assert evaluate(spark, "bigint", values, sums) == [[strict, known]]


def test_sum_of_rounded_values_is_exact(spark):
    assert evaluate(spark, "double", [0.1, 0.2], numbers.sum_of_rounded("x", 4)) == [
        0.3
    ]


def test_number_formats(spark):
    counts = evaluate(
        spark, "bigint", [-1234, 2**63 - 1, None], display.format_count("x")
    )
    assert counts == ["-1,234", "9,223,372,036,854,775,807", None]
    decimals = evaluate(
        spark,
        "double",
        [1234.25, -0.04, 19.0],
        display.format_decimal("x", 1, thousands=" "),
    )
    assert decimals == ["1 234.2", "0.0", "19.0"]
    percents = evaluate(
        spark,
        "double",
        [0.05, 0.00094, 0.00096, -0.2, 12.5, None],
        display.format_adaptive_percent("x"),
    )
    assert percents == ["5.0%", "0.09%", "0.1%", "-20.00%", "1,250.0%", None]


def test_array_literal_preserves_special_characters_and_nulls(spark):
    texts = ["it's", "back\\slash", "a, b", "", None]
    assert evaluate(spark, "int", [1], array_literal(texts, "string")) == [texts]


documents = st.lists(
    st.lists(st.text('ab ,"\r\n\\é', max_size=6), min_size=1, max_size=4), max_size=5
)


@batch_settings
@given(
    st.lists(documents, min_size=30, max_size=60),
    st.sampled_from(["\n", "\r\n"]),
    st.booleans(),
)
def test_csv_text_round_trips(spark, tables, line_end, trailing_newline):
    texts = [
        made_up.to_csv_text(table, line_end).removesuffix(
            "" if trailing_newline else line_end
        )
        for table in tables
    ]
    parsed = F.transform(csv_text.split_csv_records("x"), csv_text.csv_fields)
    assert evaluate(spark, "string", texts, parsed) == tables


def test_parses_large_field_with_many_quotes_and_line_breaks(spark):
    table = [["a", '"\n,' * 500_000], ["b"]]
    parsed = F.transform(csv_text.split_csv_records("x"), csv_text.csv_fields)
    assert evaluate(spark, "string", [made_up.to_csv_text(table)], parsed) == [table]


def test_stray_quote_does_not_consume_subsequent_records(spark):
    parsed = F.transform(csv_text.split_csv_records("x"), csv_text.csv_fields)
    assert evaluate(spark, "string", ['5" swab,a\n6" swab,b\n"open,c\nd'], parsed) == [
        [['5" swab', "a"], ['6" swab', "b"], ['"open', "c"], ["d"]]
    ]


@pytest.mark.parametrize(
    ("header", "name"),
    [
        ("Report.Date", "report_date"),
        (" TESTS PERFORMED", "tests_performed"),
        ("# Deaths in LTC", "number_deaths_in_ltc"),
        ("% Réactif", "percent_reactif"),
        ("caféAuLait", "cafe_au_lait"),
        ('Doctor\'s "note"', "doctors_note"),
        ("14-day note", "x14_day_note"),
        ("検査", "x"),
        ("", "x"),
    ],
)
def test_to_snake_case(header, name):
    assert to_snake_case(header) == name


def test_duplicate_names_get_unique_numeric_suffixes():
    assert clean_names(["a", "A", "a_2", "a"]) == ["a", "a_2", "a_2_2", "a_3"]


@settings(database=None)
@given(st.lists(st.text("aA_2 %é", max_size=4), max_size=8))
def test_clean_names_are_unique_identifiers(headers):
    names = clean_names(headers)
    assert len(set(names)) == len(headers) and all(
        name.isidentifier() for name in names
    )


def test_normalize_name_ignores_case_padding_and_unicode_form_but_keeps_accents(spark):
    keys = evaluate(
        spark,
        "string",
        ["Île Verte", " I\u0302LE VERTE ", "Ile Verte", None],
        normalize_name("x"),
    )
    assert keys == ["île verte", "île verte", "ile verte", None]
