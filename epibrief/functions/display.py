"""Display formatting for numbers and dates in the brief. All functions propagate nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from epibrief.functions.columns import ColumnOrName, as_column
from epibrief.functions.numbers import round_even


def format_count(count: ColumnOrName, thousands: str = ",") -> Column:
    """Format an integer as '1,234', without losing precision on large values."""
    return _replace_thousands_separator(F.format_number(count, 0), thousands)


def format_decimal(value: ColumnOrName, digits: int, thousands: str = ",") -> Column:
    """Format a number to `digits` decimal places, such as '1,234.5'."""
    return _replace_thousands_separator(
        F.format_number(round_even(value, digits), digits), thousands
    )


def format_percent(
    fraction: ColumnOrName, digits: int = 1, thousands: str = ","
) -> Column:
    """Format a fraction as a percentage: 0.05 becomes '5.0%'."""
    return F.concat(
        format_decimal(as_column(fraction) * 100, digits, thousands), F.lit("%")
    )


def format_adaptive_percent(
    fraction: ColumnOrName, threshold: float = 0.001, thousands: str = ","
) -> Column:
    """Format a percentage to one decimal place, or two below the threshold so that small values stay visible."""
    is_small = round_even(fraction, 4) < threshold
    return F.when(is_small, format_percent(fraction, 2, thousands)).otherwise(
        format_percent(fraction, 1, thousands)
    )


def relabel(label: ColumnOrName, old: str, new: str) -> Column:
    """Replace the label `old` with `new`, leaving other values unchanged."""
    label = as_column(label)
    return F.when(label == old, new).otherwise(label)


def week_label(sunday: ColumnOrName) -> Column:
    """Format a week as 'Jan 24-30'. A week spanning two months shows only the first: 'Jan 31-6'."""
    saturday = F.date_add(sunday, 6)
    day_range = F.concat_ws(
        "-", F.dayofmonth(sunday).cast("string"), F.dayofmonth(saturday).cast("string")
    )
    return F.concat(F.monthname(sunday), F.lit(" "), day_range)


def long_date(day: ColumnOrName) -> Column:
    """Format a date for column headers: 'May 04, 2021'."""
    return F.date_format(day, "MMMM dd, yyyy")


def axis_label(day: ColumnOrName) -> Column:
    """Format a date for chart axes: 'May-04'."""
    return F.date_format(day, "MMM-dd")


def format_date_stamp(day: ColumnOrName) -> Column:
    """Format the date stamp for an issue of the brief: '04MAY2021'."""
    return F.upper(F.date_format(day, "ddMMMyyyy"))


def _replace_thousands_separator(text: Column, thousands: str) -> Column:
    return text if thousands == "," else F.replace(text, F.lit(","), F.lit(thousands))
