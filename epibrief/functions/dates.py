"""Date and time parsing for manually entered text, and helpers for the Sunday-to-Saturday reporting week."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from epibrief.functions.columns import ColumnOrName, as_column, array_literal

_DATE_PREFIX_PATTERN = r"^(?!0000)\d\d\d\d(?:-\d\d-|/\d\d/)\d\d"
_DATE_LENGTH = len("yyyy-MM-dd")
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def date_literal(day: date) -> Column:
    """Build a literal for a date taken from the data. Unlike `lit`, this handles mistyped years such as 0221."""
    return F.lit(day.isoformat()).cast("date")


def is_in_dates(day: ColumnOrName, days: Iterable[date]) -> Column:
    """Check whether `day` is one of the given dates."""
    return F.array_contains(array_literal(days, "date"), as_column(day))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a leading yyyy-MM-dd or yyyy/MM/dd date. Return null if it is missing or invalid."""
    iso_date = F.replace(F.substring(text, 1, _DATE_LENGTH), F.lit("/"), F.lit("-"))
    return F.when(F.rlike(text, F.lit(_DATE_PREFIX_PATTERN)), iso_date.try_cast("date"))


def is_on_or_after(text: ColumnOrName, day: date) -> Column:
    """Check whether `parse_date(text)` is on or after `day`. The result is undefined for text without a valid date.

    Comparing raw strings allows predicate pushdown against file statistics, and filtered-out rows are never parsed.
    """
    text, iso_date = as_column(text), day.isoformat()
    # Within a year, all dash-separated dates sort before all slash-separated dates.
    return ((text >= iso_date) & (text < f"{day.year:04}/")) | (
        text >= iso_date.replace("-", "/")
    )


def parse_second_of_day(text: ColumnOrName) -> Column:
    """Parse the first HH:mm:ss after the date as seconds since midnight. Return null if it is missing or invalid."""
    time_text = F.regexp_extract(
        F.substr(text, F.lit(_DATE_LENGTH + 1)), _TIME_PATTERN, 0
    )
    # Pad a missing time to an out-of-range value, because a failed cast is far slower than a successful one.
    hhmmss = F.rpad(F.replace(time_text, F.lit(":"), F.lit("")), 6, "9").cast("int")
    hours = (hhmmss / 10_000).cast("int")
    minutes = (hhmmss / 100).cast("int") % 100
    seconds = hhmmss % 100
    return F.when(
        (hours < 24) & (minutes < 60) & (seconds < 60),
        hours * 3600 + minutes * 60 + seconds,
    )


def combine_date_and_time(day: ColumnOrName, second_of_day: ColumnOrName) -> Column:
    """Build a `timestamp_ntz`, so that the session time zone and daylight saving time have no effect."""
    return F.timestamp_add(
        "SECOND", second_of_day, as_column(day).cast("timestamp_ntz")
    )


def week_start(day: ColumnOrName) -> Column:
    """Return the Sunday on or before the date."""
    return F.next_day(F.date_sub(day, 7), "Sunday")


def month_start(day: ColumnOrName) -> Column:
    """Truncate the date to the first day of its month."""
    return F.trunc(day, "month")
