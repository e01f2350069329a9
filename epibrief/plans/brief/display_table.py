"""Shared types and helpers for the brief's tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class DisplayTable(NamedTuple):
    """One of the brief's tables in machine-readable and display form.

    Attributes:
        rows: Machine-readable form, with a fixed schema and the sort order in a `position` column.
        display: Human-readable form, sorted and with headers that may depend on the data.
    """

    rows: DataFrame
    display: DataFrame


def format_window_label(text: str, window_days: int) -> str:
    """Replace "7 days" in a published header or sentence with the given window length."""
    return text.replace("7 days", f"{window_days} days")
