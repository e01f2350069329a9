"""Helpers for building columns."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column and pass Columns through, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def without_inlining(value: Column) -> Column:
    """Wrap an expensive expression so that Spark evaluates it once instead of inlining it into downstream filters."""
    return F.explode(F.array(value))


def array_literal(
    values: Iterable[float | date | str | None], element_type: str
) -> Column:
    """Build an array literal with a single JVM call instead of one per element."""
    return F.expr(
        f"cast(array({', '.join(map(_to_sql_literal, values))}) as array<{element_type}>)"
    )


def _to_sql_literal(value: object) -> str:
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return "null" if value is None else f"'{escaped}'"
