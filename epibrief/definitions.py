"""Reference SQL definitions of the job results.

Most jobs have an adjacent `.sql` file that defines the expected result without optimising for scale. The files
use the DuckDB dialect and read each feed as a table of the same name. They serve as documentation, and the
tests validate the Spark code against them. A definition can select from another by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def definition_files() -> dict[str, Path]:
    """Return the paths of all SQL files in the package, keyed by result name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def build_sql_definition(name: str) -> str:
    """Build a self-contained query for the named result, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{table} AS (\n{_read_definition(table)})"
        for table in _resolve_dependency_order(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_definition(name: str) -> str:
    return definition_files()[name].read_text(encoding="utf-8")


def _resolve_dependency_order(name: str) -> list[str]:
    deps = [
        table
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", _read_definition(name))
        if table in definition_files()
    ]
    return list(
        dict.fromkeys(
            [*(table for dep in deps for table in _resolve_dependency_order(dep)), name]
        )
    )
