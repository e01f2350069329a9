"""Test helpers for building small feeds and comparing results."""

import csv
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from epibrief.definitions import build_sql_definition
from epibrief.sources import feeds
from epibrief.sources.feeds import Feed

FEEDS = [feed for feed in vars(feeds).values() if isinstance(feed, Feed)]

# Disable partition coalescing and automatic broadcast joins so small inputs use the same plans as large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    types = {
        name: _ARROW_TYPES[data_type]
        for name, data_type in map(str.split, schema.split(","))
    }
    records = [
        row if isinstance(row, Mapping) else dict(zip(types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(types))


def make_df(
    spark: SparkSession, schema: str | Feed, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema.schema if isinstance(schema, Feed) else schema, rows)
    )


def append_feed_file(
    input_dir: Path, feed: Feed, rows: Iterable[Mapping | Sequence]
) -> None:
    """Append rows to a feed as a new Parquet part file."""
    path = Path(feed.path(str(input_dir)))
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(feed.schema, rows),
        path / f"part-{len(list(path.iterdir())):03}.parquet",
    )


def write_feeds(input_dir: Path, **rows: Iterable[Mapping | Sequence]) -> str:
    """Write the given rows to their feeds and return the input directory. All other feeds are written empty."""
    for feed in FEEDS:
        append_feed_file(input_dir, feed, rows.get(feed.name, []))
    return str(input_dir)


def read_feed_rows(input_dir: str, feed: Feed) -> list[dict]:
    return pq.read_table(feed.path(input_dir)).to_pylist()


def connect(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with one view per feed."""
    connection = duckdb.connect()
    for feed in FEEDS:
        path = feed.path(input_dir)
        connection.read_parquet(
            f"{path}/*.parquet" if Path(path).is_dir() else path
        ).create_view(feed.name)
    return connection


def run_reference_sql(name: str, input_dir: str) -> list[dict]:
    """Run the named SQL definition in DuckDB and return its rows as dicts."""
    with connect(input_dir) as connection:
        result = connection.sql(build_sql_definition(name))
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as tuples, preserving their order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def read_csv_parts(csv_dir: str | Path) -> list[list[str]]:
    """Read all CSV part files in order and return a single header followed by their records."""
    records: list[list[str]] = []
    for part in sorted(Path(str(csv_dir).removeprefix("file:")).glob("part-*.csv")):
        with part.open(newline="", encoding="utf-8") as file:
            records += list(csv.reader(file))[1 if records else 0 :]
    return records


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    rel=1e-9,
):
    """Assert that the rows match, ignoring order. Doubles are compared with relative tolerance `rel`."""
    actual, expected = (
        sorted(
            rows_of(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        if got != wanted:
            assert len(got) == len(wanted) and all(
                map(_is_close, got, wanted, [rel] * len(got))
            ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_same_records(actual: DataFrame, expected: Iterable[Mapping]) -> None:
    """Like `assert_same_rows`, but for dicts. Extra keys are ignored and missing keys are treated as null."""
    assert_same_rows(
        actual, [[record.get(name) for name in actual.columns] for record in expected]
    )


def assert_matches_sql(result: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as `sql` run on the feeds in DuckDB."""
    with connect(input_dir) as connection:
        expected = connection.sql(sql)
        columns = [
            (name, _SPARK_TYPES[str(data_type)])
            for name, data_type in zip(expected.columns, expected.types, strict=True)
        ]
        assert result.dtypes == columns, f"{result.dtypes} != {columns}"
        assert_same_rows(result, expected.fetchall())


def _sort_key(row: Sequence) -> tuple:
    exact_keys = [
        (value is None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    float_keys = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_keys, float_keys


def _is_close(got: object, wanted: object, rel: float) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=rel, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
