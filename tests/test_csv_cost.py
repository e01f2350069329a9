"""Test that CSV reads avoid redundant scans and repeated parsing. All files are synthetic."""

import pytest

from epibrief.plans.ingest.csv_import import read_lab_csv
from epibrief.sources.dialects import AUTO, Dialect
from epibrief.sources.feeds import LAB_CSV_HEADERS
from tests.event_log import EventLog
from tests.made_up import to_csv_text
from tests.support import configured, rows_of

pytestmark = pytest.mark.side_by_side


def make_lab_csv(test_counts: range, percent: str = "") -> str:
    return to_csv_text(
        [
            LAB_CSV_HEADERS.values(),
            *(["2021-05-01", "A", n, "", percent, "", ""] for n in test_counts),
        ]
    )


def test_small_files_are_scanned_once_and_share_tasks(spark, tmp_path):
    num_files = 20 * spark.sparkContext.defaultParallelism
    num_rows = 100
    for index in range(num_files):
        (tmp_path / f"{index:05}.csv").write_text(
            make_lab_csv(range(index * num_rows, (index + 1) * num_rows))
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4m"}), EventLog(
        spark
    ).recorded() as metrics:
        actual = rows_of(
            read_lab_csv(spark, str(tmp_path), True, Dialect(AUTO)).rows, "tests"
        )
    assert actual == [(n,) for n in range(num_files * num_rows)]
    assert metrics.records_scanned() < 1.5 * num_files * num_rows
    assert max(map(len, metrics.records_shuffled_by_stage())) < num_files


def test_small_files_are_read_whole_without_line_scan(spark, tmp_path):
    num_files, num_rows = 10, 1_000
    for index in range(num_files):
        (tmp_path / f"{index}.csv").write_text(
            make_lab_csv(range(index * num_rows, (index + 1) * num_rows))
        )
    with EventLog(spark).recorded() as metrics:
        actual = rows_of(
            read_lab_csv(spark, str(tmp_path), mixed_layouts=True).rows, "tests"
        )
    assert actual == [(n,) for n in range(num_files * num_rows)]
    assert metrics.records_scanned() < num_files * num_rows / 10
    assert not metrics.operators("Scan text")


def test_filtering_rejects_does_not_reparse_numbers(spark, tmp_path):
    (tmp_path / "1.csv").write_text(make_lab_csv(range(1), "2,5"))
    (tmp_path / "2.csv").write_text(make_lab_csv(range(1), "2,5 %"))
    valid_df = read_lab_csv(
        spark, str(tmp_path), dialect=Dialect(decimal_mark=",")
    ).rows
    with EventLog(spark).recorded() as metrics:
        assert rows_of(valid_df, "percent_positive") == [(2.5,)]
    assert not [
        node
        for node in metrics.operators("Filter")
        if "translate" in node["simpleString"]
    ]


def test_record_splitting_is_not_repeated_in_non_empty_filter(spark, tmp_path):
    (tmp_path / "lab.csv").write_text(
        make_lab_csv(range(3)) + '2021-05-01,"never closed\n'
    )
    valid_df = read_lab_csv(spark, str(tmp_path)).rows
    with EventLog(spark).recorded() as metrics:
        assert rows_of(valid_df, "tests") == [(0,), (1,), (2,)]
    assert not [
        node
        for node in metrics.operators("Filter")
        if "regexp_extract_all" in node["simpleString"]
    ]
