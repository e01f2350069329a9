"""Test CSV delimiters, encodings and decimal marks. All files are synthetic; some are deliberately malformed."""

import csv
import io
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from epibrief import cli
from epibrief.functions.csv_text import (
    DELIMITERS,
    detect_delimiter,
    try_cast_text,
    parse_formatted_count,
)
from epibrief.plans.ingest.csv_import import read_list_csv
from epibrief.sources import feeds
from epibrief.sources.csv_splitting import read_records
from epibrief.sources.dialects import AUTO, Dialect
from epibrief.sources.files import read_csv_columns
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    configured,
    make_df,
    rows_of,
)
from tests.test_csv_splitting import COLUMNS, split_records_sequentially

pytestmark = pytest.mark.side_by_side


def to_csv_bytes(rows: list[list[str]], delimiter: str, encoding: str) -> bytes:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, delimiter=delimiter).writerows(rows)
    return buffer.getvalue().encode(encoding)


def random_rows(seed: int, chars: str) -> list[list[str]]:
    rng = Random(seed)
    tokens = ['"', "\n", "\r\n", *DELIMITERS, *(f"{char}x" for char in chars)]
    return [
        ["".join(rng.choices(tokens, k=rng.choice([0, 1, 2, 5]))) for _ in COLUMNS]
        for _ in range(400)
    ]


@pytest.mark.parametrize(
    ("stretch_lines", "options"), [(1, {}), (5, CLUSTER_LIKE_CONF)]
)
def test_malformed_files_use_per_file_delimiters_for_any_partitioning(
    spark, tmp_path, stretch_lines, options
):
    tokens, expected = [
        '"',
        ',"',
        '"\n',
        '""',
        ",",
        "\n",
        "\r\n",
        "1,2,3\n",
        ";",
        "\t",
        "|",
    ], []
    for index, delimiter in enumerate(DELIMITERS):
        swap = str.maketrans("," + delimiter, delimiter + ",")
        body = (
            "".join(
                Random(index).choices(
                    tokens, [0.3] * 4 + [3, 3, 1, 1, 1, 1, 1], k=2_000
                )
            )
            + "\n"
        )
        (tmp_path / f"{index}.csv").write_bytes(
            f'\n"A;;;|||",B,C\n{body}'.translate(swap).encode()
        )
        expected += [
            (record.translate(swap), is_broken, delimiter)
            for record, is_broken in split_records_sequentially(body)
        ]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "3k", **options}):
        records_df = read_records(
            spark, str(tmp_path), None, stretch_lines, dialect=Dialect(AUTO)
        )
        actual_df = records_df.select("record_no", "record", "is_broken", "delimiter")
        assert_same_rows(
            actual_df,
            [
                (record_no, *record)
                for record_no, record in enumerate(expected, start=1)
            ],
        )


def test_mixed_dialects_round_trip_with_auto_detection(spark, tmp_path):
    expected = []
    encodings = ["utf-8", "cp1252", "utf-8-sig", "cp1252"]
    for index, (delimiter, encoding) in enumerate(
        zip(DELIMITERS, encodings, strict=True)
    ):
        rows = random_rows(index, "é€’œ")
        table = [["two\nlines", "À", "B", "C"], *(["", *row] for row in rows)]
        (tmp_path / f"{index}.csv").write_bytes(
            to_csv_bytes(table, delimiter, encoding)
        )
        expected += [(None, *(cell or None for cell in row)) for row in rows]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        actual_df = read_csv_columns(
            spark,
            str(tmp_path),
            COLUMNS,
            mixed_layouts=True,
            dialect=Dialect(AUTO, AUTO),
        )
        assert rows_of(actual_df.orderBy("record_no"), "fault", *COLUMNS) == expected


def test_explicit_encoding_bypasses_auto_detection(spark, tmp_path):
    all_chars = bytes(range(0x20, 0x100)).decode("cp1252", "ignore")
    rows = [
        ["Ã©", "is also", "valid UTF-8"],
        [all_chars, "b", "c"],
        *random_rows(0, "é€"),
    ]
    (tmp_path / "cells.csv").write_bytes(
        to_csv_bytes([["À", "B", "C"], *rows], "\t", "cp1252") + b"\x81\t\t\r\n"
    )
    actual_df = read_csv_columns(
        spark, str(tmp_path), COLUMNS, dialect=Dialect("\t", "windows-1252")
    )
    expected = [
        (None, *(cell or None for cell in row)) for row in [*rows, ["\ufffd", "", ""]]
    ]
    assert rows_of(actual_df, "fault", *COLUMNS) == expected


def test_detect_delimiter_ignores_quoted_text_and_defaults_to_comma(spark):
    cases = {
        "a;b,c;d": ";",
        '"a,b,c"|d': "|",
        "a\tb": "\t",
        "a;b,c": ",",
        "a": ",",
        "": ",",
        None: ",",
    }
    headers_df = make_df(spark, "header string", [(header,) for header in cases])
    assert_same_rows(
        headers_df.select("header", detect_delimiter("header")), list(cases.items())
    )


def test_parses_numbers_with_decimal_comma(spark):
    cases = [
        ("2,5", 2.5, None),
        ("1,204", 1.204, None),
        ("-7", -7.0, -7),
        ("1,0E-4", 1e-4, None),
        ("1.204", None, 1_204),
        ("8\u00a0500\u202f000", None, 8_500_000),
        ("2.5", 2.5, None),
        ("12 34", None, None),
        (None, None, None),
    ]
    normalized = Dialect(decimal_mark=",").number_text(F.col("cell"))
    df = make_df(spark, "cell string", [case[:1] for case in cases])
    assert_same_rows(
        df.select(
            "cell",
            try_cast_text(normalized, "double"),
            parse_formatted_count(normalized),
        ),
        cases,
    )


def test_cli_imports_french_locale_exports(spark, tmp_path):
    lab_header, case_header = (
        ";".join(names.values())
        for names in (feeds.LAB_CSV_HEADERS, feeds.CASE_SHEET_HEADERS)
    )
    malformed = '2021-02-09;Québec;1;;;;"coupé'
    files = {
        "lab_reports": f'{lab_header}\n{malformed}\n2021-02-10, 08:00:00;Québec;200;;2,5;;"l’œuvre;\nfinie"\n',
        "daily_cases": f"{case_header}\n24;Québec;2021-02-10;TRUE;271\u00a0737;1;2;3;4;5,5\n",
        "care_deaths": ";Décès\n\n;P/T;Foyers, tous;# Deaths in LTC\n;QC;3,5;1 204\n",
        "population": "entity;population\nQuébec;8.500.000\n",
        "entities": "entity;code;sort_rank\nQuébec;QC;1\n",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode("cp1252"))
    feeds_dir = f"{tmp_path}/feeds"
    options = "--delimiter semicolon --encoding windows-1252 --decimal-mark ,".split()
    with patch.object(cli, "build_session", lambda: spark):
        cli.main(["import", "--input", str(tmp_path), "--output", feeds_dir, *options])

    lab_rows = rows_of(
        feeds.LAB_REPORTS.read(spark, feeds_dir),
        "entity",
        "reported_at",
        "percent_positive",
        "note",
    )
    assert lab_rows == [("Québec", "2021-02-10, 08:00:00", 2.5, "l’œuvre;\nfinie")]
    rejected_df = spark.read.parquet(f"{feeds_dir}/quarantine/lab_reports")
    assert rows_of(rejected_df, "reason", "raw_text") == [("broken_quote", malformed)]
    assert rows_of(
        feeds.DAILY_CASES.read(spark, feeds_dir), "total_cases", "active_cases"
    ) == [(271_737, None)]
    assert rows_of(feeds.CARE_DEATHS.read(spark, feeds_dir)) == [("QC", 1_204)]
    assert rows_of(feeds.POPULATION.read(spark, feeds_dir)) == [("Québec", 8_500_000)]


def test_read_list_csv_raises_on_header_mismatch_with_auto_delimiter(spark, tmp_path):
    (tmp_path / "population.csv").write_text("entity;people\nAshby;5\n")
    with pytest.raises(feeds.SchemaMismatch, match="population.csv"):
        read_list_csv(spark, str(tmp_path), feeds.POPULATION, Dialect(AUTO))


def test_unsupported_encoding_or_auto_delimiter_without_mixed_layouts_raises(
    spark, tmp_path
):
    with pytest.raises(ValueError, match="encoding"):
        Dialect(encoding="utf-16")
    with pytest.raises(ValueError, match="delimiter"):
        read_csv_columns(spark, str(tmp_path), COLUMNS, dialect=Dialect(AUTO))
