"""Test that CSV parsing is independent of partitioning. All files are synthetic; most are deliberately malformed."""

import csv
import gzip
import io
from codecs import BOM_UTF8
from random import Random

import pytest

from epibrief.plans.ingest.csv_import import read_case_csv, read_lab_csv
from epibrief.sources.csv_splitting import read_records
from epibrief.sources.dialects import ENCODINGS, Dialect
from epibrief.sources.feeds import CASE_SHEET_HEADERS, LAB_CSV_HEADERS, SchemaMismatch
from epibrief.sources.files import read_csv_columns
from tests.event_log import EventLog
from tests.made_up import to_csv_text
from tests.support import CLUSTER_LIKE_CONF, assert_same_rows, configured, rows_of

pytestmark = pytest.mark.side_by_side

COLUMNS = {"a": "A", "b": "B", "c": "C"}


def find_record_end(text: str, start: int) -> int | str:
    """Scan the record at `start` and return its end offset, or 'open'/'stray' for an unclosed/misplaced quote."""
    state, has_line_break = "new cell", False
    for offset in range(start, len(text)):
        char = text[offset]
        if state == "quoted":
            state = "closed" if char == '"' else state
            has_line_break = has_line_break or char == "\n"
        elif char == "\n":
            return offset + 1
        elif char == '"' and state != "plain":
            state = "quoted"
        elif char == ",":
            state = "new cell"
        elif (
            state == "closed"
            and text[offset : offset + 2] != "\r\n"
            or char == '"'
            and has_line_break
        ):
            return "stray"
        else:
            state = "plain"
    return "open"


def split_records_sequentially(
    text: str, comma_count: int = 2
) -> list[tuple[str, bool]]:
    """Split CSV text into (record, is_broken) pairs, given the number of commas in its header."""
    records, start = [], 0
    while start < len(text):
        if is_broken := isinstance(end := find_record_end(text, start), str):
            end = text.index("\n", start) + 1
            while (line := text[end : text.find("\n", end) + 1]) and line.count(
                ","
            ) < comma_count:
                if find_record_end(line, 0) == "open":
                    break
                end += len(line)
        records.append((text[start:end].rstrip("\r\n"), is_broken))
        start = end
    return [record for record in records if record[0].strip(" ")]


@pytest.mark.parametrize(
    ("stretch_lines", "options"),
    [(1, {}), (2, CLUSTER_LIKE_CONF), (7, {}), (10_000, {})],
)
def test_malformed_files_match_sequential_parser_for_any_partitioning(
    spark, tmp_path, stretch_lines, options
):
    tokens, expected = ['"', ',"', '"\n', '""', ",", "\n", "\r\n", "é", "1,2,3\n"], []
    for index, quote_weight in enumerate([0.02, 0.3, 1, 5]):
        body = (
            "".join(
                Random(index).choices(
                    tokens, [quote_weight] * 4 + [2, 3, 1, 3, 1], k=4_000
                )
            )
            + "\n"
        )
        (tmp_path / f"{index}.csv").write_bytes(f"\n\nA,B,C\n{body}".encode())
        expected += split_records_sequentially(body)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "3k", **options}):
        records_df = read_records(spark, str(tmp_path), 3, stretch_lines).select(
            "record_no", "record", "is_broken"
        )
        assert_same_rows(
            records_df,
            [
                (record_no, *record)
                for record_no, record in enumerate(expected, start=1)
            ],
        )


@pytest.mark.parametrize(
    ("stretch_lines", "options"), [(1, {}), (5, CLUSTER_LIKE_CONF)]
)
def test_malformed_files_are_split_using_per_file_column_counts(
    spark, tmp_path, stretch_lines, options
):
    tokens, expected = ['"', ',"', '"\n', '""', ",", "\n", "\r\n", "é", "1,2,3\n"], []
    for index, (header, comma_count) in enumerate(
        [("A", 0), ('"A,a",B', 1), ("\r\n \nA,B,C,D,E", 4), ("A,B,C", 2)]
    ):
        body = (
            "".join(Random(index).choices(tokens, [0.3] * 4 + [3, 3, 1, 3, 1], k=3_000))
            + "\n"
        )
        (path := tmp_path / f"{index} é+%.csv").write_bytes(
            f"{header}\r\n{body}".encode()
        )
        numbered = enumerate(split_records_sequentially(body, comma_count), start=1)
        expected += [
            (*record, f"file:{path}", record_in_file, comma_count + 1)
            for record_in_file, record in numbered
        ]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "3k", **options}):
        records_df = read_records(spark, str(tmp_path), None, stretch_lines).drop(
            "places"
        )
        assert_same_rows(
            records_df,
            [
                (record_no, *record)
                for record_no, record in enumerate(expected, start=1)
            ],
        )


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_mix_of_small_large_and_compressed_files_matches_sequential_parser(
    spark, tmp_path, encoding
):
    def decode_line(line: bytes) -> str:
        as_utf8 = line.decode(errors="replace")
        is_utf8 = encoding == "utf-8" or encoding == "auto" and "\ufffd" not in as_utf8
        return as_utf8 if is_utf8 else line.decode("cp1252")

    tokens, expected = [
        b'"',
        b',"',
        b'"\n',
        b",",
        b"\n",
        b"\r\n",
        "é".encode(),
        b"\xe9",
        b"1,2,3\n",
    ], []
    sizes = {
        "0 é+%.csv": 400,
        "1.csv": 4_000,
        "2.TXT": 400,
        "3.csv.gz": 400,
        "4": 400,
        "5.csv": 0,
        "6.csv": 400,
    }
    for index, (name, size) in enumerate(sizes.items()):
        body = b"".join(
            Random(index).choices(tokens, [0.3] * 3 + [3, 3, 1, 3, 1, 1], k=size)
        )
        body += [b"\n", b'\n"open\n', b"x", b"\xe9"][index // 2]
        content = BOM_UTF8 + b'"A,a",B,C\r\n' + body
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
        numbered = enumerate(
            split_records_sequentially(
                "\n".join(map(decode_line, body.split(b"\n"))) + "\n"
            ),
            start=1,
        )
        expected += [
            (*record, f"file:{tmp_path / name}", record_in_file, 3)
            for record_in_file, record in numbered
        ]
    records_df = read_records(
        spark, str(tmp_path), None, 100, dialect=Dialect(encoding=encoding)
    ).drop("places")
    assert_same_rows(
        records_df,
        [(record_no, *record) for record_no, record in enumerate(expected, start=1)],
    )


def test_mixed_layouts_use_per_file_headers_and_flag_header_mismatches(spark, tmp_path):
    files = [
        "A,B,C\n1,2,3\n1,2\n",
        '﻿ c ,"other\r\nremarks",b,A,A\r\n6,"x,\ny",5,4,0\r\n',
        "",
        "A,B,C",
        "B,A\n8,7\n",
        "A,X,C\n9,9,9\n",
    ]
    for index, text in enumerate(files):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    actual_df = read_csv_columns(
        spark, str(tmp_path), COLUMNS, optional=["c"], mixed_layouts=True
    )
    assert_same_rows(
        actual_df.selectExpr(
            "record_no", "right(file, 5)", "record_in_file", "fault", *COLUMNS
        ),
        [
            (1, "0.csv", 1, None, "1", "2", "3"),
            (2, "0.csv", 2, "field_count", "1", "2", None),
            (3, "1.csv", 1, None, "4", "5", "6"),
            (4, "4.csv", 1, None, "7", "8", None),
            (5, "5.csv", 1, "bad_header", "9", None, "9"),
        ],
    )


def test_mixed_layout_case_sheet_requires_only_entity_and_date_columns(spark, tmp_path):
    (tmp_path / "1.csv").write_text('numtotal,date,prname\n"1,050",2021-02-10,Ashby\n')
    (tmp_path / "2.csv").write_text("prname,numtotal\nAshby,3\n")
    valid_df, rejected_df = read_case_csv(spark, str(tmp_path), mixed_layouts=True)
    assert rows_of(valid_df, "row_id", "entity", "total_cases", "new_cases") == [
        (1, "Ashby", 1_050, None)
    ]
    assert rows_of(rejected_df) == [
        (2, "bad_header", "Ashby,3", f"file:{tmp_path}/2.csv", 1)
    ]


def test_mixed_layouts_allow_empty_files_but_raise_on_cr_line_endings(spark, tmp_path):
    (tmp_path / "0.csv").write_text("")
    assert read_csv_columns(spark, str(tmp_path), COLUMNS, mixed_layouts=True).isEmpty()
    (tmp_path / "1.csv").write_bytes(b"A,B,C,D\r1,2,3,4\r")
    with pytest.raises(SchemaMismatch, match="1.csv"):
        read_csv_columns(spark, str(tmp_path), COLUMNS, mixed_layouts=True)


def test_valid_files_match_stdlib_csv_reader(spark, tmp_path):
    rng = Random(0)
    tokens = ['"', ",", "\n", "\r\n", "x", "😀", "1,2,3\n"]
    rows = [
        ["".join(rng.choices(tokens, k=rng.choice([0, 1, 2, 5]))) for _ in COLUMNS]
        for _ in range(1_500)
    ]
    rows[700][1] = "a cell that spans several byte ranges\n" * 1_000
    (tmp_path / "cells.csv").write_bytes(
        ("\ufeff" + (text := to_csv_text([COLUMNS.values(), *rows], "\r\n"))).encode()
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        actual = rows_of(
            read_csv_columns(spark, str(tmp_path), COLUMNS), "fault", *COLUMNS
        )
    _, *records = csv.reader(io.StringIO(text, newline=""))
    assert actual == [(None, *(cell or None for cell in record)) for record in records]


def test_large_multiline_file_is_read_in_parallel_and_preserves_order(spark, tmp_path):
    rows = [
        ["2021-05-01", "A", n, "", "", "", 'two\n"lines"' if n % 7 == 0 else None]
        for n in range(1, 20_001)
    ]
    (tmp_path / "lab.csv").write_text(to_csv_text([LAB_CSV_HEADERS.values(), *rows]))
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "32k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, split_conf), EventLog(spark).recorded() as metrics:
        actual = rows_of(
            read_lab_csv(spark, f"{tmp_path}/lab.csv").rows,
            "submission_id",
            "tests",
            "note",
        )
    assert actual == [(row[2], row[2], row[-1]) for row in rows]
    assert (
        max(task["Input Metrics"]["Records Read"] for task in metrics.tasks)
        < len(rows) / 10
    )
    assert metrics.most_records_shuffled_to_one_task() < len(rows) / 4


@pytest.mark.parametrize(
    "note", ['"never closed', '"never\nclosed, on\nthree lines', '"closed" too early']
)
def test_malformed_quote_rejects_only_affected_record(spark, tmp_path, note):
    notes = {400: note, 900: '"sound,\nthough long"', 901: 'a 5" swab'}
    lines = [f"2021-05-01,A,{n},,,,{notes.get(n, '')}" for n in range(1, 1_002)]
    (tmp_path / "lab.csv").write_text(
        "\n".join([",".join(LAB_CSV_HEADERS.values()), *lines])
    )
    valid_df, rejected_df = read_lab_csv(spark, f"{tmp_path}/lab.csv")
    assert rows_of(valid_df, "submission_id", "tests") == [
        (n, n) for n in range(1, 1_002) if n != 400
    ]
    assert rows_of(rejected_df) == [
        (400, "broken_quote", lines[399], f"file:{tmp_path}/lab.csv", 400)
    ]


def test_unclosed_quote_does_not_cross_file_boundary(spark, tmp_path):
    header = ",".join(CASE_SHEET_HEADERS.values())
    fields = "2021-02-10,TRUE,5,4,3,2,1"
    (tmp_path / "1.csv").write_bytes(
        f'{header}\n1,"Ashby,{fields},0\n2,\xff,{fields},0'.encode("latin-1")
    )
    (tmp_path / "2.csv").write_text("")
    (tmp_path / "3.csv").write_text(header)
    (tmp_path / "4.csv.gz").write_bytes(
        gzip.compress(f'{header}\n3,Zeroton,{fields},0"\n'.encode())
    )
    valid_df, rejected_df = read_case_csv(spark, str(tmp_path))
    assert rows_of(valid_df, "row_id", "entity") == [(2, "\ufffd"), (3, "Zeroton")]
    assert rows_of(rejected_df, "record_no", "reason") == [(1, "broken_quote")]


@pytest.mark.parametrize(
    "texts", [["A,B,C\n1,2,3\n", "A,C,B\n1,2,3\n"], ["A,B,C\r1,2,3\r"]]
)
def test_layout_mismatch_or_unsupported_line_ending_raises(spark, tmp_path, texts):
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    with pytest.raises(SchemaMismatch, match="0.csv"):
        read_csv_columns(spark, str(tmp_path), COLUMNS)
