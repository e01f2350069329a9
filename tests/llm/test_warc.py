"""Tests for WARC reads and writes. The pages are synthetic, and some deliberately mimic the WARC format."""

import base64
import gzip
import hashlib
import io
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from epibrief.llm.definitions import ARCHIVED_PAGES_SQL
from epibrief.llm.queries import archived_pages
from epibrief.llm.warc import coalesce_ranges, read_index, read_pages, write_archives
from tests.event_log import EventLog
from tests.llm.corpus import (
    assert_matches_reference_sql,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    CLUSTER_LIKE_CONF,
    Stopped,
    make_arrow_table,
    assert_same_rows,
    configured,
    make_df,
    rows_of,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)
LARGE, SMALL = "é" * 500, "x" * 999


def make_page_rows(htmls: list[str | None]) -> list[tuple]:
    return [(n, f"https://example.org/{n}", html) for n, html in enumerate(htmls)]


def read_warc_records(output_dir: Path) -> list[tuple[dict[str, str], bytes]]:
    """Return the header fields and content block of every record, reading sequentially like a standard WARC reader."""
    records = []
    for path in output_dir.glob("archives/*.warc.gz"):
        stream = io.BytesIO(gzip.decompress(path.read_bytes()))
        while version := stream.readline():
            fields = dict(
                line.decode("ascii").rstrip().split(": ", 1)
                for line in iter(stream.readline, b"\r\n")
            )
            records.append((fields, stream.read(int(fields["Content-Length"]))))
            assert version == b"WARC/1.1\r\n" and stream.read(4) == b"\r\n\r\n"
    return records


def labelled_sha1(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


@given(
    st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 30))),
    st.integers(0, 40),
    st.integers(1, 90),
)
def test_coalesce_ranges_covers_all_ranges_with_fewest_reads_within_limits(
    records, max_gap, max_read
):
    ranges = sorted((archive, 10 * record_no, 10) for archive, record_no in records)

    def fits_single_read(group: list[tuple]) -> bool:
        offsets = sorted({offset for _, offset, _ in group})
        within_gap = all(
            curr - prev - 10 <= max_gap for prev, curr in zip(offsets, offsets[1:])
        )
        return (
            group[0][0] == group[-1][0]
            and within_gap
            and (len(offsets) == 1 or offsets[-1] + 10 - offsets[0] <= max_read)
        )

    groups = [ranges[span] for span in coalesce_ranges(ranges, max_gap, max_read)]
    assert sum(groups, []) == ranges and all(map(fits_single_read, groups))
    assert not any(
        fits_single_read([*group, next_group[0]])
        for group, next_group in zip(groups, groups[1:])
    )


@pytest.mark.side_by_side
def test_archives_conform_to_warc_spec_and_index_locates_records(spark, tmp_path):
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        make_page_rows([LARGE, LARGE, *(generate_text(n, 200) for n in range(30))]),
    ).coalesce(1)
    index = write_archives(
        pages, str(tmp_path), archive_bytes=8_000, captured_at=NOON
    ).collect()

    records = {
        int(fields["Page-ID"]): (fields, block)
        for fields, block in read_warc_records(tmp_path)
    }
    (revisit, http_headers), (response, block) = records[0], records[1]
    assert (
        len(records) == len(index) == 32
        and block == http_headers + LARGE.encode()
        and http_headers.startswith(b"HTTP/1.1 200")
    )
    assert (revisit["WARC-Type"], revisit["WARC-Refers-To"]) == (
        "revisit",
        response["WARC-Record-ID"],
    )
    assert (
        revisit["WARC-Payload-Digest"]
        == response["WARC-Payload-Digest"]
        == labelled_sha1(LARGE.encode())
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "https://example.org/1"
    for fields, block in records.values():
        assert (
            fields["WARC-Block-Digest"] == labelled_sha1(block)
            and fields["WARC-Date"] == "2024-05-01T12:00:00Z"
        )
        assert uuid.UUID(fields["WARC-Record-ID"].strip("<>")).version == 3

    assert len({row.archive for row in index}) > 3
    for row in index:
        gzip_member = (tmp_path / "archives" / row.archive).read_bytes()[row.offset :][
            : row.length
        ]
        assert f"WARC-Target-URI: {row.url}\r\n".encode() in gzip.decompress(
            gzip_member
        )


@pytest.mark.side_by_side
def test_round_trip_handles_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    warc_like_html = (
        "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\x00😀"
    )
    responses = [
        (1, None, None),
        (2, "", ""),
        (3, "about:blank", SMALL),
        (3, "https://example.org/a b/é%20\r\nWARC-Type: revisit", SMALL),
        (4, "null", warc_like_html),
        (-5, "https://example.org/long", generate_text(5, 400_000)),
        (9, "https://example.org/9", LARGE),
    ]
    revisits = [(None, None, LARGE), (8, "https://example.org/9", LARGE)]
    pages = with_clashing_columns(
        make_df(spark, PAGES_SCHEMA, (responses + revisits) * 2)
    ).selectExpr("*", "1 as payload")
    output_dir = str(tmp_path / "a folder")
    assert_same_rows(
        read_pages(write_archives(pages, output_dir), output_dir),
        [
            (n, url, "response", None, (html or "").encode())
            for n, url, html in responses
        ]
        + [(n, url, "revisit", 9, html.encode()) for n, url, html in revisits],
    )


@pytest.mark.side_by_side
def test_read_decompresses_only_selected_records_and_detects_corruption(
    spark, tmp_path
):
    pages = make_page_rows([LARGE, *(generate_text(n, 50) for n in range(20)), LARGE])
    write_archives(make_df(spark, PAGES_SCHEMA, pages).coalesce(1), str(tmp_path))
    index = read_index(spark, str(tmp_path))
    for row in index.filter("page_id in (3, 11)").collect():
        with (tmp_path / "archives" / row.archive).open("r+b") as archive:
            archive.seek(row.offset + row.length // 2)
            archive.write(b"????")

    even_pages = read_pages(index.filter("page_id % 2 = 0"), str(tmp_path)).select(
        "page_id", "payload"
    )
    assert_same_rows(even_pages, [(n, html.encode()) for n, _, html in pages[::2]])
    with pytest.raises(PythonException, match="DamagedRecord"):
        read_pages(index.filter("url like '%/11'"), str(tmp_path)).collect()


@pytest.mark.side_by_side
def test_interrupted_write_leaves_no_index_and_retry_creates_no_duplicates(
    spark, tmp_path, stop_at_write
):
    pages = make_df(
        spark, PAGES_SCHEMA, make_page_rows([generate_text(n, 20) for n in range(10)])
    )
    stop_at_write(tmp_path, 1)
    with pytest.raises(Stopped):
        write_archives(pages, str(tmp_path), captured_at=NOON)
    with pytest.raises(FileNotFoundError):
        read_index(spark, str(tmp_path))
    assert (
        write_archives(pages, str(tmp_path), captured_at=NOON).count()
        == len(read_warc_records(tmp_path))
        == 10
    )


@pytest.mark.side_by_side
def test_deduplicates_pages_without_shuffling_payloads(spark, tmp_path):
    htmls = [generate_text(0 if n % 3 == 0 else n, 1_500) for n in range(600)] + [
        SMALL,
        SMALL,
        None,
        "",
    ]
    pq.write_table(
        make_arrow_table(PAGES_SCHEMA, make_page_rows(htmls)),
        tmp_path / "pages.parquet",
    )
    with configured(spark, CLUSTER_LIKE_CONF), EventLog(spark).recorded() as metrics:
        assert_matches_reference_sql(
            archived_pages(spark, str(tmp_path)), ARCHIVED_PAGES_SQL, str(tmp_path)
        )
    assert metrics.bytes_shuffled() < 0.2 * (tmp_path / "pages.parquet").stat().st_size


@pytest.mark.side_by_side
def test_round_trip_handles_empty_input(spark, tmp_path):
    assert (
        rows_of(
            read_pages(
                write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path)),
                str(tmp_path),
            )
        )
        == []
    )


@pytest.mark.side_by_side
def test_archived_pages_matches_reference_sql(spark, sample):
    assert_matches_reference_sql(
        archived_pages(spark, sample), ARCHIVED_PAGES_SQL, sample
    )
