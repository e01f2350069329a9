"""Scan compressed WARC archives for records in parallel, without an index.

Gzip member boundaries are unknown, so each task tries every occurrence of the gzip magic bytes in its byte range and
keeps those that decompress to a valid record. This also resynchronizes after corrupt data. However, a range that starts
mid-record can produce false positives from an archive nested in the payload. Each range is therefore reconciled with
the maximum end offset of earlier ranges: candidates that start before it are dropped, and gaps are marked as damaged.
"""

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epibrief.llm.warc_format import DamagedRecord, parse_record

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/1."
_RANGE_KEYS = ["archive", "start"]
# zlib copies the unused remainder of the chunk in which a member ends, so keep in-memory chunks small.
_PIECE_BYTES, _READ_BYTES = 16 << 10, 1 << 20


def list_byte_ranges(spark: SparkSession, path: str, range_bytes: int) -> DataFrame:
    """List the `start` of each byte range of each `archive` in a folder, with the archive's `size`. Reads no content."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
        .filter("length > 0")
    )
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))
    ranges = files.select(
        F.substring_index("path", "/", -1), F.explode(starts), "length"
    )
    return ranges.toDF("archive", "start", "size")


def scan_range(
    archive: pa.NativeFile, start: int, range_bytes: int
) -> Iterator[dict[str, Any]]:
    """Yield candidate records that start in a range, with `offset` and `length`. Buffers the range and one record."""
    buffer = archive.read_at(range_bytes + len(_GZIP_MAGIC) - 1, start)
    read_offsets = range(start + len(buffer), archive.size(), _READ_BYTES)
    pos = 0
    while (pos := buffer.find(_GZIP_MAGIC, pos)) >= 0:
        chunks = (
            buffer[offset : offset + _PIECE_BYTES]
            for offset in range(pos, len(buffer), _PIECE_BYTES)
        )
        try:
            content, length = _decompress_member(
                chain(
                    chunks,
                    (archive.read_at(_READ_BYTES, offset) for offset in read_offsets),
                )
            )
            record = parse_record(content)
        except (zlib.error, DamagedRecord):
            pos += 1
        else:
            yield record | {"offset": start + pos, "length": length}
            pos += length


def reconcile_records(candidates: DataFrame, ranges: DataFrame) -> DataFrame:
    """Drop candidates that overlap an earlier one, deduplicate by record id, and add a 'damaged' row for each gap.

    A window partition holds either the records of one range or one row per range of an archive.
    """
    eof_markers = ranges.filter("start = 0").selectExpr(
        "archive", "size as start", "size as offset", "0L as length"
    )
    entries = candidates.unionByName(eof_markers, allowMissingColumns=True)
    end_offset = F.col("offset") + F.col("length")
    preceding_ranges, preceding_records = (
        window.rowsBetween(Window.unboundedPreceding, -1)
        for window in (
            Window.partitionBy("archive").orderBy("start"),
            Window.partitionBy(*_RANGE_KEYS).orderBy("offset"),
        )
    )
    range_ends = entries.groupBy(*_RANGE_KEYS).agg(F.max(end_offset).alias("reach"))
    preceding_ends = range_ends.select(
        *_RANGE_KEYS, F.max("reach").over(preceding_ranges).alias("carried")
    )
    covered_until = F.greatest(
        F.max(end_offset).over(preceding_records), "carried", F.lit(0)
    )
    valid_entries = (
        entries.join(preceding_ends, _RANGE_KEYS)
        .withColumn("covered", covered_until)
        .filter("offset >= covered")
    )

    first_record = F.min_by(
        F.struct(candidates.columns), F.struct("archive", "offset")
    ).alias("record")
    records = (
        valid_entries.filter("length > 0")
        .groupBy("record_id")
        .agg(first_record)
        .select("record.*")
    )
    gaps = valid_entries.filter("offset > covered").selectExpr(
        "archive",
        "offset - covered as length",
        "covered as offset",
        "'damaged' as record_type",
    )
    return records.unionByName(gaps, allowMissingColumns=True)


def _decompress_member(chunks: Iterable[bytes]) -> tuple[bytes, int]:
    """Return the content and compressed length of the first gzip member in `chunks`. Fails fast on non-WARC content."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    content = bytearray()
    length = 0
    for chunk in chunks:
        content += decompressor.decompress(chunk)
        length += len(chunk)
        if not _WARC_MAGIC.startswith(content[: len(_WARC_MAGIC)]):
            break
        if decompressor.eof:
            return bytes(content), length - len(decompressor.unused_data)
    raise DamagedRecord("No whole record starts here.")
