"""Write web pages to WARC archives and read them back through an index.

Tasks write archives in parallel and index the offset, length, URL and digest of each record. Readers select index rows
with any filter or join. The selected byte ranges are sorted, and nearby ranges are coalesced into a single read.
Use `index_archives` to index archives that have no index, such as crawler output.

An archive is renamed to its final name only once complete, and the index lists only archives from committed Spark
tasks. A failed or retried task therefore leaves an orphan file at worst. Tasks access the folder through PyArrow, so it
may be on HDFS, S3, Google Cloud Storage, Azure or a shared mount.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain, islice

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructField, StructType

from epibrief.functions.numbers import count_rows
from epibrief.llm.bloom import deduplicate_by_verdict
from epibrief.llm.warc_format import decode_record, encode_record
from epibrief.llm.warc_scan import list_byte_ranges, scan_range, reconcile_records
from epibrief.operators.joins import salted_join
from epibrief.sources.store import StoredTable, store
from epibrief.sources.workspace import Save, checkpoint, scratch_tables

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "archive": pa.string(),
    }
)
_RECORD_STRUCT = pa.struct(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_LOCATION_COLUMNS = ("record_id", "archive", "offset", "length")
# Index rows are buffered in memory until the archive's final name is known.
_MAX_ARCHIVE_RECORDS = 100_000
_ENTRY_BATCH_SIZE = 10_000


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page (page_id, url, html) to archives of about `archive_bytes`, and return the index.

    The payload is the full `html` in UTF-8, or empty if it is null. Identical payloads of at least `min_revisit_bytes`
    are deduplicated: the page with the largest id becomes the response, and the others become revisits of it. Null ids
    sort lowest, and ties are broken by hash. Null ids and URLs are read back as null. Duplicate rows count as one page,
    other columns are ignored, and empty input produces an empty index. Writing to the folder again overwrites its index.

    Duplicates are detected by digest, so almost no payload data is shuffled.
    """
    spark = pages.sparkSession
    warc_date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    uri = _resolve_archive_uri(spark, folder, create=True)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = chain.from_iterable(batch.to_pylist() for batch in batches)
        for first_page in page_iter:
            yield _write_archive(
                chain([first_page], page_iter), uri, warc_date, archive_bytes
            )

    with scratch_tables(spark) as save:
        records = _prepare_records(pages, min_revisit_bytes, save)
        return store(
            records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)),
            f"{folder}/index",
        )


def index_archives(
    spark: SparkSession, folder: str, range_bytes: int = 32 << 20
) -> DataFrame:
    """Index all `archives/*.warc.gz` of the folder, whoever wrote them, in tasks of `range_bytes`. Replaces its index.

    Each record must be a gzip member of its own, as is usual. Bytes that belong to no sound record are listed with the
    type 'damaged', and cost no other record. Of records with one id, the first by archive and offset is listed. Size
    and digest are those of the payload found in the record; a revisit has no size, and the SHA-1 that it states, if
    any. Only index rows are shuffled.
    """
    uri = _resolve_archive_uri(spark, folder)
    candidate_schema = _INDEX_SCHEMA.append(pa.field("start", pa.int64()))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, archive_dir = FileSystem.from_uri(uri)
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{archive_dir}/{split['archive']}") as archive:
                entries = (
                    _summarize_payload(record) | split
                    for record in scan_range(archive, split["start"], range_bytes)
                )
                while entry_batch := list(islice(entries, _ENTRY_BATCH_SIZE)):
                    yield pa.RecordBatch.from_pylist(entry_batch, candidate_schema)

    with scratch_tables(spark) as save:
        ranges = save(list_byte_ranges(spark, f"{folder}/archives", range_bytes))
        repartitioned = ranges.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        candidates = save(
            repartitioned.mapInArrow(
                scan_partition, from_arrow_schema(candidate_schema)
            )
        )
        return store(
            reconcile_records(candidates, ranges).select(_INDEX_SCHEMA.names),
            f"{folder}/index",
        )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record: page, type, payload size and SHA-1, and `offset` and `length` within an `archive`."""
    return StoredTable(spark, f"{folder}/index").read()


def read_pages(
    selected: DataFrame, folder: str, max_gap: int = 64 << 10, max_read: int = 2 << 20
) -> DataFrame:
    """Read the records for the selected index rows as `page_id`, `url`, `record_type`, `refers_to` and `payload`.

    A revisit resolves to its response, selected or not, and gets that payload and that page's id as `refers_to`. If it
    references no record in this folder, it falls back to the first with its declared SHA-1; failing that, both are
    null. Records at most `max_gap` bytes apart are coalesced into one read, up to `max_read` bytes or a single record.
    Each selected response or revisit produces one row, and other types are skipped. Raises DamagedRecord if a record
    doesn't match its digest or the index.
    """
    spark = selected.sparkSession
    uri = _resolve_archive_uri(spark, folder)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Nulls are sorted first.
            if null_count := batch["archive"].null_count:
                yield batch[:null_count].append_column(
                    "record", pa.nulls(null_count, _RECORD_STRUCT)
                )
            yield from _read_ranges(batch[null_count:], uri, max_gap, max_read)

    def with_records(entries: DataFrame) -> DataFrame:
        # Index rows are small relative to the I/O they trigger, so Spark must not coalesce their partitions by size.
        ordered = entries.repartition(num_partitions, "span").sortWithinPartitions(
            "archive", "offset"
        )
        return ordered.mapInArrow(
            read_partition,
            StructType(
                [
                    *entries.schema,
                    StructField("record", from_arrow_type(_RECORD_STRUCT)),
                ]
            ),
        )

    span = F.xxhash64("archive", F.floor(F.col("offset") / max_read)).alias("span")
    responses, revisits = (
        with_records(
            selected.where(F.col("record_type") == record_type).select(
                *_LOCATION_COLUMNS, span
            )
        ).select("span", "record.*")
        for record_type in ("response", "revisit")
    )
    # Revisits of the same payload within a span share one lookup and one read. They keep their own span as the
    # partition key, so reads of a heavily duplicated payload are distributed like its revisits.
    page_columns = ("page_id", "url", "record_type")
    revisit_groups = revisits.groupBy(
        "span", F.col("refers_to").alias("record_id"), "payload_digest"
    )
    payload_requests = checkpoint(
        revisit_groups.agg(F.collect_list(F.struct(*page_columns)).alias("pages"))
    )
    resolved = with_records(
        _with_payload_locations(payload_requests, read_index(spark, folder)).drop(
            "payload_digest"
        )
    )
    resolved = resolved.select(
        F.inline("pages"), F.col("record.page_id").alias("refers_to"), "record.payload"
    )
    return resolved.unionByName(
        responses.select(*page_columns, "payload"), allowMissingColumns=True
    )


def coalesce_ranges(
    ranges: Sequence[tuple[str, int, int]], max_gap: int, max_read: int
) -> Iterator[slice]:
    """Group sorted (archive, offset, length) ranges into slices that can each be fetched in a single read."""
    start_idx = 0
    for idx, (archive, offset, length) in enumerate(ranges[1:], start=1):
        prev_archive, prev_offset, prev_length = ranges[idx - 1]
        exceeds_limit = (
            offset - (prev_offset + prev_length) > max_gap
            or offset + length - ranges[start_idx][1] > max_read
        )
        if archive != prev_archive or exceeds_limit and offset != prev_offset:
            yield slice(start_idx, idx)
            start_idx = idx
    if ranges:
        yield slice(start_idx, len(ranges))


def _prepare_records(pages: DataFrame, min_revisit_bytes: int, save: Save) -> DataFrame:
    """Return one row per distinct page with the fields needed to encode its WARC record."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.make_valid_utf8(F.col("url").cast("string"))
    page_id = F.col("page_id").cast("long")
    # SHA-1 collisions can be crafted, so payloads count as equal only if a second hash also matches.
    fingerprint = F.struct(F.sha1(payload), F.xxhash64(payload)).cast(
        "struct<sha1: string, second: bigint>"
    )
    df = pages.select(
        page_id, url, payload, F.octet_length(payload).cast("long"), fingerprint
    )
    df = df.toDF("page_id", "url", "payload", "payload_bytes", "content")
    df = df.withColumn(
        "key",
        F.md5(
            F.to_json(F.struct("page_id", "url", F.xxhash64("payload").alias("hash")))
        ),
    )

    metadata = df.drop("payload")
    metadata = save(
        metadata.groupBy(metadata.columns).agg(count_rows().alias("copies"))
    )
    large_pages = metadata.where(F.col("payload_bytes") >= min_revisit_bytes)
    canonical_page = F.max(F.struct("page_id", "key", "url")).alias("response")
    duplicate_groups = save(
        large_pages.groupBy("content")
        .agg(canonical_page, count_rows().alias("pages"))
        .where("pages > 1")
    )
    revisits = save(
        salted_join(large_pages, duplicate_groups, ["content"], "inner").where(
            "key != response.key"
        )
    )

    verdicts = metadata.join(revisits.select("key", "pages"), "key", "left")
    responses = deduplicate_by_verdict(
        df, save(verdicts.select("key", "copies", F.isnull("pages").alias("kept")))
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id",
        "url",
        _record_id(F.col("key")).alias("record_id"),
        F.when(F.isnull("response"), "response")
        .otherwise("revisit")
        .alias("record_type"),
        "payload",
        "payload_bytes",
        F.col("content.sha1").alias("payload_digest"),
        _record_id(F.col("response.key")).alias("refers_to"),
        F.col("response.url").alias("refers_to_url"),
    )


def _with_payload_locations(revisits: DataFrame, index: DataFrame) -> DataFrame:
    """Look up each revisit's payload location by `record_id`, falling back to the first record with its digest."""
    payload_records = index.where("record_type in ('response', 'resource')")
    joined_by_id = checkpoint(
        salted_join(
            revisits, payload_records.select(*_LOCATION_COLUMNS), ["record_id"], "left"
        )
    )
    unmatched = joined_by_id.where("archive is null").drop(*_LOCATION_COLUMNS)
    if unmatched.isEmpty():
        return joined_by_id
    first_location = F.min_by(
        F.struct(*_LOCATION_COLUMNS), F.struct("archive", "offset")
    ).alias("place")
    digest_lookup = (
        payload_records.groupBy("payload_digest")
        .agg(first_location)
        .select("payload_digest", "place.*")
    )
    return joined_by_id.where("archive is not null").unionByName(
        salted_join(unmatched, digest_lookup, ["payload_digest"], "left")
    )


def _record_id(md5: Column) -> Column:
    """Format an MD5 as a name-based UUID (RFC 9562, version 3), so a retried task writes identical bytes."""
    return F.regexp_replace(
        md5, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _write_archive(
    pages: Iterable[dict], uri: str, warc_date: str, archive_bytes: int
) -> pa.RecordBatch:
    """Write pages until one archive is full, rename it to its content hash, and return its index rows."""
    fs, archive_dir = FileSystem.from_uri(uri)
    temp_path = f"{archive_dir}/_{uuid.uuid4().hex}.open"
    content_hash = hashlib.sha1()
    entries = []
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for page in islice(pages, _MAX_ARCHIVE_RECORDS):
            member = encode_record(page, warc_date)
            entries.append(
                page
                | {"payload": None, "offset": archive.tell(), "length": len(member)}
            )
            archive.write(member)
            content_hash.update(member)
            if archive.tell() >= archive_bytes:
                break
    filename = f"{content_hash.hexdigest()}.warc.gz"
    fs.move(temp_path, f"{archive_dir}/{filename}")
    for entry in entries:
        entry["archive"] = filename
    return pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def _summarize_payload(record: dict) -> dict:
    """Replace the record's payload with its size and digest. For a revisit, only drop the payload."""
    payload = record.pop("payload")
    if record["record_type"] == "revisit":
        return record
    return record | {
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha1(payload).hexdigest(),
    }


def _read_ranges(
    entries: pa.RecordBatch, uri: str, max_gap: int, max_read: int
) -> Iterator[pa.RecordBatch]:
    """Yield the sorted index rows with a `record` column, in batches of about `max_read` uncompressed bytes."""
    ranges = list(
        zip(
            *(entries[name].to_pylist() for name in ("archive", "offset", "length")),
            strict=True,
        )
    )
    members = _read_gzip_members(ranges, uri, max_gap, max_read)
    records, batch_bytes = [], 0
    for num_read, record in enumerate(
        map(decode_record, members, entries["record_id"].to_pylist()), start=1
    ):
        records.append(record)
        batch_bytes += len(record["payload"])
        if batch_bytes >= max_read or num_read == len(entries):
            yield entries[num_read - len(records) : num_read].append_column(
                "record", pa.array(records, _RECORD_STRUCT)
            )
            records, batch_bytes = [], 0


def _read_gzip_members(
    ranges: Sequence[tuple[str, int, int]], uri: str, max_gap: int, max_read: int
) -> Iterator[bytes]:
    fs, archive_dir = FileSystem.from_uri(uri)
    for group in coalesce_ranges(ranges, max_gap, max_read):
        (filename, start, _), (_, last_offset, last_length) = (
            ranges[group.start],
            ranges[group.stop - 1],
        )
        with fs.open_input_file(f"{archive_dir}/{filename}") as archive:
            data = archive.read_at(last_offset + last_length - start, start)
        yield from (
            data[offset - start : offset - start + length]
            for _, offset, length in ranges[group]
        )


def _resolve_archive_uri(spark: SparkSession, folder: str, create: bool = False) -> str:
    """Return a fully qualified archive URI, as PyArrow doesn't know the cluster's default file system or mount table."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/archives")
    fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if create:
        fs.mkdirs(path)
    return re.sub("^s3a:", "s3:", fs.resolvePath(path).toUri().toASCIIString())
