"""Split CSV files into records in parallel, handling multiline fields and malformed quotes.

Spark reads input splits of whole lines, which are grouped into chunks (identified by the `stretch` column). Whether a
chunk starts inside a quoted field can't be determined locally, so its end state is computed for both cases. A pass over
those states resolves each chunk's actual start state. Lines that continue an earlier record are then moved to that
record's chunk, after which every chunk can be split independently. The result does not depend on the chunk boundaries.
A small file is read as a single chunk.

A quoted field is malformed if it is never closed, or if its closing quote is followed by anything but a delimiter or a
line ending. Parsing then resumes at the next line that looks like the start of a record: one that has enough delimiters
or opens a quote. Two stray quotes that happen to form valid CSV are indistinguishable from a long quoted field.
"""

from codecs import BOM_UTF8
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from epibrief.functions.csv_text import (
    DELIMITERS,
    split_delimited_fields,
    adapt_pattern_to_delimiter,
)
from epibrief.operators.joins import broadcast_if_small, side_by_side
from epibrief.operators.ordering import add_running_sums
from epibrief.sources.dialects import AUTO, DEFAULT_DIALECT, Dialect
from epibrief.sources.feeds import SchemaMismatch
from epibrief.sources.workspace import checkpoint

# All quantifiers are possessive or atomic, so the patterns need no stack and never backtrack.
_IN_QUOTES = r'(?:[^"]++|"")*+'
_IN_QUOTES_ON_LINE = r'(?:[^"\n]++|"")*+'
_CELL = rf'(?>"{_IN_QUOTES_ON_LINE}"|(?!")[^,\n]*+)'
_CELLS = rf"(?:{_CELL},)*+"
# Match from inside a quoted field to the end of the record's last quoted field, and to the end of the record.
_TO_LAST_QUOTE = rf'{_IN_QUOTES}(?:"(?:,[^",\n]*+(?=,))*+,"{_IN_QUOTES})*+'
_TO_END = rf'{_TO_LAST_QUOTE}"(?:,[^",\n]*+)*+\r?+\n'
# Fast path: most lines have no quotes and don't need to be matched field by field.
_VALID_RECORD = rf'(?:(?>[^"\n]*)\n|{_CELLS}(?:{_CELL}\r?+\n|"{_TO_END}))'
_LEADING_BLANK_LINES = r"\A(?: *+\r*+\n)*+"
_FIRST_RECORD = rf"{_LEADING_BLANK_LINES}({_VALID_RECORD}|[^\n]++\n)"
_FIRST_RECORD_OF_ANY_DIALECT = rf'{_LEADING_BLANK_LINES}((?:[^"\n]++|(?<![^{"".join(DELIMITERS)}\n])"{_IN_QUOTES}"|")*+)'
# Placeholder for the number of delimiters per record, which can vary by file.
_COMMA_COUNT_PLACEHOLDER = "<commas>"
# Continuation lines run up to the next likely record start. A malformed record is an invalid line plus those lines.
_CONTINUATION_LINES = rf'(?:(?!(?:[^,\n]*+,){{{_COMMA_COUNT_PLACEHOLDER}}}|{_CELLS}"{_IN_QUOTES_ON_LINE}\n)[^\n]*+\n)*+'
_MALFORMED_RECORD = rf"[^\n]*+\n{_CONTINUATION_LINES}"

_ROW_BYTES = 48
_SCAN_TASKS_PER_CORE = 16
# A file counts as small if it fits in one input split and in one chunk of lines of this size.
_SHORT_LINE_BYTES = 16
_PLAIN_TEXT_NAME = r"(?i)\.(?:csv|tsv|txt)\z"


def read_records(
    spark: SparkSession,
    path: str,
    width: int | None,
    lines_per_chunk: int = 8192,
    locate: Callable[[Column], Column] | None = None,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Read each non-header `record` of a file or directory, with its 1-based `record_no` and an `is_broken` flag.

    Files are ordered by name. If `width` is set, all files must have the same header with that many fields; otherwise
    each file has its own header. Lines must end in LF or CRLF, and blank lines between records are skipped.

    Each row also includes `file`, `record_in_file` and `header_width`. If given, `locate` maps the header fields to an
    array of positions, returned as `places`. It is evaluated once per chunk, not per record.
    If `dialect` auto-detects the delimiter per file, a `delimiter` column is included and `width` must not be set.
    """
    if width and dialect.delimiter == AUTO:
        raise ValueError(
            "Files with one layout have one delimiter, which must be named."
        )
    chunks = _read_chunks(spark, path, lines_per_chunk, dialect)
    shared_layout = {"width": F.lit(width), "delimiter": F.lit(dialect.delimiter)}
    chunks = (
        chunks.withColumns(shared_layout)
        if width
        else _with_file_layouts(chunks, dialect)
    )
    aligned_chunks = _realign_chunks(
        chunks, checkpoint(_find_chunk_overflows(chunks.filter("not is_whole_file")))
    )
    positions = locate(F.col("header")) if locate else F.array().cast("array<int>")
    offsets = (
        _compute_record_offsets(aligned_chunks, width)
        .withColumns({"header_width": F.size("header"), "places": positions})
        .drop("header")
    )
    numbered = aligned_chunks.join(
        broadcast_if_small(checkpoint(offsets), _ROW_BYTES + 8 * F.size("places")),
        "stretch",
    )

    file_path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    is_valid = _matches(
        F.concat("record", F.lit("\n")), _pattern_for_delimiter(rf"\A{_VALID_RECORD}\z")
    )
    # Explode the expression directly. With an intermediate column, Spark would repeat the split to filter empty arrays.
    records = F.posexplode(_split_records("text")).alias("place", "record")
    return (
        numbered.withColumn("file", file_path)
        .select("file", "delimiter", *offsets.columns, records)
        .filter("place >= headers")
        .select(
            (F.col("first_no") + F.col("place")).alias("record_no"),
            "record",
            (F.col("has_broken") & F.col("record").contains('"') & ~is_valid).alias(
                "is_broken"
            ),
            "file",
            (F.col("first_in_file") + F.col("place")).alias("record_in_file"),
            "header_width",
            "places",
            *(["delimiter"] if dialect.delimiter == AUTO else []),
        )
    )


def _matches(text: Column, pattern: Column) -> Column:
    """Test for a regex match. Unlike rlike, this recompiles a column pattern only when it changes, not on every row."""
    return F.regexp_instr(text, pattern) > 0


def _pattern_for_delimiter(pattern: str) -> Column:
    return adapt_pattern_to_delimiter(pattern, "delimiter")


def _pattern_for_layout(pattern: str) -> Column:
    """Adapt a pattern to the chunk's `delimiter` and field count (`width`)."""
    return F.replace(
        _pattern_for_delimiter(pattern),
        F.lit(_COMMA_COUNT_PLACEHOLDER),
        (F.col("width") - 1).cast("string"),
    )


def _ends_in_quote(text: Column, after: str = "") -> Column:
    """Check whether `text` ends inside a quoted field, parsing from the end of the prefix pattern `after`."""
    pattern = rf'\A{after}(?:{_VALID_RECORD}|(?!{_CELLS}"{_TO_LAST_QUOTE}\z){_MALFORMED_RECORD})*+(?!\z)'
    return _matches(text, _pattern_for_layout(pattern))


def _ends_with_malformed_record(text: Column, after: str = "") -> Column:
    """Check whether the last record following the prefix `after` is malformed, assuming no quote is closed later."""
    return _matches(
        text,
        _pattern_for_layout(
            rf"\A{after}(?:{_VALID_RECORD}|{_MALFORMED_RECORD}(?!\z))*+(?!\z)"
        ),
    )


def _split_records(text_column: str) -> Column:
    """Split text that contains only complete records into an array of records without line endings."""
    return _clean_records(
        F.regexp_extract_all(
            text_column, _pattern_for_layout(f"{_VALID_RECORD}|{_MALFORMED_RECORD}"), 0
        )
    )


def _clean_records(records: Column) -> Column:
    return F.filter(
        F.transform(records, _strip_line_ending), lambda record: F.trim(record) != ""
    )


def _strip_line_ending(record: Column) -> Column:
    return F.rtrim(record, F.lit("\r\n"))


def _read_chunks(
    spark: SparkSession, path: str, lines_per_chunk: int, dialect: Dialect
) -> DataFrame:
    """Return checkpointed chunks as (file, stretch, text, is_whole_file), numbered and stored in file order."""
    chunk_keys = ("file", "start", "run")
    sorted_fragments = F.sort_array(F.collect_list(F.struct("row", "piece")))["piece"]
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    # Fragments are aggregated map-side. The sort takes two passes, which then don't rescan the source files.
    return checkpoint(
        _read_fragments(
            spark,
            path,
            min(lines_per_chunk * _SHORT_LINE_BYTES, max_partition_bytes),
            dialect,
        )
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("run", F.expr(f"row div {lines_per_chunk}"))
        .groupBy(*chunk_keys, "is_whole_file")
        .agg(F.concat(F.array_join(sorted_fragments, "\n"), F.lit("\n")).alias("text"))
        .repartitionByRange(*chunk_keys)
        .sortWithinPartitions(*chunk_keys)
        .select(
            "file",
            F.monotonically_increasing_id().alias("stretch"),
            "text",
            "is_whole_file",
        )
    )


def _read_fragments(
    spark: SparkSession, path: str, small_file_bytes: int, dialect: Dialect
) -> DataFrame:
    """Read fragments as (file, start, piece, is_whole_file). `piece` is an entire small file or one line of any other.

    Initializing the line reader costs more than reading a small file. However, only that reader decompresses files,
    so it also handles small files that don't have a plain-text extension.
    """
    # Spark assumes an open cost of several megabytes per file, and would launch a task for every few small files.
    max_tasks = _SCAN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    max_tasks = max(max_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def to_fragments(
        scan: DataFrame, fragment: Column, is_whole_file: bool
    ) -> DataFrame:
        df = scan.select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            fragment,
            F.lit(is_whole_file),
        )
        return df.toDF("file", "start", "piece", "is_whole_file").coalesce(max_tasks)

    is_small = (F.col("_metadata.file_size") <= small_file_bytes) & F.col(
        "_metadata.file_name"
    ).rlike(_PLAIN_TEXT_NAME)
    files = spark.read.format("binaryFile").load(path)
    content = F.col("content")
    after_bom = F.when(
        F.substring(content, 1, len(BOM_UTF8)) == F.lit(BOM_UTF8), len(BOM_UTF8) + 1
    ).otherwise(1)
    small_files = to_fragments(
        files.filter(is_small),
        dialect.decoded_lines(F.substr(content, after_bom)),
        is_whole_file=True,
    )
    if files.filter(~is_small).isEmpty():
        return small_files
    lines = spark.read.text(path, lineSep="\n").filter(~is_small)
    return small_files.union(
        to_fragments(lines, dialect.decoded(F.col("value")), is_whole_file=False)
    )


def _with_file_layouts(chunks: DataFrame, dialect: Dialect) -> DataFrame:
    """Add each file's `width` and `delimiter`, inferred from as much of its first record as fits in one chunk."""
    delimiter = dialect.delimiter_of(
        F.regexp_extract("text", _FIRST_RECORD_OF_ANY_DIALECT, 1)
    )
    first_record = F.nullif(
        F.call_function(
            "regexp_extract", "text", _pattern_for_delimiter(_FIRST_RECORD), F.lit(1)
        ),
        F.lit(""),
    )
    width = F.array_size(
        split_delimited_fields(_strip_line_ending(first_record), "delimiter")
    )
    chunk_layouts = chunks.withColumn("delimiter", delimiter).select(
        "file", "stretch", "delimiter", width.alias("width")
    )

    layout = F.struct(F.coalesce("width", F.lit(1)).alias("width"), "delimiter")
    file_layout = F.first(F.when(F.isnotnull("width"), layout), True).over(
        Window.partitionBy("file").orderBy("stretch")
    )
    layouts = checkpoint(
        chunk_layouts.withColumn("layout", F.coalesce(file_layout, layout)).select(
            "stretch", "layout.*"
        )
    )
    return chunks.join(broadcast_if_small(layouts, _ROW_BYTES), "stretch")


def _find_chunk_overflows(chunks: DataFrame) -> DataFrame:
    """Find chunks whose first `head` characters belong to the last record of an earlier chunk (`owner`).

    A chunk's end state is either independent of its start state, or equal to it, toggled if the chunk has an odd number
    of quotes. The quote state is therefore the parity of the toggles since the last chunk of the first kind.
    """
    text, remainder = F.col("text"), F.col("rest")
    after_valid_records = F.regexp_replace(
        text, _pattern_for_delimiter(rf"\A(?:{_VALID_RECORD})*+"), ""
    )
    chunk_states = chunks.withColumn(
        "rest", F.when(text.contains('"'), after_valid_records).otherwise("")
    )
    chunk_states = chunk_states.withColumns(
        {
            "length": F.length(text),
            "to_end": F.zeroifnull(
                F.length(F.regexp_substr(text, _pattern_for_delimiter(rf"\A{_TO_END}")))
            ),
            "debris": F.zeroifnull(
                F.length(
                    F.regexp_substr(
                        text, _pattern_for_layout(rf"\A{_CONTINUATION_LINES}")
                    )
                )
            ),
            "stays_quoted": _matches(
                text, _pattern_for_delimiter(rf"\A{_TO_LAST_QUOTE}\z")
            ),
            "opens": _ends_in_quote(remainder),
            "breaks": _ends_with_malformed_record(remainder),
            "opens_again": _ends_in_quote(text, after=_TO_END),
            "breaks_later": _ends_with_malformed_record(text, after=_TO_END),
        }
    ).drop("text", "rest")

    preceding, following = (
        Window.partitionBy("file")
        .orderBy(direction("stretch"))
        .rowsBetween(Window.unboundedPreceding, -1)
        for direction in (F.asc, F.desc)
    )

    def last_non_null(expr: str, window: WindowSpec = preceding) -> Column:
        return F.last(F.expr(expr), ignorenulls=True).over(window)

    malformed_expr = "case when in_quote then breaks_later when breaks or debris < length then breaks end"
    head_expr = "case when in_quote then if(stays_quoted, length, to_end) when after_break then debris else 0 end"
    return (
        chunk_states.withColumn(
            "will_close",
            last_non_null("if(stays_quoted, null, to_end > 0)", following).eqNullSafe(
                True
            ),
        )
        .withColumn("flips", F.count_if(F.expr("opens and will_close")).over(preceding))
        .withColumn(
            "is_settled",
            F.expr("not will_close or opens = (stays_quoted or opens_again)"),
        )
        .withColumn(
            "in_quote",
            (
                F.col("flips")
                - F.zeroifnull(last_non_null("if(is_settled, flips, null)"))
            )
            % 2
            == 1,
        )
        .withColumn("after_break", last_non_null(malformed_expr))
        .withColumn("head", F.expr(head_expr))
        .select(
            "stretch",
            "head",
            last_non_null("if(head < length, stretch, null)").alias("owner"),
        )
        .filter("head > 0")
    )


def _realign_chunks(chunks: DataFrame, overflows: DataFrame) -> DataFrame:
    """Align chunks to record boundaries by moving each overflow to the end of the chunk where its record starts."""
    if overflows.isEmpty():
        return chunks
    fragments = F.sort_array(
        F.collect_list(F.struct("stretch", F.left("text", "head").alias("text")))
    )["text"]
    tails = chunks.join(broadcast_if_small(overflows, _ROW_BYTES), "stretch").groupBy(
        "owner"
    )
    tails = tails.agg(F.array_join(fragments, "")).toDF("stretch", "tail")
    adjustments = checkpoint(
        side_by_side([overflows.drop("owner"), tails], ["stretch"])
    )
    adjustments = broadcast_if_small(
        adjustments, _ROW_BYTES + F.zeroifnull(F.octet_length("tail"))
    )
    text = F.concat_ws("", F.substr("text", F.zeroifnull("head") + 1), "tail")
    return (
        chunks.join(adjustments, "stretch", "left")
        .withColumn("text", text)
        .select(chunks.columns)
    )


def _compute_record_offsets(aligned_chunks: DataFrame, width: int | None) -> DataFrame:
    """Return the record offsets, file `header` and header count (`headers`, 0 or 1) of each non-empty chunk.

    `first_no` is the global number of the chunk's first record, and `first_in_file` is its number within the file.
    Records need to be revalidated individually only in chunks flagged `has_broken`.
    """
    running_window = (
        Window.partitionBy("file")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    valid_or_empty = F.regexp_extract_all(
        "text", _pattern_for_layout(f"({_VALID_RECORD})|{_MALFORMED_RECORD}"), 1
    )
    chunk_stats = (
        aligned_chunks.withColumn("sound", valid_or_empty)
        .withColumn("has_broken", F.array_contains("sound", ""))
        .withColumn(
            "records",
            F.when(F.col("has_broken"), _split_records("text")).otherwise(
                _clean_records(F.col("sound"))
            ),
        )
        .selectExpr(
            "file",
            "stretch",
            "delimiter",
            "has_broken",
            "size(records) as size",
            "get(records, 0) as header",
        )
    )
    chunk_stats = (
        checkpoint(chunk_stats)
        .filter("size > 0")
        .withColumn("first_in_file", F.sum("size").over(running_window) - F.col("size"))
        .withColumn("header", F.first("header").over(running_window))
        .withColumns(
            {"headers": (F.col("first_in_file") == 0).cast("int"), "all": F.lit(0)}
        )
    )
    _check_headers(chunk_stats.filter("headers = 1"), width)

    offsets = add_running_sums(
        chunk_stats.drop("file"),
        ["all"],
        ["stretch"],
        {"last_no": F.expr("size - headers")},
    )
    first_no = (F.col("last_no") - F.col("size") + 1).alias("first_no")
    header = split_delimited_fields("header", "delimiter").alias("header")
    return offsets.select(
        "stretch", "has_broken", "headers", first_no, "first_in_file", header
    )


def _check_headers(headers: DataFrame, width: int | None) -> None:
    """Validate headers. CR-only line endings are an error for any layout, as the whole file would parse as a header."""
    if width is None:
        outside_quotes = F.regexp_replace("header", f'"{_IN_QUOTES}"', "")
        if (
            invalid_row := headers.filter(outside_quotes.contains("\r"))
            .select("file")
            .first()
        ):
            raise SchemaMismatch(
                f"Expected lines that end in LF or CRLF in {invalid_row.file}"
            )
        return
    fields = split_delimited_fields(F.lower("header"), "delimiter").alias("fields")
    layouts = headers.groupBy(fields).agg(F.min("file").alias("file"))
    samples = layouts.select("file", F.size("fields").alias("width")).take(2)
    if len(samples) > 1 or any(layout.width != width for layout in samples):
        raise SchemaMismatch(
            f"Expected one header of {width} fields in {' and '.join(row.file for row in samples)}"
        )
