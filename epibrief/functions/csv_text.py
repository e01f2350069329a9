"""Parse RFC 4180 CSV text stored in a column, using built-in expressions.

Spark's CSV reader requires files, and `from_csv` requires a single record with a known schema. Uploads and
spreadsheet exports are whole documents whose schema varies by row, so they are split into arrays instead. All
quantifiers are possessive: the patterns need no stack and never backtrack, regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from epibrief.functions.columns import ColumnOrName
from epibrief.functions.numbers import finite_or_null

DELIMITERS = (",", ";", "\t", "|")

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_RECORD_PATTERN = (
    rf'((?:[^"\r\n]++|(?<![^,\n]){_QUOTED_FIELD_PATTERN}|"|\r(?!\n))*+)\r?\n'
)
_FIELD_PATTERN = rf"({_QUOTED_FIELD_PATTERN}|[^,]*+),"
_NUMERIC_PATTERNS = {
    "bigint": r"^[+-]?\d++\z",
    "double": r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z",
}


def strip_bom(text: ColumnOrName) -> Column:
    """Remove a leading UTF-8 byte order mark (BOM)."""
    return F.regexp_replace(text, "^\ufeff", "")


def split_csv_records(document: ColumnOrName, keep_empty_lines: bool = False) -> Column:
    """Split a CSV document into an array of records. Newlines inside quoted fields do not end a record."""
    records = F.regexp_extract_all(
        F.concat(document, F.lit("\n")), F.lit(_RECORD_PATTERN), 1
    )
    return records if keep_empty_lines else F.array_remove(records, "")


def csv_fields(record: ColumnOrName) -> Column:
    """Split a comma-delimited record into an array of unquoted fields."""
    return split_delimited_fields(record, F.lit(","))


def split_delimited_fields(record: ColumnOrName, delimiter: ColumnOrName) -> Column:
    """Like `csv_fields`, for any of the `DELIMITERS`. Records without quotes, the common case, use a plain split."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, delimiter),
        adapt_pattern_to_delimiter(_FIELD_PATTERN, delimiter),
        1,
    )
    plain_fields = F.split(record, adapt_pattern_to_delimiter(",", delimiter))
    return F.when(
        F.contains(record, F.lit('"')), F.transform(raw_fields, _unquote)
    ).otherwise(plain_fields)


def adapt_pattern_to_delimiter(pattern: str, delimiter: ColumnOrName) -> Column:
    """Replace the commas in a regex pattern with the escaped delimiter."""
    return F.replace(F.lit(pattern), F.lit(","), F.concat(F.lit("\\"), delimiter))


def detect_delimiter(text: ColumnOrName) -> Column:
    """Return the most frequent delimiter outside quotes, or a comma for null. Ties follow the order of `DELIMITERS`."""
    outside_quotes = F.regexp_replace(text, _QUOTED_FIELD_PATTERN, "")
    stripped_lengths = F.array(
        *(
            F.length(F.replace(outside_quotes, F.lit(delimiter)))
            for delimiter in DELIMITERS
        )
    )
    position = F.array_position(stripped_lengths, F.array_min(stripped_lengths)).cast(
        "int"
    )
    return F.element_at(F.lit(list(DELIMITERS)), F.coalesce(position, F.lit(1)))


def skip_header(records: ColumnOrName) -> Column:
    """Return all records except the first."""
    return F.slice(records, 2, F.array_size(records))


def missing_as_null(text: Column) -> Column:
    """Convert the CSV missing-value markers, the empty string and 'NA', to null."""
    return F.when(~text.isin("", "NA"), text)


def try_cast_text(text: Column, data_type: str) -> Column:
    """Cast text to 'string', 'bigint' or 'double'. Numbers out of range, or with commas or a unit, become null."""
    if data_type == "string":
        return text
    number = F.when(text.rlike(_NUMERIC_PATTERNS[data_type]), text.try_cast(data_type))
    return finite_or_null(number) if data_type == "double" else number


def parse_formatted_count(text: Column) -> Column:
    """Parse a spreadsheet-formatted integer ('1,204'). Return null for anything else ('<5', '12*')."""
    digits = F.replace(text, F.lit(","), F.lit(""))
    return F.when(digits.rlike(r"^-?\d{1,18}\z"), digits.try_cast("bigint"))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)
