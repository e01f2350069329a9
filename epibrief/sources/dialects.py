"""CSV dialects by program and locale. A French spreadsheet, e.g., exports 'Québec;1 204;2,5' in Windows-1252."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from epibrief.functions.csv_text import DELIMITERS, detect_delimiter

AUTO = "auto"
ENCODINGS = ("utf-8", "windows-1252", AUTO)
DECIMAL_MARKS = (".", ",")

# Spark can decode Latin-1 but not Windows-1252. The two differ only in this byte range.
_WINDOWS_BYTES = bytes(range(0x80, 0xA0))
# Thousands separators used with a decimal comma: period, space, no-break space and narrow no-break space.
_THOUSANDS_SEPARATORS = ". \u00a0\u202f"


@dataclass(frozen=True)
class Dialect:
    """CSV format options. The defaults follow RFC 4180 with UTF-8 encoding.

    If `delimiter` is 'auto', each file uses the most frequent delimiter in its header. If `encoding` is 'auto', text is
    decoded as UTF-8, falling back to Windows-1252. `decimal_mark` is never auto-detected, since '1,204' is a valid
    number under either convention.
    """

    delimiter: str = ","
    encoding: str = "utf-8"
    decimal_mark: str = "."

    def __post_init__(self) -> None:
        choices = {
            "delimiter": (*DELIMITERS, AUTO),
            "encoding": ENCODINGS,
            "decimal_mark": DECIMAL_MARKS,
        }
        for name, allowed in choices.items():
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"{name} must be one of {allowed}, not {getattr(self, name)!r}."
                )

    def delimiter_of(self, sample: Column) -> Column:
        """Return the configured delimiter, or detect it from `sample` if set to 'auto'."""
        return (
            detect_delimiter(sample)
            if self.delimiter == AUTO
            else F.lit(self.delimiter)
        )

    def decoded(self, raw: Column) -> Column:
        """Decode bytes to text. Invalid bytes become replacement characters."""
        if self.encoding == "utf-8":
            return F.make_valid_utf8(raw.cast("string"))
        latin1 = F.decode(raw.cast("binary"), "ISO-8859-1")
        cp1252 = F.translate(
            latin1,
            _WINDOWS_BYTES.decode("latin-1"),
            _WINDOWS_BYTES.decode("cp1252", "replace"),
        )
        return (
            F.coalesce(F.try_validate_utf8(raw.cast("string")), cp1252)
            if self.encoding == AUTO
            else cp1252
        )

    def decoded_lines(self, raw: Column) -> Column:
        """Decode multiline content like `decoded`. If the encoding is 'auto', it is detected per line."""
        if self.encoding != AUTO:
            return self.decoded(raw)
        lines = F.split(F.decode(raw, "ISO-8859-1"), "\n")
        decoded_by_line = F.array_join(
            F.transform(lines, lambda line: self.decoded(F.encode(line, "ISO-8859-1"))),
            "\n",
        )
        return F.coalesce(F.try_validate_utf8(raw.cast("string")), decoded_by_line)

    def number_text(self, value: Column) -> Column:
        """Normalize a numeric string to use a decimal point, and commas for any thousands separators."""
        if self.decimal_mark == ".":
            return value
        normalized = F.translate(
            value, "," + _THOUSANDS_SEPARATORS, "." + "," * len(_THOUSANDS_SEPARATORS)
        )
        # The period in '2.5' is not a thousands separator. Leave such values unchanged, as '2,5' could parse as 25.
        return F.when(normalized.rlike(r",(?!\d{3}(?!\d))"), value).otherwise(
            normalized
        )


DEFAULT_DIALECT = Dialect()
