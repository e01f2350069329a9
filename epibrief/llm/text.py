"""Column expressions that tokenize text into words and shingles."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitized_text() -> Column:
    """Return `text` with nulls converted to empty strings and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def text_for_udf(docs: DataFrame) -> Column:
    """Return `sanitized_text` for use as input to a Python UDF.

    Several copies of each batch are held outside the JVM heap, so this also sets the Arrow batch size to 8 MB unless
    the session already configures one. A text that exceeds the limit gets its own batch.
    """
    conf = docs.sparkSession.conf
    conf.set(_ARROW_BATCH_BYTES_KEY, conf.get(_ARROW_BATCH_BYTES_KEY, str(8 << 20)))
    return sanitized_text()


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Spark would otherwise recompute it per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def extract_normalized_words(text: Column) -> Column:
    """Extract lowercase alphanumeric tokens, ignoring whitespace and punctuation."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def shingles(word_list: Column, width: int) -> Column:
    """Return space-joined n-grams of `width` words, in order and with duplicates. Empty if there are too few words."""

    def build_shingles(tokens: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(tokens) - width)
        ngrams = F.transform(
            starts,
            lambda start: F.concat_ws(" ", *(tokens[start + i] for i in range(width))),
        )
        return F.when(F.size(tokens) >= width, ngrams).otherwise(
            F.array().cast("array<string>")
        )

    return bind(word_list, build_shingles)


def shingle_hashes(word_list: Column, width: int) -> Column:
    """Return a 64-bit hash per shingle at half the cost of `shingles`, by recursively hashing pairs of n-grams."""

    def hash_pairs(ngrams: Column, shift: int) -> Column:
        count = F.greatest(F.size(ngrams) - shift, F.lit(0))
        return F.zip_with(
            F.slice(ngrams, 1, count),
            F.slice(ngrams, 1 + shift, count),
            lambda a, b: F.xxhash64(a, b),
        )

    shift = width // 2
    half_shingles = shingle_hashes(word_list, width - shift) if width > 2 else word_list
    return bind(half_shingles, lambda ngrams: hash_pairs(ngrams, shift))


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)
