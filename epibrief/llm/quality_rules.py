"""Rule-based quality filtering in pure Spark SQL: per-host boilerplate removal and per-document text metrics.

Boilerplate such as menus, footers and licence notices is detected by its document frequency within a host. Documents
that consist mostly of boilerplate are rejected.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epibrief.functions.numbers import count_rows
from epibrief.llm.rows import (
    document_key,
    restore_columns,
    stash_columns,
    with_struct_fields,
)
from epibrief.llm.text import (
    WORD_PATTERN,
    bind,
    shingle_hashes,
    total,
    sanitized_text,
    words,
)
from epibrief.operators.joins import salted_join
from epibrief.sources.workspace import checkpoint, scratch_tables


def remove_frequent_lines(
    docs: DataFrame,
    host: str = "source",
    max_documents: int = 3,
    max_share: float = 0.005,
    min_chars: int = 50,
    min_share_left: float = 0.5,
    max_texts: int = 10,
    min_words: int = 0,
) -> DataFrame:
    """Add `clean_text` with frequent lines removed, `n_removed_lines`, `n_chars_left` and a `kept` flag.

    Lines are normalised to their lowercased letters, ignoring digits, punctuation and whitespace. Lines with no letters
    are never removed. Exact duplicates count as one document and get the same result. A line is frequent if it occurs
    in more than `max_documents` and more than `max_share` of its host's documents, or in more than `max_texts` of them
    regardless of share. A document is kept if it retains at least `min_chars` characters, `min_words` words and
    `min_share_left` of its characters.

    Near duplicates make body text frequent too. A line that occurs mostly in documents below `min_share_left` is
    therefore assigned an owner: the one of those with the most exact duplicates, with ties broken by lowest id. The
    owner retains its lines if that lets it meet the thresholds.

    Filtering uses only line hashes and lengths, so texts are shuffled only if they are used downstream. Texts are
    never truncated. Null text is treated as empty and rejected. Rows with a null host are grouped as one host.
    Returns one row per input row, including duplicates, and overwrites existing columns with the same names.
    """
    key = document_key(host)
    all_lines = F.split(sanitized_text(), "\n")

    def chars_left(removed: Column) -> Column:
        return F.col("text_chars") - total(removed["chars"])

    def meets_thresholds(removed: Column) -> Column:
        has_words = F.col("text_words") - total(removed["words"]) >= min_words
        return has_words & (
            chars_left(removed)
            >= F.greatest(F.lit(min_chars), min_share_left * F.col("text_chars"))
        )

    with scratch_tables(docs.sparkSession) as save:
        lines = F.transform(
            all_lines,
            lambda line, index: _line_hash_and_length(line, index, F.col(host)),
        )
        doc_lines = save(
            docs.select(
                key.alias("key"), F.xxhash64(host).alias("host"), lines.alias("lines")
            )
        )
        texts = save(_deduplicate_texts(doc_lines))
        line_df = texts.select(
            "content", "claim", "copies", "text_chars", F.inline("lines")
        ).filter("line is not null")
        frequent_hashes = save(
            _find_frequent_lines(texts, max_documents, max_share, max_texts)
        )
        matches = save(salted_join(line_df, frequent_hashes, ["line"], "inner"))
        matches_by_text = (
            matches.join(
                _find_line_owners(matches, min_share_left), ["content", "line"], "left"
            )
            .groupBy("content")
            .agg(
                F.collect_list(F.struct("place", "chars", "words", "is_own")).alias(
                    "frequent"
                )
            )
        )
        frequent_lines = F.coalesce("frequent", F.array())
        unowned_lines = F.filter(frequent_lines, lambda line: F.isnull(line["is_own"]))
        removed = F.col("removed")
        results = (
            texts.join(matches_by_text, "content", "left")
            .withColumn(
                "removed",
                F.when(meets_thresholds(unowned_lines), unowned_lines).otherwise(
                    frequent_lines
                ),
            )
            .select(
                "content",
                removed["place"],
                chars_left(removed),
                meets_thresholds(removed),
            )
            .toDF("content", "places", "n_chars_left", "kept")
        )
        keys = doc_lines.select("key", "key.content")
        results = checkpoint(
            salted_join(keys, results, ["content"], "inner")
            .drop("content")
            .dropDuplicates(["key"])
        )

    df = stash_columns(docs, key=key, whole=sanitized_text()).join(results, "key")
    cleaned = bind(
        F.split("whole", "\n"),
        lambda parts: F.array_join(_remove_at_indices(parts, F.col("places")), "\n"),
    )
    df = df.withColumns(
        {"clean_text": cleaned, "n_removed_lines": F.size("places").cast("long")}
    )
    return restore_columns(
        df, docs, "clean_text", "n_removed_lines", "n_chars_left", "kept"
    )


def add_text_metrics(docs: DataFrame, ngram_size: int = 8) -> DataFrame:
    """Add five metrics computed over the full `text`, without a shuffle. All are 0 for null or empty text.

    - `n_words`: number of words.
    - `word_chars`: number of code points in words.
    - `n_symbols`: number of characters from `#*$%&|<>`.
    - `n_dup_lines`: number of lines that contain a word and duplicate an earlier line.
    - `n_repeat_words`: number of words covered by an n-gram of `ngram_size` words that occurs more than once.

    Returns one row per input row and overwrites existing columns with the same names.
    """
    text = sanitized_text()
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_metrics(tokens: Column) -> Column:
        metrics = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": bind(lines_with_words, _count_duplicates),
            "n_repeat_words": bind(
                shingle_hashes(tokens, ngram_size),
                lambda ngrams: _count_words_in_repeated_ngrams(ngrams, ngram_size),
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    return with_struct_fields(docs, bind(words(text), build_metrics))


def _line_hash_and_length(line: Column, index: Column, host: Column) -> Column:
    """Return a struct of the line's host-scoped hash (null if it has no letters), index, length and word count.

    Spaces are stripped first because a literal replace is much faster than a regex.
    """
    letters = F.lower(F.regexp_replace(F.replace(line, F.lit(" ")), r"\P{L}", ""))
    return F.struct(
        bind(
            letters,
            lambda value: F.when(value != "", F.xxhash64(F.xxhash64(host), value)),
        ).alias("line"),
        index.alias("place"),
        F.length(line).alias("chars"),
        F.regexp_count(line, F.lit(WORD_PATTERN)).alias("words"),
    )


def _deduplicate_texts(doc_lines: DataFrame) -> DataFrame:
    """Return one row per (text, host), keyed by their hash `content`. The lowest `claim` wins line ownership."""
    texts = doc_lines.groupBy("host", "key.content").agg(
        count_rows().alias("copies"),
        F.min("key.doc_id").alias("doc_id"),
        F.first("lines").alias("lines"),
    )
    rank = F.struct(
        (-F.col("copies")).alias("rarity"),
        F.isnull("doc_id").alias("is_nameless"),
        "doc_id",
        "content",
    )
    lengths = {
        f"text_{unit}": total(F.col("lines")[unit]) for unit in ("chars", "words")
    }
    return texts.withColumns({"claim": rank, **lengths})


def _find_frequent_lines(
    texts: DataFrame, max_documents: int, max_share: float, max_texts: int
) -> DataFrame:
    """Return the hashes of lines whose document frequency exceeds their host's threshold.

    Map-side partial aggregation avoids skew from hot hosts or lines.
    """
    threshold = F.least(
        F.lit(max_texts), F.greatest(F.lit(max_documents), max_share * count_rows())
    )
    return (
        texts.select("host", F.explode(F.array_distinct("lines.line")).alias("line"))
        .groupBy("host", "line")
        .count()
        .filter(F.isnotnull("line") & (F.col("count") > min(max_documents, max_texts)))
        .join(
            texts.groupBy("host").agg(threshold.alias("limit")).hint("rebalance"),
            "host",
        )
        .filter(F.col("count") > F.col("limit"))
        .select("line")
    )


def _find_line_owners(matches: DataFrame, min_share_left: float) -> DataFrame:
    """Return the frequent lines that have an owner, each with the owner's `content` hash."""
    removed_chars = F.sum("chars").over(Window.partitionBy("content"))
    is_near_dup = F.col("text_chars") - removed_chars < min_share_left * F.col(
        "text_chars"
    )
    return (
        matches.select(
            "content",
            "line",
            "claim",
            F.when(is_near_dup, F.col("copies")).otherwise(-F.col("copies")),
        )
        .toDF("content", "line", "claim", "votes")
        .distinct()
        .groupBy("line")
        .agg(
            F.min(F.when(F.col("votes") > 0, F.col("claim")))["content"].alias(
                "content"
            ),
            F.sum("votes") > 0,
        )
        .toDF("line", "content", "is_own")
        .filter("is_own")
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _remove_at_indices(values: Column, indices: Column) -> Column:
    return F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(values) - 1), indices),
        lambda index: values[index],
    )


def _count_words_in_repeated_ngrams(ngrams: Column, n: int) -> Column:
    """Count the words covered by repeated n-grams, counting overlaps once.

    Sorting makes equal n-grams adjacent. Each repeated n-gram then contributes the words up to the start of the next
    one in the text, capped at `n`.
    """

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["run"].isin(
                F.get(sorted_ngrams, index - 1)["run"],
                F.get(sorted_ngrams, index + 1)["run"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        return total(
            F.transform(
                starts,
                lambda start, index: F.least(
                    F.get(starts, index + 1) - start, F.lit(n)
                ),
            )
        )

    indexed = F.transform(
        ngrams, lambda ngram, start: F.struct(ngram.alias("run"), start.alias("start"))
    )
    return F.when(
        _count_duplicates(ngrams) > 0,
        bind(bind(F.sort_array(indexed), find_repeat_starts), count_covered),
    ).otherwise(0)
