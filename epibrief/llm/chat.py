"""Chat formatting by prefix-target expansion: one training example per assistant turn. Spark SQL only.

A turn is formatted as `<|im_start|>role`, a newline, its text, `<|im_end|>` and a newline. In the text, `<|` is
escaped as `<\\|`, and already escaped sequences get one more backslash. Roles are URL-encoded. As a result, content
cannot be mistaken for a special token, other text is unchanged, and every turn round-trips exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epibrief.functions.columns import without_inlining
from epibrief.llm.text import sanitized_text

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_EXAMPLES_PER_CHUNK = 32


def expand_conversations(
    df: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per `target_role` turn, with all earlier turns as context and a loss mask on that reply only.

    `df` has `conv_id`, `turn`, `role` and `text`; other columns are ignored. The output has `conv_id`, `n_turns`,
    `text`, and the mask bounds `loss_start` and `loss_end`, as zero-based, end-exclusive code point offsets. With
    `keep_unanswered`, a conversation that doesn't end with a reply also yields its full text, with a null mask.

    Null texts and roles are treated as empty, and an empty reply has an empty mask. Null turn numbers sort last, ties
    are broken by role and then text, and duplicate rows become repeated turns. Rows with a null `conv_id` form one
    conversation. Nothing is truncated, so a conversation must fit in a single value, as must its last example. Output
    size is quadratic in conversation length, so the examples of a long conversation are distributed across tasks.
    """
    role = F.coalesce("role", F.lit(""))
    sort_key = F.struct(
        F.isnull("turn"), "turn", role.alias("role"), sanitized_text().alias("text")
    )
    formatted = F.transform(
        F.sort_array(F.collect_list(sort_key)),
        lambda turn: format_turn(turn["role"], turn["text"]),
    )
    header = _format_turn_header(F.lit(target_role))
    n_turns = F.col("n_turns")

    def is_reply(position: Column) -> Column:
        return F.element_at("turns", position).startswith(header)

    positions = F.sequence(F.lit(1), F.size("turns"))
    targets = F.filter(
        positions,
        lambda position: is_reply(position)
        | (position == F.size("turns")) & keep_unanswered,
    )
    conversations_df = (
        df.groupBy("conv_id")
        .agg(formatted.alias("turns"))
        .withColumn("targets", without_inlining(targets))
    )

    examples_df = _chunk_conversations(conversations_df).select(
        "conv_id", "turns", F.explode("targets").alias("n_turns")
    )
    examples_df = examples_df.withColumn(
        "text", F.array_join(F.slice("turns", 1, n_turns), "")
    )
    last_turn_start = F.length("text") - F.length(F.element_at("turns", n_turns))
    return examples_df.select(
        "conv_id",
        n_turns.cast("long"),
        "text",
        F.when(is_reply(n_turns), last_turn_start + F.length(header)).alias(
            "loss_start"
        ),
        F.when(is_reply(n_turns), F.length("text") - len(TURN_END)).alias("loss_end"),
    )


def format_turn(role: Column, text: Column) -> Column:
    """Format one turn using the chat template."""
    escaped = F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")
    return F.concat(_format_turn_header(role), escaped, F.lit(TURN_END))


def parse_turns(example: Column) -> Column:
    """Parse an example's text back into an array of (role, text) structs."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.left(turn, F.length(turn) - len(TURN_END)), "\n", 2)
        return F.struct(
            F.url_decode(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(example, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def extract_reply(example: Column, loss_start: Column, loss_end: Column) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return _unescape(example.substr(loss_start + 1, loss_end - loss_start))


def _chunk_conversations(conversations_df: DataFrame) -> DataFrame:
    """Split each conversation's `targets` into chunks with the `turns` they need. The first chunk is not shuffled."""

    def slice_chunk(start: Column) -> DataFrame:
        chunks_df = conversations_df.filter(F.size("targets") > 0).withColumn(
            "first", start
        )
        chunks_df = chunks_df.withColumn(
            "targets", F.slice("targets", F.col("first"), chunk_size)
        )
        return chunks_df.withColumn(
            "turns", F.slice("turns", 1, F.array_max("targets"))
        )

    chunk_size = F.lit(_EXAMPLES_PER_CHUNK)
    remaining_starts = F.when(
        F.size("targets") > chunk_size,
        F.sequence(chunk_size + 1, F.size("targets"), chunk_size),
    )
    # Chunks are small until they are expanded, so AQE would coalesce them without an explicit partition count.
    n_partitions = int(
        conversations_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return slice_chunk(F.lit(1)).unionByName(
        slice_chunk(F.explode(remaining_starts)).repartition(
            n_partitions, "conv_id", "first"
        )
    )


def _format_turn_header(role: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n"))


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")
