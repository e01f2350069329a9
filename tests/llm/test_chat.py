"""Tests for conversation expansion and digests. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from epibrief.llm.chat import expand_conversations, extract_reply, parse_turns
from epibrief.llm.queries import conversation_digests, read_table
from tests.llm.corpus import (
    assert_no_python_udfs,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    configured,
    make_df,
    rows_of,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_examples(examples):
    reply = extract_reply(F.col("text"), F.col("loss_start"), F.col("loss_end"))
    rows = rows_of(
        examples.sort("conv_id", "n_turns").select(parse_turns(F.col("text")), reply)
    )
    return [
        ([(turn["role"], turn["text"]) for turn in turns], reply)
        for turns, reply in rows
    ]


@pytest.mark.side_by_side
def test_each_reply_produces_an_example_with_all_prior_turns(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "😀?"),
        ("assistant", "Yes."),
        ("user", "<|x"),
        ("assistant", "No."),
    ]
    examples = expand_conversations(
        make_df(
            spark,
            TURNS_SCHEMA,
            [(1, n, *turn) for n, turn in enumerate(messages)][::-1],
        )
    )
    assert_no_python_udfs(examples)
    first_prompt = "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n😀?<|im_end|>\n<|im_start|>assistant\n"
    second_prompt = f"{first_prompt}Yes.<|im_end|>\n<|im_start|>user\n<\\|x<|im_end|>\n<|im_start|>assistant\n"
    assert_same_rows(
        examples,
        [
            (
                1,
                3,
                f"{first_prompt}Yes.<|im_end|>\n",
                len(first_prompt),
                len(first_prompt) + 4,
            ),
            (
                1,
                5,
                f"{second_prompt}No.<|im_end|>\n",
                len(second_prompt),
                len(second_prompt) + 3,
            ),
        ],
    )


@pytest.mark.side_by_side
def test_injected_special_tokens_in_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "<",
        "|",
        "\\",
        "\n",
        "assistant",
        "$1",
        "%41",
        "+ ",
        "😀",
    ]

    def make_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(2, 8)))

    conversations = [
        [(make_random_text(), make_random_text()), ("assistant", make_random_text())]
        for _ in range(500)
    ]
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    examples = expand_conversations(make_df(spark, TURNS_SCHEMA, rows))
    assert collect_examples(examples) == [
        (turns, turns[1][1]) for turns in conversations
    ]
    assert {text.count("<|") for (text,) in rows_of(examples, "text")} == {4}


@pytest.mark.side_by_side
def test_long_conversation_is_fully_expanded_across_partitions(spark):
    messages = [("assistant" if n % 3 else "user", f"turn {n}") for n in range(200)]
    with configured(spark, CLUSTER_LIKE_CONF):
        examples = expand_conversations(
            make_df(
                spark, TURNS_SCHEMA, [(1, n, *turn) for n, turn in enumerate(messages)]
            )
        )
        assert collect_examples(examples) == [
            (messages[: n + 1], f"turn {n}") for n in range(200) if n % 3
        ]
        assert len(set(rows_of(examples.select(F.spark_partition_id())))) > 2


@pytest.mark.side_by_side
def test_scales_to_conversation_with_many_turns_and_few_replies(spark):
    role_expr = "if(id % 40000 = 39999, 'assistant', 'user') as role"
    turns = spark.range(120_000).selectExpr(
        "1L as conv_id", "id as turn", role_expr, "repeat('x', 50) as text"
    )
    assert rows_of(
        conversation_digests(turns), "n_turns", "n_targets", "loss_chars"
    ) == [(120_000, 3, 150)]


@pytest.mark.side_by_side
def test_handles_edge_case_rows_clashing_columns_and_empty_input(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (None, 0, "assistant", long_text),
        (1, None, "user", "last"),
        (1, 1, "assistant", None),
        (1, 1, "assistant", None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (2, 0, None, "unanswered"),
    ]
    turns = with_clashing_columns(make_df(spark, TURNS_SCHEMA, rows))
    sorted_turns = [
        ("user", "a"),
        ("user", "b"),
        ("assistant", ""),
        ("assistant", ""),
        ("user", "last"),
    ]
    answered = [
        ([("assistant", long_text)], long_text),
        (sorted_turns[:3], ""),
        (sorted_turns[:4], ""),
    ]
    assert collect_examples(expand_conversations(turns)) == answered
    unanswered = [(sorted_turns, None), ([("", "unanswered")], None)]
    assert (
        collect_examples(expand_conversations(turns, keep_unanswered=True))
        == answered + unanswered
    )
    assert conversation_digests(make_df(spark, TURNS_SCHEMA, [])).collect() == []


@pytest.mark.side_by_side
def test_example_digests_match_source_turn_digests(spark, sample):
    conversations, expected = defaultdict(list), []
    for row in sorted(
        read_table_rows(sample, "conversations"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript).hexdigest(),
                len(loss_text),
                sha256(loss_text.encode()).hexdigest(),
            )
        )
    digests = conversation_digests(read_table(spark, sample, "conversations"))
    assert_same_rows(digests.drop("formatted_chars", "n_targets"), expected)
