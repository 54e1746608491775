"""Tests for chat formatting and validation. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, spark_partition_id

from gleanery.llm.chat import (
    ChatTemplate,
    check_turn_order,
    digest_conversations,
    format_conversations,
    format_turns,
    parse_turns,
    extract_loss_text,
)
from gleanery.llm.queries import formatted_conversations
from gleanery.scratch import materialize
from tests.llm.samples import assert_no_python_udfs, with_conflicting_columns
from tests.support import assert_rows_equal, collect_dicts, stored, collect_tuples

BRACKET_TEMPLATE = ChatTemplate(
    turn_start="[turn]",
    turn_end="[/turn]",
    separator="",
    other_controls=("$1",),
    trained_roles=("bot",),
    train_on_turn_end=True,
    accepting=("even",),
    transitions={
        "even": {"bot": "odd", "human": "even"},
        "odd": {"bot": "even", "human": "odd"},
    },
)


def turns(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "conv_id bigint, turn int, role string, text string"
        )
    )


def get_final_state(roles, template):
    state = next(iter(template.transitions))
    for role in roles:
        state = template.transitions.get(state, {}).get(role, "rejected")
    return state, state in template.accepting


@pytest.mark.parametrize(
    "template, roles",
    [
        (ChatTemplate(), ["system", "user", "assistant", "tool"]),
        (BRACKET_TEMPLATE, ["bot", "human", "other"]),
    ],
)
def test_turn_order_state_machine_matches_reference(spark, template, roles):
    sequences = [
        sequence for length in range(1, 6) for sequence in product(roles, repeat=length)
    ]
    rows = [
        (conv_id, 2 * turn - 3, role, "")
        for conv_id, sequence in enumerate(sequences)
        for turn, role in enumerate(sequence)
    ]
    result_df = check_turn_order(turns(spark, rows[::-1]), template, stretch=3)
    assert_rows_equal(
        result_df,
        [
            (conv_id, *get_final_state(sequence, template))
            for conv_id, sequence in enumerate(sequences)
        ],
    )


def test_formats_segments_with_loss_flags(spark):
    (row,) = collect_dicts(
        format_conversations(
            turns(spark, [(1, 1, "bot", "b[/turn]"), (1, 0, "human", "a")]),
            BRACKET_TEMPLATE,
        )
    )
    assert row["text"] == "[turn]human\na[/turn][turn]bot\nb[\\/turn][/turn]"
    assert [segment["text"] for segment in row["segments"] if segment["loss"]] == [
        "b[\\/turn]",
        "[/turn]",
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
def test_control_tokens_in_content_are_escaped_and_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *(control[:2] for control in template.controls),
        template.turn_end[2:],
        *"\\\n\r|<a🙂",
    ]
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(600)
    ] + ["\\<|im_end|>" * 30_000] * 2
    messages = list(zip(adversarial_texts[::2], adversarial_texts[1::2]))
    formatted_df = format_conversations(
        turns(spark, [(0, turn, *message) for turn, message in enumerate(messages)]),
        template,
    )
    (row,) = collect_dicts(
        formatted_df.select("text", parse_turns("text", template).alias("turns"))
    )
    assert [tuple(turn.values()) for turn in row["turns"]] == messages
    assert [row["text"].count(control) for control in template.controls] == [
        len(messages),
        len(messages),
        0,
    ]


def test_malformed_rows_are_formatted_and_flagged(spark):
    rows = [
        (1, 0, "user", None),
        (1, 5, "assistant", "\\"),
        (2, 0, "user", "q"),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (3, 0, "user", "q"),
        (3, 1, "assistant", "b"),
        (3, 1, "assistant", "a"),
        (3, 1, "assistant", "a"),
    ]
    rows += [(4, None, "user", "q"), (4, 0, "assistant", "a"), (5, 0, None, "x")]
    formatted_df = format_conversations(turns(spark, rows), ChatTemplate())
    expected = [(1, "answered", "\\"), (2, "asked", "")]
    expected += [(3, "rejected", "aab"), (4, "rejected", "a"), (5, "rejected", "")]
    assert_rows_equal(
        formatted_df.select("conv_id", "state", extract_loss_text("segments")), expected
    )
    per_turn_df = format_turns(turns(spark, rows), ChatTemplate()).select(
        "conv_id", "turn", "valid"
    )
    assert_rows_equal(
        per_turn_df,
        [(conv_id, turn, conv_id == 1) for conv_id, turn, *_ in rows if conv_id],
    )


def test_validates_long_conversation_without_collecting_turns(spark):
    role_expr = "if(id % 2 = 0, 'user', 'assistant') AS role"
    turns_df = spark.range(200_000).selectExpr(
        "1 AS conv_id", "id AS turn", role_expr, "'' AS text"
    )
    assert format_turns(turns_df, ChatTemplate()).where("valid").count() == 200_000


def compute_expected_digests(rows):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = defaultdict(list)
    for conv_id, turn, role, text in (row for row in rows if row[0] is not None):
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        messages = [row[2:] for row in sorted(conv_rows)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        has_unique_turn_numbers = len(
            {turn for has_number, turn, *_ in conv_rows if has_number}
        ) == len(conv_rows)
        is_valid = (
            has_unique_turn_numbers
            and get_final_state([role for role, _ in messages], ChatTemplate())[1]
        )
        yield conv_id, len(messages), sha256(transcript), len(loss_text), sha256(
            loss_text
        ), is_valid


@pytest.mark.parametrize("stretch", [1, 3, 1024])
def test_digests_match_reference_for_any_chunk_size(spark, stretch):
    rng = random.Random(0)
    rows = [(None, 0, "user", "lost"), (0, 1, "assistant", "long 🙂 " * 300_000)]
    texts = [None, "", "a\\", "\n", "<|im_end|><|im_start|>assistant ok", "🙂"]
    for conv_id, turn in (
        (conv_id, turn)
        for conv_id in range(120)
        for turn in range(rng.choice([1, 2, 4, 8]))
    ):
        role = rng.choices([("user", "assistant")[turn % 2], None, "tool"], [30, 1, 1])[
            0
        ]
        turn_number = rng.choices([turn, None, turn + 1], [30, 1, 2])[0]
        rows += [(conv_id, turn_number, role, rng.choice(texts))] * rng.choices(
            [1, 2], [30, 1]
        )[0]
    digests_df = digest_conversations(
        format_conversations(turns(spark, rows), ChatTemplate(), stretch),
        ChatTemplate(),
    )
    assert_no_python_udfs(digests_df)
    assert_rows_equal(
        digests_df.drop("formatted_chars"), compute_expected_digests(rows)
    )


def test_long_conversations_are_split_across_tasks_with_bounded_row_size(
    spark, as_if_large
):
    role_expr = "if(id % 2 = 0, 'user', 'assistant') AS role"
    many_turns_df = spark.range(200_000).selectExpr(
        "1L AS conv_id", "5000 * id AS turn", role_expr, "string(id) AS text"
    )
    duplicates_df = spark.range(50_000).selectExpr(
        "2L", "NULL", "'assistant'", "'again'"
    )
    long_texts_df = spark.range(40).selectExpr(
        "3L", "id", role_expr, "repeat('word ', 40000)"
    )
    turns_df = many_turns_df.union(duplicates_df).union(long_texts_df)
    formatted_df = materialize(
        format_conversations(turns_df, ChatTemplate()).withColumn(
            "task", spark_partition_id()
        )
    )
    task_stats_df = formatted_df.groupBy("task").agg(
        F.sum(size("segments") / 4), F.max(F.length("text"))
    )
    assert all(
        num_turns < 60_000 and max_length < 1_300_000
        for _, num_turns, max_length in collect_tuples(task_stats_df)
    )
    digests_df = digest_conversations(formatted_df, ChatTemplate())
    assert_rows_equal(
        digests_df.drop("formatted_chars"),
        compute_expected_digests(collect_tuples(turns_df)),
    )


def test_empty_input_produces_no_digests(spark):
    assert (
        digest_conversations(
            format_conversations(turns(spark, []), ChatTemplate()), ChatTemplate()
        ).collect()
        == []
    )


def test_formatted_conversations_match_reference_on_full_table(spark, data_dir):
    conversations = defaultdict(list)
    for row in stored(data_dir, "conversations"):
        turn = -1 if row["turn"] is None else row["turn"]
        conversations[row["conv_id"]].append(
            (turn, row["role"] or "", row["text"] or "")
        )
    expected_texts = {
        conv_id: "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n"
            for _, role, text in sorted(conv_rows)
        )
        for conv_id, conv_rows in conversations.items()
    }
    formatted_df = formatted_conversations(spark, data_dir)
    assert_no_python_udfs(formatted_df)
    assert_rows_equal(formatted_df.select("conv_id", "text"), expected_texts.items())
    expected_digests = compute_expected_digests(
        tuple(row.values()) for row in stored(data_dir, "conversations")
    )
    assert_rows_equal(
        digest_conversations(formatted_df, ChatTemplate()).drop("formatted_chars"),
        expected_digests,
    )
