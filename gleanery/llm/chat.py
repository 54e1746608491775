"""Format conversations as training text using a declarative chat template and only built-in Spark functions.

The template is a finite-state machine over roles. Each turn triggers a state transition and emits text segments with
a loss flag. Control strings inside roles and texts are escaped, so content cannot inject a turn boundary.

Input handling follows :mod:`~gleanery.llm.stretches`: a null role or text is treated as empty, rows without a
``conv_id`` are dropped, other columns are ignored, and turns with the same number are ordered by role and text. A null
or duplicate turn number, or an unknown or out-of-order role, leads to the ``rejected`` state. Rejected conversations
are flagged but still formatted in full, so the caller decides what to drop. Texts are never truncated, and empty input
produces no rows.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    concat,
    flatten,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from gleanery.functions.arrays import collect_ordered
from gleanery.llm.stretches import chunk_conversations, select_turns
from gleanery.operators.joins import join_dimension

REJECTED_STATE = "rejected"
TURNS_PER_CHUNK = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders a turn as ``turn_start``, role, newline, text, ``turn_end`` and ``separator``.

    ``transitions`` maps each state to its allowed roles and their next states; the first key is the initial state.
    The loss mask covers the texts of ``trained_roles``, plus their end-of-turn marker if ``train_on_turn_end`` is set.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    other_controls: tuple[str, ...] = ("<|endoftext|>",)
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_turn_end: bool = False
    accepting: tuple[str, ...] = ("answered",)
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "briefed", "user": "asked"},
            "briefed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked", "tool": "asked"},
        }
    )

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two or more characters, and no backslash"
            )
        suffixes = tuple(
            control[start:]
            for control in self.controls
            for start in range(1, len(control))
        )
        if any(control.startswith(suffixes) for control in self.controls):
            raise ValueError(
                "a control string must not end with the beginning of a control string"
            )
        target_states = {
            state
            for next_states in self.transitions.values()
            for state in next_states.values()
        }
        if unknown_states := (target_states | set(self.accepting)) - set(
            self.transitions
        ):
            raise ValueError(
                f"states without an entry in transitions: {sorted(unknown_states)}"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end, *self.other_controls


def check_turn_order(
    turns_df: DataFrame, template: ChatTemplate, stretch: int = TURNS_PER_CHUNK
) -> DataFrame:
    """Return the final ``state`` of each ``conv_id`` and whether it is an accepting state (``valid``).

    The ``text`` column is not read.
    """
    validated_df = _validate_chunks(
        turns_df.withColumn("text", lit("")), template, stretch
    )
    return validated_df.where("stretch = 0").select("conv_id", "state", "valid")


def format_turns(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return one row per turn: ``conv_id``, ``turn``, ``segments`` (``text``, ``loss``), ``state`` and ``valid``."""
    segments = _build_segments(col("role"), col("text"), template).alias("segments")
    return join_dimension(
        select_turns(turns_df).select("conv_id", "turn", segments),
        check_turn_order(turns_df, template),
        "conv_id",
    )


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate, stretch: int = TURNS_PER_CHUNK
) -> DataFrame:
    """Return one row per conversation chunk (``conv_id``, ``stretch``) with its ``segments`` and their joined ``text``.

    A chunk holds at most ``stretch`` turns and about a megabyte, so most conversations fit in one row, flagged by
    ``is_whole``. Longer ones are formatted across multiple tasks; concatenate their texts ordered by the ``stretch``
    column to get the full text. ``state`` and ``valid`` always describe the whole conversation.
    """
    segments = flatten(
        transform(
            "turns", lambda turn: _build_segments(turn["role"], turn["text"], template)
        )
    )
    formatted_df = _validate_chunks(turns_df, template, stretch).withColumn(
        "segments", segments
    )
    text = array_join("segments.text", "").alias("text")
    return formatted_df.select(
        "conv_id", "stretch", "is_whole", "segments", text, "state", "valid"
    )


def digest_conversations(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Parse formatted output and compute counts and checksums for reconciliation with its source.

    Returns, per ``conv_id``: ``n_turns``, ``turns_sha256`` (of each turn's role and text, both newline-terminated),
    ``loss_chars`` and ``loss_sha256`` (of the :func:`extract_loss_text` output), ``formatted_chars`` and ``valid``.
    Chunks are parsed independently. A long conversation is merged into one row only for hashing, since the digest
    cannot be computed per chunk.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    parsed_df = formatted_df.withColumn(
        "turns", parse_turns("text", template)
    ).withColumns(
        {
            "n_turns": size("turns").cast("bigint"),
            "formatted_chars": length("text").cast("bigint"),
            "spoken": array_join(transform("turns", serialize_turn), ""),
            "trained": extract_loss_text("segments"),
        }
    )
    sum_aggs = (F.sum(name).alias(name) for name in ("n_turns", "formatted_chars"))
    text_aggs = (
        array_join(collect_ordered(name, "stretch"), "").alias(name)
        for name in ("spoken", "trained")
    )
    merged_df = (
        parsed_df.where("NOT is_whole")
        .groupBy("conv_id", "valid")
        .agg(*sum_aggs, *text_aggs)
    )
    conversations_df = (
        parsed_df.where("is_whole").select(merged_df.columns).union(merged_df)
    )
    return conversations_df.select(
        "conv_id",
        "n_turns",
        sha2("spoken", 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "valid",
    )


def parse_turns(formatted_text: Column | str, template: ChatTemplate) -> Column:
    """Parse formatted text back into an array of (``role``, ``text``) structs."""
    suffix_length = len(template.turn_end + template.separator)

    def parse_turn(turn: Column) -> Column:
        role = regexp_extract(turn, r"(?s)^((?:[^\\\n]++|\\.)*+)", 1)
        text = substring(
            turn, length(role) + 2, length(turn) - length(role) - 1 - suffix_length
        )
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    raw_turns = split(formatted_text, re.escape(template.turn_start))
    return transform(F.filter(raw_turns, lambda _, i: i > 0), parse_turn)


def extract_loss_text(segments: Column | str) -> Column:
    """Unescape and concatenate the text of all segments covered by the loss mask."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return array_join(
        transform(loss_segments, lambda segment: unescape(segment["text"])), ""
    )


def escape(text: Column, template: ChatTemplate, also: str = "") -> Column:
    """Backslash-escape each backslash, each character in ``also`` and the second character of each control string."""
    control_patterns = (
        f"{re.escape(control[1])}(?<={re.escape(control[:2])})(?={re.escape(control[2:])})"
        for control in template.controls
    )
    return regexp_replace(
        text, "|".join([*map(re.escape, "\\" + also), *control_patterns]), r"\\$0"
    )


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _validate_chunks(
    turns_df: DataFrame, template: ChatTemplate, stretch: int
) -> DataFrame:
    """Chunk the conversations and add ``is_whole``, ``state`` and ``valid`` columns.

    Each chunk of a long conversation is reduced to a start-to-end state mapping, so only these small mappings need to
    be composed.
    """
    states = [*template.transitions, REJECTED_STATE]
    roles = sorted(
        {role for next_states in template.transitions.values() for role in next_states}
    )
    # Flattened table with one row per state. The first column handles roles that no state allows.
    transition_table = [
        states.index(template.transitions.get(state, {}).get(role, REJECTED_STATE))
        for state in states
        for role in (None, *roles)
    ]

    def apply_transition(state: Column, turn: Column) -> Column:
        return lit(transition_table)[
            state * (len(roles) + 1) + array_position(lit(roles), turn["role"])
        ]

    def all_unique_and_non_null(turn_numbers: Column) -> Column:
        return size(array_distinct(array_compact(turn_numbers))) == size(turn_numbers)

    def compute_end_state(start_state: Column) -> Column:
        return when(
            all_unique_and_non_null(col("turns.turn")),
            aggregate("turns", start_state, apply_transition),
        ).otherwise(len(states) - 1)

    single_chunk_df, multi_chunk_df = chunk_conversations(turns_df, stretch)
    validated_df = single_chunk_df.withColumns(
        {"state": lit(states)[compute_end_state(lit(0))], "is_whole": lit(True)}
    )
    if multi_chunk_df is not None:
        state_mapping = transform(lit(list(range(len(states)))), compute_end_state)
        boundary_turn_numbers = array_distinct(
            array(array_min("turns.turn"), array_max("turns.turn"))
        )
        final_state_idx = aggregate(
            collect_ordered(state_mapping, "stretch"),
            lit(0),
            lambda state, mapping: mapping[state],
        )
        final_state = when(
            all_unique_and_non_null(flatten(collect_list(boundary_turn_numbers))),
            lit(states)[final_state_idx],
        ).otherwise(REJECTED_STATE)
        final_states_df = multi_chunk_df.groupBy("conv_id").agg(
            final_state.alias("state"), F.max("stretch").alias("last")
        )
        # Include the chunk index in the join key; joining on conv_id alone would send a whole conversation to one task.
        chunk_states_df = final_states_df.selectExpr(
            "conv_id",
            "explode(sequence(0, last)) AS stretch",
            "state",
            "false AS is_whole",
        )
        validated_df = validated_df.union(
            multi_chunk_df.join(chunk_states_df, ["conv_id", "stretch"])
        )
    return validated_df.withColumn("valid", col("state").isin(*template.accepting))


def _build_segments(role: Column, text: Column, template: ChatTemplate) -> Column:
    is_trained_role = role.isin(*template.trained_roles)
    segments = (
        (
            concat(
                lit(template.turn_start), escape(role, template, also="\n"), lit("\n")
            ),
            lit(False),
        ),
        (escape(text, template), is_trained_role),
        (lit(template.turn_end), is_trained_role & lit(template.train_on_turn_end)),
        (lit(template.separator), lit(False)),
    )
    return array(
        *(
            struct(segment_text.alias("text"), loss.alias("loss"))
            for segment_text, loss in segments
        )
    )
