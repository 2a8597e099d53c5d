"""Format conversations as training text with a loss mask, using only DataFrame functions.

A finite-state machine validates the role sequence; its state is the role of the previous turn.
Turns are numbered across partitions and each is joined to its predecessor, so a conversation does not
need to fit in a single task until ``assemble_conversations`` concatenates it into one string.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.plans.joins import salted_lookup_join
from tastemill.plans.ranking import with_row_number

START_STATE = "start"
SEGMENT_TYPES = ("header", "content", "footer")


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders each turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    ``transitions`` maps each state to the roles allowed next, and a complete conversation ends in one of
    the ``final_states``. Text from ``loss_roles`` contributes to the loss. ``escapes`` maps control strings
    in texts and roles to escape sequences; its first entry must be for the escape character, which starts
    every sequence.
    """

    turn_start: str
    role_end: str
    turn_end: str
    escapes: Mapping[str, str]
    escaped_role_end: str
    transitions: Mapping[str, tuple[str, ...]]
    final_states: tuple[str, ...]
    loss_roles: tuple[str, ...]
    loss_on_turn_end: bool = False

    def __post_init__(self) -> None:
        escape_char, *controls = self.role_escapes
        sequences = list(self.role_escapes.values())
        if (
            len(escape_char) != 1
            or any(seq.rfind(escape_char) != 0 for seq in sequences)
            or any(escape_char in control for control in controls)
        ):
            raise ValueError(
                "The escape character must begin every replacement and occur nowhere else"
            )
        if any(
            sum(other.startswith(seq) for other in sequences) > 1 for seq in sequences
        ):
            raise ValueError("No replacement may begin with another")
        if any(control[0] in seq for control in controls for seq in sequences):
            raise ValueError("No control string may begin inside a replacement")
        if not all(
            any(control in marker for control in controls[:-1])
            for marker in (self.turn_start, self.turn_end)
        ):
            raise ValueError("Both turn markers must hold an escaped control string")

    @property
    def role_escapes(self) -> dict[str, str]:
        return {**self.escapes, self.role_end: self.escaped_role_end}


CHAT_ML = ChatTemplate(
    turn_start="<|im_start|>",
    role_end="\n",
    turn_end="<|im_end|>\n",
    escapes={"&": "&amp;", "<|im_start|>": "&im_start;", "<|im_end|>": "&im_end;"},
    escaped_role_end="&newline;",
    transitions={
        START_STATE: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("tool", "assistant"),
    },
    final_states=("assistant",),
    loss_roles=("assistant",),
)


def format_segments(turns: DataFrame, template: ChatTemplate = CHAT_ML) -> DataFrame:
    """Expand each ``conv_id, turn, role, text`` row into three segments: header, escaped content and footer.

    Returns ``conv_id, segment, position, part, role, text, loss, legal``. ``segment`` and ``position`` are the
    zero-based segment and turn indices within a conversation. Turns with an invalid transition are still
    formatted, but have ``legal`` set to false. An unknown role has no valid outgoing transitions.

    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one conversation. Null
    turns sort last, ties are broken by role and text, and duplicate rows are kept as separate turns.
    """
    is_loss_role = F.col("role").isin(list(template.loss_roles))
    escaped_role = escape(F.col("role"), template.role_escapes)
    segment_exprs = (
        (
            F.concat(
                F.lit(template.turn_start), escaped_role, F.lit(template.role_end)
            ),
            F.lit(False),
        ),
        (escape(F.col("said"), template.escapes), is_loss_role),
        (F.lit(template.turn_end), is_loss_role & F.lit(template.loss_on_turn_end)),
    )
    segments = [
        F.struct(F.lit(part).alias("part"), text.alias("text"), loss.alias("loss"))
        for part, (text, loss) in zip(SEGMENT_TYPES, segment_exprs)
    ]
    exploded = _run_state_machine(turns, template).select(
        "*", F.posexplode(F.array(*segments)).alias("piece", "own")
    )
    segment_index = F.expr(f"position * {len(SEGMENT_TYPES)} + piece AS segment")
    return exploded.select(
        "conv.conv_id",
        segment_index,
        "position",
        "own.part",
        "role",
        "own.text",
        "own.loss",
        "legal",
    )


def validate_conversations(
    segments: DataFrame, template: ChatTemplate = CHAT_ML
) -> DataFrame:
    """Return ``conv_id, valid, first_illegal_turn`` for each conversation.

    A conversation is valid if all its turns are legal and it ends in a final state.
    """
    return segments.groupBy("conv_id").agg(*_validation_aggregates(template))


def assemble_conversations(
    segments: DataFrame, template: ChatTemplate = CHAT_ML
) -> DataFrame:
    """Return one row per conversation with its validation result, ordered ``segments`` and ``formatted`` text.

    Segments include ``text`` and ``loss``. Unlike the segment-level output, this collects each conversation
    into a single value, which must fit in memory.
    """
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("segment", "text", "loss"))
    ).alias("segments")
    conversations = segments.groupBy("conv_id").agg(
        *_validation_aggregates(template), sorted_segments
    )
    return conversations.withColumn("formatted", F.concat_ws("", "segments.text"))


def parse_conversation(formatted: Column, template: ChatTemplate = CHAT_ML) -> Column:
    """Parse a formatted conversation into an array of ``role, text`` structs."""

    def parse_turn(raw_turn: Column) -> Column:
        role = F.substring_index(raw_turn, template.role_end, 1)
        header_length = F.length(role) + len(template.role_end)
        text = F.substr(
            raw_turn,
            header_length + 1,
            F.length(raw_turn) - header_length - len(template.turn_end),
        )
        role = unescape(role, template.role_escapes)
        text = unescape(text, template.escapes)
        return F.struct(role.alias("role"), text.alias("text"))

    turns = F.split(formatted, re.escape(template.turn_start))
    return F.transform(F.filter(turns, lambda _, index: index > 0), parse_turn)


def escape(text: Column, escapes: Mapping[str, str]) -> Column:
    return reduce(
        lambda acc, raw: F.replace(acc, F.lit(raw), F.lit(escapes[raw])), escapes, text
    )


def unescape(text: Column, escapes: Mapping[str, str]) -> Column:
    return reduce(
        lambda acc, raw: F.replace(acc, F.lit(escapes[raw]), F.lit(raw)),
        list(escapes)[::-1],
        text,
    )


def _run_state_machine(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Validate role transitions and return ``conv, position, role, said, legal`` for every turn."""
    role, content = (
        F.coalesce(F.col(column).cast("string"), F.lit(""))
        for column in ("role", "text")
    )
    normalized = turns.select(
        F.struct("conv_id").alias("conv"),
        "turn",
        role.alias("role"),
        content.alias("said"),
    )
    numbered = with_row_number(
        normalized, ["conv", F.asc_nulls_last("turn"), "role", "said"], "number"
    )
    states = numbered.selectExpr("conv", "number + 1 AS number", "role AS state")
    first_row_numbers = numbered.groupBy("conv").agg(F.min("number").alias("first"))
    joined = salted_lookup_join(numbered, first_row_numbers, "conv", "number").join(
        states, ["conv", "number"], "left"
    )

    def matches_transition(state: str, roles: tuple[str, ...]) -> Column:
        return F.col("state").eqNullSafe(
            None if state == START_STATE else state
        ) & F.col("role").isin(list(roles))

    is_legal = reduce(
        lambda acc, x: acc | x,
        (
            matches_transition(*transition)
            for transition in template.transitions.items()
        ),
    )
    return joined.select(
        "conv",
        F.expr("number - first AS position"),
        "role",
        "said",
        is_legal.alias("legal"),
    )


def _validation_aggregates(template: ChatTemplate) -> list[Column]:
    ends_in_final_state = F.max_by("role", "segment").isin(list(template.final_states))
    first_illegal = F.min(F.when(~F.col("legal"), F.col("position")))
    return [
        (F.bool_and("legal") & ends_in_final_state).alias("valid"),
        first_illegal.alias("first_illegal_turn"),
    ]
