"""Chat formatting for training: role order validation with a state machine, and templating with loss masks."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from flightloom.operators.sequences import with_sequence_columns

START_STATE = None


@dataclass(frozen=True)
class ChatTemplate:
    """Configuration for turn markers, allowed role transitions and loss masking.

    A turn is rendered as ``opening + role + separator + text + closing``. The state machine's state is the
    previous role, or ``START_STATE``. ``transitions`` maps each state to the roles allowed next, and a
    conversation is complete if it ends with one of the ``final_roles``.

    Text is escaped by doubling backslashes and inserting one after the first character of an opening or
    closing marker. In roles, one is inserted after every character that could start a marker. This prevents
    either from injecting a turn, and removing the added backslashes restores the original value.
    """

    opening: str = "<turn "
    separator: str = ">\n"
    closing: str = "</turn>"
    transitions: Mapping[str | None, Sequence[str]] = field(
        default_factory=lambda: {
            START_STATE: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    final_roles: Sequence[str] = ("assistant",)
    loss_roles: Sequence[str] = ("assistant",)
    loss_on_closing: bool = False

    def __post_init__(self):
        for marker in (self.opening, self.separator, self.closing):
            if len(marker) < 2 or "\\" in marker or marker[0] in marker[1:]:
                raise ValueError(
                    f"{marker!r} needs two characters, no backslash and a first one that does not recur"
                )
        has_prefix_conflict = self.closing.startswith(
            self.opening
        ) or self.opening.startswith(self.closing)
        if (
            has_prefix_conflict
            or self.closing[0] in self.opening[1:] + self.separator
            or self.separator[0] in self.opening
        ):
            raise ValueError("one marker of the template could start inside another")


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each turn as ``conv_id``, 1-based ``position``, ``role``, ``problem`` and ``segments`` (``text``, ``loss``).

    ``problem`` is null, ``unknown_role``, ``out_of_order``, or ``unfinished`` if the last turn does not
    reach a final state. Invalid turns are still formatted, and validation continues from their role.
    Text is shuffled once. It is also checkpointed only if a conversation is too large for one task,
    in which case that conversation is split across tasks.

    Rows are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are separate turns. A null role
    or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Empty input produces empty output.
    """
    normalized = turns.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
        monotonically_increasing_id().alias("copy"),
    )
    role = col("role")
    order_cols = normalized.columns[1:]
    ordered = with_sequence_columns(
        normalized,
        ["conv_id"],
        order_cols,
        previous=role,
        following=lit(True),
        from_table=True,
    )
    is_loss_role = role.isin(*template.loss_roles)
    header = concat(
        lit(template.opening), _escape_role(role, template), lit(template.separator)
    )
    segments = [
        (header, lit(False)),
        (_escape_text(col("text"), template), is_loss_role),
        (lit(template.closing), is_loss_role & template.loss_on_closing),
    ]
    return ordered.select(
        "conv_id",
        "position",
        "role",
        _validate_transition(
            col("previous"), role, col("following").isNull(), template
        ).alias("problem"),
        array(
            *(struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
        ).alias("segments"),
    )


def render_conversations(
    formatted_turns: DataFrame, turns_per_part: int = 256
) -> DataFrame:
    """Render :func:`format_turns` output as ``conv_id``, ``part``, ``n_problems``, ``text`` and ``loss_spans``.

    Each span holds the zero-based ``start`` and the ``length``, in code points, of a segment included in the loss.
    Conversations with more than ``turns_per_part`` turns are split into multiple parts to limit row size.
    """
    part = floor((col("position") - 1) / turns_per_part).alias("part")
    sorted_segments = flatten(
        sort_array(collect_list(struct("position", "segments")))["segments"]
    )
    parts = formatted_turns.groupBy("conv_id", part).agg(
        count("problem").alias("n_problems"), sorted_segments.alias("segments")
    )

    def accumulate_spans(acc: Column, segment: Column) -> Column:
        span = struct(acc["at"].alias("start"), length(segment["text"]).alias("length"))
        spans = when(segment["loss"], array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(
            (span["start"] + span["length"]).alias("at"), spans.alias("spans")
        )

    initial = struct(
        lit(0).alias("at"),
        array().cast("array<struct<start: int, length: int>>").alias("spans"),
    )
    return parts.select(
        "conv_id",
        "part",
        "n_problems",
        array_join("segments.text", "").alias("text"),
        aggregate("segments", initial, accumulate_spans)["spans"].alias("loss_spans"),
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a rendered conversation back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role_and_text = split(
            substr(turn, lit(len(template.opening) + 1)),
            re.escape(template.separator),
            2,
        )
        return struct(
            unescape(role_and_text[0]).alias("role"),
            unescape(role_and_text[1]).alias("text"),
        )

    return transform(
        F.filter(split(text, re.escape(template.closing)), lambda turn: turn != ""),
        parse_turn,
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Concatenate and unescape the parts of a rendered conversation covered by ``loss_spans``."""
    span_texts = transform(
        loss_spans, lambda span: substr(text, span["start"] + 1, span["length"])
    )
    return unescape(array_join(span_texts, ""))


def unescape(text: Column) -> Column:
    """Remove backslash escaping from a role or text."""
    return regexp_replace(text, r"(?s)\\(.?)", "$1")


def _escape_text(text: Column, template: ChatTemplate) -> Column:
    markers = (template.opening, template.closing)
    return _insert_backslash_after(
        text,
        [f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in markers],
    )


def _escape_role(role: Column, template: ChatTemplate) -> Column:
    markers = (template.opening, template.separator, template.closing)
    return _insert_backslash_after(role, [re.escape(marker[0]) for marker in markers])


def _insert_backslash_after(text: Column, patterns: Sequence[str]) -> Column:
    return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")


def _validate_transition(
    state: Column, role: Column, is_last: Column, template: ChatTemplate
) -> Column:
    """Return a transition's error code, or null. The state is just the previous role, so turns validate in parallel."""
    is_allowed = lit(False)
    for source, targets in template.transitions.items():
        is_allowed |= state.eqNullSafe(lit(source)) & role.isin(*targets)
    known_roles = sorted(
        {target for targets in template.transitions.values() for target in targets}
    )
    return (
        when(~role.isin(known_roles), "unknown_role")
        .when(~is_allowed, "out_of_order")
        .when(is_last & ~role.isin(*template.final_roles), "unfinished")
    )
