"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, count, inline, spark_partition_id

from flightloom.llm.chat import (
    START_STATE,
    ChatTemplate,
    format_turns,
    parse_turns,
    render_conversations,
    extract_loss_text,
)
from flightloom.llm.tables import CONVERSATIONS
from tests.builders import create_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import generate_prose, with_clashing_columns

CUSTOM_TEMPLATE = ChatTemplate(
    "[|",
    "]: ",
    "$end",
    {START_STATE: ["ask"], "ask": ["tell"]},
    ["tell"],
    ["tell"],
    True,
)


def create_turns_df(spark, rows):
    return with_clashing_columns(create_df(spark, CONVERSATIONS, rows).repartition(3))


def render_and_parse(spark, rows, template=ChatTemplate()) -> dict:
    """Render the rows and return the parsed turns and loss text for each conversation."""
    parts_df = render_conversations(
        format_turns(create_turns_df(spark, rows), template), turns_per_part=50
    ).orderBy("conv_id", "part")
    text_col, conversations = col("text"), {}
    for conv_id, parsed_turns, loss_text in collect_rows(
        parts_df.select(
            "conv_id",
            parse_turns(text_col, template),
            extract_loss_text(text_col, col("loss_spans")),
        )
    ):
        prev_turns, prev_loss_text = conversations.get(conv_id, ([], ""))
        conversations[conv_id] = (
            [*prev_turns, *(tuple(turn.values()) for turn in parsed_turns)],
            prev_loss_text + loss_text,
        )
    return conversations


def test_loss_spans_cover_only_assistant_text(spark):
    rendered_df = render_conversations(
        format_turns(
            create_turns_df(
                spark, [(1, 5, "assistant", "🙂 </turn>\\"), (1, 2, "user", "Hi")]
            )
        )
    )
    expected_text = "<turn user>\nHi</turn><turn assistant>\n🙂 <\\/turn>\\\\</turn>"
    assert collect_rows(rendered_df) == [
        (1, 0, 0, expected_text, [{"start": 38, "length": 12}])
    ]


def test_custom_template_sets_markers_roles_and_loss_mask(spark):
    formatted_df = format_turns(
        create_turns_df(spark, [(1, 0, "ask", "Why?"), (1, 1, "tell", "$end")]),
        CUSTOM_TEMPLATE,
    )
    assert formatted_df.filter("problem IS NOT NULL").isEmpty()
    assert collect_rows(
        formatted_df.orderBy("position").select(inline("segments"))
    ) == [
        *[("[|ask]: ", False), ("Why?", False), ("$end", False)],
        *[("[|tell]: ", False), ("$\\end", True), ("$end", True)],
    ]


@pytest.mark.parametrize("marker", ["#", "###", "<\\end>"])
def test_rejects_markers_that_cannot_be_escaped(marker):
    with pytest.raises(ValueError):
        ChatTemplate(closing=marker)


def test_state_machine_flags_each_invalid_turn(spark):
    problems_by_roles = {
        "system user assistant tool assistant": [],
        "assistant user assistant": [(1, "out_of_order")],
        "user user assistant": [(2, "out_of_order")],
        "user assistant system user": [(3, "out_of_order"), (4, "unfinished")],
        "user robot assistant": [(2, "unknown_role"), (3, "out_of_order")],
    }
    rows = [
        (n, turn, role, "")
        for n, roles in enumerate(problems_by_roles)
        for turn, role in enumerate(roles.split())
    ]
    assert_same_rows(
        format_turns(create_turns_df(spark, rows))
        .select("conv_id", "position", "problem")
        .dropna(),
        [
            (n, *problem)
            for n, problems in enumerate(problems_by_roles.values())
            for problem in problems
        ],
    )


@pytest.mark.parametrize("template", [ChatTemplate(), CUSTOM_TEMPLATE])
def test_escaping_prevents_turn_injection_via_role_or_text(spark, template):
    rng = random.Random(0)
    markers = [template.opening, template.separator, template.closing]
    fragments = [
        *markers,
        *(marker[:-1] for marker in markers),
        *"".join(markers),
        "\\",
        "$1",
        "é",
    ]
    rows = [
        (
            n // 4,
            n,
            *("".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(2)),
        )
        for n in range(800)
    ]
    expected = {
        n: ([row[2:] for row in rows[4 * n : 4 * n + 4]], "") for n in range(200)
    }
    assert render_and_parse(spark, rows, template) == expected


def test_turn_order_is_deterministic_with_nulls_ties_duplicates_and_long_texts(spark):
    long_text = generate_prose(1, 50_000)
    ordered_turns = [
        (0, None, "a"),
        (0, "user", None),
        *[(1, "assistant", "b\\")] * 2,
        (None, "assistant", long_text),
    ]
    actual = render_and_parse(
        spark,
        [*((1, *turn) for turn in reversed(ordered_turns)), (None, 0, "user", "")],
    )
    expected_turns = [(role or "", text or "") for _, role, text in ordered_turns]
    assert actual == {
        1: (expected_turns, "b\\b\\" + long_text),
        None: ([("user", "")], ""),
    }
    assert render_and_parse(spark, []) == {}


def test_typical_conversations_render_with_one_shuffle_and_no_checkpoint(
    spark, sample_data, capsys
):
    render_conversations(format_turns(CONVERSATIONS.read(spark, sample_data))).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "FileScan parquet" in plan


def test_skewed_conversation_is_split_across_partitions_and_round_trips(spark):
    rows = [
        (None, turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(4000)
    ]
    formatted_df = format_turns(create_turns_df(spark, rows))
    partition_stats = collect_rows(
        formatted_df.groupBy(spark_partition_id()).agg(count("*"), count("problem"))
    )
    assert all(
        row_count < 2000 and not problem_count
        for _, row_count, problem_count in partition_stats
    )
    assert render_and_parse(spark, rows) == {
        None: ([row[2:] for row in rows], "".join(row[3] for row in rows[1::2]))
    }
