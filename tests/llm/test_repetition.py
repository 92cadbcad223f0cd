"""Tests for suffix arrays and repetition rules against brute-force references."""

import os
import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from flightloom.llm.queries import repetition_verdicts
from flightloom.llm.repetition import RepetitionRules, evaluate_repetition
from flightloom.llm.suffix_arrays import build_suffix_array
from flightloom.llm.words import Words
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_words, run_llm_sql


def generate_distinct_words(start: int, count: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + count))


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.lists(st.sampled_from("aab"), max_size=40), min_size=1, max_size=4))
def test_suffix_and_lcp_arrays_match_brute_force(texts):
    words = Words.of(pa.array([" ".join(text) for text in texts]))
    end_offsets = words.offsets()[1:]
    suffixes = sorted(
        (row, words.codes[pos : end_offsets[row]].tolist(), pos)
        for pos, row in enumerate(words.rows)
    )
    suffix_array, lcp = build_suffix_array(words)
    assert suffix_array.tolist() == [pos for *_, pos in suffixes]
    assert lcp[1:].tolist() == [
        len(os.path.commonprefix([a[1], b[1]])) * (a[0] == b[0])
        for a, b in zip(suffixes, suffixes[1:])
    ]


def test_spans_are_the_union_of_all_repeats(spark):
    rng = random.Random(0)
    texts = [rng.choices("abc", k=rng.randrange(50)) for _ in range(200)]
    result_df = evaluate_repetition(
        documents(spark, list(enumerate(map(" ".join, texts)))),
        RepetitionRules(min_repeat=4),
    )
    for doc_id, spans, longest_repeat in collect_rows(
        result_df.select("doc_id", "repeat_spans", "longest_repeat")
    ):
        words, positions = texts[doc_id], range(len(texts[doc_id]))
        repeats = [
            (i, len(os.path.commonprefix([words[i:], words[j:]])))
            for i in positions
            for j in positions
            if i != j
        ]
        covered = {
            pos
            for start, length in repeats
            if length >= 4
            for pos in range(start, start + length)
        }
        assert [
            pos for span in spans for pos in range(span["start"], span["stop"])
        ] == sorted(covered)
        assert all(span["stop"] not in covered for span in spans)
        assert longest_repeat == max((length for _, length in repeats), default=0)


def test_base_metrics_match_hand_computed_values(spark):
    text = "a b c\n \na b c\n \né\N{NO-BREAK SPACE}# <a>\na b c\r"
    result_df = evaluate_repetition(documents(spark, [(1, text)]))
    assert collect_rows(result_df.select(result_df.columns[:8])) == [
        (1, 11, 15, 3, 1, 9, True, False)
    ]


def test_values_exactly_at_threshold_pass(spark):
    def make_text_with_repeat(repeat_length: int, total_words: int) -> str:
        repeat = generate_distinct_words(0, repeat_length)
        return f"{repeat} {generate_distinct_words(10_000, total_words - 2 * repeat_length)} {repeat}"

    expected_by_text = {
        generate_distinct_words(0, 49): (True, False),
        generate_distinct_words(0, 50): (False, True),
        make_text_with_repeat(20, 100): (False, True),
        make_text_with_repeat(21, 100): (False, False),
        make_text_with_repeat(25, 100): (False, False),
        make_text_with_repeat(26, 100): (True, False),
        make_text_with_repeat(400, 5000): (False, True),
        make_text_with_repeat(401, 5000): (False, False),
    }
    result_df = evaluate_repetition(documents(spark, list(enumerate(expected_by_text))))
    assert collect_rows(
        result_df.orderBy("doc_id").select("base_failed", "kept")
    ) == list(expected_by_text.values())


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*EDGE_CASE_ROWS, (30, "again " * 200_000)]
    expected = [
        (doc_id, len(split_words(text)), 50 <= len(split_words(text)) < 200_000)
        for doc_id, text in rows
    ]
    assert_same_rows(
        evaluate_repetition(documents(spark, rows)).select("doc_id", "n_words", "kept"),
        expected,
    )
    assert evaluate_repetition(documents(spark, [])).isEmpty()


def test_sample_matches_sql_reference(spark, sample_data):
    expected = run_llm_sql("repetition_base_rules", sample_data)
    assert_same_rows(
        repetition_verdicts(spark, sample_data).select(*expected.column_names), expected
    )
