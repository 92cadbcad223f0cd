"""Tests for cutting-stock pattern planning and sequence packing."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from flightloom.llm.cutting_stock import (
    find_best_patterns,
    plan_patterns,
    solve_relaxation,
)
from flightloom.llm.packing import assemble_sequences, pack_documents
from flightloom.llm.queries import TOKENIZER_FILENAME, packed_pieces
from flightloom.llm.tables import resolve_tokenizer_path
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, library_ids, pack_token_ids
from tests.test_cluster import fail_first_attempt


def validate_and_get_sequence_lengths(pieces_df, capacity: int) -> list[int]:
    """Return each sequence's length, asserting that IDs and offsets are contiguous and capacity is not exceeded."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(pieces_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return list(sequence_lengths.values())


def test_lp_relaxation_finds_optimum_of_textbook_instance():
    lengths = np.array([45, 36, 31, 14])
    demand = np.array([97, 610, 395, 211])
    patterns, pattern_counts = solve_relaxation(lengths, demand, 100)
    assert pattern_counts @ patterns == pytest.approx(demand)
    assert pattern_counts.sum() == pytest.approx(452.25)


def test_knapsack_finds_highest_value_pattern_for_each_length():
    lengths = np.array([9, 7, 4, 3])
    prices = np.array([0.5, 0.42, -0.1, 0.15])
    feasible_patterns = [
        np.array(counts)
        for counts in product(range(7), repeat=4)
        if counts @ lengths <= 20
    ]
    best_patterns = find_best_patterns(lengths, prices, 20)
    assert (best_patterns @ lengths <= 20).all()
    assert best_patterns @ prices == pytest.approx(
        [max(p @ prices for p in feasible_patterns if p[i]) for i in range(4)]
    )


def test_patterns_beat_first_fit_decreasing_on_its_worst_case():
    plan = plan_patterns({51: 600, 27: 600, 26: 600, 23: 1200}, 100)
    assert sum(pattern.sequences for pattern in plan) == 900


@pytest.mark.parametrize("most", [1, 30, 10**11])
def test_rounded_patterns_allocate_exactly_one_slot_per_piece(most):
    rng = random.Random(most)
    histogram = {
        length: rng.randint(1, most) for length in rng.sample(range(1, 128), 70)
    }
    slot_counts = Counter()
    for pattern in plan_patterns(histogram, 128):
        assert sum(pattern.lengths) <= 128
        for length in pattern.lengths:
            slot_counts[length] += pattern.sequences
    assert slot_counts == histogram


def test_edge_case_tokens_are_packed_exactly_once_despite_task_retries(spark):
    pieces_df = pack_documents(
        fail_first_attempt(documents(spark, EDGE_CASE_ROWS)),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        capacity=100,
    )
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = [*library_ids(text), 0]
        expected.update(
            (doc_id, start, len(ids), pack_token_ids(ids[start : start + 100]))
            for start in range(0, len(ids), 100)
        )
    assert (
        Counter(collect_rows(pieces_df.select("doc_id", "start", "doc_tokens", "ids")))
        == expected
    )
    assert sum(validate_and_get_sequence_lengths(pieces_df, 100)) == sum(
        len(ids) // 4 for *_, ids in expected.elements()
    )


def test_equal_length_documents_share_sequences_padded_unless_length_is_power_of_two(
    spark,
):
    pieces_df = pack_documents(
        documents(spark, [(n, "one") for n in range(5)]),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        capacity=7,
    )
    token_ids = [*library_ids("one"), 0]
    assert sorted(
        collect_rows(assemble_sequences(pieces_df, 7, pad_id=9).drop("sequence_id"))
    ) == [
        (4, [0, 2], pack_token_ids(token_ids * 2)),
        (6, [0, 2, 4], pack_token_ids([*token_ids * 3, 9])),
    ]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(
        documents(spark, []), resolve_tokenizer_path(TOKENIZER_FILENAME)
    ).isEmpty()


def test_sample_is_packed_with_under_one_percent_padding(spark, sample_data):
    lengths = validate_and_get_sequence_lengths(packed_pieces(spark, sample_data), 1024)
    assert sum(lengths) > 0.99 * 1024 * len(lengths)
