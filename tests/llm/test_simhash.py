"""Tests for SimHash fingerprints against a pure-Python reference, and for near-pair search against brute force."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit

from flightloom.llm.simhash import (
    fingerprint,
    find_near_pairs,
    build_table_masks,
    with_neighbours,
)
from flightloom.llm.tiles import group_by_tile, replicate_to_tiles
from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_words, generate_prose

FINGERPRINTS_SCHEMA = "doc_id bigint, fingerprint bigint"


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    votes = [0] * 64
    for word, count in Counter(split_words((text or "").lower())).items():
        word_hash, weight = xxhash.xxh3_64_intdigest(word.encode()), len(word) * round(
            16 * (1 + math.log(count))
        )
        votes = [
            vote + (weight if word_hash >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def generate_clustered_fingerprints() -> list[int]:
    """Generate fingerprints within five bit flips of a few centres, skewed so one cluster holds about half."""
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(6)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(300)
    )
    return [
        to_signed_int64(rng.choice([centres[0], rng.choice(centres)]) ^ flip_mask)
        for flip_mask in flip_masks
    ]


def test_edge_case_fingerprints_match_reference(spark):
    fingerprints_df = documents(spark, EDGE_CASE_ROWS).select(
        "doc_id", fingerprint("text")
    )
    assert_same_rows(
        fingerprints_df,
        [(doc_id, reference_fingerprint(text)) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert reference_fingerprint(None) == 0


def test_hamming_distance_grows_with_fraction_of_text_changed():
    text = generate_prose(1, 1000)
    other_text = generate_prose(2, 1000)
    edits = (
        text + " more",
        text[: len(text) // 2] + other_text[: len(other_text) // 2],
        other_text,
    )
    small_edit_distance, half_edit_distance, full_edit_distance = (
        distance(reference_fingerprint(text), reference_fingerprint(edit))
        for edit in edits
    )
    assert small_edit_distance <= 3 < half_edit_distance < full_edit_distance


@pytest.mark.parametrize(
    "radius, n_fingerprints", [(0, 10), (3, 10), (3, 10**6), (3, 10**12)]
)
def test_pairs_within_radius_collide_in_at_least_one_table(radius, n_fingerprints):
    masks = build_table_masks(radius, n_fingerprints)
    for bit_positions in combinations(range(64), radius):
        diff_mask = sum(1 << bit for bit in bit_positions)
        assert any(mask & diff_mask == 0 for mask in masks)


@pytest.mark.parametrize("radius, tile_side", [(3, 256), (5, 16)])
def test_near_pairs_match_brute_force(spark, radius, tile_side):
    fingerprints = generate_clustered_fingerprints()
    expected = [
        (a, b, distance(a, b))
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if distance(a, b) <= radius
    ]
    assert len(expected) > 100
    assert_same_rows(
        find_near_pairs(
            create_df(spark, FINGERPRINTS_SCHEMA, list(enumerate(fingerprints))),
            radius,
            tile_side,
        ),
        expected,
    )


def test_neighbour_counts_include_equal_fingerprints_duplicate_rows_and_null_ids(spark):
    rows = list(enumerate(generate_clustered_fingerprints()))
    rows += [rows[0], (None, rows[1][1])]
    neighbour_ids = [
        [doc_id for doc_id, target in rows if distance(probe, target) <= 3]
        for _, probe in rows
    ]
    expected = [
        (*row, len(ids) - 1, min(set(ids) - {None}))
        for row, ids in zip(rows, neighbour_ids)
    ]
    fingerprints_df = create_df(
        spark, FINGERPRINTS_SCHEMA, [*rows, (-1, None)]
    ).withColumn("n_near", lit("replaced"))
    assert_same_rows(
        with_neighbours(fingerprints_df, tile_side=16),
        [*expected, (-1, None, None, None)],
    )


def test_empty_input_returns_no_neighbours(spark):
    assert with_neighbours(create_df(spark, FINGERPRINTS_SCHEMA, [])).isEmpty()


def test_skewed_bucket_is_split_into_small_tiles_covering_each_pair_once(spark):
    members_df = spark.range(200).selectExpr(
        "id", "0 AS bucket", "id < 150 AS is_probe", "id >= 100 AS is_target"
    )
    tiles = [
        row.members
        for row in group_by_tile(
            replicate_to_tiles(members_df, "id", 100, weight=5)
        ).collect()
    ]
    candidate_pairs = [
        (a.id, b.id)
        for tile in tiles
        for a in tile
        for b in tile
        if a.is_probe and b.is_target
    ]
    assert sorted(candidate_pairs) == [
        (probe, target) for probe in range(150) for target in range(100, 200)
    ]
    assert max(map(len, tiles)) < 60
