"""Tests for SetSketch, connected components, and near-duplicate grouping against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from flightloom.llm.components import find_component_roots
from flightloom.llm.near_duplicates import (
    SimilarityRule,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from flightloom.llm.queries import word_pair_duplicates
from flightloom.llm.set_sketch import JointEstimate, merge, sketch
from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    split_words,
    generate_prose,
    run_llm_sql,
)


def reference_duplicate_groups(rows, shingle_size: int) -> list[tuple]:
    """Compute the expected groups from the exact Jaccard similarity of every pair of rows."""
    shingle_sets = []
    for _, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    groups = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and groups[i] != groups[j]
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    result = []
    for (doc_id, _), shingles, doc_group in zip(rows, shingle_sets, groups):
        member_ids = [
            other_id
            for (other_id, _), group in zip(rows, groups)
            if group == doc_group and other_id is not None
        ]
        result.append(
            (
                doc_id,
                len(shingles),
                min(member_ids, default=None),
                doc_id == min(member_ids, default=None),
            )
        )
    return result


def generate_adversarial_texts() -> list[str]:
    """Generate a large cluster near the similarity threshold, a long transitive chain, and boilerplate-heavy texts."""
    rng = random.Random(0)
    base_words = generate_prose(10, 100).split()
    chain_words = generate_prose(11, 700).split()
    edited_texts = [
        " ".join(
            f"e{rng.random()}" if rng.random() < 0.09 else word for word in base_words
        )
        for _ in range(150)
    ]
    sliding_windows = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 600, 10)
    ]
    boilerplate = [
        f"{generate_prose(12, 100)} {generate_prose(100 + n, rng.randrange(8, 60))}"
        for n in range(100)
    ]
    texts = [
        *edited_texts,
        *sliding_windows,
        *boilerplate,
        *edited_texts[:20],
        *["A b"] * 40,
        "a  B",
        "a b c",
    ]
    rng.shuffle(texts)
    return texts


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(0, 2**64, 3000, np.uint64)
    assert (
        merge(sketch(elements[:2000]), sketch(elements[1500:])) == sketch(elements)
    ).all()
    assert (merge(sketch(elements), sketch(elements[:0])) == sketch(elements)).all()


@pytest.mark.parametrize(
    "only_left, only_right", [(100, 100), (200, 0), (250, 250), (0, 0)]
)
def test_joint_estimate_is_accurate_and_prunes_only_dissimilar_pairs(
    only_left, only_right
):
    unions = np.random.default_rng(1).integers(0, 2**64, (200, 1000), np.uint64)
    left = unions[:, : 1000 - only_right]
    right = unions[:, only_left:]
    sketches = (np.stack([*map(sketch, side)]) for side in (left, right))
    estimate = JointEstimate(*sketches, left.shape[1], right.shape[1])
    exact_jaccard = (1000 - only_left - only_right) / 1000
    assert estimate.jaccard().mean() == pytest.approx(exact_jaccard, abs=0.01)
    assert estimate.jaccard().std() < 0.04
    assert (estimate.may_reach(0.8, 1e-6) == (exact_jaccard >= 0.8)).all()


def test_rejects_threshold_too_low_for_lsh_bands():
    assert SimilarityRule().shared_bands > 1
    with pytest.raises(ValueError):
        SimilarityRule(percent=40)


def test_finds_components_of_long_shuffled_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(5000), 5000)
    edges = [
        *zip(chain, chain[1:]),
        *((9999, leaf) for leaf in range(6000, 7000)),
        (8000, 8000),
    ]
    assert_same_rows(
        find_component_roots(create_df(spark, "left bigint, right bigint", edges)),
        [
            *((node, 0) for node in range(1, 5000)),
            *((node, 6000) for node in [*range(6001, 7000), 9999]),
        ],
    )


def test_adversarial_and_edge_case_groups_match_brute_force_with_small_tiles(spark):
    rows = [*EDGE_CASE_ROWS, *enumerate(generate_adversarial_texts(), 100)]
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityRule(shingle_words=2, tile_side=16)
    )
    assert_same_rows(groups_df, reference_duplicate_groups(rows, 2))


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("a", 80)),
        (3, make_text("b", 100)),
        (4, make_text("b", 79)),
    ]
    expected = [
        (1, 100, 1, True),
        (2, 80, 1, False),
        (3, 100, 3, True),
        (4, 79, 4, True),
    ]
    assert_same_rows(find_near_duplicate_groups(documents(spark, rows)), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (23, generate_prose(4) + " more")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        list(set(EDGE_CASE_ROWS) - {(22, generate_prose(4))}),
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_sample_matches_sql_reference(spark, sample_data):
    assert_same_rows(
        word_pair_duplicates(spark, sample_data),
        run_llm_sql("word_pair_duplicates", sample_data),
    )
