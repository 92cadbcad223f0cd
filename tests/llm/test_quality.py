"""Tests for the quality ranker: held-out accuracy, quantile cutoff and edge cases. Low-quality texts are synthetic."""

import zlib

import pytest
from pyspark.sql.functions import lit

from flightloom.llm.labels import sample_labels
from flightloom.llm.quality import (
    drop_low_quality,
    fit_ranker,
    build_preference_pairs,
    score_quality,
)
from flightloom.llm.queries import quality_scores
from flightloom.llm.tables import LABELS
from tests.builders import create_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, create_labels_df, generate_prose


def generate_low_quality_text(seed: int, noise_fraction: float = 1) -> str:
    """Generate prose with the last `noise_fraction` of its words uppercased and suffixed with "!!"."""
    words = generate_prose(seed).split()
    n_clean_words = round(len(words) * (1 - noise_fraction))
    return " ".join(
        [
            *words[:n_clean_words],
            *(f"{word.upper()}!!" for word in words[n_clean_words:]),
        ]
    )


@pytest.fixture(scope="module")
def ranker(spark):
    docs_df = documents(
        spark,
        [
            (
                n,
                (
                    generate_prose(n, 50 + 5 * n)
                    if n % 4
                    else generate_low_quality_text(n)
                ),
            )
            for n in range(120)
        ],
    )
    labels_df = create_labels_df(spark, [(n, int(n % 4 > 0), None) for n in range(120)])
    return fit_ranker(docs_df, build_preference_pairs(docs_df, labels_df))


def test_sample_held_out_accuracy_is_at_least_95_percent(spark, sample_data):
    scores = (
        quality_scores(spark, sample_data)
        .join(LABELS.read(spark, sample_data), "doc_id", "left")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    is_correct = [
        row.predicted == row.quality
        for row in scores
        if row.held_out and row.quality is not None
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_learns_ranking_from_preference_pairs_and_applies_quantile_cutoff(spark):
    docs_df = documents(
        spark, [(n, generate_low_quality_text(0, n / 40)) for n in range(40)]
    )
    pairs = [*((n, n + step) for n in range(40) for step in (1, 3, 7)), (None, 1)]
    ranker = fit_ranker(
        docs_df, create_df(spark, "winner_id bigint, loser_id bigint", pairs)
    )
    scored_rows = sorted(
        collect_rows(score_quality(docs_df, ranker, reject_share=0.25))
    )
    assert [score for _, score, _ in scored_rows] == sorted(
        (score for _, score, _ in scored_rows), reverse=True
    )
    assert [is_kept for *_, is_kept in scored_rows] == [True] * 30 + [False] * 10


def test_keeps_clean_documents_and_drops_all_low_quality_duplicates(spark, ranker):
    clean_rows = [(n, generate_prose(n)) for n in range(200, 260)]
    for rows in (clean_rows, [*clean_rows, *[(1, generate_low_quality_text(300))] * 3]):
        filtered_df = drop_low_quality(documents(spark, rows), ranker)
        assert filtered_df.columns == documents(spark, rows).columns
        assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_low_quality_suffix_lowers_strength_of_long_text(spark, ranker):
    docs_df = documents(
        spark,
        [
            (1, generate_prose(1, 20_000)),
            (2, f"{generate_prose(1, 20_000)} {generate_low_quality_text(2)}"),
        ],
    )
    strengths = dict(collect_rows(docs_df.select("doc_id", ranker.strength("text"))))
    assert strengths[2] < strengths[1] - 1


def test_scores_all_edge_case_rows_and_equal_texts_get_equal_scores(spark, ranker):
    scored_rows = collect_rows(score_quality(documents(spark, EDGE_CASE_ROWS), ranker))
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score, _ in scored_rows
    )
    for tied_ids in ({0, 1, 2}, {20}):
        assert len({row[1:] for row in scored_rows if row[0] in tied_ids}) == 1
    assert score_quality(documents(spark, []), ranker).isEmpty()


@pytest.mark.parametrize("labels", [[], [(3, 0, None), (4, 0, None)]])
def test_keeps_all_rows_when_labels_yield_no_preference_pairs(spark, labels):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    ranker = fit_ranker(
        docs_df, build_preference_pairs(docs_df, create_labels_df(spark, labels))
    )
    assert drop_low_quality(docs_df, ranker).count() == len(EDGE_CASE_ROWS)


def test_sample_labels_drops_invalid_labels_and_respects_limit(spark):
    docs_df = spark.range(1000).withColumnRenamed("id", "doc_id")
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (5000, 1),
        (6, 0),
    ]
    labels_df = create_df(spark, "doc_id bigint, quality int", label_rows)
    assert_same_rows(sample_labels(docs_df, labels_df, "quality", 10), [(1, 1), (6, 0)])
    assert (
        sample_labels(
            docs_df, docs_df.withColumn("quality", lit(1)), "quality", 50
        ).count()
        == 50
    )
