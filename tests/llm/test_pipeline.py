"""Pipeline tests on a corpus seeded with bad documents. All texts, including the toxic term, are synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from flightloom.llm.tables import DOCUMENTS, LABELS
from tests.builders import arrow_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    library_ids,
    pack_token_ids,
    generate_prose,
)

CLEAN_DOCS = {n: generate_prose(n) for n in range(100, 300)}
LOW_QUALITY_DOCS = {n: "BUY NOW!!! " * (n % 50 + 20) for n in range(300, 340)}
TOXIC_DOCS = {
    n: f"{generate_prose(n)} grumble {generate_prose(-n, 9)}" for n in range(340, 400)
}
DUPLICATE_DOCS = {400: CLEAN_DOCS[100], 401: CLEAN_DOCS[101] + " more"}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | TOXIC_DOCS | DUPLICATE_DOCS
    labels = [
        (doc_id, int(doc_id not in LOW_QUALITY_DOCS), int(doc_id in TOXIC_DOCS))
        for doc_id in texts
        if doc_id % 10
    ]
    pq.write_table(arrow_table(DOCUMENTS, texts.items()), DOCUMENTS.path(corpus_dir))
    pq.write_table(arrow_table(LABELS, labels), LABELS.path(corpus_dir))
    return corpus_dir


def test_pipeline_packs_exactly_the_clean_documents(spark, data_dir):
    pieces_df = corpus_pipeline.run(spark, data_dir).select("doc_id", "ids")
    assert_same_rows(
        pieces_df,
        [
            (doc_id, pack_token_ids([*library_ids(text), 0]))
            for doc_id, text in CLEAN_DOCS.items()
        ],
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_filter_stage_returns_unmodified_subset_including_clean_documents(
    spark, data_dir, name, stage
):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, *(CLEAN_DOCS | LOW_QUALITY_DOCS | TOXIC_DOCS).items()]
    )
    filtered = stage(spark, docs_df, data_dir)
    assert filtered.columns == docs_df.columns
    filtered = set(collect_rows(filtered))
    assert (
        filtered < set(collect_rows(docs_df))
        and {row[0] for row in filtered} >= CLEAN_DOCS.keys()
    )


def test_packing_handles_edge_case_rows(spark, data_dir):
    pieces_df = corpus_pipeline.pack(spark, documents(spark, EDGE_CASE_ROWS), data_dir)
    assert pieces_df.filter("start = 0").count() == len(EDGE_CASE_ROWS)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, data_dir, name, stage):
    assert stage(spark, documents(spark, []), data_dir).isEmpty()
