"""Tests that BatchTokenizer exactly matches the `tokenizers` library's output on unchunked texts."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flightloom.llm import tokenizing
from flightloom.llm.queries import TOKENIZER_FILENAME
from flightloom.llm.tables import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TRICKY_CHARACTERS,
    library_ids,
    generate_prose,
)


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizing.BatchTokenizer(
        Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILENAME))
    )


def encode_texts(tokenizer, texts) -> list[list[int]]:
    return (
        tokenizer.encode(pa.array(["skipped", *texts], pa.string())[1:])
        .to_lists(pa.int32())
        .to_pylist()
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.text(TRICKY_CHARACTERS) | st.text(), max_size=8))
def test_chunked_encoding_matches_full_text_encoding(tokenizer, texts):
    assert encode_texts(tokenizer, texts) == [*map(library_ids, texts)]


def test_edge_case_texts_match_reference_tokenizer(tokenizer):
    assert encode_texts(tokenizer, EDGE_CASE_TEXTS) == [
        *map(library_ids, EDGE_CASE_TEXTS)
    ]


@pytest.mark.parametrize("limit", ["REMEMBERED_CHUNKS", "HASH_SLOTS"])
def test_chunk_cache_eviction_does_not_change_token_ids(tokenizer, monkeypatch, limit):
    monkeypatch.setattr(tokenizing, limit, 50)
    for seed in range(5):
        assert encode_texts(tokenizer, [generate_prose(seed)]) == [
            library_ids(generate_prose(seed))
        ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    filename = "word_bpe_49k.json"
    tokenizer = tokenizing.BatchTokenizer(
        Tokenizer.from_file(resolve_tokenizer_path(filename))
    )
    assert encode_texts(tokenizer, EDGE_CASE_TEXTS[:6]) == [
        library_ids(text, filename) for text in EDGE_CASE_TEXTS[:6]
    ]
