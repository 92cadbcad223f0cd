"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from flightloom.llm import bpe
from flightloom.llm.queries import TOKEN_RANKS_FILENAME, bpe_round_trip
from flightloom.llm.tables import DOCUMENTS, resolve_tokenizer_path
from tests.builders import read_stored_rows
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    pack_token_ids,
    generate_prose,
    generate_tricky_texts,
)


def build_tiktoken_encoding(filename: str) -> tiktoken.Encoding:
    ranks = bpe.read_ranks(resolve_tokenizer_path(filename))
    return tiktoken.Encoding(
        filename, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(resolve_tokenizer_path(TOKEN_RANKS_FILENAME))


@pytest.fixture(scope="module")
def encoding():
    return build_tiktoken_encoding(TOKEN_RANKS_FILENAME)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.text("aabelrsté東", min_size=1, max_size=60)
    | st.text("-=.!", min_size=1, max_size=200)
)
def test_merges_are_ordered_by_rank_then_position(ranks, encoding, word):
    assert bpe.encode_word(word.encode(), ranks) == encoding.encode_ordinary(word)


@pytest.mark.parametrize(
    "name, buckets, block_bytes",
    [
        (TOKEN_RANKS_FILENAME, 1, bpe.BLOCK_BYTES),
        ("byte_bpe_multi_50k.tiktoken", 37, 2000),
    ],
)
def test_edge_case_rows_round_trip_for_any_block_size_and_bucket_count(
    spark, name, buckets, block_bytes
):
    rows = [*EDGE_CASE_ROWS, *enumerate(generate_tricky_texts(500), 100)]
    reference_encode = build_tiktoken_encoding(name).encode_ordinary
    encoded_df = bpe.encode(
        documents(spark, rows), resolve_tokenizer_path(name), buckets, block_bytes
    )
    assert_same_rows(
        bpe.decode(encoded_df, resolve_tokenizer_path(name)),
        [
            (
                doc_id,
                pack_token_ids(reference_encode(text or "")),
                (text or "").encode(),
            )
            for doc_id, text in rows
        ],
    )


def test_each_distinct_word_is_encoded_once(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    encode_word = bpe.encode_word

    def encode_word_spy(word, ranks):
        call_count.add(1)
        return encode_word(word, ranks)

    monkeypatch.setattr(bpe, "encode_word", encode_word_spy)
    rows = [(n, "to be or not to be") for n in range(300)]
    assert (
        len(
            bpe.encode(
                documents(spark, rows),
                resolve_tokenizer_path(TOKEN_RANKS_FILENAME),
                block_bytes=500,
            ).collect()
        )
        == 300
    )
    assert call_count.value == len({"to", " be", " or", " not", " to"})


@pytest.mark.parametrize("name", [TOKEN_RANKS_FILENAME, "byte_bpe_multi_50k.tiktoken"])
def test_batch_encoding_matches_per_word_encoding(name):
    ranks = bpe.read_ranks(resolve_tokenizer_path(name))
    runs = [
        unit * count for unit in ("a", "ab", "=", " ", "東") for count in range(1, 60)
    ]
    words = [
        word.encode()
        for word in (
            *runs,
            *generate_prose(1, 2000).split(),
            *generate_tricky_texts(2000),
        )
        if word
    ]
    ids = bpe.encode_words(pa.array(words), ranks, bpe.build_merge_table(ranks))
    assert ids.to_lists(pa.int32()).to_pylist() == [
        bpe.encode_word(word, ranks) for word in words
    ]


def test_short_words_are_batch_encoded_once_across_batches(
    spark, monkeypatch, encoding
):
    word_count = spark.sparkContext.accumulator(0)
    encode_words = bpe.encode_words

    def encode_words_spy(words, *args):
        word_count.add(len(words))
        return encode_words(words, *args)

    monkeypatch.setattr(bpe, "encode_words", encode_words_spy)
    monkeypatch.setattr(bpe, "encode_word", None)
    monkeypatch.setattr(bpe, "PORTION_BYTES", 1)
    rows = [(n, f" {77_000_000 + n // 3} {77_000_000 + n % 7}") for n in range(300)]
    encoded_df = bpe.encode(
        documents(spark, rows),
        resolve_tokenizer_path(TOKEN_RANKS_FILENAME),
        buckets=2,
        block_bytes=200,
    )
    assert dict(encoded_df.collect()) == {
        doc_id: encoding.encode_ordinary(text) for doc_id, text in rows
    }
    assert word_count.value == 100


def test_decode_deduplicates_token_ids_before_vocabulary_join(
    spark, monkeypatch, encoding
):
    ids = list(range(1000, 1200))
    encoded_df = spark.createDataFrame(
        [(n, ids) for n in range(300)], "doc_id bigint, ids array<int>"
    ).coalesce(1)
    join_inputs = []
    original_join = type(encoded_df).join
    monkeypatch.setattr(
        type(encoded_df),
        "join",
        lambda df, *args: join_inputs.append(df) or original_join(df, *args),
    )
    decoded_df = bpe.decode(encoded_df, resolve_tokenizer_path(TOKEN_RANKS_FILENAME))
    assert_same_rows(
        decoded_df,
        [(n, pack_token_ids(ids), encoding.decode_bytes(ids)) for n in range(300)],
    )
    assert [df.count() for df in join_inputs] == [300 + len(ids)]


def test_ids_outside_int32_range_decode_to_null(spark, ranks):
    token_id = ranks[b"a"]
    rows = [(1, [token_id]), (2, [token_id + (1 << 32)]), (3, [token_id - (1 << 32)])]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id bigint, ids array<bigint>"),
        resolve_tokenizer_path(TOKEN_RANKS_FILENAME),
    )
    assert_same_rows(decoded_df.drop("packed_ids"), [(1, b"a"), (2, None), (3, None)])


def test_words_and_layouts_reuse_one_scan_and_shuffle(spark, capsys):
    encoded_df = bpe.encode(
        documents(spark, EDGE_CASE_ROWS[:5]),
        resolve_tokenizer_path(TOKEN_RANKS_FILENAME),
    )
    encoded_df.collect()
    encoded_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert (
        final_plan.count("ReusedExchange") == 1 and final_plan.count("MapInArrow") == 2
    )


def test_decode_handles_empty_null_unknown_and_very_long_inputs(spark, ranks):
    token_id = ranks[b"a"]
    rows = [
        (1, []),
        (2, None),
        (3, [token_id, 10**6]),
        (4, [None]),
        (5, [token_id] * 600_000),
        (6, [token_id]),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id bigint, ids array<int>").coalesce(
        1
    )
    assert_same_rows(
        bpe.decode(encoded_df, resolve_tokenizer_path(TOKEN_RANKS_FILENAME)).drop(
            "packed_ids"
        ),
        [(1, b""), (2, b""), (3, None), (4, None), (5, b"a" * 600_000), (6, b"a")],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_encodes_input_with_no_words(spark, rows):
    encoded_df = bpe.encode(
        documents(spark, rows), resolve_tokenizer_path(TOKEN_RANKS_FILENAME)
    )
    assert_same_rows(
        bpe.decode(encoded_df, resolve_tokenizer_path(TOKEN_RANKS_FILENAME)),
        [(doc_id, b"", b"") for doc_id, _ in rows],
    )


def test_sample_digests_match_tiktoken(spark, sample_data, encoding):
    expected = []
    for row in read_stored_rows(DOCUMENTS, sample_data):
        ids = encoding.encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (pack_token_ids(ids), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(bpe_round_trip(spark, sample_data), expected)
