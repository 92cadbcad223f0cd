"""Distributed byte-level BPE. Each distinct word in the corpus is encoded once, and decoding uses a join.

1. Documents are grouped into blocks. Each block's pre-tokens, or *words*, are dictionary-encoded into
   a list of distinct words and a *layout* that maps each position to one of them.
2. Words are hash-partitioned into buckets, so each distinct word in the corpus is handled by one task.
   That task encodes it once and emits its token ids for every block that contains it.
3. The ids are shuffled to the partition that holds their block's layout from the first shuffle, and
   are reassembled by position.

Each word is shuffled once per block regardless of its frequency, which avoids hot keys. All words for a
block and bucket share one compressed row, because the overhead of a row per word would exceed the text size.
"""

import base64
import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    when,
)

from flightloom.functions.text import evaluate_once
from flightloom.llm.ragged import ID_DTYPE, Ragged, lengths_to_offsets
from flightloom.llm.tokenizing import split_into_chunks
from flightloom.llm.words import (
    as_bytes,
    slice_by_weight,
    hash_strings,
    iter_text_slices,
)
from flightloom.operators.partitioning import get_fixed_partition_count

# Pre-tokenization pattern for byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Fast path: a chunk that matches this pattern is exactly one SPLIT_PATTERN match.
PLAIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

BLOCK_BYTES = 16 << 20
POSITIONS_PER_BATCH = 1 << 18
# Spark sizes Arrow batches by row count, so adding a padding row per this many ids limits them to a few megabytes.
IDS_PER_ROW = 128
# Using several buckets per task reduces skew when buckets hash to the same partition.
MIN_BUCKETS = 128
# Target size in compressed bytes of the words encoded in one batch within a bucket.
PORTION_BYTES = 1 << 20
# Vectorized merging is quadratic in word length, so longer words are encoded individually.
SHORT_WORD_BYTES = 48
NO_MERGE = np.iinfo(np.int32).max
# This byte never occurs in UTF-8.
WORD_SEPARATOR = b"\xff"

# The payload holds a bucket's words or their token ids. If the bucket is null, it holds the block layout.
MESSAGE_SCHEMA = "block bigint, bucket int, payload binary, doc_ids array<bigint>"
MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int32(),
        "payload": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
    }
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Load the token-to-id mapping from a ``.tiktoken`` file."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word by repeatedly merging the adjacent pair with the lowest rank, leftmost first on ties.

    A heap of candidate merges keeps this fast for words of any length.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    merges = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := ranks.get(word[i : i + 2])) is not None
    ]
    heapq.heapify(merges)
    while merges:
        _, start, stop = heapq.heappop(merges)
        middle = ends[start]
        if middle and ends[middle] == stop:
            ends[start], ends[middle], prev_starts[stop] = stop, 0, start
            if (
                start
                and (rank := ranks.get(word[prev_starts[start] : stop])) is not None
            ):
                heapq.heappush(merges, (rank, prev_starts[start], stop))
            if (
                stop < size
                and (rank := ranks.get(word[start : ends[stop]])) is not None
            ):
                heapq.heappush(merges, (rank, start, ends[stop]))
    return [ranks[word[start:stop]] for start, stop in enumerate(ends[:size]) if stop]


def build_merge_table(ranks: dict[bytes, int]) -> pd.Series:
    """Build a lookup table from token id pairs, keyed by ``left << 32 | right``, to the merged token's rank."""
    splits = (
        (token[:i], token[i:], rank)
        for token, rank in ranks.items()
        for i in range(1, len(token))
    )
    merges = {
        ranks[left] << 32 | ranks[right]: rank
        for left, right, rank in splits
        if left in ranks and right in ranks
    }
    return pd.Series(merges, dtype=np.int32)


def encode_words(words: pa.Array, ranks: dict[bytes, int], merges: pd.Series) -> Ragged:
    """Encode a batch of words like :func:`encode_word`, vectorizing the merges for short words."""
    words = as_bytes(words)
    byte_ids = np.array([ranks.get(bytes([byte]), -1) for byte in range(256)], np.int32)
    lengths = np.fromiter(map(len, words), int, len(words))
    is_token = np.fromiter((word in ranks for word in words), bool, len(words))
    use_scalar = is_token | (lengths > SHORT_WORD_BYTES) | (byte_ids.min() < 0)
    unmerged = Ragged(
        byte_ids[np.frombuffer(b"".join(words[~use_scalar]), np.uint8)],
        lengths_to_offsets(lengths[~use_scalar]),
    )
    parts = [
        _apply_merges_vectorized(unmerged, merges),
        Ragged.of([encode_word(word, ranks) for word in words[use_scalar]]),
    ]
    return Ragged.joined(parts).take(np.argsort(np.argsort(use_scalar, kind="stable")))


def encode(
    docs: DataFrame,
    ranks_path: str,
    buckets: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each row and return ``doc_id`` and ``ids``, matching tiktoken without special tokens.

    Each task caches the distinct words of one bucket at a time. ``buckets`` defaults to the number of
    shuffle partitions or ``MIN_BUCKETS``, whichever is larger.

    Null or empty text produces no ids, long text is never truncated, and rows with a null or duplicate
    ``doc_id`` remain separate. Empty input produces empty output.
    """
    num_partitions = get_fixed_partition_count(docs.sparkSession)
    buckets, ranks = buckets or max(num_partitions, MIN_BUCKETS), read_ranks(ranks_path)
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        (ranks, build_merge_table(ranks))
    )
    messages = docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: _explode_blocks(batches, buckets, block_bytes), MESSAGE_SCHEMA
    )
    partitioned = messages.withColumn(
        "address", coalesce(-1 - col("bucket"), "block")
    ).repartition(num_partitions, "address")
    # The generator prevents filter pushdown below the shuffle, so both branches reuse the same exchange.
    flagged = partitioned.withColumn("is_layout", evaluate_once(col("bucket").isNull()))
    layouts = flagged.where("is_layout")
    words = flagged.where("NOT is_layout").sortWithinPartitions("bucket")
    encoded_words = words.mapInArrow(
        lambda batches: _encode_messages(batches, *vocabulary.value), MESSAGE_SCHEMA
    )
    encoded_by_block = encoded_words.withColumn("address", col("block")).repartition(
        num_partitions, "address"
    )
    blocks = layouts.groupBy("address").cogroup(encoded_by_block.groupBy("address"))
    return blocks.applyInArrow(_reassemble_documents, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids``, returning ``doc_id``, ``packed_ids`` and the ``decoded`` bytes.

    The distinct ids in each run of consecutive rows are exploded and joined to the vocabulary table, and each
    id is then replaced by its token bytes. The table is small enough to broadcast, which avoids a shuffle
    and keeps the token rows immediately before the documents that use them.

    ``packed_ids`` holds the ids as little-endian unsigned 32-bit integers. Null or empty ``ids`` decode to
    empty bytes. An unknown or null id makes ``decoded`` null, and a null id is packed as ``0xFFFFFFFF``.
    """
    ranks = read_ranks(ranks_path)
    vocabulary = pa.table(
        {"id": pa.array(ranks.values(), pa.int64()), "token": list(ranks)}
    )
    ids = coalesce("ids", array())
    is_first = explode(
        array_prepend(
            array_repeat(lit(False), (F.size(ids) / IDS_PER_ROW).cast("int")), True
        )
    )
    padded = encoded.select("doc_id", "ids", is_first.alias("is_first"))
    exploded = padded.select(
        col("doc_id").cast("bigint"), when(col("is_first"), ids).alias("ids")
    ).mapInArrow(_explode_runs, "id bigint, doc_id bigint, packed_ids binary")
    tokens = exploded.join(
        broadcast(encoded.sparkSession.createDataFrame(vocabulary)), "id", "left"
    )
    return tokens.mapInArrow(
        _concatenate_tokens, "doc_id bigint, packed_ids binary, decoded binary"
    )


def _apply_merges_vectorized(words: Ragged, merges: pd.Series) -> Ragged:
    """Apply BPE merges to matrices of equal-length words, padded with -1 on both sides. Each step drops a column."""
    merge_ranks = np.append(merges.to_numpy(), np.int32(NO_MERGE))

    def lookup_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return merge_ranks[
            merges.index.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        ].reshape(left.shape)

    lengths = words.lengths
    max_width = lengths.max(initial=1)
    indices = np.empty(0, int)
    ids = np.empty((0, max_width + 2), np.int32)
    pair_ranks = np.empty((0, max_width + 1), np.int32)
    order, finished = [], []
    for width in range(max_width, 0, -1):
        new_indices = np.flatnonzero(lengths == width)
        padded_ids = np.full((len(new_indices), width + 2), -1, np.int32)
        padded_ids[:, 1:-1] = words.take(new_indices).values.reshape(-1, width)
        indices = np.append(indices, new_indices)
        ids = np.vstack([ids, padded_ids])
        pair_ranks = np.vstack(
            [pair_ranks, lookup_ranks(padded_ids[:, :-1], padded_ids[:, 1:])]
        )
        pos = pair_ranks.argmin(axis=1)
        min_rank = pair_ranks[np.arange(len(pos)), pos]
        can_merge = min_rank != NO_MERGE
        order.append(indices[~can_merge])
        finished.append(
            Ragged(
                ids[~can_merge, 1:-1].astype(ID_DTYPE).ravel(),
                np.arange(len(order[-1]) + 1) * width,
            )
        )
        keep_mask = can_merge[:, None] & (np.arange(width + 2) != pos[:, None])
        ids = ids[keep_mask].reshape(-1, width + 1)
        pair_ranks = pair_ranks[keep_mask[:, :-1]].reshape(-1, width)
        indices = indices[can_merge]
        pos = pos[can_merge]
        min_rank = min_rank[can_merge]
        rows = np.arange(len(ids))
        ids[rows, pos] = min_rank
        pair_ranks[rows, pos - 1], pair_ranks[rows, pos] = lookup_ranks(
            ids[rows, pos - 1], min_rank
        ), lookup_ranks(min_rank, ids[rows, pos + 1])
    return Ragged.joined(finished).take(np.argsort(np.concatenate(order)))


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Pre-tokenize with ``SPLIT_PATTERN``, returning the words in order and the word count of each text."""
    chunks, layout = split_into_chunks(texts.fill_null(""))
    is_plain = pc.match_substring_regex(chunks, PLAIN_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    matches = [
        *map(
            regex.compile(SPLIT_PATTERN).findall,
            chunks.filter(~is_plain).to_numpy(zero_copy_only=False),
        )
    ]
    words = pa.concat_arrays(
        [chunks.filter(is_plain), pa.array(matches, pa.list_(chunks.type)).flatten()]
    )
    words = words.dictionary_encode()
    counts = np.append(
        np.ones(is_plain.sum(), int), np.array([*map(len, matches)], int)
    )
    codes_by_chunk = Ragged(words.indices.to_numpy(), lengths_to_offsets(counts))
    codes_by_text = layout.substitute(
        codes_by_chunk.take(np.argsort(np.argsort(~is_plain, kind="stable")))
    )
    return (
        pa.DictionaryArray.from_arrays(codes_by_text.values, words.dictionary),
        codes_by_text.lengths,
    )


def _explode_blocks(
    batches: Iterable[pa.RecordBatch], buckets: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    parts, size = [], 0
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], block_bytes // 16):
            parts.append(
                (
                    batch["doc_id"][row_slice].to_pylist(),
                    *_split_words(batch["text"][row_slice]),
                )
            )
            size += batch["text"][row_slice].nbytes
            if size >= block_bytes:
                yield _build_block_messages(block, parts, buckets)
                block, parts, size = block + 1, [], 0
    if parts:
        yield _build_block_messages(block, parts, buckets)


def _build_block_messages(
    block: int, parts: list[tuple], buckets: int
) -> pa.RecordBatch:
    """Build a block's layout and bucket messages. Indexing words by descending frequency helps the layout compress."""
    doc_ids, occurrences, lengths = zip(*parts)
    occurrences = pa.concat_arrays(occurrences)
    codes = occurrences.indices.to_numpy()
    frequency_order = np.argsort(-np.bincount(codes), kind="stable")
    words = occurrences.dictionary.take(frequency_order)
    bucket_ids = (hash_strings(words) % buckets).astype(int)
    layout = _compress_arrays(
        np.concatenate(lengths),
        bucket_ids,
        np.argsort(frequency_order).astype(ID_DTYPE)[codes],
    )
    rows = [
        {
            "block": block,
            "payload": layout,
            "doc_ids": [doc_id for part in doc_ids for doc_id in part],
        }
    ]
    used_buckets, bucket_sizes = np.unique(bucket_ids, return_counts=True)
    words_by_bucket = Ragged(
        as_bytes(words)[np.argsort(bucket_ids, kind="stable")],
        lengths_to_offsets(bucket_sizes),
    )
    for i, bucket in enumerate(used_buckets.tolist()):
        payload = zstandard.compress(WORD_SEPARATOR.join(words_by_bucket[i]))
        rows.append({"block": block, "bucket": bucket, "payload": payload})
    return pa.RecordBatch.from_pylist(rows, MESSAGE_ARROW_SCHEMA)


def _encode_messages(
    batches: Iterable[pa.RecordBatch], ranks: dict[bytes, int], merges: pd.Series
) -> Iterator[pa.RecordBatch]:
    """Replace the words in each message with their token ids.

    Every message batch rehashes the cached words, so the batch size grows with the cache to keep that cost linear.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, messages in groupby(rows, lambda row: row["bucket"]):
        cached_words = pa.array([], pa.large_binary())
        cached_ids = Ragged.of([])
        while message_batch := _next_message_batch(
            messages, max(PORTION_BYTES, cached_words.nbytes // 4)
        ):
            payloads = pa.array(
                [zstandard.decompress(message["payload"]) for message in message_batch],
                cached_words.type,
            )
            words = pc.split_pattern(payloads, WORD_SEPARATOR)
            dict_encoded = pa.concat_arrays(
                [cached_words, words.flatten()]
            ).dictionary_encode()
            codes_by_message = Ragged(
                dict_encoded.indices.to_numpy()[len(cached_words) :],
                words.offsets.to_numpy(),
            )
            cached_ids = Ragged.joined(
                [
                    cached_ids,
                    encode_words(
                        dict_encoded.dictionary[len(cached_words) :], ranks, merges
                    ),
                ]
            )
            cached_words = dict_encoded.dictionary
            for i, message in enumerate(message_batch):
                ids = cached_ids.take(codes_by_message[i])
                message["payload"] = _compress_arrays(ids.lengths, ids.values)
            yield pa.RecordBatch.from_pylist(message_batch, MESSAGE_ARROW_SCHEMA)
            pa.default_memory_pool().release_unused()


def _next_message_batch(messages: Iterator[dict], size: int) -> list[dict]:
    batch = []
    while size > 0 and (message := next(messages, None)):
        batch.append(message)
        size -= len(message["payload"])
    return batch


def _reassemble_documents(layouts: pa.Table, answers: pa.Table) -> pa.Table:
    (layout,) = layouts.to_pylist()
    lengths, bucket_ids, codes = _decompress_arrays(layout["payload"])
    encoded_by_bucket = map(
        _decompress_arrays, answers.sort_by("bucket")["payload"].to_pylist()
    )
    counts, ids = map(np.concatenate, zip((codes[:0],) * 2, *encoded_by_bucket))
    ids_by_word = Ragged(ids, lengths_to_offsets(counts)).take(
        np.argsort(np.argsort(bucket_ids, kind="stable"))
    )
    offsets = lengths_to_offsets(lengths)
    id_chunks = []
    for row_slice in slice_by_weight(lengths, POSITIONS_PER_BATCH):
        words = Ragged(
            codes[offsets[row_slice.start] : offsets[row_slice.stop]],
            lengths_to_offsets(lengths[row_slice]),
        )
        id_chunks.append(words.substitute(ids_by_word).to_lists(pa.int32()))
    return pa.table(
        {
            "doc_id": pa.array(layout["doc_ids"], pa.int64()),
            "ids": pa.chunked_array(id_chunks),
        }
    )


def _compress_arrays(*arrays: np.ndarray) -> bytes:
    """Compress arrays of small integers, byte-shuffling first to group bytes of equal significance."""
    packed = np.concatenate(
        [[len(arrays)], [*map(len, arrays)], *arrays], dtype=ID_DTYPE, casting="unsafe"
    )
    return zstandard.compress(
        packed.view(np.uint8).reshape(-1, ID_DTYPE.itemsize).T.tobytes(), 1
    )


def _decompress_arrays(payload: bytes) -> list[np.ndarray]:
    byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        ID_DTYPE.itemsize, -1
    )
    packed = np.ascontiguousarray(byte_planes.T).view(ID_DTYPE).ravel()
    sizes, values = np.split(packed[1:], [packed[0]])
    return np.split(values, lengths_to_offsets(sizes)[1:-1])


def _explode_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each run of consecutive documents, yield one row per distinct id, then the documents with packed ids."""
    schema = pa.schema(
        {"id": pa.int64(), "doc_id": pa.int64(), "packed_ids": pa.binary()}
    )
    for batch in batches:
        batch = batch.filter(batch["ids"].is_valid())
        lengths = batch["ids"].value_lengths().to_numpy()
        for row_slice in slice_by_weight(lengths, POSITIONS_PER_BATCH):
            ids = batch["ids"][row_slice].flatten().fill_null(-1).to_numpy()
            if ids.itemsize > ID_DTYPE.itemsize:
                # Clip ids wider than 32 bits so they cannot wrap around to a valid id.
                ids = ids.clip(-(1 << 31), (1 << 32) - 1)
            ids = ids.astype(ID_DTYPE)
            distinct_ids = pc.unique(ids)
            packed_ids = Ragged(ids, lengths_to_offsets(lengths[row_slice])).to_binary()
            yield pa.record_batch(
                [distinct_ids, *[pa.nulls(len(distinct_ids))] * 2], schema=schema
            )
            yield pa.record_batch(
                [pa.nulls(len(packed_ids)), batch["doc_id"][row_slice], packed_ids],
                schema=schema,
            )


def _concatenate_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode each document from a cache of the tokens joined so far. The cache is bounded by the vocabulary size."""
    cached_ids = pa.array([], pa.uint32())
    cached_tokens = pa.array([], pa.binary())
    for batch in batches:
        new_tokens = batch.filter(
            pc.and_not(batch["token"].is_valid(), pc.is_in(batch["id"], cached_ids))
        )
        new_ids, first_indices = np.unique(
            new_tokens["id"].to_numpy(), return_index=True
        )
        cached_ids = pa.concat_arrays([cached_ids, pa.array(new_ids, cached_ids.type)])
        cached_tokens = pa.concat_arrays(
            [
                cached_tokens,
                new_tokens["token"].take(first_indices).cast(cached_tokens.type),
            ]
        )
        documents = batch.select(["doc_id", "packed_ids"]).filter(
            batch["packed_ids"].is_valid()
        )
        lengths = (
            pc.binary_length(documents["packed_ids"]).to_numpy() // ID_DTYPE.itemsize
        )
        for row_slice in slice_by_weight(lengths, POSITIONS_PER_BATCH):
            ids = np.frombuffer(
                b"".join(as_bytes(documents["packed_ids"][row_slice])), ID_DTYPE
            )
            doc_tokens = pa.ListArray.from_arrays(
                lengths_to_offsets(lengths[row_slice]),
                cached_tokens.take(pc.index_in(ids, cached_ids)),
            )
            yield documents[row_slice].append_column(
                "decoded", pc.binary_join(doc_tokens, b"")
            )
