"""Fast batch tokenization that exactly matches the output of the ``tokenizers`` library."""

import os
from collections.abc import Iterable, Iterator
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from flightloom.llm.ragged import ID_DTYPE, Ragged, lengths_to_offsets
from flightloom.llm.shipping import broadcast_lazy
from flightloom.llm.words import hash_strings, iter_text_slices

# The chunk cache and its hash table together use about 40 MB per Python worker.
REMEMBERED_CHUNKS = 750_000
HASH_SLOTS = 1 << 21
CHUNKS_PER_STRING = 50
STRINGS_PER_CALL = 100


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the distinct chunks and each text's list of chunk indices. ``texts`` must not contain nulls.

    A chunk starts at a space adjacent to a visible ASCII character, and where an ASCII letter is
    followed by an ASCII non-letter. The byte-level split pattern never matches across these
    boundaries, so chunks can be tokenized independently.
    """
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    raw = np.frombuffer(data_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
    text_offsets = text_offsets - text_offsets[0]
    is_visible = (raw > ord(" ")) & (raw <= ord("~"))
    is_letter = ((raw >= ord("a")) & (raw <= ord("z"))) | (
        (raw >= ord("A")) & (raw <= ord("Z"))
    )
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (raw[1:] <= ord("~"))
    is_boundary[1:-2] |= (raw[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_boundary[text_offsets] = True
    bounds = np.flatnonzero(is_boundary)
    chunks = pa.Array.from_buffers(
        pa.large_string(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(raw)],
    )
    encoded = chunks.dictionary_encode()
    return encoded.dictionary, Ragged(
        encoded.indices.to_numpy(), np.searchsorted(bounds, text_offsets)
    )


class BatchTokenizer:
    """Produces the same ids as ``encode(text, add_special_tokens=False)``, treating special tokens as plain text.

    With a plain byte-level BPE vocabulary, token ids are cached per chunk and only cache misses reach
    the underlying tokenizer. Any other kind of tokenizer encodes whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self.vocabulary_size = max(tokenizer.get_vocab().values()) + 1
        self._token_bytes = np.array(
            [
                len(tokenizer.id_to_token(id_) or "")
                for id_ in range(self.vocabulary_size)
            ]
        )
        self._by_chunk = _is_plain_byte_level(tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        texts = texts.fill_null("")
        if not self._by_chunk:
            return self._ask_library(texts.to_pylist())
        chunks, chunk_indices = split_into_chunks(texts)
        return chunk_indices.substitute(self._recall(chunks))

    def documents(
        self, batches: Iterable[pa.RecordBatch], end_id: int
    ) -> Iterator[tuple[pa.Array, Ragged]]:
        """Yield the ``doc_id`` values and token ids for each slice of rows, appending ``end_id`` to every document."""
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                ids = self.encode(batch["text"][row_slice])
                terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
                yield batch["doc_id"][row_slice], Ragged(
                    terminated_ids, ids.offsets + np.arange(len(ids) + 1)
                )

    def _forget(self) -> None:
        self._slots = np.full(HASH_SLOTS, -1, np.int32)
        self._chunks = pa.array([], pa.large_string())
        self._known = Ragged(np.empty(0, ID_DTYPE), np.zeros(1, np.int64))

    def _recall(self, chunks: pa.Array) -> Ragged:
        """Look up each chunk's token ids, encoding and caching any misses.

        Each hash slot points to its most recently cached chunk, which counts as a hit only if the text matches.
        """
        if len(self._chunks) > REMEMBERED_CHUNKS:
            self._forget()
        slots = hash_strings(chunks) % HASH_SLOTS
        cache_indices = self._slots[slots]
        cached_chunks = self._chunks.take(
            pa.array(cache_indices, mask=cache_indices < 0)
        )
        is_miss = (
            pc.not_equal(chunks, cached_chunks)
            .fill_null(True)
            .to_numpy(zero_copy_only=False)
        )
        cached = self._known
        new = self._encode_chunks(chunks.filter(is_miss))
        cache_indices[is_miss] = len(cached) + np.arange(len(new))
        self._slots[slots] = cache_indices
        self._chunks = pa.concat_arrays([self._chunks, chunks.filter(is_miss)])
        self._known = Ragged(
            np.append(cached.values, new.values),
            np.append(cached.offsets, cached.offsets[-1] + new.offsets[1:]),
        )
        return self._known.take(cache_indices)

    def _encode_chunks(self, chunks: pa.Array) -> Ragged:
        """Encode chunks, concatenating those the pre-tokenizer will split again, since tiny strings encode slowly."""
        can_concat = pc.match_substring_regex(chunks, r"^ [\pL\pN\pP]").to_numpy(
            zero_copy_only=False
        )
        starts = np.flatnonzero(
            ~can_concat | (np.arange(len(chunks)) % CHUNKS_PER_STRING == 0)
        )
        strings = chunks.to_numpy(zero_copy_only=False).tolist()
        ids = self._ask_library(
            [
                "".join(strings[a:b])
                for a, b in pairwise([*starts.tolist(), len(chunks)])
            ]
        ).values
        chunk_offsets = lengths_to_offsets(pc.binary_length(chunks).to_numpy())
        return Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), chunk_offsets),
        )

    def _ask_library(self, texts: list[str]) -> Ragged:
        encode = self._tokenizer.encode_batch_fast
        batches = batched(texts, STRINGS_PER_CALL)
        return Ragged.of(
            [
                encoding.ids
                for batch in batches
                for encoding in encode(batch, add_special_tokens=False)
            ]
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the tokenizer defined in a JSON file, so executors do not need a copy of the file."""
    return broadcast_lazy(spark, _load_in_worker, Path(path).read_bytes())


def _load_in_worker(definition: bytes) -> BatchTokenizer:
    # Spark already runs one task per core, so tokenizer threads would only add memory overhead.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return BatchTokenizer(Tokenizer.from_buffer(definition))
