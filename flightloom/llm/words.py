"""Tokenize Arrow batches of text without creating a Python object per token."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from flightloom.llm.ragged import lengths_to_offsets

# Intermediate arrays use a few dozen times this much memory.
SLICE_BYTES = 1 << 20


def slice_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total weight, excluding the first row, is at most ``target_weight``."""
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(weights, dtype=np.int64) // target_weight)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(weights)])
    )


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``target_bytes`` bytes without splitting any text.

    Unused memory is released after each slice. Otherwise, Arrow's allocator would retain it for the
    lifetime of the worker.
    """
    for chunk in slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes
    ):
        yield chunk
        pa.default_memory_pool().release_unused()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``func`` on each slice of whole texts, replacing nulls with empty strings."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk].fill_null("")) for chunk in iter_text_slices(texts)]
        )

    return arrow_udf(apply, return_type)


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Convert each string to a UTF-8 encoded Python ``bytes`` object."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across machines."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in document order. Word ``i`` is ``vocabulary[codes[i]]``, in text ``rows[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace, dropping empty tokens."""
        token_lists = pc.ascii_split_whitespace(texts)
        return cls.from_lists(
            token_lists, pc.greater(pc.binary_length(token_lists.flatten()), 0)
        )

    @classmethod
    def from_lists(cls, token_lists: pa.Array, mask: pa.BooleanArray) -> "Words":
        """Build from pre-tokenized texts, filtering the flattened tokens by ``mask``."""
        encoded = token_lists.flatten().filter(mask).dictionary_encode()
        rows = pc.list_parent_indices(token_lists).filter(mask).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), rows, len(token_lists)
        )

    def total(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-word ``values`` for each text, or count its words if ``values`` is omitted."""
        return np.bincount(self.rows, values, self.n_texts)

    def offsets(self) -> np.ndarray:
        """Return the start offset of each text's words, followed by the total word count."""
        return lengths_to_offsets(self.total())

    def remaining(self) -> np.ndarray:
        """Return the number of words that follow each word in its text."""
        return self.offsets()[1:][self.rows] - np.arange(1, len(self.rows) + 1)

    def matches(self, pattern: str) -> np.ndarray:
        """Return a mask of the words that contain a match for the regex ``pattern``."""
        return pc.match_substring_regex(self.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )[self.codes]

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def term_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, vocabulary code and count of each distinct word per text, ordered by text."""
        vocab_size = max(len(self.vocabulary), 1)
        terms, counts = np.unique(
            self.rows * vocab_size + self.codes, return_counts=True
        )
        return terms // vocab_size, terms % vocab_size, counts


def hash_ngrams(
    hashes: np.ndarray, remaining: np.ndarray, offsets: Sequence[int]
) -> np.ndarray:
    """Hash each word together with the words at ``offsets`` after it, omitting any past the end of its text."""
    ngrams = hashes
    for offset in offsets:
        ngrams = mix64(ngrams + offset) + np.roll(hashes, -offset) * (
            remaining >= offset
        )
    return mix64(ngrams)
