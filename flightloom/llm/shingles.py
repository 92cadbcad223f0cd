"""Word shingle sets for near-duplicate detection.

Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle width
produces a single shingle of all its words, and a text without words produces none.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightloom.llm.words import Words, hash_ngrams


def hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as 64-bit hashes, which are comparable across batches."""
    words = Words.of(pc.ascii_lower(texts))
    return _build_shingle_sets(
        words, hash_ngrams(words.hashes(), words.remaining(), range(1, width)), width
    )


def factorize_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as collision-free integer codes, comparable only within this batch."""
    words = Words.of(pc.ascii_lower(texts))
    ngram_codes = words.codes
    remaining = words.remaining()
    for offset in range(1, width):
        next_codes = (np.roll(words.codes, -offset) + 1) * (remaining >= offset)
        combined_codes = (
            ngram_codes.astype(np.int64) * (len(words.vocabulary) + 1) + next_codes
        )
        ngram_codes = pa.array(combined_codes).dictionary_encode().indices.to_numpy()
    return _build_shingle_sets(words, ngram_codes, width)


def _build_shingle_sets(
    words: Words, ngrams: np.ndarray, width: int
) -> list[np.ndarray]:
    shingles = (
        ngrams[start:stop][: max(stop - start - width + 1, 1)]
        for start, stop in pairwise(words.offsets())
    )
    return [*map(sorted_distinct, shingles)]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Equivalent to ``np.unique``, but several times faster on short arrays."""
    values = np.sort(values, axis=None)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
