"""Surface-level text features for any language that separates words with spaces."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightloom.llm.repetition import count_lines
from flightloom.llm.words import Words, hash_ngrams

# Regular expression for each word class.
WORD_CLASS_PATTERNS = {
    "without_letters": r"^\PL+$",
    "in_capitals": r"^\P{Ll}*\p{Lu}\p{Lu}\P{Ll}*$",
    "with_digits": r"\pN",
    "with_symbols": r"[\pS#%&*@\\]",
    "with_punctuation_runs": r"[\pP\pS]{2}",
    "ending_sentences": r"[.!?]$",
}
# Sliding window size in words. The maximum over all windows exposes localized defects in a long text.
SEGMENT_WORDS = 50


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute one feature vector over each full text. All features are zero for a text without words."""
    words = Words.of(texts)
    n_words = np.maximum(words.total(), 1)
    n_lines, duplicate_lines = count_lines(texts)
    term_rows, _, term_counts = words.term_counts()
    word_masks = [
        *map(words.matches, WORD_CLASS_PATTERNS.values()),
        (words.codes == np.roll(words.codes, -1)) & (words.remaining() > 0),
        _starts_repeated_trigram(words),
    ]
    window_starts = np.maximum(
        np.arange(len(words.rows)) + 1 - SEGMENT_WORDS, words.offsets()[words.rows]
    )

    def max_per_text(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(texts), np.int64)
        np.maximum.at(result, rows, values)
        return result

    def max_window_fraction(mask: np.ndarray) -> np.ndarray:
        cumsum = np.append(0, np.cumsum(mask))
        return max_per_text(
            words.rows, cumsum[1:] - cumsum[window_starts]
        ) / np.minimum(n_words, SEGMENT_WORDS)

    return np.column_stack(
        [
            np.log1p(words.total()),
            np.log1p(
                words.total(pc.utf8_length(words.vocabulary).to_numpy()[words.codes])
                / n_words
            ),
            np.log1p(words.total() / np.maximum(n_lines, 1)),
            duplicate_lines / np.maximum(n_lines, 1),
            np.bincount(term_rows, minlength=len(texts)) / n_words,
            max_per_text(term_rows, term_counts - 1) / n_words,
            *(words.total(mask) / n_words for mask in word_masks),
            *map(max_window_fraction, word_masks),
        ]
    )


def _starts_repeated_trigram(words: Words) -> np.ndarray:
    term_keys = (words.rows * len(words.vocabulary) + words.codes + 1).astype(np.uint64)
    trigrams = (
        pa.array(hash_ngrams(term_keys, words.remaining(), (1, 2)))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.bincount(trigrams)[trigrams] > 1
