"""Quality rules for repetition within a document, detected with a suffix array."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from flightloom.llm.suffix_arrays import compute_repeat_lengths
from flightloom.llm.words import Words, make_text_udf

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3
METRICS_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    covered_words bigint, longest_repeat bigint, repeat_spans array<struct<start: bigint, stop: bigint>>"""


@dataclass(frozen=True)
class RepetitionRules:
    """Filter thresholds. The first two are base rules; the rest apply to maximal repeats of >= ``min_repeat`` words."""

    min_words: int = 50
    max_window_percent: int = 50
    min_repeat: int = 8
    max_covered_fraction: float = 0.4
    max_repeat: int = 400


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics over each full text and apply the rules. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in three-word windows that occur more than once.
    - ``repeat_spans``: the union of all occurrences of maximal repeats, which may overlap, as ranges of word positions.
      ``covered_fraction`` is the fraction of words they cover, and ``longest_repeat`` is measured in words.
    - ``base_failed``: the text fails a base rule. ``kept``: it passes every rule.

    Rows are evaluated independently, regardless of ``doc_id`` and without a shuffle. A value at a threshold passes.
    A null or empty text has all-zero metrics and fails. Empty input produces empty output.
    """
    metrics_udf = make_text_udf(
        lambda texts: _compute_metrics(texts, rules.min_repeat), METRICS_SCHEMA
    )
    metrics_df = docs.select("doc_id", metrics_udf("text").alias("measures")).select(
        "doc_id", "measures.*"
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_window_percent * n_words
    )
    covered_fraction = col("covered_words") / greatest(n_words, lit(1))
    within_limits = (covered_fraction <= rules.max_covered_fraction) & (
        col("longest_repeat") <= rules.max_repeat
    )
    return metrics_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & within_limits).alias("kept"),
        covered_fraction.alias("covered_fraction"),
        "longest_repeat",
        "repeat_spans",
    )


def count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    raw_lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.match_substring_regex(raw_lines.flatten(), r"[^\x20\x09-\x0D]")
    lines = Words.from_lists(raw_lines, is_non_blank)
    return lines.total(), lines.total() - np.bincount(
        lines.term_counts()[0], minlength=len(texts)
    )


def _compute_metrics(texts: pa.Array, min_repeat: int) -> pa.StructArray:
    words = Words.of(texts)
    repeat_lengths = compute_repeat_lengths(words)
    repeat_mask = _compute_repeat_mask(repeat_lengths, min_repeat)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.rows, repeat_lengths)
    counts = {
        "n_words": words.total(),
        "word_chars": words.total(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        ),
        "n_symbols": pc.count_substring_regex(texts, SYMBOL_PATTERN).to_numpy(),
        "n_dup_lines": count_lines(texts)[1],
        "n_repeat_words": words.total(
            _compute_repeat_mask(repeat_lengths, WINDOW_WORDS)
        ),
        "covered_words": words.total(repeat_mask),
        "longest_repeat": longest_repeat,
    }
    columns = [
        *(pa.array(count.astype(np.int64)) for count in counts.values()),
        _mask_to_spans(words, repeat_mask),
    ]
    return pa.StructArray.from_arrays(columns, [*counts, "repeat_spans"])


def _compute_repeat_mask(repeat_lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the words covered by a maximal repeat of at least ``min_length`` words.

    Each repeat in ``repeat_lengths`` is right-maximal, so it is maximal unless the previous repeat contains it.
    """
    positions = np.arange(len(repeat_lengths))
    is_maximal = (repeat_lengths >= min_length) & (
        repeat_lengths >= np.roll(repeat_lengths, 1)
    )
    return np.maximum.accumulate((positions + repeat_lengths) * is_maximal) > positions


def _mask_to_spans(words: Words, mask: np.ndarray) -> pa.ListArray:
    offsets = words.offsets()
    span_continues = mask & np.roll(mask, -1) & (words.remaining() > 0)
    starts = np.flatnonzero(mask & ~np.roll(span_continues, 1))
    ends = np.flatnonzero(mask & ~span_continues)
    text_starts = offsets[words.rows[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends + 1 - text_starts], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), spans)
