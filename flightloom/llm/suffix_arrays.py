"""Word-level suffix arrays for batches of texts."""

import numpy as np

from flightloom.llm.words import Words


def build_suffix_array(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, sorted within each text, and its longest common prefix (LCP) array.

    Prefix doubling ranks suffixes by their first 1, 2, 4, ... words, re-sorting only those that are still
    tied. The ranks from every round then give each suffix's LCP with its predecessor, one bit at a time.
    """
    size = len(words.codes)
    remaining = words.remaining()
    suffix_array = np.arange(size)
    rank = np.zeros(size, np.int32)
    tied = np.arange(size)
    keys = words.rows * len(words.vocabulary) + words.codes
    ranks_by_round = []
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied], keys = suffix_array[tied][sort_order], keys[sort_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank = rank.copy()
        rank[suffix_array[tied]] = np.maximum.accumulate(tied * is_group_start)
        prefix_len = 1 << len(ranks_by_round)
        ranks_by_round.append(rank)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        suffixes = suffix_array[tied]
        second_rank = np.where(
            remaining[suffixes] >= prefix_len,
            rank.take(suffixes + prefix_len, mode="clip") + 1,
            0,
        )
        keys = rank[suffixes].astype(np.int64) * (size + 1) + second_rank
    return suffix_array, _compute_lcp_array(suffix_array, ranks_by_round, remaining)


def _compute_lcp_array(
    suffix_array: np.ndarray, ranks_by_round: list[np.ndarray], remaining: np.ndarray
) -> np.ndarray:
    lcp = np.zeros(len(suffix_array), np.int64)
    if ranks_by_round:
        candidates = (
            np.flatnonzero(
                ranks_by_round[0][suffix_array[1:]]
                == ranks_by_round[0][suffix_array[:-1]]
            )
            + 1
        )
        left = suffix_array[candidates - 1]
        right = suffix_array[candidates]
        max_offset = np.minimum(remaining[left], remaining[right])
        length = np.zeros(len(candidates), np.int64)
        for power, rank in reversed(list(enumerate(ranks_by_round))):
            ranks_match = rank.take(left + length, mode="clip") == rank.take(
                right + length, mode="clip"
            )
            length += (ranks_match & (length <= max_offset)) * (1 << power)
        lcp[candidates] = length
    return lcp


def compute_repeat_lengths(words: Words) -> np.ndarray:
    """Return the length of the longest sequence starting at each word that also occurs elsewhere in the same text.

    This is the value of the innermost LCP interval containing the word's suffix.
    """
    suffix_array, lcp = build_suffix_array(words)
    lengths = np.empty_like(lcp)
    lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    return lengths
