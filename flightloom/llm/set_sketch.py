"""SetSketch (Ertl, 2021): a mergeable sketch for estimating set similarity.

Each element draws an exponentially distributed value per register, and the register stores the minimum,
quantized to a logarithmic scale. The sketch of a union is the element-wise maximum of the sketches, and the
probability that two registers match approximates the Jaccard similarity of their sets.
"""

import numpy as np

from flightloom.llm.words import mix64

REGISTERS = 256
REGISTER_DTYPE = np.dtype("<u2")
# The paper's parameters for two-byte registers, which cover cardinalities from 1 to 10**18.
BASE, RATE, GREATEST_VALUE = 1.001, 20.0, 65535

ELEMENTS_PER_STEP = 512
MULTIPLIERS = mix64(np.arange(1, REGISTERS + 1, dtype=np.uint64)).astype(np.uint32) | 1


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Compute the registers for a set of well-mixed hashes. An empty set gives all zeros."""
    if not len(hashes):
        return np.zeros(REGISTERS, REGISTER_DTYPE)
    seeds = hashes.astype(np.uint32)[:, None] | 1
    batches = (
        seeds[start : start + ELEMENTS_PER_STEP]
        for start in range(0, len(seeds), ELEMENTS_PER_STEP)
    )
    uniform = (
        np.minimum.reduce([(batch * MULTIPLIERS).min(axis=0) for batch in batches])
        / 2**32
    )
    exponential = -np.log1p(-uniform) / RATE
    return np.clip(1 - np.log(exponential) / np.log(BASE), 0, GREATEST_VALUE).astype(
        REGISTER_DTYPE
    )


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


class JointEstimate:
    """Similarity estimator that compares the registers of sets of known cardinality. Either side may be a batch."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ):
        self._above = (left > right).sum(axis=-1)
        self._below = (left < right).sum(axis=-1)
        self._left_share = left_size / (left_size + right_size)
        self._right_share = 1 - self._left_share
        self._ceiling = np.minimum(left_size, right_size) / np.maximum(
            left_size, right_size
        )

    def jaccard(self) -> np.ndarray:
        """Return the maximum-likelihood Jaccard estimate, using the closed form for a base close to 1."""
        u, v = self._left_share, self._right_share
        left_term = u * u * (REGISTERS - self._above)
        right_term = v * v * (REGISTERS - self._below)
        root = np.sqrt(
            (left_term - right_term) ** 2 + 4 * self._above * self._below * (u * v) ** 2
        )
        return np.clip(
            (left_term + right_term - root) / (2 * REGISTERS * u * v), 0, self._ceiling
        )

    def log_likelihood(self, jaccard: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of a similarity, given how many registers compare greater, less and equal."""
        u, v = self._left_share, self._right_share
        p_gt, p_lt = (
            -np.log1p(diff * (1 / BASE - 1)) / np.log(BASE)
            for diff in (u - v * jaccard, v - u * jaccard)
        )
        counts = (self._above, self._below, REGISTERS - self._above - self._below)
        probs = (p_gt, p_lt, 1 - p_gt - p_lt)
        return sum(
            count * np.log(np.maximum(prob, 1e-300))
            for count, prob in zip(counts, probs)
        )

    def may_reach(self, threshold: float, miss_rate: float) -> np.ndarray:
        """Run a likelihood-ratio test whose false-negative rate at ``threshold`` is below ``miss_rate``."""
        estimate = self.jaccard()
        log_ratio = self.log_likelihood(estimate) - self.log_likelihood(
            np.maximum(estimate, threshold)
        )
        return (self._ceiling >= threshold - 1e-9) & (log_ratio <= -np.log(miss_rate))
