"""Semi-join and anti-join a large table against a key set while avoiding a shuffle of non-matching rows."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from flightloom.operators.partitioning import (
    BROADCAST_LIMIT_BYTES,
    with_join_hint,
    estimate_row_bytes,
)
from flightloom.workspace import materialize, materialize_and_measure

KEYS_PER_WORD = 4
BITS_SET_PER_KEY = 4
# Maximum Bloom filter size in 64-bit words. Keeps it small enough to broadcast, at the cost of more false positives.
MOST_WORDS = 1 << 21


@dataclass(frozen=True)
class KeySet:
    """A set of join keys, matched on all of its columns. As in any equi-join, nulls never match.

    Small sets are broadcast. For larger sets, a Bloom filter is broadcast instead, and only the rows
    that pass it are shuffled for the exact join.
    """

    keys: DataFrame
    bloom: DataFrame | None = None
    words: int = 0

    @classmethod
    def of(cls, keys: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> "KeySet":
        """Materialize and measure ``keys`` once, building a Bloom filter if they exceed ``limit_bytes``."""
        materialized, metrics = materialize_and_measure(
            keys, size=F.sum(estimate_row_bytes(keys)), count=count("*")
        )
        hinted_keys = with_join_hint(materialized, metrics["size"], limit_bytes)
        if (metrics["size"] or 0) <= limit_bytes:
            return cls(hinted_keys)
        num_words = min(metrics["count"] // KEYS_PER_WORD + 1, MOST_WORDS)
        word_index, mask = _bloom_word_and_mask(keys.columns, num_words)
        bloom = materialized.groupBy(word_index.alias("_bloom_word")).agg(
            bit_or(mask).alias("_bloom_bits")
        )
        return cls(hinted_keys, broadcast(materialize(bloom)), num_words)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi-join)."""
        candidates = (
            self._filtered(rows, passing=True) if self._can_filter(rows) else rows
        )
        return candidates.join(self.keys, self.keys.columns, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti-join). The input may be scanned twice."""
        if not self._can_filter(rows):
            return rows.join(self.keys, self.keys.columns, "left_anti")
        false_positives = self._filtered(rows, passing=True).join(
            self.keys, self.keys.columns, "left_anti"
        )
        return false_positives.unionByName(self._filtered(rows, passing=False))

    def _can_filter(self, rows: DataFrame) -> bool:
        """Check for a Bloom filter and matching key types, as equal values of different types hash differently."""
        return (
            self.bloom is not None
            and rows.select(self.keys.columns).dtypes == self.keys.dtypes
        )

    def _filtered(self, rows: DataFrame, passing: bool) -> DataFrame:
        word_index, mask = _bloom_word_and_mask(self.keys.columns, self.words)
        might_contain = col("_bloom_bits").bitwiseAND(mask).eqNullSafe(mask)
        joined = rows.withColumn("_bloom_word", word_index).join(
            self.bloom, "_bloom_word", "left"
        )
        return joined.filter(might_contain if passing else ~might_contain).drop(
            *self.bloom.columns
        )


def _bloom_word_and_mask(key: list[str], num_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a key."""
    key_hash = xxhash64(*key)
    one = lit(1).cast("bigint")
    bit_masks = (
        call_function("shiftleft", one, _bit_index(key_hash, i))
        for i in range(BITS_SET_PER_KEY)
    )
    return shiftrightunsigned(key_hash, 6 * BITS_SET_PER_KEY) % num_words, reduce(
        lambda a, b: a.bitwiseOR(b), bit_masks
    )


def _bit_index(key_hash: Column, chunk_index: int) -> Column:
    return shiftright(key_hash, 6 * chunk_index).bitwiseAND(63).cast("int")
