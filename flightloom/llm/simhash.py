"""SimHash fingerprints and near-neighbour search using permuted block tables.

The fingerprint follows Charikar, and the tables follow Manku, Jain and Das Sarma.
"""

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    bit_count,
    col,
    exists,
    explode,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
)

from flightloom.llm.tiles import group_by_tile, replicate_to_tiles
from flightloom.llm.words import Words, hash_strings, make_text_udf
from flightloom.operators.partitioning import broadcast_if_small
from flightloom.workspace import materialize_and_measure

BITS = 64
TILE_SIZE = 256
# Extra table key bits beyond those needed to index all fingerprints, to keep random collisions rare.
SPARE_KEY_BITS = 4


def fingerprint(text: Column | str) -> Column:
    """Compute the 64-bit SimHash of the full text, as a signed integer.

    Terms are lowercased, whitespace-separated words. Each votes for the set bits of its hash and against the
    rest, weighted by its length times ``1 + ln(count)``, since long words are rarer and more informative. Ties
    resolve to 0, so a null or empty text has fingerprint 0. The result depends only on the text.
    """
    return make_text_udf(_compute_fingerprints, "bigint")(text)


def hamming_distance(left: Column, right: Column) -> Column:
    """Count the bits that differ between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / BITS


def build_table_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return the bitmask that selects each table's key.

    Fingerprints within the radius match on at least ``b - radius`` of ``b`` blocks. Each such combination
    gets a table, and masking its blocks is equivalent to permuting them to the front. More blocks give
    longer keys at the cost of more tables, without changing the result.
    """
    target_key_bits = min(n_fingerprints.bit_length() + SPARE_KEY_BITS, 40)
    n_blocks = max(-(-radius * BITS // (BITS - target_key_bits)), radius + 1)
    boundaries = [BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [(1 << stop) - (1 << start) for start, stop in pairwise(boundaries)]
    masks = [
        sum(combination) for combination in combinations(block_masks, n_blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_near_pairs(
    fingerprints: DataFrame, radius: int = 3, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return one row per pair of distinct fingerprints within the radius: ``fingerprint``, ``other``, ``distance``.

    Documents are grouped by fingerprint, so duplicates add no pairs. Null fingerprints are ignored.
    """
    _, matches = _search_neighbours(fingerprints, radius, tile_side)
    pairs = matches.select(
        "fingerprint", explode("near.fingerprint").alias("other")
    ).filter("fingerprint < other")
    return pairs.withColumn(
        "distance", hamming_distance(col("fingerprint"), col("other"))
    )


def with_neighbours(
    fingerprints: DataFrame, radius: int = 3, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Add or replace ``n_near`` and ``first_near_id`` on rows with a ``doc_id`` and a ``fingerprint``.

    ``n_near`` counts the other rows within the radius, including identical fingerprints and duplicate rows.
    ``first_near_id`` is the minimum non-null ``doc_id`` among them and the row itself. Both are null
    for a null fingerprint. Empty input produces empty output.
    """
    distinct_fingerprints, matches = _search_neighbours(fingerprints, radius, tile_side)
    neighbour_stats = matches.select(
        "fingerprint",
        aggregate(
            "near.n_docs", lit(0).cast("bigint"), lambda acc, count: acc + count
        ).alias("n_docs"),
        array_min("near.first_id").alias("first_id"),
    )
    totals = (
        distinct_fingerprints.unionByName(neighbour_stats)
        .groupBy("fingerprint")
        .agg(
            (F.sum("n_docs") - 1).alias("n_near"),
            F.min("first_id").alias("first_near_id"),
        )
    )
    docs = fingerprints.drop("n_near", "first_near_id")
    return docs.join(broadcast_if_small(totals), "fingerprint", "left").select(
        *docs.columns, "n_near", "first_near_id"
    )


def _search_neighbours(
    fingerprints: DataFrame, radius: int, tile_side: int
) -> tuple[DataFrame, DataFrame]:
    """Return distinct fingerprints and their ``near`` lists. Only the first table that matches a pair emits it."""
    distinct_fingerprints, metrics = materialize_and_measure(
        fingerprints.filter(col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_id")),
        rows=F.count("*"),
    )
    masks = array(
        *(
            lit(mask).cast("bigint")
            for mask in build_table_masks(radius, metrics["rows"])
        )
    )
    entries = distinct_fingerprints.select(
        "*", posexplode(masks).alias("table", "mask")
    ).select(
        *distinct_fingerprints.columns,
        struct("table", col("fingerprint").bitwiseAND(col("mask")).alias("key")).alias(
            "bucket"
        ),
        lit(True).alias("is_probe"),
        lit(True).alias("is_target"),
    )
    earlier_masks = F.slice(masks, 1, col("tile.bucket.table"))

    def find_probe_neighbours(probe: Column) -> Column:
        def is_new_neighbour(target: Column) -> Column:
            diff_bits = probe["fingerprint"].bitwiseXOR(target["fingerprint"])
            already_matched = exists(
                earlier_masks, lambda mask: diff_bits.bitwiseAND(mask) == 0
            )
            return (
                bit_count(diff_bits).between(1, radius)
                & target["is_target"]
                & ~already_matched
            )

        return struct(
            probe["fingerprint"].alias("fingerprint"),
            F.filter("members", is_new_neighbour).alias("near"),
        )

    probes = F.filter("members", lambda member: member["is_probe"])
    tiles = group_by_tile(replicate_to_tiles(entries, "fingerprint", tile_side))
    return distinct_fingerprints, tiles.select(
        inline(transform(probes, find_probe_neighbours))
    ).filter(size("near") > 0)


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    words = Words.of(pc.utf8_lower(texts))
    rows, codes, counts = words.term_counts()
    bits = np.unpackbits(
        hash_strings(words.vocabulary).view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)
    # Round weights to integers so the totals do not depend on summation order.
    weights = (
        np.rint(16 * (1 + np.log(counts)))
        * pc.utf8_length(words.vocabulary).to_numpy()[codes]
    )
    is_set = np.zeros((len(texts), BITS), bool)
    for row, (start, stop) in enumerate(
        pairwise(np.searchsorted(rows, np.arange(len(texts) + 1)))
    ):
        is_set[row] = (
            2 * (weights[start:stop] @ bits[codes[start:stop]])
            > weights[start:stop].sum()
        )
    return pa.array(np.packbits(is_set, bitorder="little").view(np.int64))
