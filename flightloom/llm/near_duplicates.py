"""Near-duplicate detection using SetSketch LSH banding, likelihood-based estimation and exact verification.

Exact duplicates are first collapsed into one *node*. Nodes with an identical band of registers share an
LSH *bucket*. Links between nodes are then found in two passes:

1. Each node is compared with a single pivot, the most frequent minimum node across its buckets. This
   takes linear work and connects most near-duplicate groups, regardless of size.
2. In buckets that still span several connected components, nodes outside the largest component are
   compared with all other members. Heavily overlapping buckets are merged first.

Both passes run on tiles of bounded size. Texts are fetched only for nodes that pass the sketch prefilter,
and each tile emits only the links that merge two components rather than every matching pair.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    row_number,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from flightloom.llm.components import find_component_roots
from flightloom.llm.ragged import Ragged, lengths_to_offsets
from flightloom.llm.set_sketch import REGISTER_DTYPE, REGISTERS, JointEstimate, sketch
from flightloom.llm.shingles import hash_shingles, factorize_shingles
from flightloom.llm.tiles import group_by_tile, replicate_to_tiles
from flightloom.llm.words import as_bytes, make_text_udf
from flightloom.operators.partitioning import broadcast_if_small
from flightloom.workspace import materialize

BANDS = 64
BAND_BYTES = REGISTERS // BANDS * REGISTER_DTYPE.itemsize
# Texts with more shingles than this occupy proportionally more slots in a tile.
SHINGLES_PER_TILE_SLOT = 500


@dataclass(frozen=True)
class SimilarityRule:
    """Settings for linking texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    There are no false positives. Banding and estimation each have a false negative rate below ``miss_rate`` at
    the threshold, and far lower for more similar pairs. ``tile_side`` bounds memory without affecting results.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6
    tile_side: int = 1024

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.shared_bands < 1
        ):
            raise ValueError(f"{BANDS} bands cannot keep the promise of {self}")

    @property
    def shared_bands(self) -> int:
        """Minimum number of bands a linked pair shares, with probability at least ``1 - miss_rate``."""
        match_prob = (self.percent / 100) ** (REGISTERS // BANDS)
        binomial_pmf = (
            math.comb(BANDS, n) * match_prob**n * (1 - match_prob) ** (BANDS - n)
            for n in range(BANDS)
        )
        return sum(
            cumulative_prob <= self.miss_rate
            for cumulative_prob in accumulate(binomial_pmf)
        )


def find_near_duplicate_groups(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the minimum ``doc_id`` in the connected component, and ``kept`` flags rows with that id.

    Texts that are null or have no words are never linked, and long texts are not truncated. Rows are grouped
    by text even if they share an id, so duplicate rows get the same result. ``component_id`` is null only
    if every id in the component is null. Empty input returns an empty DataFrame.
    """
    return _assign_components(docs, rule).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep one row, with all columns, per :func:`find_near_duplicate_groups` group, even if that row is duplicated."""
    # Repartition first: aggregating on the digest join's partitioning would stop Spark from splitting skewed keys.
    status_counts = (
        _assign_components(docs, rule)
        .repartition("doc_id", "digest")
        .groupBy("doc_id", "digest", "kept")
        .count()
    )
    duplicate_keys = broadcast_if_small(
        status_counts.filter(~col("kept") | (col("count") > 1)).drop("count")
    )
    keyed_rows = docs.select(struct("*").alias("row"), _row_join_key(_text_digest()))
    unique_rows = keyed_rows.join(
        duplicate_keys.select(_row_join_key("digest")), "identity", "anti"
    )
    repeated_rows = keyed_rows.join(
        duplicate_keys.filter("kept").select(_row_join_key("digest")),
        "identity",
        "semi",
    )
    return unique_rows.unionByName(repeated_rows.dropDuplicates(["identity"])).select(
        "row.*"
    )


def _text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")


def _row_join_key(digest: Column | str) -> Column:
    """Build a null-safe join key from ``doc_id`` and the text digest."""
    return struct("doc_id", digest).alias("identity")


def _assign_components(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    docs = docs.select("doc_id", "text")
    nodes = _build_nodes(docs, rule)
    candidate_buckets = _find_candidate_buckets(nodes)
    roots = find_component_roots(
        _find_verified_links(
            _build_pivot_buckets(candidate_buckets, rule), nodes, docs, rule
        )
    )
    second_pass_links = _find_verified_links(
        _find_unresolved_buckets(candidate_buckets, roots, rule), nodes, docs, rule
    )
    roots = find_component_roots(second_pass_links.union(roots.toDF("left", "right")))

    nodes_with_roots = _with_roots(
        nodes.filter(col("n_shingles") > 0).drop("registers"), roots
    )
    components = nodes_with_roots.groupBy("root").agg(
        F.min("doc_id").alias("least_id"), count("*").alias("texts")
    )
    groups = nodes_with_roots.join(
        broadcast_if_small(components.filter("texts > 1").drop("texts")), "root", "left"
    ).select("digest", "n_shingles", least("doc_id", "least_id").alias("least_id"))
    component_id = when(col("n_shingles").isNull(), col("doc_id")).otherwise(
        col("least_id")
    )
    return (
        docs.select("doc_id", _text_digest())
        .join(groups, "digest", "left")
        .select(
            "doc_id",
            coalesce("n_shingles", lit(0)).alias("n_shingles"),
            component_id.alias("component_id"),
            col("doc_id").eqNullSafe(component_id).alias("kept"),
            "digest",
        )
    )


def _build_nodes(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return one row per distinct text, with a unique node id, its sketch and its minimum ``doc_id``."""

    def compute_sketches(texts: pa.Array) -> pa.StructArray:
        shingle_sets = hash_shingles(texts, rule.shingle_words)
        registers = pa.array(
            [sketch(shingles).tobytes() for shingles in shingle_sets], pa.binary()
        )
        sizes = pa.array([*map(len, shingle_sets)], pa.int64())
        return pa.StructArray.from_arrays(
            [sizes, registers], ["n_shingles", "registers"]
        )

    summary = make_text_udf(compute_sketches, "n_shingles bigint, registers binary")(
        "text"
    )
    distinct_texts = (
        docs.select("doc_id", _text_digest(), summary.alias("summary"))
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), first("summary").alias("summary"))
    )
    return materialize(
        distinct_texts.select(
            monotonically_increasing_id().alias("node"), "doc_id", "digest", "summary.*"
        )
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of LSH buckets with at least two nodes, using each bucket's minimum node as ``pivot``."""
    band = col("band")
    bucket = xxhash64(band, substring("registers", band * BAND_BYTES + 1, BAND_BYTES))
    members = (
        nodes.filter(col("n_shingles") > 0)
        .withColumn("band", explode(sequence(lit(0), lit(BANDS - 1))))
        .select("node", bucket.alias("bucket"))
    )
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    return materialize(
        members.join(
            broadcast_if_small(buckets.filter(col("size") > 1).drop("size")), "bucket"
        )
    )


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _build_pivot_buckets(
    candidate_buckets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Bucket nodes by their most frequent pivot, with the pivot as the probe and the other nodes as targets."""
    pivot_assignments = (
        candidate_buckets.filter(col("node") != col("pivot"))
        .groupBy("node")
        .agg(
            mode("pivot", deterministic=True).alias("bucket"), count("*").alias("votes")
        )
        .filter(col("votes") >= rule.shared_bands)
    )
    members = pivot_assignments.select(
        "bucket", explode(array("node", "bucket")).alias("node")
    ).distinct()
    is_pivot = col("node") == col("bucket")
    return members.withColumns(
        {"root": col("node"), "is_probe": is_pivot, "is_target": ~is_pivot}
    )


def _find_unresolved_buckets(
    candidate_buckets: DataFrame, roots: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return the members of multi-component buckets, marking nodes outside the largest component as probes.

    A linked pair shares at least ``rule.shared_bands`` buckets, so each node can skip its
    ``rule.shared_bands - 1`` largest buckets and still find every match in the smallest bucket they share.
    This prunes buckets caused only by boilerplate text or random collisions.
    """
    members = _with_roots(candidate_buckets.drop("pivot"), roots)
    unresolved = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(struct("count", "root")).alias("largest"),
        )
        .filter(col("largest.count") < col("size"))
        .select("bucket", "size", col("largest.root").alias("largest_root"))
    )
    size_window = Window.partitionBy("node").orderBy(desc("size"), "bucket")
    ranked = members.join(broadcast_if_small(unresolved), "bucket").withColumn(
        "crowding", row_number().over(size_window)
    )
    return _merge_buckets(ranked.filter(col("crowding") >= rule.shared_bands))


def _merge_buckets(members: DataFrame) -> DataFrame:
    """Merge buckets that share the same largest component when doing so reduces comparisons.

    A near-duplicate group fills a bucket in every band and would otherwise be compared once per band.
    """
    grouped_members = materialize(
        members.groupBy("node", "root", "largest_root")
        .agg(collect_list("bucket").alias("buckets"), F.sum("size").alias("meetings"))
        .withColumn("is_probe", col("root") != col("largest_root"))
    )
    should_merge = count("*") <= avg(when(col("is_probe"), col("meetings")))
    merge_flags = broadcast_if_small(
        grouped_members.groupBy("largest_root")
        .agg(should_merge.alias("unite"))
        .dropna()
    )
    buckets = when(col("unite"), array("largest_root")).otherwise(col("buckets"))
    return grouped_members.join(merge_flags, "largest_root").select(
        explode(buckets).alias("bucket"),
        "node",
        "root",
        "is_probe",
        lit(True).alias("is_target"),
    )


def _find_verified_links(
    members: DataFrame, nodes: DataFrame, docs: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return verified links between the roots of probes and targets that share a bucket."""
    members = materialize(members.join(nodes.drop("doc_id", "digest"), "node"))
    tile_slots = greatest(col("n_shingles") / SHINGLES_PER_TILE_SLOT, lit(1.0))
    tiles = group_by_tile(
        replicate_to_tiles(members, "node", rule.tile_side, tile_slots)
    )
    filtered_tiles = tiles.mapInArrow(
        lambda batches: _prefilter_tiles(batches, rule), tiles.schema
    )
    candidates = materialize(filtered_tiles.select("tile", inline("members")))
    candidate_keys = broadcast_if_small(
        nodes.join(candidates, "node", "semi").select("node", "doc_id", "digest")
    )
    texts = (
        docs.select(_row_join_key(_text_digest()), "text")
        .join(candidate_keys.select(_row_join_key("digest"), "node"), "identity")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    tiles_with_texts = group_by_tile(candidates.join(texts, "node"))
    return tiles_with_texts.mapInArrow(
        lambda batches: _verify_tiles(batches, rule), "left bigint, right bigint"
    )


def _iter_candidate_pairs(
    members: pa.StructArray, roots: np.ndarray, rule: SimilarityRule
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(probe, targets)`` indices for tile members whose sketches may reach the similarity threshold.

    Pairs in the same component and probes with no candidates are skipped. The caller may update ``roots``
    in place during iteration to merge components.
    """
    sizes, is_probe, is_target = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("n_shingles", "is_probe", "is_target")
    )
    registers = np.frombuffer(
        b"".join(as_bytes(members.field("registers"))), REGISTER_DTYPE
    ).reshape(-1, REGISTERS)
    for probe in np.flatnonzero(is_probe):
        if len(targets := np.flatnonzero(is_target & (roots != roots[probe]))):
            estimate = JointEstimate(
                registers[probe], registers[targets], sizes[probe], sizes[targets]
            )
            if len(
                targets := targets[
                    estimate.may_reach(rule.percent / 100, rule.miss_rate)
                ]
            ):
                yield probe, targets


def _prefilter_tiles(
    batches: Iterable[pa.RecordBatch], rule: SimilarityRule
) -> Iterator[pa.RecordBatch]:
    """Filter each tile to the members that appear in at least one of its candidate pairs."""
    for batch in batches:
        candidates = []
        for members in (tile.values for tile in batch["members"]):
            is_candidate = np.zeros(len(members), bool)
            for probe, targets in _iter_candidate_pairs(
                members, members.field("root").to_numpy(), rule
            ):
                is_candidate[probe] = is_candidate[targets] = True
            candidates.append(members.filter(is_candidate))
        offsets = lengths_to_offsets([*map(len, candidates)])
        member_lists = pa.ListArray.from_arrays(
            offsets, pa.concat_arrays(candidates), batch["members"].type
        )
        yield pa.record_batch([batch["tile"], member_lists], batch.schema)


def _verify_tiles(
    batches: Iterable[pa.RecordBatch], rule: SimilarityRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = [
            link
            for tile in batch["members"]
            for link in _iter_spanning_links(tile.values, rule)
        ]
        yield pa.record_batch(
            [*np.array(links, np.int64).reshape(-1, 2).T], ["left", "right"]
        )


def _iter_spanning_links(
    members: pa.StructArray, rule: SimilarityRule
) -> Iterator[tuple[int, int]]:
    """Yield links verified by exact Jaccard similarity, skipping pairs that are already connected."""
    shingles = factorize_shingles(members.field("text"), rule.shingle_words)
    shingle_sets = Ragged(
        np.concatenate(shingles), lengths_to_offsets([*map(len, shingles)])
    )
    roots = members.field("root").to_numpy().copy()
    n_shingles = shingle_sets.values.max() + 1
    for probe, targets in _iter_candidate_pairs(members, roots, rule):
        in_probe = np.zeros(n_shingles, bool)
        in_probe[shingle_sets[probe]] = True
        target_sets = shingle_sets.take(targets)
        n_shared = np.add.reduceat(
            in_probe[target_sets.values], target_sets.offsets[:-1], dtype=np.int64
        )
        is_linked = 100 * n_shared >= rule.percent * (
            len(shingle_sets[probe]) + target_sets.lengths - n_shared
        )
        linked_roots = np.unique(roots[targets[is_linked]])
        yield from ((roots[probe], root) for root in linked_roots)
        roots[np.isin(roots, linked_roots)] = roots[probe]
