"""Graph algorithms over edge lists with ``origin`` and ``dest`` columns.

``graph_keys`` lists the columns that identify independent graphs, such as one per carrier or month.
All graphs are processed together.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    stack,
    struct,
    when,
)

from flightloom.operators.partitioning import (
    broadcast_if_small,
    with_join_hint,
    estimate_row_bytes,
)
from flightloom.workspace import materialize, materialize_and_measure

STEPS_PER_CHECKPOINT = 8
EDGE_BYTES_PER_TASK = 16 << 20


def relax_until_converged(
    seeds: DataFrame,
    keys: Sequence[str],
    cost_cols: Sequence[str],
    expand: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Return the minimum cost of each key reachable from ``seeds``, which must have one row per key.

    ``expand`` takes the frontier (the rows that just improved) and its size in bytes, and returns the rows
    one hop away. It is applied until no cost improves. Each iteration materializes only the improved rows,
    so with uniform edge costs this is a breadth-first search that writes each key once.
    """
    frontiers = []
    frontier = seeds.select(*keys, *cost_cols)
    while True:
        frontier, metrics = materialize_and_measure(
            frontier, size=F.sum(estimate_row_bytes(frontier))
        )
        frontiers.append(frontier)
        visited = reduce(DataFrame.union, frontiers)
        if not metrics["size"]:
            return _min_cost_per_key(visited, keys, cost_cols)
        candidates = _min_cost_per_key(
            expand(frontier, metrics["size"]), keys, cost_cols
        )
        known_costs = visited.select(
            *(col(key).alias(f"known_{key}") for key in keys),
            struct(*cost_cols).alias("known_cost"),
        )
        is_dominated = [
            *(col(key) == col(f"known_{key}") for key in keys),
            struct(*cost_cols) >= col("known_cost"),
        ]
        frontier = candidates.join(known_costs, is_dominated, "left_anti")


def _min_cost_per_key(
    rows: DataFrame, keys: Sequence[str], cost_cols: Sequence[str]
) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(F.min(struct(*cost_cols)).alias("least"))
        .select(*keys, "least.*")
    )


def shortest_paths(edges: DataFrame, graph_keys: Sequence[str] = ()) -> DataFrame:
    """Compute the shortest path for each ordered pair of distinct, connected nodes.

    ``edges`` must have one row per pair, with a positive ``length``. Each path is returned as ``length``,
    ``legs`` and ``first_stop``. Ties are broken by fewest legs, then by smallest first stop.
    """
    is_not_self_loop = col("origin") != col("dest")
    valid_edges = broadcast_if_small(
        edges.filter(is_not_self_loop).select(
            *graph_keys, "origin", "dest", col("length").cast("bigint")
        )
    )
    next_hops = valid_edges.toDF(*graph_keys, "dest", "next_stop", "step_length")

    def extend_paths(paths: DataFrame, _size_bytes: int) -> DataFrame:
        extended_paths = paths.join(next_hops, [*graph_keys, "dest"]).select(
            *graph_keys,
            "origin",
            col("next_stop").alias("dest"),
            (col("length") + col("step_length")).alias("length"),
            (col("legs") + 1).alias("legs"),
            "first_stop",
        )
        return extended_paths.filter(is_not_self_loop)

    direct_paths = valid_edges.withColumns({"legs": lit(1), "first_stop": col("dest")})
    return relax_until_converged(
        direct_paths,
        [*graph_keys, "origin", "dest"],
        ["length", "legs", "first_stop"],
        extend_paths,
    )


def connected_components(edges: DataFrame, graph_keys: Sequence[str] = ()) -> DataFrame:
    """Assign each ``node`` to its weakly connected ``component``, identified by the smallest node in it."""
    both_directions = array(
        struct(col("origin").alias("node"), col("dest").alias("neighbour")),
        struct(col("dest").alias("node"), col("origin").alias("neighbour")),
    )
    adjacency = broadcast_if_small(
        edges.select(*graph_keys, inline(both_directions)).distinct()
    )
    node_key = [*graph_keys, "node"]

    def propagate_labels(labels: DataFrame, _size_bytes: int) -> DataFrame:
        return labels.join(adjacency, node_key).select(
            *graph_keys, col("neighbour").alias("node"), "component"
        )

    seeds = adjacency.groupBy(*node_key).agg(
        F.min(least("node", "neighbour")).alias("component")
    )
    return relax_until_converged(seeds, node_key, ["component"], propagate_labels)


def page_rank(
    edges: DataFrame,
    graph_keys: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with a positive ``weight``.

    Each iteration is a join and a sum. Convergence is checked at every checkpoint, and a graph is excluded
    from further iterations once the total absolute change in its scores is within ``tolerance``.
    """
    node_key = [*graph_keys, "node"]
    edges = materialize(edges.select(*graph_keys, "origin", "dest", "weight"))
    endpoints = stack(
        lit(2), "origin", col("weight").cast("double"), "dest", lit(0.0)
    ).alias("node", "weight")
    nodes = (
        edges.select(*graph_keys, endpoints)
        .groupBy(*node_key)
        .agg(F.sum("weight").alias("outgoing"))
    )
    nodes = materialize(
        nodes.join(
            nodes.groupBy(*graph_keys).agg(count("*").alias("nodes")), list(graph_keys)
        )
    )
    transitions = _build_transitions(edges, nodes, graph_keys, damping)
    transitions, metrics = materialize_and_measure(
        transitions, size=F.sum(estimate_row_bytes(transitions))
    )
    transitions = with_join_hint(transitions, metrics["size"])
    num_partitions = (metrics["size"] or 0) // EDGE_BYTES_PER_TASK + 1

    state_key = [*graph_keys, "state"]
    score = col("score")
    scores = nodes.select(
        *graph_keys,
        _null_safe_key("node").alias("state"),
        (1 / col("nodes")).alias("score"),
    )
    converged = []
    while True:
        prev_scores = scores = scores.select(*state_key, score).coalesce(num_partitions)
        for _ in range(STEPS_PER_CHECKPOINT):
            contributions = scores.join(transitions, state_key).groupBy(
                *graph_keys, col("target").alias("state")
            )
            scores = contributions.agg(F.sum(col("share") * score).alias("score"))
        delta_terms = (
            scores.withColumn("change", score)
            .union(prev_scores.select(*state_key, lit(0.0), -score))
            .coalesce(num_partitions)
        )
        scores = materialize(
            delta_terms.groupBy(*state_key).agg(
                F.sum(score).alias("score"), F.sum("change").alias("change")
            )
        )
        exceeds_tolerance = (F.sum(F.abs("change")) > tolerance).alias("is_moving")
        graph_status, metrics = materialize_and_measure(
            scores.coalesce(num_partitions).groupBy(*graph_keys).agg(exceeds_tolerance),
            moving=count_if("is_moving"),
            all=count("*"),
        )
        if not metrics["moving"]:
            break
        if metrics["moving"] < metrics["all"]:
            converged.append(
                scores.join(
                    graph_status.filter("is_moving"), list(graph_keys), "left_anti"
                )
            )
            scores = scores.join(
                graph_status.filter("is_moving"), list(graph_keys), "left_semi"
            )

    ranks = (
        reduce(DataFrame.union, converged, scores)
        .select(*graph_keys, "state.node", score)
        .dropna(subset="node")
    )
    totals = ranks.groupBy(*graph_keys).agg(F.sum(score).alias("total"))
    return ranks.join(totals, list(graph_keys)).select(
        *node_key, (score / col("total")).alias("score")
    )


def _null_safe_key(node_col: str | None) -> Column:
    """Wrap a node in a struct to make a null-safe join key."""
    return struct((col(node_col) if node_col else lit(None)).alias("node"))


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, graph_keys: Sequence[str], damping: float
) -> DataFrame:
    """Compute the transition probability (``share``) from each ``state`` to each ``target``.

    Random jumps and all transitions from dangling nodes go through one teleport state per graph, the null
    node. This conserves the total score without summing it in every iteration and preserves the relative
    scores of real nodes. The teleport state has a self-loop with probability 0.5 to prevent oscillation.
    """
    teleport = _null_safe_key(None)
    out_weights = nodes.select(*graph_keys, col("node").alias("origin"), "outgoing")
    transition_dfs = [
        edges.join(out_weights, [*graph_keys, "origin"]).select(
            *graph_keys,
            _null_safe_key("origin"),
            _null_safe_key("dest"),
            damping * col("weight") / col("outgoing"),
        ),
        nodes.select(
            *graph_keys,
            _null_safe_key("node"),
            teleport,
            when(col("outgoing") > 0, 1 - damping).otherwise(1.0),
        ),
        nodes.select(*graph_keys, teleport, _null_safe_key("node"), 0.5 / col("nodes")),
        nodes.select(*graph_keys)
        .distinct()
        .select(*graph_keys, teleport, teleport, lit(0.5)),
    ]
    return reduce(
        DataFrame.union,
        (df.toDF(*graph_keys, "state", "target", "share") for df in transition_dfs),
    )
