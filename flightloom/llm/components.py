"""Connected components for large graphs with numeric node ids, in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from flightloom.operators.partitioning import (
    get_fixed_partition_count,
    with_join_hint,
    estimate_row_bytes,
)
from flightloom.workspace import materialize_table_with_metrics

BYTES_PER_TASK = 64 << 20


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` in the edge list with its ``root``, the smallest node id in its component.

    ``input_edges`` has columns ``left`` and ``right``. In each iteration, a node takes its smallest neighbor as its
    parent. The parent edge is redirected to the grandparent (pointer jumping), and all other edges to their endpoints'
    parents, until only star graphs remain. The edge count never grows, and adjacency lists are never collected.
    """
    edges = input_edges.withColumn("moved", lit(True))
    num_partitions = get_fixed_partition_count(input_edges.sparkSession)
    while True:
        edges = (
            edges.filter(col("left") != col("right"))
            .groupBy(
                greatest("left", "right").alias("high"),
                least("left", "right").alias("low"),
            )
            .agg(bool_or("moved").alias("moved"))
            .coalesce(num_partitions)
        )
        edges, metrics = materialize_table_with_metrics(
            edges,
            "links",
            moved=count_if("moved"),
            size=F.sum(estimate_row_bytes(edges)),
        )
        if not metrics["moved"]:
            return with_join_hint(
                edges.select(col("high").alias("node"), col("low").alias("root")),
                metrics["size"],
            )
        num_partitions = max(
            input_edges.sparkSession.sparkContext.defaultParallelism,
            metrics["size"] // BYTES_PER_TASK,
        )
        parents = with_join_hint(
            edges.groupBy("high").agg(F.min("low")).coalesce(num_partitions),
            metrics["size"],
        )
        edges_with_parents = edges.join(
            parents.toDF("high", "high_parent"), "high", "left"
        ).join(parents.toDF("low", "low_parent"), "low", "left")
        is_parent_edge = col("low") == col("high_parent")
        edges = edges_with_parents.select(
            when(is_parent_edge, col("high"))
            .otherwise(col("high_parent"))
            .alias("left"),
            coalesce("low_parent", "low").alias("right"),
            (~is_parent_edge | col("low_parent").isNotNull()).alias("moved"),
        )
