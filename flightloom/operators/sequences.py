"""Skew-tolerant row numbers and lag/lead values for sequences that may be too large for one task.

A window function sorts each key in a single task, which fails when one aircraft or airport holds
a large share of the rows, or when there is no partition key. In those cases rows are split into
evenly sized sort-key ranges (slices), and the window runs within each slice. Only a slice's first
and last keys can span other slices, so two summary rows per slice are enough to merge the results.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    get,
    last,
    lead,
    lit,
    max_by,
    min_by,
    ntile,
    row_number,
    sort_array,
    struct,
    when,
)

from flightloom.operators.partitioning import get_fixed_partition_count
from flightloom.workspace import materialize, materialize_and_measure

# Enough samples to distinguish a key that fills a slice from one that fills half of it.
SAMPLES_PER_SLICE = 200
ROWS_PER_SLICE = 2_000_000


def with_sequence_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    previous: Column | None = None,
    following: Column | None = None,
    slices: int | None = None,
    from_table: bool = False,
) -> DataFrame:
    """Add ``position``, ``previous`` and ``following`` columns. ``order_by`` must be unique within each key.

    - ``position`` is the 1-based row number within the key.
    - ``previous`` is the last non-null value of that expression among the key's earlier rows.
    - ``following`` is the value of that expression in the key's next row.

    Null keys are grouped like any other value. By default, ``slices`` scales with the row count.

    The input is checkpointed first to avoid recomputation. Set ``from_table`` if it is read directly from a
    table: rescanning the keys is then cheaper, so it is checkpointed only if slicing is needed.
    """
    null_placeholder = lit(None).cast("boolean")
    value_exprs = {
        "previous": null_placeholder if previous is None else previous,
        "following": null_placeholder if following is None else following,
    }
    if from_table:
        n_rows = rows.count()
    else:
        rows, metrics = materialize_and_measure(rows, rows=count("*"))
        n_rows = metrics["rows"]
    slices = slices or get_slice_count(rows.sparkSession, n_rows)
    if keys and not _has_hot_key(rows, keys, n_rows / slices):
        sequenced = _sequence_within_groups(
            rows.withColumns(value_exprs), keys, order_by
        )
    else:
        sliced = _assign_slices(
            materialize(rows) if from_table else rows,
            struct(*keys, *order_by),
            slices,
            n_rows,
        )
        sequenced = _sequence_across_slices(
            sliced.withColumns(value_exprs), keys, order_by, slices
        )
    return sequenced.select(
        *rows.columns, col("position").cast("bigint"), "previous", "next_row.following"
    )


def get_slice_count(spark: SparkSession, n_rows: int) -> int:
    """Return the slice count: one per shuffle partition, or more if needed to stay within ``ROWS_PER_SLICE``."""
    return max(get_fixed_partition_count(spark), math.ceil(n_rows / ROWS_PER_SLICE))


def _has_hot_key(rows: DataFrame, keys: Sequence[str], rows_per_slice: float) -> bool:
    """Estimate from a sample whether any key has more rows than fit in one slice.

    The estimate only selects the strategy; both strategies give exact results.
    """
    fraction = SAMPLES_PER_SLICE / max(rows_per_slice, SAMPLES_PER_SLICE)
    key_counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return not key_counts.filter(col("count") > fraction * rows_per_slice).isEmpty()


def _assign_slices(
    materialized: DataFrame, sort_key: Column, slices: int, n_rows: int
) -> DataFrame:
    """Assign each row a ``slice`` by binary search over sampled range boundaries.

    Unlike range partitioning, this needs no shuffle and is deterministic across reads.
    """
    sample = materialized.sample(
        min(SAMPLES_PER_SLICE * slices / max(n_rows, 1), 1.0), seed=0
    ).select(sort_key.alias("place"))
    tiles = sample.withColumn(
        "tile", ntile(slices).over(Window.orderBy("place"))
    ).filter(col("tile") < slices)
    tiles = tiles.groupBy("tile").agg(F.max("place").alias("end"))
    upper_bounds = materialize(tiles.agg(sort_array(collect_list("end")))).scalar()
    sliced = materialized.withColumn("slice", lit(0))
    for bit in reversed(range((slices - 1).bit_length())):
        candidate_slice = col("slice") + (1 << bit)
        exceeds_bound = get(upper_bounds, candidate_slice - 1) < sort_key
        sliced = sliced.withColumn(
            "slice", when(exceeds_bound, candidate_slice).otherwise(col("slice"))
        )
    return sliced


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sequence_within_groups(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return rows.withColumns(
        {
            "position": row_number().over(window),
            "previous": last("previous", ignorenulls=True).over(
                _preceding_rows(window)
            ),
            "next_row": lead(struct("following")).over(window),
        }
    )


def _sequence_across_slices(
    sliced: DataFrame, keys: Sequence[str], order_by: Sequence[str], slices: int
) -> DataFrame:
    group_cols = ["slice", *keys]
    per_slice = _sequence_within_groups(
        sliced.repartitionById(slices, "slice"), group_cols, order_by
    )
    boundary_context = (
        _get_slice_boundary_context(sliced, keys, order_by)
        .withColumn("slice_key", struct(*group_cols))
        .drop(*group_cols)
    )
    return per_slice.join(
        broadcast(boundary_context), struct(*group_cols) == col("slice_key"), "left"
    ).withColumns(
        {
            "position": coalesce("rows_before", lit(0)) + col("position"),
            "previous": coalesce("previous", "value_before"),
            "next_row": coalesce("next_row", "row_after"),
        }
    )


def _get_slice_boundary_context(
    sliced: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row offset, previous value and next row that each slice's boundary keys have in other slices.

    The result has at most two rows per slice.
    """
    if keys:
        key = struct(*keys)
        boundary_keys = sliced.groupBy("slice").agg(
            array(F.min(key), F.max(key)).alias("edge_keys")
        )
        sliced = sliced.join(broadcast(boundary_keys), "slice").filter(
            array_contains("edge_keys", key)
        )
    sort_key = struct(*order_by)
    summaries = sliced.groupBy("slice", *keys).agg(
        count("*").alias("rows"),
        max_by("previous", when(col("previous").isNotNull(), sort_key)).alias(
            "last_value"
        ),
        min_by(struct("following"), sort_key).alias("first_row"),
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy("slice")
    return summaries.select(
        "slice",
        *keys,
        F.sum("rows").over(_preceding_rows(cross_slice_window)).alias("rows_before"),
        last("last_value", ignorenulls=True)
        .over(_preceding_rows(cross_slice_window))
        .alias("value_before"),
        lead("first_row").over(cross_slice_window).alias("row_after"),
    )
