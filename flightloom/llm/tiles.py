"""Split buckets of any size into bounded tiles for pairwise comparison, without materializing a row per pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from flightloom.operators.partitioning import (
    broadcast_if_small,
    get_fixed_partition_count,
)


def replicate_to_tiles(
    members: DataFrame, id_col: str, tile_side: int, weight: Column | int = 1
) -> DataFrame:
    """Replicate members so that each probe-target pair in a ``bucket`` appears in exactly one ``tile``.

    ``is_probe`` and ``is_target`` flag a member's roles, and both may be true. In the output they apply to
    the tile. Members are assigned by the hash of ``id_col``, so a tile's probes and its targets each have a total
    ``weight`` of at most roughly ``tile_side``. Buckets with no pair to compare produce no tiles.
    """

    def count_splits(role_col: str) -> Column:
        return least(
            count_if(role_col), ceil(F.sum(when(col(role_col), weight)) / tile_side)
        )

    grid_sizes = (
        members.groupBy("bucket")
        .agg(F.count("*"), count_splits("is_probe"), count_splits("is_target"))
        .toDF("bucket", "members", "tile_rows", "tile_columns")
        .filter((col("members") > 1) & (least("tile_rows", "tile_columns") > 0))
    )
    row, column = (
        pmod(xxhash64(id_col), count_col) for count_col in ("tile_rows", "tile_columns")
    )

    def build_cell_ids(
        role_col: str, start: Column, count: Column, step: Column
    ) -> Column:
        return when(
            col(role_col), sequence(start, start + (count - 1) * step, step)
        ).otherwise(array())

    width = col("tile_columns")
    probe_cells = build_cell_ids("is_probe", row * width, width, lit(1))
    target_cells = build_cell_ids("is_target", column, col("tile_rows"), width)
    replicated = members.join(
        broadcast_if_small(grid_sizes.drop("members")), "bucket"
    ).withColumn("cell", explode(array_union(probe_cells, target_cells)))
    tile_exprs = {
        "tile": struct("bucket", "cell"),
        "is_probe": col("is_probe") & (floor(col("cell") / width) == row),
        "is_target": col("is_target") & (col("cell") % width == column),
    }
    return replicated.withColumns(tile_exprs).select(
        "tile", *members.drop("bucket").columns
    )


def group_by_tile(df: DataFrame) -> DataFrame:
    """Collect each tile's ``members`` into one row. Tiles are small but expensive, so partitions are not coalesced."""
    repartitioned = df.repartition(get_fixed_partition_count(df.sparkSession), "tile")
    return repartitioned.groupBy("tile").agg(
        collect_list(struct(*df.drop("tile").columns)).alias("members")
    )
