"""Time-range aggregations that avoid range joins and single-task sorts of an entire key.

Each operator buckets time into blocks and partitions by key and block, working on rows that are
pre-aggregated by timestamp. Cost scales with the number of distinct timestamps, and a hot key, such
as a hub with a third of all flights, is distributed over as many tasks as it has blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    call_function,
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from flightloom.functions.instants import HOUR, whole_units


def trailing_totals(
    points: DataFrame, keys: Sequence[str], time: str, span: int, totals: dict[str, str]
) -> DataFrame:
    """Add rolling sums over ``[time - span, time)`` to ``points``, which must have one row per key and time.

    ``totals`` maps each output column to the input column to sum. The sum of an empty window is null.
    """
    return _compute_rolling_totals(
        points, keys, time, span, totals, anchored_in_later_block=True
    )


def leading_totals(
    points: DataFrame, keys: Sequence[str], time: str, span: int, totals: dict[str, str]
) -> DataFrame:
    """Like :func:`trailing_totals`, but over ``[time, time + span)``."""
    return _compute_rolling_totals(
        points, keys, time, span, totals, anchored_in_later_block=False
    )


def _compute_rolling_totals(
    points: DataFrame,
    keys: Sequence[str],
    time: str,
    span: int,
    totals: dict[str, str],
    anchored_in_later_block: bool,
) -> DataFrame:
    """Compute rolling sums over pairs of adjacent time blocks.

    Blocks have length ``span``, so every window is a suffix of one block plus a prefix of the next.
    """
    is_later = col("is_later")
    pair_window = Window.partitionBy(*keys, "block_pair")
    suffix_window = pair_window.orderBy(desc("offset")).rangeBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = pair_window.orderBy("offset").rangeBetween(
        Window.unboundedPreceding, -1
    )

    def sum_over_span(column: str) -> Column:
        suffix_sum = F.sum(when(~is_later, col(column))).over(suffix_window)
        prefix_sum = F.sum(when(is_later, col(column))).over(prefix_window)
        return coalesce(suffix_sum + prefix_sum, suffix_sum, prefix_sum)

    return (
        _assign_block_pairs(points, col(time), span)
        .withColumns({name: sum_over_span(column) for name, column in totals.items()})
        .filter(is_later == anchored_in_later_block)
        .select(*points.columns, *totals)
    )


def _explode_pair_sides(df: DataFrame) -> DataFrame:
    return df.withColumn("is_later", explode(lit([False, True])))


def _assign_block_pairs(df: DataFrame, time: Column, span: int) -> DataFrame:
    """Replicate each row into both pairs of adjacent blocks that contain it, and add its ``offset`` in its block."""
    micros = unix_micros(time)
    return _explode_pair_sides(df).withColumns(
        {
            "block_pair": whole_units(micros, span) - col("is_later").cast("int"),
            "offset": pmod(micros, lit(span)),
        }
    )


def count_open_intervals(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Count the concurrent ``[start_col, end_col)`` intervals per key at each timestamp where the count changes.

    Intervals are split at UTC hour boundaries so that a sweep line can process each hour independently.
    Returns the keys, ``hour_start``, ``instant``, the number of segments ``opened`` and ``closed`` at that
    instant, and ``level``, the count just after it. Empty intervals and those with a null endpoint are ignored.
    """
    start_micros = unix_micros(col(start_col))
    end_micros = unix_micros(col(end_col))
    hour = col("hour")
    open_event = struct(
        greatest(start_micros, hour * HOUR).alias("micros"), lit(True).alias("opens")
    )
    close_event = struct(
        least(end_micros, (hour + 1) * HOUR).alias("micros"), lit(False).alias("opens")
    )
    running_window = Window.partitionBy(*keys, "hour_start").orderBy("instant")
    return (
        intervals.filter(col(start_col) < col(end_col))
        .withColumn(
            "hour",
            explode(
                sequence(
                    whole_units(start_micros, HOUR), whole_units(end_micros - 1, HOUR)
                )
            ),
        )
        .select(*keys, "hour", inline(array(open_event, close_event)))
        .withColumns(
            {
                "hour_start": timestamp_micros(hour * HOUR),
                "instant": timestamp_micros("micros"),
            }
        )
        .groupBy(*keys, "hour_start", "instant")
        .agg(count_if("opens").alias("opened"), count_if(~col("opens")).alias("closed"))
        .withColumn("level", F.sum(col("opened") - col("closed")).over(running_window))
    )


def count_points_in_span(
    probes: DataFrame, points: DataFrame, keys: Sequence[str], span: int
) -> DataFrame:
    """Compute weighted counts of the points in each probe's time range, in total and below its ``mark``.

    Both inputs have the ``keys``, a ``time`` timestamp and an orderable ``mark``. Points also have a
    ``weight``. A point counts towards ``in_span`` if its time is within the probe's ``[time, time + span)``,
    and towards ``below_mark`` if its mark is also strictly less than the probe's. The result has multiple
    rows per probe, with the probe's other columns and partial sums that the caller must aggregate.

    A time range is a suffix of one block plus a prefix of the next. Reversing the suffix's order makes
    both a prefix of their block's ranks. As in a Fenwick tree, a prefix decomposes into one aligned range
    per set bit of its length. Each row is therefore replicated into O(log n) ranges, and a running sum
    ordered by mark within each range gives the partial sums.
    """
    micros = unix_micros("time")
    is_point = col("is_point")
    is_later = col("is_later")
    offset = col("offset")
    bucketed_points = _assign_block_pairs(points, col("time"), span).withColumn(
        "is_point", lit(True)
    )
    bucketed_probes = _explode_pair_sides(probes).withColumns(
        {
            "block_pair": whole_units(micros, span),
            "offset": pmod(micros, lit(span)),
            "is_point": lit(False),
        }
    )
    sort_offset = when(is_later, offset).when(is_point, -offset).otherwise(1 - offset)
    block_window = Window.partitionBy(*keys, "block_pair", "is_later")
    ranked = (
        bucketed_probes.unionByName(bucketed_points, allowMissingColumns=True)
        .withColumn("rank", dense_rank().over(block_window.orderBy(sort_offset)) - 1)
        .withColumn(
            "longest_prefix", F.max(when(~is_point, col("rank"))).over(block_window)
        )
        .filter(col("rank") <= col("longest_prefix"))
    )
    range_rows = (
        ranked.withColumn(
            "bit", explode(sequence(lit(0), length(F.bin("longest_prefix")) - 1))
        )
        .filter((bit_get("rank", "bit") == 0) == is_point)
        .withColumn("range", call_function("shiftright", col("rank"), col("bit") + 1))
    )
    mark_window = Window.partitionBy(
        *keys, "block_pair", "is_later", "bit", "range"
    ).orderBy("mark", "is_point")
    weight_sum = F.sum(coalesce("weight", lit(0)))
    return (
        range_rows.withColumns(
            {
                "in_span": weight_sum.over(
                    mark_window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
                "below_mark": weight_sum.over(
                    mark_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            }
        )
        .filter(~is_point & (col("in_span") > 0))
        .select(*probes.drop("time", "mark").columns, "in_span", "below_mark")
    )
