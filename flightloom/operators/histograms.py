"""Compute exact quantiles of integer measures without collecting each group's rows.

Minutes and miles have low cardinality regardless of the number of flights. Counting by value allows
partial aggregation before the shuffle and reduces even the largest group to a few hundred rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def histogram(df: DataFrame, keys: Sequence[Column | str], value: Column) -> DataFrame:
    """Count each non-null value per group, returning ``(*keys, value, count)``."""
    return df.filter(value.isNotNull()).groupBy(*keys, value.alias("value")).count()


def with_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each value's cumulative count (``at_or_below``) and its group's ``total`` to a histogram."""
    window = Window.partitionBy(*keys)
    return counts.withColumns(
        {
            "at_or_below": F.sum("count").over(window.orderBy("value")),
            "total": F.sum("count").over(window),
        }
    )


def percentile(percent: int) -> Column:
    """Return the nearest-rank percentile as an aggregate over the output of :func:`with_cumulative_counts`."""
    meets_threshold = col("at_or_below") * 100 >= col("total") * percent
    return F.min(when(meets_threshold, col("value")))
