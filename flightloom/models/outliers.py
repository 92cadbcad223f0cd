"""Detect per-route outliers that are likely to be reporting errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    explode,
    floor,
    greatest,
    length,
    lit,
    log,
    stack,
    struct,
    when,
)

from flightloom.layout import FLIGHT_KEY
from flightloom.models.features import get_route_median_miles, with_corrected_miles
from flightloom.operators.histograms import (
    with_cumulative_counts,
    histogram,
    percentile,
)
from flightloom.operators.partitioning import broadcast_if_small
from flightloom.workspace import materialize

# Minimum spread for each measure, in minutes or miles. Without it, any deviation would
# be flagged on a route with near-zero variance.
MIN_SPREAD = {"air_time": 5, "taxi_out": 8, "taxi_in": 6, "distance": 2}

# The interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349

# Width ratio between consecutive log-scale buckets of distance or air time.
BAND_RATIO = 1.25


def detect_route_outliers(
    flights: DataFrame, min_score: float = 6, min_flights: int = 8
) -> DataFrame:
    """Return one row per flight and measure whose ``value`` is invalid or far from the median (``typical``).

    ``score`` is a robust z-score based on the median and IQR, because the outliers themselves would skew
    a mean. Non-positive values are flagged as ``impossible``. Others are flagged as ``too_low`` or
    ``too_high`` when the absolute score is at least ``min_score``.

    Every value is scored against a peer group, named in ``basis``: its ``route`` if that has at least
    ``min_flights`` values, then ``similar`` flights, then ``all`` flights. Similar flights share an
    airport for taxi times, a distance bucket for air time, or an air time bucket for distance.
    """
    value, measure = col("value"), col("measure")
    id_cols = ["report_id", *FLIGHT_KEY, "dest"]
    flights = materialize(flights.select(*id_cols, *MIN_SPREAD))
    fallback_keys = {
        "air_time": _log_bucket("miles"),
        "taxi_out": col("origin"),
        "taxi_in": col("dest"),
        "distance": _log_bucket("air_time"),
    }
    stack_args = [
        arg
        for name, spread in MIN_SPREAD.items()
        for arg in (lit(name), name, fallback_keys[name], lit(spread))
    ]
    unpivot_expr = stack(lit(len(fallback_keys)), *stack_args).alias(
        "measure", "value", "pool", "least_spread"
    )
    values = (
        with_corrected_miles(flights, get_route_median_miles(flights))
        .select(*id_cols, unpivot_expr)
        .filter(value.isNotNull())
    )
    route = concat_ws(",", length("origin"), "origin", "dest")
    peer_keys = {"route": route, "similar": col("pool"), "all": lit("")}

    group_cols = ["measure", "least_spread", "basis", "peers"]
    peer_groups = explode(
        create_map(
            *(arg for basis, key in peer_keys.items() for arg in (lit(basis), key))
        )
    )
    counts = histogram(
        values.filter(value > 0).select("*", peer_groups.alias("basis", "peers")),
        group_cols,
        value,
    )
    peer_stats = broadcast_if_small(
        with_cumulative_counts(counts, group_cols)
        .filter((col("total") >= min_flights) | (col("basis") == "all"))
        .groupBy(*group_cols)
        .agg(
            percentile(50).alias("typical"),
            ((percentile(75) - percentile(25)) / IQR_PER_STDDEV).alias("spread"),
        )
        .withColumn("spread", greatest("spread", "least_spread"))
    )
    for basis, key in peer_keys.items():
        stats_struct = struct("basis", "typical", "spread").alias(f"{basis}_norm")
        basis_stats = peer_stats.filter(col("basis") == basis).select(
            measure, "peers", stats_struct
        )
        values = values.withColumn("peers", key).join(
            basis_stats, ["measure", "peers"], "left"
        )

    score = (value.cast("double") - col("norm.typical")) / col("norm.spread")
    finding = (
        when(value <= 0, "impossible")
        .when(score >= min_score, "too_high")
        .when(score <= -min_score, "too_low")
    )
    return (
        values.withColumn("norm", coalesce(*(f"{basis}_norm" for basis in peer_keys)))
        .select(
            *id_cols,
            measure,
            value,
            "norm.typical",
            score.alias("score"),
            finding.alias("finding"),
            "norm.basis",
        )
        .filter(col("finding").isNotNull())
    )


def _log_bucket(col_name: str) -> Column:
    return floor(log(BAND_RATIO, col_name)).cast("string")
