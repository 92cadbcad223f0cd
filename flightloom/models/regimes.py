"""Cluster airport-days into operating regimes with k-means, ordered from least to most delayed."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    struct,
)

from flightloom.workspace import materialize_and_measure

MEASURES = ("dep_delay", "taxi_out", "arr_delay")
FEATURE_COLUMNS = tuple(f"mean_{name}" for name in MEASURES)
CONVERGENCE_TOLERANCE_MINUTES = 0.1


def cluster_airport_days(
    flights: DataFrame, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return daily mean delays and taxi time per origin, with a ``regime`` numbered by ascending arrival delay."""
    daily, metrics = materialize_and_measure(
        flights.dropna(subset=list(MEASURES))
        .groupBy("origin", "fl_date")
        .agg(
            *(
                avg(measure).alias(name)
                for measure, name in zip(MEASURES, FEATURE_COLUMNS)
            )
        ),
        days_differ=F.min(array(*FEATURE_COLUMNS)) != F.max(array(*FEATURE_COLUMNS)),
    )
    if not metrics["days_differ"]:
        return daily.withColumn("regime", lit(0))
    estimator = KMeans(
        k=n_clusters, seed=seed, maxIter=100, tol=CONVERGENCE_TOLERANCE_MINUTES
    )
    model = estimator.fit(
        daily.select(array_to_vector(array(*FEATURE_COLUMNS)).alias("features"))
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while True:
        clusters = _summarize_clusters(daily, centroids)
        farthest = max(cluster.farthest for cluster in clusters)
        if len(clusters) >= n_clusters or not farthest.distance:
            break
        # K-means can produce an empty cluster. Reseed it with the point farthest from its assigned centroid.
        centroids = [
            *(centroids[cluster.centre] for cluster in clusters),
            farthest.point,
        ]
    ranked = [
        cluster.centre
        for cluster in sorted(
            clusters, key=lambda cluster: (cluster.arr_delay, cluster.centre)
        )
    ]
    regime = array_position(lit(ranked), _nearest_centroid(centroids)["centre"]) - 1
    return daily.withColumn("regime", regime.cast("int"))


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return a struct with the squared ``distance`` to the nearest centroid and its index (``centre``)."""
    candidates = [
        struct(
            sum(
                F.pow(col(name) - value, 2)
                for name, value in zip(FEATURE_COLUMNS, centroid)
            ).alias("distance"),
            lit(index).alias("centre"),
        )
        for index, centroid in enumerate(centroids)
    ]
    return array_min(array(*candidates))


def _summarize_clusters(daily: DataFrame, centroids: Sequence[Sequence[float]]) -> list:
    """Collect each non-empty cluster's mean arrival delay and the point farthest from its centroid."""
    return (
        daily.withColumn("nearest", _nearest_centroid(centroids))
        .groupBy("nearest.centre")
        .agg(
            avg("mean_arr_delay").alias("arr_delay"),
            F.max(
                struct("nearest.distance", array(*FEATURE_COLUMNS).alias("point"))
            ).alias("farthest"),
        )
        .collect()
    )
