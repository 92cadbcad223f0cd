"""Point-in-polygon lookup using ray casting, implemented as an equi-join and an aggregation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    lead,
    least,
    sequence,
    struct,
    when,
)

BANDS_PER_DEGREE = 8


def label_points(points: DataFrame, vertices: DataFrame, label_col: str) -> DataFrame:
    """Add ``label_col`` to distinct ``points`` from the polygon that contains their ``lon`` and ``lat``.

    Points in overlapping polygons get the minimum label, and points outside all polygons get null.
    Containment uses the even-odd rule: a point is inside if an eastward ray crosses an odd number of
    edges across all of a polygon's rings. Holes are therefore excluded, and western and southern
    borders are included. Edges are bucketed by latitude band, which serves as the join key.
    """
    lon, lat = col("lon"), col("lat")
    south, north = col("south"), col("north")
    crossing_lon = south["lon"] + (lat - south["lat"]) * (
        north["lon"] - south["lon"]
    ) / (north["lat"] - south["lat"])
    ray_crosses_edge = (
        (_latitude_band(lat) == col("band"))
        & (south["lat"] <= lat)
        & (lat < north["lat"])
        & (crossing_lon > lon)
    )
    return (
        points.join(_build_banded_edges(vertices, label_col), ray_crosses_edge, "left")
        .groupBy(*points.columns, "polygon_id", label_col)
        .agg(count("band").alias("crossings"))
        .groupBy(*points.columns)
        .agg(F.min(when(col("crossings") % 2 == 1, col(label_col))).alias(label_col))
    )


def _latitude_band(lat: Column) -> Column:
    return floor(lat * BANDS_PER_DEGREE)


def _build_banded_edges(vertices: DataFrame, label_col: str) -> DataFrame:
    """Return one row per non-horizontal edge and latitude band it spans.

    Edges are oriented south to north so that adjacent polygons round a shared border identically.
    """
    vertex = struct("lat", "lon")
    next_vertex = lead(vertex).over(
        Window.partitionBy("polygon_id", "ring_no").orderBy("vertex_no")
    )
    return (
        vertices.select(
            "polygon_id", label_col, vertex.alias("here"), next_vertex.alias("ahead")
        )
        .filter(col("here.lat") != col("ahead.lat"))
        .withColumns(
            {"south": least("here", "ahead"), "north": greatest("here", "ahead")}
        )
        .withColumn(
            "band",
            explode(
                sequence(
                    _latitude_band(col("south.lat")), _latitude_band(col("north.lat"))
                )
            ),
        )
    )
