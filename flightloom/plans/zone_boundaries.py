"""Convert GeoJSON time zone boundaries to the vertex table used by event generation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    flatten,
    forall,
    format_string,
    from_json,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
    split,
    try_element_at,
    when,
    xxhash64,
)

from flightloom.functions.zones import zone_names
from flightloom.sinks.staging import staged
from flightloom.sources.files import input_file_path
from flightloom.sources.tables import ZONE_VERTICES
from flightloom.workspace import materialize

# Coordinates are first read as a JSON string, because their nesting depth depends on the geometry type.
FEATURE_COLLECTION_SCHEMA = """features array<struct<
    properties: map<string, string>, geometry: struct<type: string, coordinates: string>>>"""
MULTIPOLYGON_SCHEMA = "array<array<array<array<double>>>>"
PROBLEMS_FOLDER = "problems"


def load_boundaries(
    spark: SparkSession,
    geojson_files: str,
    output_folder: str,
    zone_property: str = "tzid",
) -> tuple[DataFrame, DataFrame]:
    """Overwrite ``zone_vertices.parquet`` and ``problems`` in the output folder, and read both back.

    Each file is a FeatureCollection, compact or pretty-printed. Every position of a Polygon or MultiPolygon
    becomes a vertex, unchanged and in order. Input that would put airports in the wrong time zone is
    excluded and reported as ``unreadable_file``, ``other_geometry``, ``unknown_zone``,
    ``bad_coordinates`` or ``unclosed_ring``.
    """
    polygons = materialize(_read_polygons(spark, geojson_files, zone_property))
    vertices = (
        polygons.filter(col("problem").isNull())
        .select("*", posexplode("rings").alias("ring_no", "ring"))
        .select("*", posexplode("ring").alias("vertex_no", "position"))
        .select(
            xxhash64("file_path", "feature_no", "polygon_no").alias("polygon_id"),
            "ring_no",
            "vertex_no",
            "tz",
            col("position")[0].alias("lon"),
            col("position")[1].alias("lat"),
            "polygon_no",
        )
    )
    with staged(spark, output_folder) as staging:
        vertices.write.parquet(ZONE_VERTICES.path(staging))
        polygons.filter(col("problem").isNotNull()).drop("rings").write.parquet(
            f"{staging}/{PROBLEMS_FOLDER}"
        )
    problems = spark.read.parquet(f"{output_folder}/{PROBLEMS_FOLDER}")
    return spark.read.parquet(ZONE_VERTICES.path(output_folder)), problems


def _read_polygons(
    spark: SparkSession, geojson_files: str, zone_property: str
) -> DataFrame:
    """Return one row per polygon, or per file or feature with none. Multiline JSON files are not splittable."""
    files = (
        spark.read.schema(FEATURE_COLLECTION_SCHEMA)
        .option("multiLine", "true")
        .json(geojson_files)
    )
    features = (
        files.filter(col("features").isNull() | (size("features") > 0))
        .select(
            input_file_path(),
            posexplode_outer("features").alias("feature_no", "feature"),
        )
        .hint("rebalance")
    )
    geom_type = col("feature.geometry.type")
    coordinates = col("feature.geometry.coordinates")
    multipolygon_json = when(geom_type == "MultiPolygon", coordinates).when(
        geom_type == "Polygon", format_string("[%s]", coordinates)
    )
    known_zones = split(lit(",".join(zone_names(spark))), ",")
    has_coordinates = forall(
        flatten("rings"),
        lambda position: (get(position, 0) + get(position, 1)).isNotNull(),
    )
    is_closed = forall(
        "rings", lambda ring: get(ring, 0) == try_element_at(ring, lit(-1))
    )
    checks = {
        "unreadable_file": col("feature_no").isNotNull(),
        "other_geometry": geom_type.isin("Polygon", "MultiPolygon"),
        "unknown_zone": array_contains(known_zones, col("tz")),
        "bad_coordinates": has_coordinates,
        "unclosed_ring": is_closed,
    }
    problem = coalesce(
        *(when(~is_valid.eqNullSafe(True), name) for name, is_valid in checks.items())
    )
    return (
        features.withColumn("tz", col("feature.properties")[zone_property])
        .select(
            "*",
            posexplode_outer(from_json(multipolygon_json, MULTIPOLYGON_SCHEMA)).alias(
                "polygon_no", "rings"
            ),
        )
        .select(
            "file_path",
            "feature_no",
            "polygon_no",
            "tz",
            problem.alias("problem"),
            "rings",
        )
    )
