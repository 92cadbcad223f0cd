"""Input table schemas and their locations within a data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

TABLE_SUFFIX = ".parquet"

BATCH_BYTES_SETTING = "spark.flightloom.stream.batchBytes"
BATCH_BYTES_PER_CORE = 256 << 20


def is_table_path(path: str) -> bool:
    """Return whether a path refers to a Parquet table rather than raw files."""
    return path.rstrip("/").endswith(TABLE_SUFFIX)


def get_batch_limit_options(spark: SparkSession) -> dict[str, str]:
    """Return reader options that split a backlog into micro-batches, so a failure reprocesses only one batch."""
    default_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return {
        "maxBytesPerTrigger": spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes))
    }


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame in a form that lets the optimizer eliminate joins and unions with it."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .limit(0)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in fields))
    )


@dataclass(frozen=True)
class Table:
    """A Parquet file or folder called ``<name>.parquet`` inside a data folder."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}{TABLE_SUFFIX}"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the whole table."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str, **options: str) -> DataFrame:
        """Read the table as a file stream. ``options`` replace the defaults from :func:`get_batch_limit_options`."""
        # A streaming source path cannot be a single file, but it can be a glob that matches one.
        pattern = f"{data_dir}/{{{self.name}{TABLE_SUFFIX}}}"
        return (
            spark.readStream.schema(self.schema)
            .options(**(options or get_batch_limit_options(spark)))
            .parquet(pattern)
        )


# One row per report delivered by the publisher. A flight may be reported more than once.
ONTIME_REPORTS = Table(
    "ontime_reports",
    """report_id bigint, reported_at timestamp, fl_date date,
    unique_carrier string, airline_id string, carrier string, fl_num string,
    origin_airport_id string, origin_airport_seq_id string, origin_city_market_id string, origin string,
    dest_airport_id string, dest_airport_seq_id string, dest_city_market_id string, dest string,
    crs_dep_time string, dep_time string, dep_delay int, taxi_out int, wheels_off string,
    wheels_on string, taxi_in int, crs_arr_time string, arr_time string, arr_delay int,
    cancelled int, cancellation_code string, diverted int, distance int, tail_num string,
    crs_elapsed_time int, air_time int,
    carrier_delay int, weather_delay int, nas_delay int, security_delay int, late_aircraft_delay int""",
)

# The inbox: one row per downloaded ZIP archive.
FLIGHT_ARCHIVES = Table(
    "flight_archives", "archive_path string, modified_at timestamp, zip_bytes binary"
)

# One row per line of the landed files.
FLIGHT_LINES = Table(
    "flight_lines", "file_path string, line_no bigint, line_text string"
)

# A file listing of the landing zone.
LANDED_FILES = Table(
    "landed_files", "file_path string, size_bytes bigint, modified_at timestamp"
)

# One row per line of the airport file.
AIRPORT_LINES = Table("airport_lines", "line_no bigint, line_text string")

# Time zone boundaries, one row per vertex. Ring 0 is the exterior ring, and every ring is closed.
ZONE_VERTICES = Table(
    "zone_vertices",
    "polygon_id bigint, ring_no int, vertex_no int, tz string, lon double, lat double",
)

# Live departure and arrival messages. A redelivered message is an exact duplicate row.
EVENT_FEED = Table(
    "event_feed",
    """message_id bigint, received_at timestamp, event string, notify_time timestamp,
    fl_date date, unique_carrier string, fl_num string, origin string, dest string,
    crs_dep_time timestamp, dep_time timestamp, dep_delay double, taxi_out double, wheels_off timestamp,
    wheels_on timestamp, taxi_in double, crs_arr_time timestamp, arr_time timestamp, arr_delay double,
    cancelled string, diverted string, distance double""",
)

ALL_TABLES = (
    ONTIME_REPORTS,
    FLIGHT_ARCHIVES,
    FLIGHT_LINES,
    LANDED_FILES,
    AIRPORT_LINES,
    ZONE_VERTICES,
    EVENT_FEED,
)
