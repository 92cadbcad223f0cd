"""Non-null model features that are available at gate departure."""

from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, substring, when

from flightloom.functions.clocks import is_clock
from flightloom.operators.histograms import (
    with_cumulative_counts,
    histogram,
    percentile,
)
from flightloom.operators.partitioning import broadcast_if_small

UNKNOWN_HOUR = -1
ROUTE_KEY = ["origin", "dest"]

# Fallback used only when neither the flight nor its route has a distance.
TYPICAL_MILES = 700
# Maximum relative deviation from the route median for a distance to be considered valid.
ROUTE_TOLERANCE = 0.25


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``."""
    return greatest(least(value, lit(high)), lit(low))


def departure_hour() -> Column:
    """Return the local hour of the scheduled departure, falling back to the actual departure."""
    hours = (
        when(is_clock(col(name)), substring(name, 1, 2).cast("int") % 24)
        for name in ("crs_dep_time", "dep_time")
    )
    return coalesce(*hours, lit(UNKNOWN_HOUR))


def get_route_median_miles(flights: DataFrame) -> DataFrame:
    """Return a lookup table of the median positive distance per route, as ``usual_miles``."""
    counts = histogram(flights.filter(col("distance") > 0), ROUTE_KEY, col("distance"))
    return broadcast_if_small(
        with_cumulative_counts(counts, ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(percentile(50).alias("usual_miles"))
    )


def with_corrected_miles(flights: DataFrame, routes: DataFrame) -> DataFrame:
    """Add ``miles``: the uncapped flight distance, replaced by the route median if missing or out of tolerance."""
    distance = when(col("distance") > 0, col("distance"))
    median = col("usual_miles")
    valid_distance = when(
        F.abs(distance - median) <= ROUTE_TOLERANCE * median, distance
    )
    miles = coalesce(valid_distance, median, distance, lit(TYPICAL_MILES))
    return flights.join(routes, ROUTE_KEY, "left").select(
        *flights.columns, miles.alias("miles")
    )


@dataclass(frozen=True)
class RouteModel:
    """A fitted model and the :func:`get_route_median_miles` lookup table built from its training data."""

    fitted: Model
    routes: DataFrame

    def save(self, path: str) -> None:
        """Save the model and route table, overwriting any output left by an interrupted save."""
        self.fitted.write().overwrite().save(f"{path}/fitted")
        self.routes.write.mode("overwrite").parquet(f"{path}/routes")

    @classmethod
    def load(cls, spark: SparkSession, path: str, model_cls: type) -> "RouteModel":
        """Load a saved model of type ``model_cls`` and its route table."""
        return cls(
            model_cls.load(f"{path}/fitted"),
            broadcast_if_small(spark.read.parquet(f"{path}/routes")),
        )
