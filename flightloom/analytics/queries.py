"""Entry points that run the analytics reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flightloom.analytics import (
    network,
    operations,
    punctuality,
    restatements,
    sketches,
    traffic,
)
from flightloom.operators.latest import get_latest_arrivals
from flightloom.plans.inputs import load_current_events, current_flights
from flightloom.sinks.tables import write_new_table
from flightloom.sources.tables import EVENT_FEED, ONTIME_REPORTS
from flightloom.workspace import make_unique_path


def punctuality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize on-time performance by carrier and month, with totals."""
    return punctuality.summarize_carrier_punctuality(current_flights(spark, data_dir))


def punctuality_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's monthly on-time metrics as of each scheduled run."""
    return restatements.compute_metrics_as_of_runs(ONTIME_REPORTS.read(spark, data_dir))


def airport_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distribution of departure delays at each airport."""
    return punctuality.compute_departure_delay_distribution(
        current_flights(spark, data_dir)
    )


def delay_cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each carrier's monthly delay minutes by cause."""
    return punctuality.compute_delay_cause_shares(current_flights(spark, data_dir))


def cancellations_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly cancellations at each airport, with one column per reason."""
    return punctuality.count_cancellations(current_flights(spark, data_dir))


def delay_threshold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well each departure delay threshold predicts a late arrival."""
    return punctuality.evaluate_delay_thresholds(current_flights(spark, data_dir))


def delay_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each airport's departure delays by local weekday and hour."""
    return punctuality.summarize_by_weekday_and_hour(current_flights(spark, data_dir))


def rolling_airport_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 7-day and 28-day rolling mean departure delay per airport and date."""
    return punctuality.compute_rolling_delay(current_flights(spark, data_dir))


def disruption_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive disrupted days at each airport."""
    return punctuality.find_disruption_streaks(current_flights(spark, data_dir))


def chronically_late_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scheduled flights that are late or cancelled more than half the time."""
    return punctuality.find_chronically_late_flights(current_flights(spark, data_dir))


def top_market_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten busiest city market pairs per month and the top carrier for each."""
    return traffic.find_busiest_markets(current_flights(spark, data_dir))


def route_changes_year_on_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each carrier's routes as opened, dropped or continued year over year."""
    return traffic.compare_routes_year_over_year(current_flights(spark, data_dir))


def airport_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute window per airport and month."""
    return traffic.find_peak_hours(load_current_events(spark, data_dir))


def airborne_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airborne flights per carrier and hour."""
    return traffic.summarize_airborne_flights(
        get_latest_arrivals(EVENT_FEED.read(spark, data_dir))
    )


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each aircraft's ground time between consecutive flights."""
    return operations.compute_turnarounds(load_current_events(spark, data_dir))


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace how an arrival delay propagates to the aircraft's later flights that day."""
    return operations.find_delay_chains(current_flights(spark, data_dir))


def taxi_queue_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other flights taxiing out when each flight left the gate."""
    return operations.compute_taxi_queue_lengths(
        get_latest_arrivals(EVENT_FEED.read(spark, data_dir))
    )


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each carrier's scheduled connections per airport and those missed due to delays."""
    return operations.count_missed_connections(
        get_latest_arrivals(EVENT_FEED.read(spark, data_dir))
    )


def conditions_at_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time origin and destination conditions for each departure."""
    return operations.compute_departure_conditions(EVENT_FEED.read(spark, data_dir))


def airport_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the monthly route network."""
    return network.compute_airport_pagerank(ONTIME_REPORTS.read(spark, data_dir))


def fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum number of legs between each pair of airports, per carrier."""
    return network.find_carrier_itineraries(ONTIME_REPORTS.read(spark, data_dir))


def shortest_route_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance between each pair of airports, across all carriers."""
    return network.compute_shortest_distances(ONTIME_REPORTS.read(spark, data_dir))


def carrier_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each carrier's monthly route graph."""
    return network.find_connected_components(ONTIME_REPORTS.read(spark, data_dir))


def earliest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest possible arrival at each airport from the busiest origin."""
    return network.compute_earliest_arrivals(
        get_latest_arrivals(EVENT_FEED.read(spark, data_dir))
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles for each carrier, by month and over all time."""
    return sketches.compute_delay_quantiles(ONTIME_REPORTS.read(spark, data_dir))


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches of each airport's aircraft, and estimate distinct aircraft from them."""
    monthly_sketches = sketches.build_aircraft_sketches(
        ONTIME_REPORTS.read(spark, data_dir)
    )
    return sketches.estimate_distinct_aircraft(
        write_new_table(monthly_sketches, make_unique_path(spark, "aircraft-sketches"))
    )


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for the most late arrivals."""
    return sketches.find_frequent_late_routes(ONTIME_REPORTS.read(spark, data_dir))
