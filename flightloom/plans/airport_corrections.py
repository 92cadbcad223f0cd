"""Incrementally apply airport file corrections to an event table without a full rebuild."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, when

from flightloom.filesystem import exists
from flightloom.functions.months import month_of
from flightloom.functions.text import first_field, is_dated_flight_row, parse_date
from flightloom.layout import AIRPORT_VERSION_FIELDS, EVENT_TABLE_SCHEMA
from flightloom.operators.events import build_typed_events
from flightloom.operators.flights import (
    build_corrected_flights,
    rejected_lines,
    validate_lines,
    with_fields,
)
from flightloom.operators.key_sets import KeySet
from flightloom.operators.partitioning import broadcast_if_small, spread
from flightloom.sinks.staging import staged
from flightloom.sinks.tables import PartitionedTable
from flightloom.workspace import materialize_and_measure

LINE_KEY = ["file_path", "line_no"]
LINE_KEY_SCHEMA = "file_path string, line_no bigint"
CHANGE_LOG_COLUMNS = [*LINE_KEY, "event", "notify_time", "event_data"]
CHANGE_SCHEMA = f"""{LINE_KEY_SCHEMA}, event string, change_kind string, old_notify_time timestamp,
    new_notify_time timestamp, old_event_data string, new_event_data string, revision int"""

# The text payload dominates event size, and zstd compresses it far better than the default codec.
EVENT_OPTIONS = {"compression": "zstd"}


@dataclass(frozen=True)
class CorrectableEvents:
    """An event table partitioned by flight month, with its quarantine table and airport revision history.

    Input lines must be numbered, since events are keyed by file path, line number and event type.
    """

    spark: SparkSession
    folder: str

    @property
    def events(self) -> PartitionedTable:
        """Typed events with their source line keys. The input lines are already rebalanced by month."""
        schema = f"{LINE_KEY_SCHEMA}, {EVENT_TABLE_SCHEMA}, ym string"
        return self._table(
            "events", schema, "ym", rebalance=False, options=EVENT_OPTIONS
        )

    @property
    def rejected(self) -> PartitionedTable:
        """The quarantine table of lines that failed validation."""
        return self._table(
            "rejected", f"{LINE_KEY_SCHEMA}, reason string, line_text string", "reason"
        )

    @property
    def changes(self) -> PartitionedTable:
        """The change log of events ``added``, ``changed`` or ``withdrawn`` by each airport revision."""
        return self._table("changes", CHANGE_SCHEMA, "revision", options=EVENT_OPTIONS)

    @property
    def revisions(self) -> PartitionedTable:
        """Snapshots of the applied airport lookups. The latest revision matches the current events."""
        schema = "airport_seq_id string, latitude string, longitude string, tz string, revision int"
        return self._table("airports", schema, "revision")

    def build(self, lines: DataFrame, airports: DataFrame) -> None:
        """Run the initial load, writing all events and rejected lines to a new folder."""
        if self.revisions.partitions():
            raise FileExistsError(f"{self.folder} already holds events")
        self.events.overwrite(_events_of(lines, airports))
        self.rejected.overwrite(rejected_lines(validate_lines(spread(lines), airports)))
        self.revisions.overwrite_partition(airports, 0)

    def correct(self, lines: DataFrame, airports: DataFrame) -> None:
        """Reprocess flights whose airport versions have new coordinates or time zones, and log the changes.

        Unaffected month partitions are not read. The revision is committed last, so retrying the call
        completes an interrupted run, and further calls are no-ops.
        """
        current_revision = max(map(int, self.revisions.partitions()))
        old_airports = self.revisions.read([str(current_revision)]).select(
            *airports.columns
        )
        changed_versions = broadcast_if_small(
            _get_changed_versions(old_airports, airports)
        )
        if changed_versions.isEmpty():
            return
        affected_lines, metrics = materialize_and_measure(
            _filter_by_airport_versions(lines, changed_versions),
            months=collect_set("ym"),
        )
        affected_keys = KeySet.of(affected_lines.select("ym", *LINE_KEY))
        months = metrics["months"]
        self.events.recover()
        old_events, old_event_months = self._saved_once(
            affected_keys.matching(self.events.read(months)),
            f"revision={current_revision}",
        )
        self.events.replace(
            affected_keys, _events_of(affected_lines, airports), old_event_months
        )
        airport_rejects = rejected_lines(
            validate_lines(affected_lines, airports)
        ).filter("reason = 'airport'")
        self.rejected.replace(
            affected_keys.keys.select(*LINE_KEY, lit("airport").alias("reason")),
            airport_rejects,
        )
        new_events = affected_keys.matching(
            self.events.read(months, skip_kept=True)
        ).select(CHANGE_LOG_COLUMNS)
        self.changes.overwrite_partition(
            _differences(old_events, new_events), current_revision + 1
        )
        self.revisions.overwrite_partition(airports, current_revision + 1)

    def _table(
        self, name: str, schema: str, partition_col: str, **table_kwargs
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.folder}/{name}", schema, partition_col, **table_kwargs
        )

    def _saved_once(
        self, events: DataFrame, name: str
    ) -> tuple[DataFrame, list[str] | None]:
        """Snapshot ``events`` on the first attempt at a revision, and return the snapshot and its months.

        Retries reuse the snapshot and get None for the months, since the first attempt may have added
        events to other months.
        """
        snapshot_folder = f"{self.folder}/replaced_events"
        months = None
        if not exists(self.spark, f"{snapshot_folder}/{name}"):
            observation = Observation()
            snapshot = events.observe(
                observation, collect_set("ym").alias("months")
            ).select(CHANGE_LOG_COLUMNS)
            with staged(self.spark, snapshot_folder) as staging:
                snapshot.write.options(**EVENT_OPTIONS).parquet(f"{staging}/{name}")
            months = observation.get["months"]
        return (
            self.spark.read.schema(events.select(CHANGE_LOG_COLUMNS).schema).parquet(
                f"{snapshot_folder}/{name}"
            ),
            months,
        )


def _get_changed_versions(
    old_airports: DataFrame, new_airports: DataFrame
) -> DataFrame:
    """Return the IDs of airport versions that were added, removed or changed between two lookups."""
    combined = old_airports.withColumn("is_new", lit(False)).unionByName(
        new_airports.withColumn("is_new", lit(True))
    )
    compared = combined.groupBy(*new_airports.columns).agg(
        (F.min("is_new") == F.max("is_new")).alias("in_one")
    )
    return compared.filter("in_one").select("airport_seq_id").distinct()


def _events_of(lines: DataFrame, airports: DataFrame) -> DataFrame:
    """Build events clustered by month. The lines are shuffled first, as they are much smaller than their events."""
    lines_with_month = lines.withColumn(
        "ym", month_of(parse_date(first_field(col("line_text"))))
    )
    validated_lines = validate_lines(
        lines_with_month.hint("rebalance", "ym").drop("ym"), airports
    )
    return build_typed_events(
        build_corrected_flights(validated_lines), keep=LINE_KEY
    ).withColumn("ym", month_of(col("fl_date")))


def _filter_by_airport_versions(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the dated flight lines whose origin or destination is in ``versions``, with their flight month."""
    flights = with_fields(
        lines.filter(is_dated_flight_row(col("line_text"))),
        ["fl_date", *AIRPORT_VERSION_FIELDS],
    )
    for field in AIRPORT_VERSION_FIELDS:
        flights = flights.join(
            versions.toDF(field).withColumn(f"{field}_changed", lit(True)),
            field,
            "left",
        )
    is_affected = coalesce(*(f"{field}_changed" for field in AIRPORT_VERSION_FIELDS))
    return flights.filter(is_affected).select(
        *LINE_KEY, "line_text", month_of(parse_date(col("fl_date"))).alias("ym")
    )


def _differences(old_events: DataFrame, new_events: DataFrame) -> DataFrame:
    join_keys = [*LINE_KEY, "event"]
    old_data = col("old_event_data")
    new_data = col("new_event_data")
    change_kind = (
        when(old_data.isNull(), "added")
        .when(new_data.isNull(), "withdrawn")
        .otherwise("changed")
    )
    return (
        old_events.toDF(*join_keys, "old_notify_time", "old_event_data")
        .join(
            new_events.toDF(*join_keys, "new_notify_time", "new_event_data"),
            join_keys,
            "full",
        )
        .filter(~old_data.eqNullSafe(new_data))
        .select(
            *join_keys,
            change_kind.alias("change_kind"),
            "old_notify_time",
            "new_notify_time",
            old_data,
            new_data,
        )
    )
