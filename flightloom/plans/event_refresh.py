"""Incrementally refresh an event table when landed pieces are revised, without a full rebuild."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from flightloom.functions.months import month_of
from flightloom.functions.text import first_field, parse_date
from flightloom.layout import EVENT_TABLE_SCHEMA
from flightloom.operators.archives import LANDED
from flightloom.operators.events import build_typed_events
from flightloom.operators.flights import build_corrected_flights, validate_lines
from flightloom.operators.partitioning import broadcast_if_small, spread
from flightloom.plans.pieces import land_pieces
from flightloom.sinks.partitions import collect_partition_values
from flightloom.sinks.tables import PartitionedTable

TRACED_EVENT_SCHEMA = f"stem string, {EVENT_TABLE_SCHEMA}, ym string"


@dataclass(frozen=True)
class RefreshableEventTable:
    """Events derived from a piece table, partitioned by flight month.

    Each event stores its source stem, and a small index maps each stem to the months in which it has had
    flights. A refresh can therefore find every stale event, even if a piece contained flights from another
    month, without reading unrelated partitions.
    """

    pieces: PartitionedTable
    airports: DataFrame
    folder: str

    @property
    def table(self) -> PartitionedTable:
        """The stored events. Monthly pieces are already clustered by month, so writes need no shuffle."""
        return PartitionedTable(
            self.pieces.spark, self.folder, TRACED_EVENT_SCHEMA, "ym", rebalance=False
        )

    @property
    def index(self) -> PartitionedTable:
        """The stem-to-month index. It is written before the events, so it may have extra entries but misses none."""
        schema = "stem string, ym string, piece_ym string"
        return PartitionedTable(
            self.pieces.spark, f"{self.folder}/_stems", schema, "piece_ym"
        )

    def rebuild(self) -> None:
        """Rebuild the event table from all landed lines."""
        self.index.append(
            _get_flight_months(self.pieces.read()).subtract(self.index.read())
        )
        self.table.overwrite(self._events_of(spread(self.pieces.read())))

    def refresh(self, archives: DataFrame) -> DataFrame:
        """Land ``archives``, replace the events of the landed pieces, and return the archive statuses.

        Both steps replace by stem and are idempotent, so retrying the call completes an interrupted run.
        """
        if self.table.partitions() and not self.index.partitions():
            raise ValueError(
                f"the events in {self.folder} have no index of their stems: rebuild them first"
            )
        statuses = land_pieces(archives, self.pieces)
        landed = statuses.filter(col("status") == LANDED)
        stems = broadcast_if_small(landed.select("stem"))
        piece_months = collect_partition_values(landed, "ym")
        lines = spread(self.pieces.read(piece_months)).join(stems, "stem", "left_semi")
        self.index.append(
            _get_flight_months(lines).subtract(self.index.read(piece_months))
        )
        stale_keys = (
            self.index.read(piece_months)
            .join(stems, "stem", "left_semi")
            .select("ym", "stem")
        )
        self.table.replace(stale_keys, self._events_of(lines))
        return statuses

    def _events_of(self, lines: DataFrame) -> DataFrame:
        flights = build_corrected_flights(validate_lines(lines, self.airports))
        return build_typed_events(flights, keep=["stem"]).withColumn(
            "ym", month_of(col("fl_date"))
        )


def _get_flight_months(pieces: DataFrame) -> DataFrame:
    flight_month = month_of(parse_date(first_field(col("line_text"))))
    return (
        pieces.select("stem", flight_month.alias("ym"), col("ym").alias("piece_ym"))
        .distinct()
        .dropna(subset="ym")
    )


def compute_daily_totals(events: DataFrame) -> DataFrame:
    """Compute control totals per ``fl_date`` and ``event``, for reconciling two loads of an event table."""
    return events.groupBy("fl_date", "event").agg(
        count("*").alias("event_count"),
        F.min("notify_time").alias("first_time"),
        F.max("notify_time").alias("last_time"),
        F.sum("dep_delay").alias("dep_delay_sum"),
        F.sum("arr_delay").alias("arr_delay_sum"),
        F.sum(length("event_data")).alias("payload_chars"),
    )
