"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from flightloom.analytics import queries as analytics
from flightloom.audits import queries as audits
from flightloom.operators.events import parse_flight_text, build_typed_events
from flightloom.operators.flights import build_corrected_flights, validate_lines
from flightloom.operators.partitioning import broadcast_if_small, spread
from flightloom.plans import inputs, queries, stages
from flightloom.plans.event_generation import build_line_outcomes
from flightloom.sinks.text import read_output_lines
from flightloom.sources.tables import FLIGHT_LINES


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_event_plan_has_no_shuffle_python_udf_or_repeated_parsing(
    spark, small_data, airports, plan_of
):
    flights = build_corrected_flights(
        validate_lines(FLIGHT_LINES.read(spark, small_data), airports)
    )
    plan = plan_of(build_typed_events(flights).filter("dep_time IS NOT NULL"))
    assert plan.count("BroadcastHashJoin") == 2
    assert " Exchange" not in plan and "Python" not in plan
    assert plan.count("split(line_text") == 1


def test_wide_row_codegen_stays_below_jit_method_size_limit(spark, small_data, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    for query in (
        stages.typed_event_rows,
        stages.serialize_rows,
        queries.flight_events,
        audits.repair_flight_days,
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", plan_of(query(session, small_data), "codegen")
        )
        assert max(map(int, method_sizes)) < 8000


def test_both_event_generation_passes_stay_below_jit_method_size_limit(
    spark, tmp_path, small_data, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    events = build_typed_events(
        parse_flight_text(read_output_lines(session, str(tmp_path)))
    )
    for df in (
        build_line_outcomes(inputs.load_validated_lines(session, small_data)),
        events,
    ):
        assert (
            max(
                map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen")))
            )
            < 8000
        )


def test_extract_month_pushes_down_date_filter_and_prunes_columns(
    spark, small_data, plan_of
):
    plan = plan_of(queries.extract_month(spark, small_data, 2015, 12), "formatted")
    assert (
        "GreaterThanOrEqual(fl_date,2015-12-01), LessThan(fl_date,2016-01-01)" in plan
    )
    assert "tail_num" not in plan


def test_reports_are_partially_deduplicated_before_shuffle(spark, small_data, plan_of):
    plan = plan_of(analytics.punctuality_summary(spark, small_data))
    pre_shuffle_plan = plan.rpartition("Exchange hashpartitioning")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan and "tail_num" not in pre_shuffle_plan


@pytest.mark.parametrize(
    "query", [analytics.missed_connections, analytics.airborne_by_hour]
)
def test_overlaps_are_counted_without_self_join(spark, small_data, plan_of, query):
    assert "Join" not in plan_of(query(spark, small_data))


def test_time_zone_assignment_uses_equi_join(spark, small_data, plan_of):
    plan = plan_of(queries.assign_time_zones(spark, small_data))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_lookup_above_size_limit_is_not_broadcast(spark, plan_of):
    large_df = spark.range(10**9)
    lookup_df = spark.range(100)
    assert "BroadcastHashJoin" in plan_of(
        large_df.join(broadcast_if_small(lookup_df), "id")
    )
    assert "Broadcast" not in plan_of(
        large_df.join(broadcast_if_small(lookup_df, limit_bytes=100), "id")
    )


def test_scan_with_enough_partitions_is_not_repartitioned(spark, plan_of):
    assert "Exchange" not in plan_of(
        spark.range(1000, numPartitions=100).transform(spread)
    )
