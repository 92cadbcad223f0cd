"""Tests comparing the generic operators with brute-force implementations on inputs with one hot key."""

import datetime
import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from flightloom.analytics import queries
from flightloom.functions.instants import MINUTE
from flightloom.operators import graphs, sequences
from flightloom.operators.graphs import connected_components, page_rank, shortest_paths
from flightloom.operators.sequences import with_sequence_columns
from flightloom.operators.timelines import (
    count_points_in_span,
    count_open_intervals,
    leading_totals,
    trailing_totals,
)
from flightloom.sql_forms import build_duckdb_sql
from tests.builders import create_df, utc
from tests.compare import assert_same_rows, collect_rows, run_sql

WEIGHTED_EDGES_SCHEMA = "graph string, origin string, dest string, weight bigint"


@pytest.mark.parametrize("slices", [1, 7, 60])
def test_sequence_columns_are_correct_across_partition_boundaries(spark, slices):
    rng = random.Random(slices)
    rows = [
        (rng.choice("aaaaabcdefg"), step, step if rng.random() < 0.2 else None)
        for step in range(50)
    ]
    expected = []
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        group, last_non_null = list(group), None
        for position, (row, next_row) in enumerate(
            zip(group, [*group[1:], (None,) * 3]), 1
        ):
            expected.append((*row, position, last_non_null, next_row[2]))
            last_non_null = last_non_null if row[2] is None else row[2]
    df = create_df(spark, "key string, step int, value int", rows)
    assert_same_rows(
        with_sequence_columns(
            df, ["key"], ["step"], col("value"), col("value"), slices
        ),
        expected,
    )


@pytest.mark.parametrize("from_table", [False, True])
def test_hot_key_is_distributed_across_partitions(spark, from_table):
    skewed_df = spark.range(8000).withColumn(
        "key", when(col("id") < 6000, -1).otherwise(col("id"))
    )
    sequenced_df = with_sequence_columns(
        skewed_df, ["key"], ["id"], slices=8, from_table=from_table
    )
    partition_stats = collect_rows(
        sequenced_df.groupBy(spark_partition_id()).agg(count("*"), F.max("position"))
    )
    assert max(size for _, size, _ in partition_stats) < 1600
    assert max(position for _, _, position in partition_stats) == 6000


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(sequences, "ROWS_PER_SLICE", 500)
    sequenced_df = with_sequence_columns(spark.range(10_000), [], ["id"])
    assert sequenced_df.filter("position != id + 1").isEmpty()
    assert (
        len(
            collect_rows(
                sequenced_df.groupBy(spark_partition_id()).agg(F.max("position"))
            )
        )
        == 20
    )


def test_count_points_in_span_matches_brute_force_range_join(spark):
    rng = random.Random(1)

    def make_row(id_or_weight):
        key = rng.choice("aab")
        time = utc("2016-01-01") + datetime.timedelta(seconds=rng.randrange(900))
        return key, time, rng.randrange(9), id_or_weight

    probes = [make_row(n) for n in range(300)]
    points = [make_row(rng.randrange(1, 4)) for _ in range(300)]
    expected = []
    for key, time, threshold, probe_id in probes:
        matches = [
            point
            for point in points
            if point[0] == key and 0 <= (point[1] - time).total_seconds() < 300
        ]
        if matches:
            expected.append(
                (
                    probe_id,
                    sum(p[3] for p in matches),
                    sum(p[3] for p in matches if p[2] < threshold),
                )
            )
    counts_df = count_points_in_span(
        create_df(spark, "key string, time timestamp, mark int, probe_id int", probes),
        create_df(spark, "key string, time timestamp, mark int, weight int", points),
        ["key"],
        5 * MINUTE,
    )
    assert_same_rows(
        counts_df.groupBy("probe_id").sum("in_span", "below_mark"), expected
    )


def timestamp_from_minutes(minutes: int) -> datetime.datetime:
    return utc("1970-01-01") + datetime.timedelta(minutes=minutes)


@pytest.mark.parametrize(
    "operator, start", [(leading_totals, 0), (trailing_totals, -7)]
)
def test_window_totals_match_brute_force(spark, operator, start):
    rng = random.Random(2)
    points = [
        (key, time, rng.randrange(9))
        for key in "ab"
        for time in rng.sample(range(-100, 100), 50)
    ]
    expected = []
    for key, time, weight in points:
        window_weights = [
            other[2]
            for other in points
            if other[0] == key and 0 <= other[1] - time - start < 7
        ]
        expected.append(
            (
                key,
                timestamp_from_minutes(time),
                weight,
                sum(window_weights) if window_weights else None,
            )
        )
    df = create_df(
        spark, "key string, time timestamp, weight int", [row[:3] for row in expected]
    )
    assert_same_rows(
        operator(df, ["key"], "time", 7 * MINUTE, {"total": "weight"}), expected
    )


def test_open_interval_counts_match_brute_force(spark):
    rng = random.Random(3)
    intervals = [
        (start, start + 10 * rng.randrange(-1, 20))
        for start in rng.choices(range(-200, 200, 10), k=40)
    ]
    expected = []
    for hour in range(-240, 420, 60):
        clipped_intervals = [
            (a, b)
            for a, b in ((max(a, hour), min(b, hour + 60)) for a, b in intervals)
            if a < b
        ]
        for time in {
            endpoint for interval in clipped_intervals for endpoint in interval
        }:
            counts = (
                sum(column)
                for column in zip(
                    *(
                        (a == time, b == time, a <= time < b)
                        for a, b in clipped_intervals
                    )
                )
            )
            expected.append(
                (
                    "a",
                    timestamp_from_minutes(hour),
                    timestamp_from_minutes(time),
                    *counts,
                )
            )
    rows = [
        ("a", None, timestamp_from_minutes(0)),
        *(
            ("a", timestamp_from_minutes(start), timestamp_from_minutes(stop))
            for start, stop in intervals
        ),
    ]
    intervals_df = create_df(spark, "key string, start timestamp, stop timestamp", rows)
    assert_same_rows(
        count_open_intervals(intervals_df, ["key"], "start", "stop"), expected
    )


def test_unweighted_shortest_paths_materialize_each_pair_once(spark, monkeypatch):
    materialized_rows = []
    original_materialize = graphs.materialize_and_measure

    def spy_materialize(df, **metric_exprs):
        materialized_df, metrics = original_materialize(df, **metric_exprs)
        materialized_rows.extend(collect_rows(materialized_df))
        return materialized_df, metrics

    monkeypatch.setattr(graphs, "materialize_and_measure", spy_materialize)
    cycle_edges = [
        (*endpoints, 1)
        for a, b in zip("abcdef", "bcdefa")
        for endpoints in ((a, b), (b, a))
    ]
    assert_same_rows(
        shortest_paths(
            create_df(spark, "origin string, dest string, length int", cycle_edges)
        ),
        materialized_rows,
    )
    assert len(materialized_rows) == 30


def test_shortest_paths_and_connected_components_handle_long_chain(spark):
    chain_edges = [(a, b, 1) for a, b in zip("abcdefg", "bcdefgh")]
    extra_edges = [("a", "h", 8), ("b", "d", 2), ("z", "z", 1)]
    edges_df = create_df(
        spark, "origin string, dest string, length int", chain_edges + extra_edges
    )
    paths_from_a_df = shortest_paths(edges_df).filter(
        "origin = 'a' AND dest IN ('a', 'c', 'h')"
    )
    assert_same_rows(paths_from_a_df, [("a", "c", 2, 2, "b"), ("a", "h", 7, 6, "b")])
    assert_same_rows(
        connected_components(edges_df),
        [*((node, "a") for node in "abcdefgh"), ("z", "z")],
    )


def reference_page_rank(edges: list[tuple], damping: float) -> list[tuple]:
    """Compute PageRank scores for each graph by solving its linear system directly."""
    scores = []
    for graph, graph_edges in groupby(sorted(edges), key=lambda edge: edge[0]):
        graph_edges = list(graph_edges)
        nodes = sorted({node for edge in graph_edges for node in edge[1:3]})
        weights = np.zeros((len(nodes), len(nodes)))
        for _, origin, dest, weight in graph_edges:
            weights[nodes.index(dest), nodes.index(origin)] = weight
        weights[:, weights.sum(axis=0) == 0] = 1
        system_matrix = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
        solution = np.linalg.solve(
            system_matrix, np.full(len(nodes), (1 - damping) / len(nodes))
        )
        scores += [(graph, node, float(score)) for node, score in zip(nodes, solution)]
    return scores


@pytest.mark.parametrize("damping", [0.1, 0.85])
def test_page_rank_converges_on_cycles_dangling_nodes_and_star_graph(spark, damping):
    edges = [
        ("g", "a", "b", 3),
        ("g", "a", "a", 1),
        ("g", "b", "sink", 1),
        ("g", "b", "a", 2),
        ("h", "a", "b", 1),
    ]
    edges += [("star", "hub", f"end {n}", n + 1) for n in range(50)]
    scores_df = page_rank(
        create_df(spark, WEIGHTED_EDGES_SCHEMA, edges), ["graph"], damping
    )
    assert_same_rows(scores_df, reference_page_rank(edges, damping))


def test_page_rank_returns_no_rows_for_empty_graph(spark):
    assert page_rank(create_df(spark, WEIGHTED_EDGES_SCHEMA, []), ["graph"]).isEmpty()


def test_airport_rank_converges_to_reference(spark, sample_data):
    routes_sql = """SELECT strftime(fl_date, '%Y%m'), origin, dest, count(DISTINCT (fl_date, unique_carrier, fl_num))
                FROM ontime_reports GROUP BY ALL"""
    expected = reference_page_rank(collect_rows(run_sql(routes_sql, sample_data)), 0.85)
    assert_same_rows(queries.airport_rank(spark, sample_data), expected)


def test_earliest_arrivals_match_chronological_scan(spark, any_data):
    arrivals_sql = build_duckdb_sql("current_arrivals")
    valid_flights_sql = f"SELECT dep_time, arr_time, origin, dest FROM ({arrivals_sql}) WHERE dep_time < arr_time"
    flights = sorted(collect_rows(run_sql(valid_flights_sql, any_data)))
    origins = [origin for _, _, origin, _ in flights]
    start_airport = max(sorted(set(origins)), key=origins.count)
    min_connection_time = datetime.timedelta(minutes=45)
    expected = []
    for date in {
        dep_time.date() for dep_time, _, origin, _ in flights if origin == start_airport
    }:
        earliest_arrivals = {start_airport: utc(str(date)) - min_connection_time}
        for dep_time, arr_time, origin, dest in flights:
            if (
                origin in earliest_arrivals
                and earliest_arrivals[origin] + min_connection_time <= dep_time
            ):
                earliest_arrivals[dest] = min(
                    arr_time, earliest_arrivals.get(dest, arr_time)
                )
        expected += [
            (date, airport, start_airport, time)
            for airport, time in earliest_arrivals.items()
            if airport != start_airport
        ]
    assert_same_rows(queries.earliest_arrival(spark, any_data), expected)
