"""Tests that every query with a SQL equivalent returns the same rows as that SQL."""

import pytest

from flightloom.catalog import all_queries
from flightloom.sql_forms import has_sql
from tests.compare import assert_matches_sql

QUERIES = {name: query for name, query in all_queries().items() if has_sql(name)}

# Streaming jobs are omitted because their own tests cover the edge-case rows across micro-batches.
EDGE_CASE_SENSITIVE_QUERIES = [
    "events_to_table",
    "flight_events",
    "flight_report_history",
    "load_typed_flights",
    "ordered_event_log",
    "retry_rejected_lines",
    "upsert_flight_reports",
    *(
        name
        for name, query in QUERIES.items()
        if query.__module__.split(".")[1] in ("analytics", "audits")
    ),
]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_equivalent(spark, sample_data, name):
    assert_matches_sql(QUERIES[name](spark, sample_data), name, sample_data)


@pytest.mark.parametrize("name", EDGE_CASE_SENSITIVE_QUERIES)
def test_query_matches_sql_equivalent_on_edge_cases(spark, awkward_data, name):
    assert_matches_sql(QUERIES[name](spark, awkward_data), name, awkward_data)
