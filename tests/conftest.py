"""Fixtures shared by all tests."""

import os

import pytest

from flightloom.plans import inputs
from flightloom.session import build_session
from flightloom.sinks.tables import PartitionedTable
from tests.awkward import generate_edge_case_tables
from tests.builders import make_airport_tables, count_input_file_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session that retries failed tasks once and uses a zone with DST to expose time zone dependencies."""
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.driver.memory": "2g",
            # Test queries are too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder that holds the sample tables for each scale factor."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sample_data(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def airport_data(tmp_path_factory) -> str:
    """A data folder with only the synthetic airports and their time zones."""
    return write_tables(tmp_path_factory.mktemp("airports"), **make_airport_tables())


@pytest.fixture(scope="session")
def airports(spark, airport_data):
    """The lookup table for the synthetic airports."""
    return inputs.airports(spark, airport_data)


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """A data folder of random rows with many ties, nulls, duplicates and hot keys."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        **make_airport_tables(),
        **generate_edge_case_tables(),
    )


@pytest.fixture
def events_opened(monkeypatch) -> list[int]:
    """The input file row count for each read of an event table or its saved copy."""
    row_counts = []
    original_read = PartitionedTable.read

    def read_and_count(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        if "event_data" in df.columns:
            row_counts.append(count_input_file_rows(df))
        return df

    monkeypatch.setattr(PartitionedTable, "read", read_and_count)
    return row_counts


@pytest.fixture(params=["sample_data", "awkward_data"])
def any_data(request) -> str:
    """A data folder, parametrized over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)
