"""Registry of named queries. Each takes a SparkSession and a directory of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flightloom.analytics import queries as analytics
from flightloom.audits import queries as audits
from flightloom.models import queries as models
from flightloom.plans import queries as plans
from flightloom.plans import stages
from flightloom.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name in definition order."""
    return {
        name: function
        for module in (plans, stages, audits, analytics, models, streaming)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
