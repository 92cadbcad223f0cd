"""Broadcast this package's objects to executors that do not have the package installed."""

import pickle
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _DeferredCall:
    """A wrapper that unpickles as the result of ``function(*args)``."""

    def __init__(self, function: Callable, *args):
        self._call = function, args

    def __reduce__(self):
        return self._call


def broadcast_lazy(spark: SparkSession, factory: Callable, *args) -> Broadcast:
    """Broadcast a value that each Python worker builds once with ``factory(*args)`` and caches across tasks.

    The arguments must be bounded in size. A plain Spark broadcast would pickle this package's classes by
    reference, without their definitions.
    """
    return spark.sparkContext.broadcast(
        _DeferredCall(pickle.loads, cloudpickle.dumps(_DeferredCall(factory, *args)))
    )
