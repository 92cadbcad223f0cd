"""Spark jobs that turn raw airline on-time records into clean tables, events and reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python functions that run inside tasks by value, so executors need
# numpy, pandas and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
