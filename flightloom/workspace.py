"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``.

    A local session without the setting falls back to a temporary folder. A cluster must configure one,
    because a node-local folder is not accessible from other nodes.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="flightloom-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_name(prefix: str) -> str:
    """Return a unique folder or table name starting with ``prefix``."""
    return f"{prefix}_{uuid.uuid4().hex}"


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/flightloom/{make_unique_name(prefix)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_measure(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also evaluate aggregate ``measures`` in the same pass."""
    observed, observation = _observe(rows, measures)
    return materialize(observed), observation.get


def materialize_table(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table. Unlike a checkpoint, it is compressed and supports column pruning."""
    folder = make_unique_path(rows.sparkSession, prefix)
    rows.write.parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_table_with_metrics(
    rows: DataFrame, prefix: str, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize_table`, but also evaluate aggregate ``measures`` in the same pass.

    Iterative self-joins need this. A checkpoint preserves the optimizer's size estimate, whose
    number of digits would then double with every join.
    """
    observed, observation = _observe(rows, measures)
    return materialize_table(observed, prefix), observation.get


def _observe(
    rows: DataFrame, measures: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(
            observation, *(measure.alias(name) for name, measure in measures.items())
        ),
        observation,
    )
