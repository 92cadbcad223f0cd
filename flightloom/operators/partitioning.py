"""Helpers for repartitioning inputs with too few partitions and broadcasting small tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

from flightloom.workspace import is_local, materialize_and_measure

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
BROADCAST_LIMIT_BYTES = 64 << 20
BYTES_PER_VALUE = 16


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count to use where adaptive execution does not apply, such as streaming state.

    Use the session's shuffle partition count if it is set explicitly, or else one partition per core.
    A cluster may still be scaling up, so there the fallback is at least Spark's default.
    """
    if configured_count := spark.conf.get(SHUFFLE_PARTITIONS, None):
        return int(configured_count)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores
        if is_local(spark)
        else max(num_cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan across all cores ahead of expensive per-row work.

    Scans that already have at least one partition per core, as large ones do, are not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= num_cores
        else rows.repartition(num_cores)
    )


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate an upper bound on each row's size in memory. Only atomic and struct types are supported."""
    return sum(
        (
            _estimate_value_bytes(col(field.name), field.dataType)
            for field in rows.schema
        ),
        lit(0).cast("bigint"),
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column | int:
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            BYTES_PER_VALUE,
        )
    if isinstance(kind, (StringType, BinaryType)):
        return BYTES_PER_VALUE + coalesce(octet_length(value), lit(0))
    if isinstance(kind, AtomicType):
        return BYTES_PER_VALUE
    raise TypeError(f"cannot size a value of type {kind.simpleString()}")


def with_join_hint(
    rows: DataFrame, size_bytes: int | None, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` is within the limit, or a sort-merge join hint otherwise.

    In a sort-merge join, adaptive execution splits skewed partitions.
    """
    return broadcast(rows) if (size_bytes or 0) <= limit_bytes else rows.hint("merge")


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialize a lookup table and broadcast it only if its estimated size is within the limit."""
    materialized, metrics = materialize_and_measure(
        rows, size=F.sum(estimate_row_bytes(rows))
    )
    return with_join_hint(materialized, metrics["size"], limit_bytes)
