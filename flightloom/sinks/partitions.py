"""Dynamic partition overwrite: replace selected partitions and leave the others unchanged."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit

from flightloom.filesystem import list_child_names

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_partition_path(folder: str, column: str, value: str) -> str:
    """Return a partition's path. Values are months, dates, numbers or plain words, which need no escaping."""
    return f"{folder}/{column}={value}"


def list_partitions(spark: SparkSession, folder: str, column: str) -> list[str]:
    """List the partition values of ``column`` under ``folder``."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in list_child_names(spark, folder)
        if name.startswith(prefix)
    ]


def collect_partition_values(df: DataFrame, column: str) -> list[str]:
    """Collect the distinct partition values in ``df``. The result is small: one value per month or day."""
    return sorted(
        row[0] for row in df.select(_partition_value(column)).distinct().collect()
    )


def _partition_value(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(NULL_PARTITION))


def overwrite_partitions(
    df: DataFrame,
    folder: str,
    column: str,
    extra_partitions: Sequence[str] = (),
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Overwrite the partitions present in ``df``, and truncate any ``extra_partitions`` it has no rows for.

    Spark writes to a hidden staging folder and moves each partition into place once all tasks have
    succeeded, so a failed write leaves the existing rows intact.
    """

    def build_writer(output_df: DataFrame) -> DataFrameWriter:
        return (
            output_df.write.mode("overwrite")
            .format(file_format)
            .options(**(options or {}))
        )

    observation = Observation()
    observed_df = (
        df.observe(observation, collect_set(_partition_value(column)).alias("names"))
        if extra_partitions
        else df
    )
    build_writer(observed_df).option("partitionOverwriteMode", "dynamic").partitionBy(
        column
    ).save(folder)
    for value in extra_partitions:
        if value not in observation.get["names"]:
            build_writer(df.drop(column).limit(0)).save(
                get_partition_path(folder, column, value)
            )
