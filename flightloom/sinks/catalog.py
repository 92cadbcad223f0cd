"""Overwrite tables in the Spark catalog."""

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flightloom.filesystem import qualify_path, remove_temp_path
from flightloom.sinks.staging import staged


@contextmanager
def staged_with_table(
    spark: SparkSession, folder: str, table_folder: str, name: str
) -> Iterator[str]:
    """Like :func:`staged`, but publish the Parquet files in the subfolder ``table_folder`` as the table ``name``.

    A missing table is created at that location, and later runs swap its files like any other output.
    An existing table with a different definition keeps it and is overwritten with the staged rows.
    """
    location = qualify_path(spark, f"{folder}/{table_folder}")
    table_exists = spark.catalog.tableExists(name)
    with staged(spark, folder) as staging:
        yield staging
        if table_exists and not _is_plain_parquet_at(spark, name, location):
            staged_df = spark.read.parquet(f"{staging}/{table_folder}")
            staged_df.select(*spark.table(name).columns).write.insertInto(
                name, overwrite=True
            )
            remove_temp_path(spark, f"{staging}/{table_folder}")
    if table_exists:
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, location, "parquet")


def replace_catalog_table(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Overwrite the table ``name``, creating it under ``folder`` if it does not exist, and return it."""
    with staged_with_table(df.sparkSession, folder, name, name) as staging:
        df.write.parquet(f"{staging}/{name}")
    return df.sparkSession.table(name)


def _is_plain_parquet_at(spark: SparkSession, name: str, location: str) -> bool:
    metadata = json.loads(
        spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
        ).first()[0]
    )
    is_plain = metadata.get("provider", "").lower() == "parquet" and not {
        "partition_columns",
        "num_buckets",
    } & set(metadata)
    return is_plain and qualify_path(spark, metadata["location"]) == location
