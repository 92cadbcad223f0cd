"""Distributed, breadth-first file listing that never opens files or collects paths to the driver."""

import re
from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from functools import partial, reduce
from itertools import chain, repeat

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit

from flightloom.filesystem import resolve_arrow_path, qualify_path
from flightloom.sources.tables import LANDED_FILES
from flightloom.workspace import materialize_and_measure

ENTRY_SCHEMA = f"{LANDED_FILES.schema}, is_folder boolean"
ENTRY_TYPE = pa.struct(
    {
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_folder": pa.bool_(),
    }
)


def walk(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the files at or under a path as ``(file_path, size_bytes, modified_at)``.

    The path may contain the glob wildcards ``*``, ``?`` and ``[]``. Like Spark's readers, this skips names
    that start with a dot or an underscore. Unlike them, it includes zero-byte files. Executors must be
    able to access the file system through pyarrow.
    """
    root, *patterns = re.split(
        r"/(?=[^/]*[*?[])", qualify_path(spark, path), maxsplit=1
    )
    folders = spark.range(1, numPartitions=1).select(lit(root).alias("file_path"))
    files_by_depth = []
    for pattern in chain(patterns[0].split("/") if patterns else [], repeat("*")):
        children = folders.mapInArrow(
            partial(_list_children, pattern=pattern), ENTRY_SCHEMA
        )
        entries, metrics = materialize_and_measure(
            children, folders=count_if("is_folder")
        )
        files_by_depth.append(entries.filter("NOT is_folder").drop("is_folder"))
        if not metrics["folders"]:
            break
        num_partitions = min(metrics["folders"], spark.sparkContext.defaultParallelism)
        folders = (
            entries.filter("is_folder").select("file_path").repartition(num_partitions)
        )
    min_depth = patterns[0].count("/") if patterns else 0
    return reduce(
        DataFrame.union, files_by_depth[min_depth:], files_by_depth[0].limit(0)
    )


def _list_children(
    batches: Iterable[pa.RecordBatch], pattern: str
) -> Iterator[pa.RecordBatch]:
    for path in chain.from_iterable(
        batch["file_path"].to_pylist() for batch in batches
    ):
        file_system, fs_path = resolve_arrow_path(path)
        file_infos = {path: file_system.get_file_info(fs_path)}
        if not file_infos[path].is_file:
            file_infos = {
                f"{path}/{child.base_name}": child
                for child in file_system.get_file_info(FileSelector(fs_path))
                if fnmatchcase(child.base_name, pattern)
                and not child.base_name.startswith((".", "_"))
            }
        rows = [
            (name, info.size, info.mtime, info.type == FileType.Directory)
            for name, info in file_infos.items()
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, ENTRY_TYPE))
