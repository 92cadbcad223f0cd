"""Store token ids as Arrow stream files of fixed-length sequences that a trainer can memory-map.

Documents are concatenated in ascending ``doc_id`` order, across files sorted by name. Each row is one
sequence, with fixed-size lists ``input_ids`` and ``attention_mask``. The mask is false only for the padding
at the end of a file. All batches except a file's last have the same byte size, so the offset of any
sequence can be computed even though the stream format has no footer.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, xxhash64

from flightloom.filesystem import resolve_arrow_path, list_child_names, qualify_path
from flightloom.llm.ragged import ID_DTYPE, Ragged
from flightloom.llm.tokenizing import broadcast_tokenizer
from flightloom.operators.partitioning import broadcast_if_small

INDEX_SCHEMA = "doc_id bigint, file string, file_start bigint, n_tokens bigint"
TOKENS_PER_READ = 1 << 22


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    sequence_length: int = 1024,
    sequences_per_batch: int = 1024,
    end_id: int = 0,
) -> None:
    """Write ``sequences/*.arrows`` and a Parquet ``index`` of document locations to an empty directory.

    Executors must be able to access the directory through pyarrow. Ids use 16 bits if the vocabulary fits.

    Every row is written and terminated with ``end_id``, so a null or empty text produces only that token.
    Long texts span multiple sequences. Null ``doc_id`` values sort first, and ties are broken by a hash
    of the text. Empty input produces an empty index and no sequence files.
    """
    spark = docs.sparkSession
    if list_child_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    sequences_dir = qualify_path(spark, f"{output_dir}/sequences")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            id_type = (
                np.uint16
                if max(tokenizer.value.vocabulary_size - 1, end_id) < 1 << 16
                else np.uint32
            )
            documents = tokenizer.value.documents(chain([first_batch], batches), end_id)
            yield from _write_file(
                documents,
                sequences_dir,
                np.zeros((sequences_per_batch, sequence_length), id_type),
            )

    order = ["doc_id", xxhash64("text")]
    ordered = (
        docs.select(col("doc_id").cast("bigint"), "text")
        .repartitionByRange(*order)
        .sortWithinPartitions(order)
    )
    ordered.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
        f"{output_dir}/index"
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, its global token offset ``start``, and its token ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    sequences_dir = qualify_path(spark, f"{input_dir}/sequences")
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{input_dir}/index")
    sizes = index.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    file_offsets = sizes.select(
        "file",
        (F.sum("size").over(Window.orderBy("file")) - col("size")).alias("earlier"),
    )

    def read_split(entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("file_start")
        starts = entries["file_start"].to_numpy()
        offsets = np.append(starts, starts[-1] + entries["n_tokens"][-1].as_py())
        with SequenceFile(f"{sequences_dir}/{entries['file'][0]}") as file:
            ids = Ragged(
                file.tokens(offsets[0], offsets[-1]).astype(ID_DTYPE),
                offsets - offsets[0],
            )
        global_starts = entries["earlier"].to_numpy() + starts
        return pa.table(
            {
                "doc_id": entries["doc_id"],
                "start": global_starts,
                "ids": ids.to_binary(),
            }
        )

    splits = index.join(broadcast_if_small(file_offsets), "file").withColumn(
        "stretch", floor(col("file_start") / TOKENS_PER_READ)
    )
    # Index rows are tiny compared to the tokens they reference, so AQE would coalesce them into too few tasks.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_split = splits.repartition(n_partitions, "file", "stretch").groupBy(
        "file", "stretch"
    )
    return by_split.applyInArrow(read_split, "doc_id bigint, start bigint, ids binary")


class SequenceFile:
    """Random-access reader for the sequences in one file. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, path: str):
        file_system, fs_path = resolve_arrow_path(path)
        is_local = isinstance(file_system, pyarrow.fs.LocalFileSystem)
        self._source = (
            pa.memory_map(fs_path) if is_local else file_system.open_input_file(fs_path)
        )
        self.schema = pa.ipc.read_schema(pa.ipc.read_message(self._source))
        self.sequence_length = self.schema.field("input_ids").type.list_size
        self._header_bytes = self._source.tell()
        self._batch_rows = self._read_batch().num_rows
        self._batch_bytes = self._source.tell() - self._header_bytes

    def __enter__(self) -> "SequenceFile":
        return self

    def __exit__(self, *_exc_info) -> None:
        self._source.close()

    def __len__(self) -> int:
        end_of_stream_bytes = 8
        last_batch_index = (
            self._source.size() - self._header_bytes - end_of_stream_bytes - 1
        ) // self._batch_bytes
        return (
            last_batch_index * self._batch_rows + self.batch(last_batch_index).num_rows
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views of the file."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        row = self.batch(index // self._batch_rows).slice(index % self._batch_rows, 1)
        return row["input_ids"].flatten().to_numpy(), row["attention_mask"].flatten()

    def batch(self, index: int) -> pa.RecordBatch:
        """Read the batch at ``index`` without scanning earlier batches."""
        self._source.seek(self._header_bytes + index * self._batch_bytes)
        return self._read_batch()

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in ``[start, stop)``. The range must be non-empty and may span sequences."""
        tokens_per_batch = self._batch_rows * self.sequence_length
        batches = map(
            self.batch,
            range(start // tokens_per_batch, math.ceil(stop / tokens_per_batch)),
        )
        ids = np.concatenate(
            [batch["input_ids"].flatten().to_numpy() for batch in batches]
        )
        return ids[start % tokens_per_batch :][: stop - start]

    def _read_batch(self) -> pa.RecordBatch:
        return pa.ipc.read_record_batch(pa.ipc.read_message(self._source), self.schema)


def _write_file(
    documents: Iterable[tuple[pa.Array, Ragged]],
    output_dir: str,
    batch_template: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Write this task's file and yield its index entries.

    The file is written to a temporary path and then renamed, so a retry never exposes partial output.
    """
    task = TaskContext.get()
    name = f"part-{task.partitionId():07d}.arrows"
    file_system, output_dir = resolve_arrow_path(output_dir)
    file_system.create_dir(output_dir)
    temp_path = f"{output_dir}/.{name}.{task.taskAttemptId()}"
    buffer, token_offset = np.empty(0, ID_DTYPE), 0
    schema = _build_sequence_batch(buffer, batch_template).schema
    with file_system.open_output_stream(temp_path) as sink, pa.ipc.new_stream(
        sink, schema
    ) as stream:
        for doc_ids, ids in documents:
            buffer = np.append(buffer, ids.values)
            while len(buffer) > batch_template.size:
                full_batch, buffer = np.split(buffer, [batch_template.size])
                stream.write(_build_sequence_batch(full_batch, batch_template))
            starts, token_offset = token_offset + ids.offsets[:-1], token_offset + len(
                ids.values
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "file": pa.repeat(name, len(ids)),
                    "file_start": starts,
                    "n_tokens": ids.lengths,
                }
            )
        stream.write(_build_sequence_batch(buffer, batch_template))
    file_system.move(temp_path, f"{output_dir}/{name}")


def _build_sequence_batch(
    ids: np.ndarray, batch_template: np.ndarray
) -> pa.RecordBatch:
    seq_len = batch_template.shape[1]
    padded = batch_template[: math.ceil(len(ids) / seq_len)].flatten()
    padded[: len(ids)] = ids
    columns = {"input_ids": padded, "attention_mask": np.arange(len(padded)) < len(ids)}
    return pa.record_batch(
        {
            name: pa.FixedSizeListArray.from_arrays(flat, seq_len)
            for name, flat in columns.items()
        }
    )
