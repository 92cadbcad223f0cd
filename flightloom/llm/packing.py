"""Pack tokenized documents into training sequences using cutting-stock patterns.

A document is split only if it exceeds the sequence capacity. Each full-length piece gets its own sequence,
and the remainder becomes an item in a cutting-stock problem. That problem is solved once on the length
histogram, then the k-th piece of each length is assigned to the k-th pattern slot of that length.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from flightloom.llm.cutting_stock import Pattern, plan_patterns
from flightloom.llm.ragged import ID_DTYPE, Ragged, lengths_to_offsets
from flightloom.llm.tokenizing import broadcast_tokenizer
from flightloom.operators.partitioning import broadcast_if_small
from flightloom.workspace import materialize, materialize_table

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, rank_in_task bigint, ids binary"
SLOT_COLUMNS = [
    "length",
    "first_rank",
    "places",
    "copies",
    "first_sequence",
    "first_offset",
]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a sequence.

    Returns one row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    and ``ids``. Every token, including ``eos_id``, belongs to exactly one piece. Sequences are numbered from 0
    and filled contiguously. ``ids`` holds little-endian unsigned 32-bit integers.

    Each row is a separate document, even if its ``doc_id`` is null or duplicated. Null or empty text yields
    a piece containing only ``eos_id``. Pieces of equal length are interchangeable. Empty input returns an
    empty DataFrame.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    split_docs = docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: _split_into_pieces(
            tokenizer.value.documents(batches, eos_id), capacity
        ),
        PIECE_SCHEMA,
    )
    pieces = materialize_table(
        split_docs.withColumn("task", spark_partition_id()), "pieces"
    )
    counts = materialize(pieces.groupBy("task", "length").count())
    is_short = col("length") < capacity
    patterns = plan_patterns(
        dict(counts.filter(is_short).groupBy("length").agg(F.sum("count")).collect()),
        capacity,
    )

    slot_index = col("rank") - col("first_rank")
    short_pieces = (
        _rank_within_length(pieces.filter(is_short), counts.filter(is_short))
        .join(broadcast(_build_slot_ranges(spark, patterns)), "length")
        .filter((slot_index >= 0) & (slot_index < col("places")))
        .withColumn(
            "sequence_id",
            col("first_sequence") + call_function("div", slot_index, col("copies")),
        )
        .withColumn(
            "offset", col("first_offset") + slot_index % col("copies") * col("length")
        )
    )
    full_pieces = _rank_within_length(
        pieces.filter(~is_short), counts.filter(~is_short)
    ).withColumns(
        {
            "sequence_id": col("rank") + sum(pattern.sequences for pattern in patterns),
            "offset": lit(0),
        }
    )
    columns = [
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    ]
    return short_pieces.select(columns).union(full_pieces.select(columns))


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence: ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``ids``.

    ``ids`` is padded to ``capacity`` unless the sequence length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padded = rpad(
        concatenated,
        padded_length * ID_DTYPE.itemsize,
        lit(np.array(pad_id, ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
        padded.alias("ids"),
    )


def _split_into_pieces(
    documents: Iterable[tuple[pa.Array, Ragged]], capacity: int
) -> Iterator[pa.RecordBatch]:
    length_counts = Counter()
    for doc_ids, token_ids in documents:
        n_pieces = -(-token_ids.lengths // capacity)
        doc_indices = np.repeat(np.arange(len(token_ids)), n_pieces)
        start = (
            np.arange(len(doc_indices)) - lengths_to_offsets(n_pieces)[doc_indices]
        ) * capacity
        lengths = np.minimum(token_ids.lengths[doc_indices] - start, capacity)
        ranks = []
        for length in lengths.tolist():
            ranks.append(length_counts[length])
            length_counts[length] += 1
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "start": start,
                "length": lengths,
                "doc_tokens": token_ids.lengths[doc_indices],
                "rank_in_task": pa.array(ranks, pa.int64()),
                "ids": Ragged(
                    token_ids.values, lengths_to_offsets(lengths)
                ).to_binary(),
            }
        )


def _rank_within_length(pieces: DataFrame, counts: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0. Per-task offsets avoid shuffling a common length to one partition."""
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("task"))
    task_offsets = counts.select(
        "task", "length", (running_count - col("count")).alias("in_earlier_tasks")
    )
    joined = pieces.join(broadcast_if_small(task_offsets), ["task", "length"])
    return joined.withColumn("rank", col("in_earlier_tasks") + col("rank_in_task"))


def _build_slot_ranges(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """Build a lookup table of rank ranges per pattern and length. Its size is bounded only by the capacity."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in Counter(pattern.lengths).items():
            rows.append(
                (
                    length,
                    next_rank[length],
                    copies * pattern.sequences,
                    copies,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += copies * pattern.sequences
            offset += copies * length
        first_sequence += pattern.sequences
    return spark.createDataFrame(
        pa.table(
            [*np.array(rows, np.int64).reshape(-1, len(SLOT_COLUMNS)).T], SLOT_COLUMNS
        )
    )
