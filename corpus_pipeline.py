"""Pipeline from raw documents to training sequences: quality and toxicity filters, deduplication, packing.

Each stage processes the full output of the previous stage. The three filters only remove rows and preserve
the input schema. All stages treat null text as empty, never truncate long text, and return empty output for
empty input. See each operator for its handling of ties, duplicate rows and null IDs.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from flightloom.llm.near_duplicates import drop_near_duplicates
from flightloom.llm.packing import assemble_sequences, pack_documents
from flightloom.llm.quality import drop_low_quality
from flightloom.llm.queries import (
    TOKENIZER_FILENAME,
    train_quality_ranker,
    train_toxicity_model,
)
from flightloom.llm.tables import DOCUMENTS, resolve_tokenizer_path
from flightloom.llm.toxicity import drop_toxic
from flightloom.operators.partitioning import spread
from flightloom.session import build_session
from flightloom.workspace import materialize_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents. Duplicate rows get the same prediction; all rows are kept if there are no labels."""
    return drop_low_quality(spread(docs), train_quality_ranker(docs, sf_dir))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Duplicate rows get the same prediction; all rows are kept if there are no labels."""
    return drop_toxic(spread(docs), train_toxicity_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` per near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(spread(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks of token IDs, each with its position in a 1,024-token sequence and a checksum."""
    return pack_documents(
        spread(docs), resolve_tokenizer_path(TOKENIZER_FILENAME)
    ).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and save its padded sequences."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack documents for training."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args(argv)
    assemble_sequences(
        run(SparkSession.getActiveSession() or build_session(), args.data)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
