"""Corpus table definitions and tokenizer path resolution."""

import os

from pyspark.sql import DataFrame, SparkSession

from flightloom.operators.partitioning import spread
from flightloom.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)

# Labels for a subset of the documents: quality = 1 means good, and toxic = 1 means toxic.
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")

# One row per conversation turn.
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, with enough partitions to use every core."""
    return spread(DOCUMENTS.read(spark, data_dir))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
