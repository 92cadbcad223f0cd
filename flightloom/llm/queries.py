"""Corpus processing jobs. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from flightloom.llm import bpe
from flightloom.llm.labels import in_fold
from flightloom.llm.licenses import scan_licenses
from flightloom.llm.near_duplicates import SimilarityRule, find_near_duplicate_groups
from flightloom.llm.packing import pack_documents
from flightloom.llm.quality import (
    Ranker,
    fit_ranker,
    build_preference_pairs,
    score_quality,
)
from flightloom.llm.repetition import evaluate_repetition
from flightloom.llm.tables import LABELS, read_documents, resolve_tokenizer_path
from flightloom.llm.token_files import read_token_files, write_token_files
from flightloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from flightloom.workspace import make_unique_path

TOKENIZER_FILENAME = "byte_bpe_50k.json"
TOKEN_RANKS_FILENAME = "byte_bpe_50k.tiktoken"

# (number of folds, fold held out from training) for each classifier.
QUALITY_HOLDOUT = (5, 0)
TOXICITY_HOLDOUT = (4, 2)


def train_quality_ranker(docs: DataFrame, data_dir: str) -> Ranker:
    """Train the quality ranker on ``docs`` using the labels in ``data_dir``, excluding the holdout fold."""
    labels = LABELS.read(docs.sparkSession, data_dir).filter(~in_fold(*QUALITY_HOLDOUT))
    return fit_ranker(docs, build_preference_pairs(docs, labels))


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on ``docs`` using the labels in ``data_dir``, excluding the holdout fold."""
    return fit_toxicity(
        docs,
        LABELS.read(docs.sparkSession, data_dir).filter(~in_fold(*TOXICITY_HOLDOUT)),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_documents(spark, data_dir), resolve_tokenizer_path(TOKENIZER_FILENAME)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, prediction and holdout flag."""
    docs = read_documents(spark, data_dir)
    return _select_predictions(
        score_quality(docs, train_quality_ranker(docs, data_dir)),
        col("kept"),
        QUALITY_HOLDOUT,
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded bytes."""
    ranks_path = resolve_tokenizer_path(TOKEN_RANKS_FILENAME)
    return bpe.decode(
        bpe.encode(read_documents(spark, data_dir), ranks_path), ranks_path
    ).select(
        "doc_id",
        _count_ids("packed_ids"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and holdout flag."""
    docs = read_documents(spark, data_dir)
    return _select_predictions(
        score_toxicity(docs, train_toxicity_model(docs, data_dir)),
        col("toxic"),
        TOXICITY_HOLDOUT,
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition rules."""
    return evaluate_repetition(read_documents(spark, data_dir))


def word_pair_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 80% Jaccard similarity threshold on word bigrams."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityRule(shingle_words=2)
    )


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and return each document's position and checksum."""
    output_dir = make_unique_path(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(TOKENIZER_FILENAME),
    )
    tokenized_docs = read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", _count_ids("ids"), crc32("ids").alias("ids_crc32")
    )


def _count_ids(packed_ids_col: str) -> Column:
    return (length(packed_ids_col) / 4).cast("bigint").alias("n_tokens")


def _select_predictions(
    scored: DataFrame, prediction: Column, holdout: tuple[int, int]
) -> DataFrame:
    return scored.select(
        "doc_id",
        in_fold(*holdout).alias("held_out"),
        "score",
        prediction.cast("int").alias("predicted"),
    )
