"""Jobs that run each corpus operator with production parameters on a data directory's ``documents`` table."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, size

from riskweave import workspace
from riskweave.llm import (
    exact_dedup,
    frames,
    jaccard_join,
    licenses,
    packing,
    pii,
    quality,
    segmentation,
    sharding,
    token_files,
    toxicity,
)
from riskweave.llm.tokenizing import resolve_vocabulary_path

log = logging.getLogger(__name__)

TOXICITY_THRESHOLD = 0.3
SURROGATE_KEY_SETTING = "spark.riskweave.surrogateSecret"
DEFAULT_SURROGATE_KEY = "riskweave"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
TOKEN_FILE_VOCABULARY = "word_bpe_49k.json"
TOKEN_FILE_END_ID = 1
SEQUENCE_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_END_ID = 0
SEQUENCE_LENGTH = 2048
N_SHARDS = 16


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout split, whose labels are used for evaluation and never for training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train on the documents that appear in the ``labels`` table, excluding the holdout split."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet").where(
        ~is_held_out()
    )
    return toxicity.fit_toxicity(toxicity.sample_labelled(docs, labels, "toxic"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = read_documents(spark, data_dir)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    scores = train_toxicity_model(docs, data_dir).score(docs)
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def report_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (Jaccard similarity >= 0.75 on five-word shingles)."""
    return jaccard_join.find_near_duplicates(read_documents(spark, data_dir))


def sample_document_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample four distinct SentencePiece segmentations per document, with their inclusion scores."""
    model_path = resolve_vocabulary_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    return segmentation.sample_segmentations(
        read_documents(spark, data_dir), model_path
    )


def report_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and their positions."""
    return licenses.scan_licenses(read_documents(spark, data_dir))


def get_surrogate_key(spark: SparkSession) -> str:
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can test a guess against the surrogates",
            SURROGATE_KEY_SETTING,
        )
    return key or DEFAULT_SURROGATE_KEY


def pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogates, and return each document's text and replacement spans."""
    report = pii.pseudonymise(
        read_documents(spark, data_dir), get_surrogate_key(spark)
    ).report
    return report.withColumn("n_replaced", size("spans"))


def report_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, deviations from its language profile and quality filter result."""
    docs = read_documents(spark, data_dir)
    return quality.evaluate_quality(docs, quality.fit_language_profiles(docs))


def report_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, data_dir))


def write_and_checksum_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token files, read them back and return a checksum per document."""
    output_path = workspace.resolve_output_dir(spark, output_dir, "token_files")
    vocabulary_path = resolve_vocabulary_path(TOKEN_FILE_VOCABULARY, tokenizer_dir)
    token_files.write_token_files(
        read_documents(spark, data_dir), output_path, vocabulary_path, TOKEN_FILE_END_ID
    )
    return token_files.read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "n_bytes"
    )


def build_sequence_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into pieces of at most ``SEQUENCE_LENGTH`` tokens, with token ids and their checksum."""
    vocabulary_path = resolve_vocabulary_path(SEQUENCE_VOCABULARY, tokenizer_dir)
    pieces = packing.split_into_pieces(
        docs, vocabulary_path, SEQUENCE_LENGTH, SEQUENCE_END_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece to a training sequence and a position within it."""
    pieces = build_sequence_pieces(read_documents(spark, data_dir), tokenizer_dir)
    return packing.pack(pieces.drop("ids"), SEQUENCE_LENGTH)


def assign_stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shards have equal row counts and are stratified by source."""
    text = frames.text_or_empty().cast("binary")
    doc_metadata = read_documents(spark, data_dir).select(
        "doc_id",
        "source",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return sharding.assign_shards(doc_metadata, N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )
