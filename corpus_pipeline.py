"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove exact and near duplicates, replace PII with surrogates,
then tokenise and pack the text. Each stage processes the full output of the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave import workspace
from riskweave.llm import exact_dedup, jaccard_join, jobs, packing, pii


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the ``labels`` table in ``sf_dir``."""
    return jobs.train_toxicity_model(docs, sf_dir).drop_toxic(
        docs, jobs.TOXICITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Null text counts as empty, and identical rows are kept once."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster. Texts without words are all kept."""
    return jaccard_join.drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets in every document with surrogates. Null text stays null."""
    return pii.pseudonymise(
        docs, jobs.get_surrogate_key(spark), length_column="n_chars"
    ).docs


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and packed position. Null text yields only the end token."""
    return packing.pack(jobs.build_sequence_pieces(docs), jobs.SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result as Parquet under the stage name.

    Extra columns pass through all stages but the last. Empty input produces empty output.
    """
    folder = workspace.resolve_output_dir(spark, output_dir, "corpus_pipeline")
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with workspace.scratch_scope(spark):
            docs = workspace.publish_table(
                stage(spark, docs, sf_dir), f"{folder}/{name}"
            )
    return docs
