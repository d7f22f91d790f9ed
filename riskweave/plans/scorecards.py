"""Join external scorecard scores to training and new applicants on the applicant ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskweave.functions.scores import is_probability
from riskweave.schema import APPLICANT_ID, SCORES, TARGET
from riskweave.sources.tables import read_tables


def with_labels(scores: DataFrame, app_train: DataFrame, *attributes: str) -> DataFrame:
    """Join scores to training applicants, adding the label as ``y`` and the given attributes."""
    return scores.join(
        app_train.select(APPLICANT_ID, col(TARGET).alias("y"), *attributes),
        APPLICANT_ID,
    )


def get_labelled_scores(
    scores: DataFrame, app_train: DataFrame, *attributes: str
) -> DataFrame:
    """Filter scores to valid probabilities and apply ``with_labels``."""
    return with_labels(scores.where(is_probability()), app_train, *attributes)


def get_new_applicant_scores(scores: DataFrame, app_test: DataFrame) -> DataFrame:
    """Return scores for new applicants, keeping only valid probabilities."""
    return scores.where(is_probability()).join(app_test, APPLICANT_ID, "left_semi")


def read_scores_and_applications(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Return the scores table, followed by the named application tables."""
    return list(read_tables(spark, data_dir, [SCORES, *table_names]).values())


def read_labelled_scores(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    return get_labelled_scores(
        *read_scores_and_applications(spark, data_dir, "app_train"), *attributes
    )


def read_labelled_and_new_scores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    scores, app_train, app_test = read_scores_and_applications(
        spark, data_dir, "app_train", "app_test"
    )
    return get_labelled_scores(scores, app_train), get_new_applicant_scores(
        scores, app_test
    )
