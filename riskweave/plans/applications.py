"""Jobs on the application tables: alignment, encoding, splits and weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskweave import workspace
from riskweave.features import union_applicants
from riskweave.functions import credit
from riskweave.operators import reshape, sampling
from riskweave.operators.encoding import OrdinalEncoder, one_hot
from riskweave.operators.matrix import FeatureMatrix
from riskweave.operators.vocabulary import fit_vocabulary
from riskweave.plans.feature_tables import store_features_and_labels
from riskweave.schema import APPLICANT_ID, APPLICATION_TABLES, SPLIT, TARGET
from riskweave.session import run_concurrently
from riskweave.sources.tables import read_table, read_tables


def _read_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_applicants(read_tables(spark, data_dir, APPLICATION_TABLES))


def _read_one_hot_applicants(spark: SparkSession, data_dir: str) -> FeatureMatrix:
    return one_hot(
        _read_applicants(spark, data_dir).drop(TARGET), [SPLIT, APPLICANT_ID]
    )


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_train").select(APPLICANT_ID, TARGET)


def split_label_align(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union all applicants on their shared columns, and write the splits and labels separately."""
    output_path = workspace.resolve_output_dir(spark, output_dir, "split_label_align")
    tables = read_tables(spark, data_dir, APPLICATION_TABLES)
    aligned_df = union_applicants(tables)
    store_features_and_labels(aligned_df.drop(TARGET), tables["app_train"], output_path)
    return aligned_df


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform new applications to the training schema and column order, excluding the target."""
    tables = read_tables(spark, data_dir, APPLICATION_TABLES)
    return reshape.conform_to_schema(
        tables["app_test"], tables["app_train"].drop(TARGET).schema
    )


def age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's age in years and the age band used in group reports."""
    ages_df = _read_applicants(spark, data_dir).select(
        SPLIT, APPLICANT_ID, credit.age_in_years().alias("age")
    )
    return ages_df.withColumn("age_band", credit.age_band(col("age")))


def encode_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the training applications to a numeric matrix, ordinal-encoding string columns."""
    train_df = read_table(spark, data_dir, "app_train").drop(TARGET)
    return OrdinalEncoder.fit(train_df).transform(train_df, [APPLICANT_ID]).wide()


def encode_ordinal_saved(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the training vocabulary and ordinal-encode new applications with it, so the codes match."""
    output_path = workspace.resolve_output_dir(
        spark, output_dir, "encode_ordinal_saved"
    )
    tables = read_tables(spark, data_dir, APPLICATION_TABLES)
    vocabulary = workspace.publish_table(
        fit_vocabulary({"app_train": tables["app_train"]}), f"{output_path}/vocabulary"
    )
    test_df = union_applicants(tables).where(col(SPLIT) == "test").drop(SPLIT, TARGET)
    return (
        OrdinalEncoder(vocabulary, "app_train")
        .transform(test_df, [APPLICANT_ID])
        .wide()
    )


def encode_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each application as an array of numeric and one-hot features, and write their names by position."""
    output_path = workspace.resolve_output_dir(spark, output_dir, "encode_one_hot")
    matrix = _read_one_hot_applicants(spark, data_dir)
    workspace.publish_table(matrix.layout(), f"{output_path}/feature_names")
    return matrix.packed()


def rename_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one-hot encoded applications with sanitized, unique column names, and return the name mapping."""
    output_path = workspace.resolve_output_dir(spark, output_dir, "rename_features")
    matrix = _read_one_hot_applicants(spark, data_dir)
    name_mapping_df, _ = run_concurrently(
        spark,
        lambda: workspace.publish_table(
            matrix.layout(leading=[APPLICANT_ID]), f"{output_path}/feature_names"
        ),
        lambda: workspace.publish_table(
            matrix.wide(), f"{output_path}/features", partition_by=SPLIT
        ),
    )
    return name_mapping_df


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training applicant to one of five stratified cross-validation folds."""
    return sampling.assign_folds(_read_labels(spark, data_dir), APPLICANT_ID, TARGET)


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 15% of the training applicants, rounded up, to a stratified holdout set."""
    return sampling.assign_holdout(_read_labels(spark, data_dir), APPLICANT_ID, TARGET)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """A weight per training applicant under which the rare defaults count as much as the rest."""
    labels_df = _read_labels(spark, data_dir)
    weight = sampling.class_weight(
        TARGET, sampling.compute_positive_weight(labels_df, TARGET)
    )
    return labels_df.withColumn("weight", weight)
