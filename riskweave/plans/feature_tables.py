"""Jobs that build, encode and screen the feature sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskweave import workspace
from riskweave.features import (
    KEY_COLUMNS,
    PREFIXES,
    V1,
    V2,
    V3,
    FeatureSet,
    union_applicants,
)
from riskweave.functions import names
from riskweave.functions.names import quoted
from riskweave.operators import distribution, metrics, reshape
from riskweave.operators.matrix import FeatureMatrix
from riskweave.operators.rollup import Rollup
from riskweave.schema import APPLICANT_ID, SPLIT, TARGET
from riskweave.session import run_concurrently, settings_changed
from riskweave.sources.tables import Tables, read_tables

# Allow one concurrent file writer per split partition so Spark does not sort the wide rows before writing.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def store_features_and_labels(
    features_df: DataFrame, app_train: DataFrame, folder: str
) -> DataFrame:
    """Write ``features/split=train``, ``features/split=test`` and ``labels``; return the features."""
    labels = app_train.select(APPLICANT_ID, col(TARGET).cast("int"))
    with settings_changed(features_df.sparkSession, _CONCURRENT_WRITER_CONF):
        published_features, _ = run_concurrently(
            features_df.sparkSession,
            lambda: workspace.publish_table(
                features_df, f"{folder}/features", partition_by=SPLIT
            ),
            lambda: workspace.publish_table(labels, f"{folder}/labels"),
        )
    return published_features


def feature_cells(
    spark: SparkSession,
    data_dir: str,
    feature_set: FeatureSet,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a feature set's wide tables and labels, and return the non-null values in long format."""
    folder = workspace.resolve_output_dir(
        spark, output_dir, f"features_{feature_set.name}"
    )
    tables = read_tables(spark, data_dir, feature_set.tables)
    feature_table = feature_set.table(tables).without_key(TARGET)
    wide_df = store_features_and_labels(
        feature_table.wide(), tables["app_train"], folder
    )
    keys = [SPLIT, APPLICANT_ID]
    numeric_values = reshape.melt(
        wide_df, keys, names.numeric_columns(wide_df, keys), "float"
    )
    string_values = reshape.melt(
        wide_df, keys, names.string_columns(wide_df, keys), "string"
    )
    return numeric_values.where("value IS NOT NULL").unionByName(
        string_values.where("value IS NOT NULL").withColumnRenamed(
            "value", "text_value"
        ),
        allowMissingColumns=True,
    )


def features_v1(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the base features from application columns, bureau accounts and previous applications."""
    return feature_cells(spark, data_dir, V1, output_dir)


def features_v2(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the all-history features from application columns and every column of all six history tables."""
    return feature_cells(spark, data_dir, V2, output_dir)


def features_v3(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the base features plus recent-window, payment behaviour, utilization and delinquency features."""
    return feature_cells(spark, data_dir, V3, output_dir)


def _store_matrix(matrix: FeatureMatrix, tables: Tables, folder: str) -> DataFrame:
    workspace.publish_table(matrix.layout(), f"{folder}/feature_names")
    return store_features_and_labels(
        matrix.without_key(TARGET).wide(), tables["app_train"], folder
    )


def model_matrix_v2(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the all-history feature matrix, one-hot encoding strings with levels from both splits."""
    folder = workspace.resolve_output_dir(spark, output_dir, "model_matrix_v2")
    tables = read_tables(spark, data_dir, V2.tables)
    return _store_matrix(V2.one_hot_matrix(tables), tables, folder)


def model_matrix_v3(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the behaviour feature matrix, ordinal-encoding strings with training levels."""
    folder = workspace.resolve_output_dir(spark, output_dir, "model_matrix_v3")
    tables = read_tables(spark, data_dir, V3.tables)
    return _store_matrix(V3.ordinal_matrix(tables), tables, folder)


def _build_numeric_base_features(
    applications: DataFrame, tables: Tables, key: str
) -> FeatureMatrix:
    """Join numeric application columns with aggregates of the base history tables' numeric columns."""

    def aggregate_history(table_name: str) -> FeatureMatrix:
        numeric_df = tables[table_name].select(
            *map(quoted, names.numeric_columns(tables[table_name]))
        )
        return Rollup(numeric_df, APPLICANT_ID, {PREFIXES[table_name]: None}).matrix()

    application_fields = names.passthrough_fields(
        names.numeric_columns(applications, exclude=KEY_COLUMNS)
    )
    return FeatureMatrix.of(applications, [key], application_fields).join(
        map(aggregate_history, V1.histories)
    )


def _with_empty_groups(
    stats: DataFrame, groups: DataFrame, count_columns: list[str]
) -> DataFrame:
    return groups.join(stats, groups.columns, "left").fillna(0, count_columns)


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute univariate AUC per numeric base feature to detect uninformative features and target leakage."""
    tables = read_tables(spark, data_dir, ["app_train", *V1.histories])
    matrix = _build_numeric_base_features(tables["app_train"], tables, TARGET)
    metrics_df = metrics.evaluate(
        matrix.long().where("value IS NOT NULL"), ["feature"], TARGET, "value"
    )
    all_features = matrix.layout().selectExpr("raw_name AS feature")
    return _with_empty_groups(
        metrics_df.select("feature", "n", "n_pos", "auc"), all_features, ["n", "n_pos"]
    )


def train_test_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric base feature by split to compare the train and test distributions."""
    tables = read_tables(spark, data_dir, V1.tables)
    matrix = _build_numeric_base_features(union_applicants(tables), tables, SPLIT)
    stats = distribution.describe(matrix.long(), ["feature", SPLIT], "value", "v_")
    stat_columns = ("v_mean", "v_min", "v_q25", "v_q50", "v_q75", "v_max")
    profile = stats.selectExpr(
        "feature", SPLIT, "n", "n_rows - n AS n_missing", *stat_columns
    )
    all_groups = matrix.layout().selectExpr(
        "raw_name AS feature", f"explode(array('train', 'test')) AS {SPLIT}"
    )
    return _with_empty_groups(profile, all_groups, ["n", "n_missing"])
