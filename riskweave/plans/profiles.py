"""Jobs that profile the input tables before a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskweave import schema, workspace
from riskweave.functions.names import categorical_columns
from riskweave.operators import profiling
from riskweave.operators.joins import create_local_table, union_all
from riskweave.operators.vocabulary import (
    COLUMN_KEY,
    MISSING_CODE,
    fit_vocabulary,
    with_codes,
)
from riskweave.schema import ACCOUNT_ID, APPLICANT_ID
from riskweave.sources.tables import read_table, read_tables


def profile_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing value count, narrowest type and string cardinality for each input column."""
    return profiling.column_profile(read_tables(spark, data_dir, schema.LOAN_TABLES))


def narrow_column_types(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "pos_balance",
) -> DataFrame:
    """Write and return a history table with non-ID numeric columns downcast to their narrowest types."""
    folder = workspace.resolve_output_dir(spark, output_dir, "narrow_column_types")
    downcast_df = profiling.narrow_numbers(
        read_table(spark, data_dir, table), keep=schema.ID_COLUMNS
    )
    return workspace.publish_table(downcast_df, f"{folder}/narrowed")


def approx_history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute numeric ranges and approximate distinct counts and quartiles, in one scan per raw history table."""
    return profiling.sketch_profile(read_tables(spark, data_dir, schema.RAW_TABLES))


def input_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each history table for key issues that affect rollups and joins.

    Reports null keys and orphan rows (dropped), duplicate rows (double-counted), parents without
    child rows (null features) and key skew.
    """
    tables = read_tables(spark, data_dir, schema.LOAN_TABLES)
    applicants = union_all(
        tables[name].select(APPLICANT_ID) for name in schema.APPLICATION_TABLES
    )

    def audit_table(name: str) -> DataFrame:
        keyed_by_account = name == "bureau_balance"
        parents, join_key = (
            (tables["bureau"], ACCOUNT_ID)
            if keyed_by_account
            else (applicants, APPLICANT_ID)
        )
        key_stats = profiling.key_audit(tables[name], parents, join_key)
        return key_stats.select(lit(name).alias("table_name"), "*")

    return union_all(
        audit_table(name) for name in tables if name not in schema.APPLICATION_TABLES
    )


def category_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each category level with its code and count so later batches are encoded consistently.

    Each column also gets a row for missing values, even if it has none.
    """
    folder = workspace.resolve_output_dir(spark, output_dir, "category_vocabulary")
    tables = read_tables(
        spark, data_dir, [*schema.PROCESSED_TABLES, "bureau_balance", "pos_balance"]
    )
    vocabulary = workspace.materialize(fit_vocabulary(tables))
    zero_count_rows = [
        (name, column, None, 0)
        for name in tables
        for column in categorical_columns(tables[name])
    ]
    null_levels = (
        vocabulary.where(col("level").isNull())
        .union(create_local_table(spark, zero_count_rows, vocabulary.schema))
        .groupBy(*COLUMN_KEY, "level")
        .agg(F.sum("n_rows").alias("n_rows"), lit(MISSING_CODE).alias("code"))
    )
    return workspace.publish_table(
        with_codes(vocabulary).unionByName(null_levels), f"{folder}/vocabulary"
    )
