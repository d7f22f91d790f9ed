"""Jobs that aggregate a history table by applicant or account.

When the output columns depend on the category levels in the data, a job writes the wide feature block
and returns it in long format (one row per applicant and feature) so the returned schema is stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave import features, workspace
from riskweave.operators import reshape
from riskweave.operators.joins import join_blocks
from riskweave.operators.rollup import (
    STATISTICS,
    recent_rollup,
    roll_up,
    trailing_rollup,
)
from riskweave.operators.vocabulary import collect_levels, fit_levels, fit_vocabulary
from riskweave.schema import ACCOUNT_ID, APPLICANT_ID, APPLICATION_TABLES, MONTH, SPLIT
from riskweave.session import run_concurrently
from riskweave.sources.tables import read_table, read_tables

# Main amount column of each history table keyed by applicant.
MAIN_AMOUNT_COLUMNS = {
    "bureau": "amt_credit_sum",
    "prev_applications": "amt_credit",
    "installments": "amt_payment",
    "pos_balance": "sk_dpd",
    "card_balance": "amt_balance",
}


def _store_and_melt(
    block: DataFrame, folder: str, key: str = APPLICANT_ID
) -> DataFrame:
    return reshape.melt(workspace.publish_table(block, f"{folder}/block"), [key])


def agg_numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, min, max and sum of each instalment column per applicant."""
    return roll_up(read_table(spark, data_dir, "installments"), APPLICANT_ID, "inst")


def payment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate late payment and underpayment features over each applicant's full history."""
    return features.build_payment_rollup(
        read_table(spark, data_dir, "installments")
    ).features()


def agg_category_shares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the share of each applicant's previous applications at each category level."""
    folder = workspace.resolve_output_dir(spark, output_dir, "agg_category_shares")
    history = reshape.select_categorical_columns(
        read_table(spark, data_dir, "prev_applications"), APPLICANT_ID
    )
    return _store_and_melt(roll_up(history, APPLICANT_ID, "prev"), folder)


def entity_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "bureau",
    key: str = APPLICANT_ID,
    prefix: str = "bureau",
) -> DataFrame:
    """Aggregate any one-to-many table by key into a feature block, choosing statistics by column type."""
    folder = workspace.resolve_output_dir(spark, output_dir, "entity_rollup")
    return _store_and_melt(
        roll_up(read_table(spark, data_dir, table), key, prefix), folder, key
    )


def recent_rollup_pos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate point-of-sale and cash loans over the last 6 and 12 months. Empty windows produce no rows."""
    folder = workspace.resolve_output_dir(spark, output_dir, "recent_rollup_pos")
    history = read_table(spark, data_dir, "pos_balance")
    rollup = recent_rollup(history, APPLICANT_ID, MONTH, "pos", features.RECENT_WINDOWS)
    block = workspace.publish_table(rollup.features(), f"{folder}/block")
    short_window_df, long_window_df = (
        reshape.melt(
            block.where(f"pos_last{window}__{MONTH}__count IS NOT NULL"),
            [APPLICANT_ID],
            [field.name for field in rollup.fields(f"pos_last{window}")],
        )
        for window in features.RECENT_WINDOWS
    )
    return short_window_df.union(long_window_df)


def recent_rollup_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill trailing six-month days-past-due features as of each past month, for backtesting."""
    history = read_table(spark, data_dir, "pos_balance")
    trailing_stats = trailing_rollup(
        history, APPLICANT_ID, MONTH, "sk_dpd", window=6, until=-1
    )
    rename_map = {
        "as_of": "as_of_month",
        **{statistic: f"dpd_{statistic}" for statistic in STATISTICS},
    }
    return trailing_stats.withColumnsRenamed(rename_map)


def join_child_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bureau account with aggregates of its balance months and delinquency flags."""
    tables = read_tables(spark, data_dir, ["bureau", "bureau_balance"])
    monthly_balances = features.with_delinquency(tables["bureau_balance"]).select(
        ACCOUNT_ID, MONTH, "bb_delinq_flag"
    )
    return features.join_monthly_rollup(tables["bureau"], monthly_balances, "bb2")


def two_level_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate monthly bureau balances by account, then by applicant, weighting accounts equally."""
    folder = workspace.resolve_output_dir(spark, output_dir, "two_level_rollup")
    tables = read_tables(spark, data_dir, ["bureau", "bureau_balance"])
    monthly_balances = features.with_delinquency(tables["bureau_balance"])
    accounts, levels = run_concurrently(
        spark,
        lambda: features.join_monthly_rollup(tables["bureau"], monthly_balances, "bb2"),
        lambda: fit_levels(tables["bureau"]),
    )
    return _store_and_melt(roll_up(accounts, APPLICANT_ID, "bureau3", levels), folder)


def join_feature_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all applicants with the count and sum of the main amount column from five history tables.

    Applicants with no history get null; those with history but no valid values get 0.
    """
    tables = read_tables(spark, data_dir, [*APPLICATION_TABLES, *MAIN_AMOUNT_COLUMNS])

    def count_and_sum(table_name: str) -> DataFrame:
        prefix = features.PREFIXES[table_name]
        column = MAIN_AMOUNT_COLUMNS[table_name]
        block = roll_up(
            tables[table_name].select(APPLICANT_ID, column), APPLICANT_ID, prefix
        )
        return block.select(
            APPLICANT_ID, f"{prefix}__{column}__count", f"{prefix}__{column}__sum"
        )

    keys = [SPLIT, APPLICANT_ID]
    applicants = features.union_applicants(tables).select(*keys)
    return reshape.cast_to_finite_floats(
        join_blocks(applicants, map(count_and_sum, MAIN_AMOUNT_COLUMNS), APPLICANT_ID),
        keys,
    )


def rollup_saved_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute category shares of new applicants' previous applications, using exactly the training vocabulary."""
    folder = workspace.resolve_output_dir(spark, output_dir, "rollup_saved_vocabulary")
    tables = read_tables(spark, data_dir, [*APPLICATION_TABLES, "prev_applications"])
    history = reshape.select_categorical_columns(
        tables["prev_applications"], APPLICANT_ID
    )
    # Deduplicate or aggregate the history before each join to limit skew from applicants with many rows.
    train_history = history.distinct().join(
        tables["app_train"], APPLICANT_ID, "left_semi"
    )
    vocabulary = fit_vocabulary({"prev_applications": train_history}).drop("n_rows")
    levels = collect_levels(workspace.publish_table(vocabulary, f"{folder}/vocabulary"))
    block = roll_up(history, APPLICANT_ID, "prev", levels["prev_applications"])
    return _store_and_melt(
        block.join(tables["app_test"], APPLICANT_ID, "left_semi"), folder
    )
