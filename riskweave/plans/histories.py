"""Row-level transformations of the loan history tables. Each job is a single scan with no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskweave import features
from riskweave.functions import credit
from riskweave.operators.reshape import cast_to_finite_floats
from riskweave.operators.rollup import filter_recent_rows
from riskweave.schema import ACCOUNT_ID, APPLICANT_ID, LOAN_ID, MONTH
from riskweave.sources.tables import read_table


def _read_payment_signals(
    spark: SparkSession, data_dir: str, *signal_columns: str
) -> DataFrame:
    payments = read_table(spark, data_dir, "installments").withColumns(
        credit.payment_signals()
    )
    return payments.select(
        LOAN_ID, APPLICANT_ID, "num_instalment_number", *signal_columns
    )


def payment_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's delay in days and flag late payments."""
    return _read_payment_signals(spark, data_dir, "payment_delay", "late_flag")


def payment_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each payment to its instalment amount and flag underpayments."""
    return _read_payment_signals(spark, data_dir, "payment_ratio", "underpay_flag")


def card_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credit limit utilization for each card and month."""
    monthly_balances = features.with_utilization(
        read_table(spark, data_dir, "card_balance")
    )
    return monthly_balances.select(LOAN_ID, APPLICANT_ID, MONTH, "utilization")


def delinquency_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a delinquency flag to each monthly bureau balance record."""
    return features.with_delinquency(read_table(spark, data_dir, "bureau_balance"))


def filter_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter monthly loan balances to the long lookback window and flag rows also in the short window."""
    short_window, long_window = features.RECENT_WINDOWS
    recent_balances = filter_recent_rows(
        read_table(spark, data_dir, "pos_balance"), MONTH, long_window
    )
    return recent_balances.withColumn(
        f"in_last{short_window}", col(MONTH) >= -short_window
    )


def finite_float_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast numeric bureau features to single precision, replacing non-finite values with null."""
    return cast_to_finite_floats(
        read_table(spark, data_dir, "bureau"), keep=[ACCOUNT_ID, APPLICANT_ID]
    )
