"""Streaming jobs that update history features, using the same definitions as the batch rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskweave import features, workspace
from riskweave.operators.rollup import STATISTICS, recent_rollup, roll_up
from riskweave.schema import ACCOUNT_ID, APPLICANT_ID, MONTH
from riskweave.sources.keyed_table import KeyedTable
from riskweave.sources.tables import read_table
from riskweave.streaming.runner import (
    process_available_batches,
    upsert_streaming_aggregate,
    stream_table,
)

_DELINQUENCY_RATE_COLUMN = "bb2__bb_delinq_flag__mean"
_MONTH_COUNT_COLUMN = "bb2__bb_delinq_flag__count"


def stream_payment_behaviour(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each applicant's payment behaviour features as payments arrive."""
    job_dir = workspace.resolve_output_dir(
        spark, output_dir, "stream_payment_behaviour"
    )
    behaviour_df = features.build_payment_rollup(
        stream_table(spark, data_dir, "installments")
    ).features()
    return upsert_streaming_aggregate(behaviour_df, [APPLICANT_ID], job_dir)


def stream_recent_utilization(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each applicant's 6- and 12-month card utilization as statements arrive."""
    job_dir = workspace.resolve_output_dir(
        spark, output_dir, "stream_recent_utilization"
    )
    statements_df = features.with_utilization(
        stream_table(spark, data_dir, "card_balance")
    )
    monthly_df = statements_df.select(APPLICANT_ID, MONTH, "utilization")
    features_df = recent_rollup(
        monthly_df, APPLICANT_ID, MONTH, "cc", features.RECENT_WINDOWS
    ).features()
    utilization_columns = (
        column for column in features_df.columns if "__utilization__" in column
    )
    return upsert_streaming_aggregate(
        features_df.select(APPLICANT_ID, *utilization_columns), [APPLICANT_ID], job_dir
    )


def _aggregate_applicant_delinquency(accounts_df: DataFrame) -> DataFrame:
    return roll_up(
        accounts_df.select(APPLICANT_ID, _DELINQUENCY_RATE_COLUMN, _MONTH_COUNT_COLUMN),
        APPLICANT_ID,
        "bureau3",
    ).select(
        APPLICANT_ID,
        *(
            f"bureau3__{_DELINQUENCY_RATE_COLUMN}__{statistic}"
            for statistic in STATISTICS
        ),
        col(f"bureau3__{_MONTH_COUNT_COLUMN}__sum").cast("bigint").alias("n_months"),
    )


def stream_bureau_delinquency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update delinquency rates per account, and their statistics per applicant.

    A new month can lower an account's rate, and a running maximum cannot retract the old value. So
    streaming state is kept only per account; applicants whose accounts changed are recomputed from
    the stored accounts. The account-to-applicant lookup table is written on the first run.
    """
    job_dir = workspace.resolve_output_dir(
        spark, output_dir, "stream_bureau_delinquency"
    )
    bureau_df = read_table(spark, data_dir, "bureau").select(ACCOUNT_ID, APPLICANT_ID)
    owners_table = KeyedTable.of(bureau_df, f"{job_dir}/owners", ACCOUNT_ID)
    reports_df = features.with_delinquency(
        stream_table(spark, data_dir, "bureau_balance")
    )
    flags_df = reports_df.select(ACCOUNT_ID, "bb_delinq_flag")
    rates_df = roll_up(flags_df, ACCOUNT_ID, "bb2").select(
        ACCOUNT_ID, _DELINQUENCY_RATE_COLUMN, _MONTH_COUNT_COLUMN
    )

    accounts_table = KeyedTable(
        spark,
        f"{job_dir}/accounts",
        [ACCOUNT_ID],
        bureau_df.join(rates_df, ACCOUNT_ID).schema,
        APPLICANT_ID,
    )
    schema = _aggregate_applicant_delinquency(accounts_table.read()).schema
    applicants_table = KeyedTable(spark, f"{job_dir}/table", [APPLICANT_ID], schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_rates_df = workspace.materialize(batch_df)
        updates_df = workspace.materialize(
            owners_table.read(matching=changed_rates_df).join(
                changed_rates_df, ACCOUNT_ID
            )
        )
        accounts_table.upsert(updates_df, batch_id)
        applicants_table.upsert(
            _aggregate_applicant_delinquency(accounts_table.read(matching=updates_df)),
            batch_id,
        )

    process_available_batches(rates_df, job_dir, upsert_batch, mode="update")
    return applicants_table.read()
