"""Streaming ingestion of CSV deliveries, processing each file exactly once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskweave import workspace
from riskweave.plans.deliveries import feed_table_path
from riskweave.session import run_concurrently
from riskweave.sources.csv_files import CsvFiles, read_lines, get_types_by_feed
from riskweave.streaming.runner import (
    append_batch,
    process_available_batches,
    create_stream_reader,
    read_appended_batches,
)

_LEDGER_SCHEMA = (
    "feed string, file_name string, n_accepted bigint, n_rejected bigint, n_empty bigint,"
    " n_missing_fields bigint"
)


def ingest_csv_deliveries(
    spark: SparkSession, delivery_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append rows from new files to one table per feed, and return the ledger of all ingested files.

    ``delivery_dir`` has one subdirectory per feed, into which files must be moved atomically. Values
    stay strings, since a later file could conflict with any type inferred now. Batches may have
    different columns, so read a feed's table with ``mergeSchema``.
    """
    job_dir = workspace.resolve_output_dir(spark, output_dir, "ingest_csv_deliveries")

    def ingest_batch(lines_df: DataFrame, batch_id: int) -> None:
        files = CsvFiles(lines_df)
        types_by_feed = get_types_by_feed(
            files.columns().withColumn("data_type", lit("string"))
        )
        tables_by_path = {
            f"{job_dir}/ledger": files.ledger(),
            f"{job_dir}/rejected": files.rejected(),
            **{
                feed_table_path(job_dir, feed): files.table(types, feed).drop("path")
                for feed, types in types_by_feed.items()
            },
        }
        run_concurrently(
            spark,
            *(
                partial(append_batch, df, path, batch_id)
                for path, df in tables_by_path.items()
            ),
        )

    process_available_batches(
        read_lines(create_stream_reader(spark), delivery_dir), job_dir, ingest_batch
    )
    return read_appended_batches(spark, f"{job_dir}/ledger", _LEDGER_SCHEMA)
