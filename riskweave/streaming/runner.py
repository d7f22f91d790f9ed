"""Sources, triggers and idempotent sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from riskweave import filesystem, workspace
from riskweave.operators.joins import create_local_table
from riskweave.sources.keyed_table import KeyedTable

FILES_PER_BATCH_SETTING = "spark.riskweave.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 10_000
BATCH_ID = "batch_id"


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that limits the number of files per micro-batch."""
    max_files = spark.conf.get(FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH))
    # By default the source would skip a late file that is over a week older than the newest file.
    return spark.readStream.options(maxFilesPerTrigger=max_files, maxFileAge="36500d")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` as a stream that picks up files added to that directory."""
    path = f"{data_dir}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    if filesystem.is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a single file path.
        path = f"{data_dir}/{{{name}}}.parquet"
    return create_stream_reader(spark).schema(schema).parquet(path)


def process_available_batches(
    stream_df: DataFrame,
    folder: str,
    on_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Process all available data, then stop.

    After a crash the last batch is replayed with the same batch ID, so ``on_batch`` must be
    idempotent. Any scratch tables it creates are deleted after each batch.
    """

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        with workspace.scratch_scope(stream_df.sparkSession):
            on_batch(batch_df, batch)

    query = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, keys: Sequence[str], folder: str
) -> DataFrame:
    """Upsert the changed groups of a streaming aggregate into ``folder/table`` after each batch.

    There is no watermark, because late data must always be included.
    """
    table = KeyedTable(
        aggregate_df.sparkSession, f"{folder}/table", keys, aggregate_df.schema
    )

    def upsert_batch(updates_df: DataFrame, batch: int) -> None:
        if not table.upsert(updates_df, batch):
            # Spark commits the aggregation state only if the batch is computed, even on a replay.
            updates_df.write.format("noop").mode("append").save()

    process_available_batches(aggregate_df, folder, upsert_batch, mode="update")
    return table.read()


def append_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Append a batch to a Parquet table as its own partition, unless that partition already exists."""
    partition_path = f"{path}/{BATCH_ID}={batch}"
    if not filesystem.exists(rows.sparkSession, partition_path):
        workspace.publish_table(rows, partition_path)


def read_appended_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all batches written by ``append_batch``, or return an empty DataFrame if there are none."""
    if not filesystem.glob_paths(spark, f"{path}/{BATCH_ID}=*"):
        return create_local_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path).drop(BATCH_ID)
