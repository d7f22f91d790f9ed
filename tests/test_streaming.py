"""Test that streaming results match batch results regardless of micro-batch boundaries, restarts and failures."""

import shutil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from riskweave import filesystem, workspace
from riskweave.schema import PROCESSED_TABLES
from riskweave.streaming import features, features_sql, ingest
from riskweave.streaming.runner import (
    FILES_PER_BATCH_SETTING,
    process_available_batches,
    stream_table,
)
from tests.compare import assert_matches_sql
from tests.test_csv import FILES, write_files


class StreamingFileSource:
    """A directory of processed tables, one of which is delivered as three files in random row order."""

    def __init__(self, source_dir, folder, name):
        self.data_dir = str(folder)
        self._folder = folder / f"{name}.parquet"
        self._folder.mkdir(parents=True)
        for static_table in set(PROCESSED_TABLES) - {name}:
            shutil.copyfile(
                f"{source_dir}/{static_table}.parquet",
                folder / f"{static_table}.parquet",
            )
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        shuffled_indices = np.random.default_rng(0).permutation(len(table))
        self._parts = [
            table.take(indices) for indices in np.array_split(shuffled_indices, 3)
        ]

    def bring_forward(self, applicant_ids):
        """Move the given applicants' rows into the first file."""
        predicate = pc.field("sk_id_curr").isin(applicant_ids)
        first_part, *later_parts = self._parts
        moved_parts = [part.filter(predicate) for part in later_parts]
        self._parts = [
            pa.concat_tables([first_part, *moved_parts]),
            *(part.filter(~predicate) for part in later_parts),
        ]

    def deliver(self, *part_indices):
        for index in part_indices:
            pq.write_table(self._parts[index], self._folder / f"part-{index}.parquet")


@pytest.fixture(autouse=True)
def small_batches(setting):
    setting(FILES_PER_BATCH_SETTING, "1")
    setting("spark.sql.shuffle.partitions", "2")


def inject_failure_before_commit(monkeypatch, run_stream):
    """Run the stream and fail a micro-batch after it writes all its output but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, on_batch):
        def process_then_fail(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            raise OSError("made-up failure")

        return original_foreach_batch(writer, process_then_fail)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        run_stream()


def test_stream_recovers_from_failure_between_aggregation_levels(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_publish_json = filesystem.publish_json

    def publish_accounts_only(session, path, content):
        if path.endswith("batch-0.json") and "/table/" in path:
            raise OSError("made-up failure")
        original_publish_json(session, path, content)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(filesystem, "publish_json", publish_accounts_only)
        features.stream_bureau_delinquency(spark, odd_dir, str(tmp_path))
    recovered_df = features.stream_bureau_delinquency(spark, odd_dir, str(tmp_path))
    assert_matches_sql(recovered_df, features_sql.BUREAU_DELINQUENCY, odd_dir)


def test_csv_files_are_ingested_exactly_once(spark, tmp_path, monkeypatch):
    first_file, *later_files = FILES

    def run_ingestion():
        return ingest.ingest_csv_deliveries(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    (tmp_path / "in").mkdir()
    assert run_ingestion().count() == 0
    write_files(tmp_path / "in", {first_file: FILES[first_file]})
    assert run_ingestion().count() == 1
    write_files(tmp_path / "in", {name: FILES[name] for name in later_files})
    inject_failure_before_commit(monkeypatch, run_ingestion)
    assert sorted(run_ingestion().collect()) == [
        ("loans", "a 1+1.csv", 3, 2, 1, 11),
        ("loans", "b.csv", 2, 0, 0, 2),
        ("loans", "headless.csv", 0, 2, 0, 0),
        ("loans", "only_header.csv", 0, 0, 0, 0),
        ("other", "c.csv", 3, 0, 0, 0),
    ]
    assert spark.read.parquet(f"{tmp_path}/out/rejected").count() == 4
    loans_df = spark.read.option("mergeSchema", "true").parquet(
        f"{tmp_path}/out/tables/loans"
    )
    assert sorted(loans_df.dropna(subset="note").select("id", "note").collect()) == [
        (" 1 ", 'x, "y"'),
        ("9223372036854775807", "back\\slash"),
    ]
    assert loans_df.count() == 5


def test_scratch_data_does_not_accumulate_across_batches(spark, tmp_path):
    spark.range(0, 20, 1, 20).write.parquet(f"{tmp_path}/numbers.parquet")
    scratch_counts = []

    def materialize_batch(batch_df, batch_id):
        workspace.materialize(batch_df)
        scratch_counts.append(
            len(
                filesystem.list_child_names(spark, workspace.get_application_dir(spark))
            )
        )

    process_available_batches(
        stream_table(spark, str(tmp_path), "numbers"),
        f"{tmp_path}/out",
        materialize_batch,
    )
    assert len(scratch_counts) == 20 and len(set(scratch_counts)) == 1
