import pytest

from riskweave import filesystem, workspace
from riskweave.sources import keyed_table
from riskweave.sources.keyed_table import KeyedTable


def test_read_returns_latest_row_per_key_before_and_after_compaction(spark, tmp_path):
    def create_df(*pairs):
        return spark.createDataFrame(list(pairs), "k int, v int")

    table = KeyedTable(spark, str(tmp_path), ["k"], create_df().schema)
    assert table.read().collect() == []
    expected = {}
    for batch_id in range(keyed_table.MAX_PARTS + 2):
        updates = {batch_id % 3: batch_id, 100 + batch_id: None}
        assert table.upsert(create_df(*updates.items()).coalesce(1), batch_id)
        expected |= updates
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert len(table.read().inputFiles()) == 2
    assert not table.upsert(create_df((0, -1)), 4)
    reopened = KeyedTable(spark, str(tmp_path), ["k"])
    assert reopened.read(matching=create_df((0, 0), (0, 1)).select("k")).collect() == [
        (0, expected[0])
    ]


def test_single_key_batch_reads_and_compacts_only_its_key_range(
    spark, tmp_path, setting
):
    setting(keyed_table.ROWS_PER_RANGE_SETTING, "200")
    table = KeyedTable.of(
        spark.range(1000).selectExpr("id AS k", "0 AS v"), str(tmp_path), "k"
    )
    files_before = set(table.read().inputFiles())
    scratch_dir = workspace.get_application_dir(spark)
    key_df = spark.range(1).selectExpr("7 AS k")
    (matching_file,) = files_before.intersection(
        table.read(matching=key_df).inputFiles()
    )
    assert len(files_before) == 10

    scratch_before = filesystem.list_child_names(spark, scratch_dir)
    for batch_id in range(1, keyed_table.MAX_PARTS + 1):
        table.upsert(key_df.selectExpr("bigint(k) AS k", f"{batch_id} AS v"), batch_id)
    assert filesystem.list_child_names(spark, scratch_dir) == scratch_before
    files_after = set(table.read().inputFiles())
    assert files_before - files_after == {matching_file} and len(files_after) == 10
    assert dict(table.read().collect()) == {
        **dict.fromkeys(range(1000), 0),
        7: keyed_table.MAX_PARTS,
    }

    table.upsert(spark.range(900, 3000).selectExpr("id AS k", "-1 AS v"), 99)
    assert len(table.read().inputFiles()) > 20
    assert dict(table.read().groupBy("v").count().collect()) == {
        0: 899,
        keyed_table.MAX_PARTS: 1,
        -1: 2100,
    }


def test_opening_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, str(tmp_path), ["k"])
