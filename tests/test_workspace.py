from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from riskweave import filesystem, workspace
from riskweave.operators.joins import broadcast_if_small, collect_at_most
from riskweave.session import run_concurrently


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    path, *_ = workspace.materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert urlparse(path).path.startswith(urlparse(checkpoint_dir).path)
    assert workspace.resolve_output_dir(spark, None, "job").startswith(checkpoint_dir)


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_publish_table_replaces_only_on_success_and_keeps_previous_version(
    spark, tmp_path
):
    path = f"{tmp_path}/table"
    workspace.publish_table(spark.range(3), path)
    with pytest.raises(Exception, match="made-up failure"):
        workspace.publish_table(
            spark.range(3).selectExpr(
                "IF(id < 2, id, raise_error('made-up failure')) id"
            ),
            path,
        )
    assert spark.read.parquet(path).count() == 3
    assert workspace.publish_table(spark.range(5), path).count() == 5
    (backup_path,) = tmp_path.glob("_replaced/*/table")
    assert spark.read.parquet(str(backup_path)).count() == 3
    assert sorted(child.name for child in tmp_path.iterdir()) == ["_replaced", "table"]


def test_publish_json_does_not_overwrite_existing_file(spark, tmp_path):
    filesystem.publish_json(spark, f"{tmp_path}/done.json", {"name": "é"})
    with pytest.raises(FileExistsError):
        filesystem.publish_json(spark, f"{tmp_path}/done.json", {})
    assert filesystem.read_json(spark, f"{tmp_path}/done.json") == {"name": "é"}


def test_bounded_collect_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(9).count, spark.range(2).count) == [9, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(9).count, lambda: 1 / 0)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = workspace.materialize(spark.range(2))
    result_path = workspace.new_scratch_path(spark)
    with workspace.scratch_scope(spark):
        inner_df = workspace.materialize(spark.range(3))
        (threaded_df,) = run_concurrently(
            spark, lambda: workspace.materialize(spark.range(4))
        )
        result_df = workspace.materialize(inner_df.union(threaded_df), result_path)
    assert not any(
        filesystem.exists(spark, path)
        for path in inner_df.inputFiles() + threaded_df.inputFiles()
    )
    assert (outer_df.count(), result_df.count()) == (2, 7)


@pytest.mark.parametrize(
    "payload", ["repeat('x', 10000)", "array_repeat('header', 1000)"]
)
@pytest.mark.parametrize(
    ("n_rows", "broadcast"), [(0, True), (100, True), (3000, False)]
)
def test_lookup_broadcast_depends_on_uncompressed_size(
    spark, payload, n_rows, broadcast
):
    lookup_df = broadcast_if_small(
        spark.range(n_rows).selectExpr("id", f"{payload} AS payload")
    )
    plan = (
        spark.range(10**9)
        .join(lookup_df, "id")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert ("Broadcast" in plan) == broadcast
