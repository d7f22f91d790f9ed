"""Test that physical plans avoid shuffles, scans, sorts and broadcasts that would not scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from riskweave import features
from riskweave.functions.csv_text import EXPORT_DIALECT
from riskweave.operators.joins import BROADCAST_LIMIT_SETTING, broadcast_if_small
from riskweave.operators.rollup import recent_rollup
from riskweave.plans import (
    applications,
    calibration,
    evaluation,
    feature_tables,
    histories,
    rollups,
)
from riskweave.sources import csv_tables
from riskweave.sources.csv_files import CsvFiles
from riskweave.sources.csv_tables import CsvTable
from riskweave.sources.keyed_table import KeyedTable
from riskweave.sources.tables import read_table, read_tables
from tests.test_csv import write_files


@pytest.fixture(autouse=True)
def tables_too_large_to_broadcast(setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.maxMetadataStringLength", "1000")


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df):
    return re.findall(r"\bExchange (?:hashpartitioning\()?(\w+)", get_physical_plan(df))


@pytest.mark.parametrize(
    "job",
    [
        histories.payment_ratio,
        histories.filter_recent,
        applications.encode_one_hot,
        applications.class_weights,
    ],
)
def test_row_wise_jobs_do_not_shuffle(spark, data_dir, job):
    assert get_shuffle_keys(job(spark, data_dir)) == []


def test_rollup_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, data_dir
):
    behaviour_df = rollups.payment_behaviour(spark, data_dir)
    assert get_shuffle_keys(behaviour_df) == ["sk_id_curr"]
    assert "partial_sum" in get_physical_plan(
        behaviour_df
    ) and "sk_id_prev" not in get_physical_plan(behaviour_df)


def test_recent_windows_share_one_filtered_scan(spark, data_dir):
    history_df = read_table(spark, data_dir, "pos_balance")
    plan = get_physical_plan(
        recent_rollup(
            history_df, "sk_id_curr", "months_balance", "pos", (6, 12)
        ).features()
    )
    assert (
        plan.count("FileScan") == 1 and "GreaterThanOrEqual(months_balance,-12)" in plan
    )


def test_widest_feature_set_shuffles_each_table_once_per_key(spark, data_dir):
    matrix_df = features.V3.ordinal_matrix(
        read_tables(spark, data_dir, features.V3.tables)
    ).packed()
    assert (
        sorted(get_shuffle_keys(matrix_df)) == ["sk_id_bureau"] * 2 + ["sk_id_curr"] * 6
    )
    assert get_physical_plan(matrix_df).count(
        "FileScan"
    ) == 8 and "Broadcast" not in get_physical_plan(matrix_df)


def test_packed_feature_blocks_are_never_auto_broadcast(spark, data_dir, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "1g")
    matrix = features.V1.table(read_tables(spark, data_dir, features.V1.tables))
    assert "Broadcast" not in get_physical_plan(matrix.packed())


def test_only_tables_within_size_limit_are_broadcast(spark, setting):
    setting(BROADCAST_LIMIT_SETTING, "20000")
    small_join_df, large_join_df = (
        spark.range(9).join(broadcast_if_small(spark.range(n)), "id")
        for n in (9, 90_000)
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        small_join_df
    ) and "Broadcast" not in get_physical_plan(large_join_df)


@pytest.mark.parametrize(
    "job",
    [
        applications.stratified_folds,
        evaluation.roc_auc_gini,
        evaluation.threshold_curve,
        evaluation.late_payer_capture,
        evaluation.top_risk_applicants,
        evaluation.score_summary,
        evaluation.score_histogram,
        calibration.sink_scores_csv,
    ],
)
def test_jobs_avoid_full_group_sorts_and_cartesian_joins(
    spark, data_dir, monkeypatch, job
):
    plans = []
    original_init = DataFrameWriter.__init__

    def init_spy(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_spy)
    result_df = job(spark, data_dir)
    plan_text = "\n".join([*plans, get_physical_plan(result_df)])
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_text)
    # Every window must either be partitioned by range or run over the per-range totals.
    assert all(
        "_range" in window
        for window in re.findall(r"windowspecdefinition\((.*?)specified", plan_text)
    )


def test_csv_parsing_does_not_shuffle(spark, tmp_path):
    root = write_files(tmp_path, {"feed/a.csv": ["id,note,amount", "1,x,2.5"]})
    assert get_shuffle_keys(CsvFiles.read(spark, root).table({"id": "bigint"})) == []
    plan = get_physical_plan(
        CsvTable(spark, root, EXPORT_DIALECT).read().select("amount")
    )
    assert (
        "ReadSchema: struct<_c2:string>" in plan
        and "RLIKE" not in plan
        and "Exchange" not in plan
    )


def test_keyed_table_lookup_of_few_keys_does_not_shuffle(spark, tmp_path):
    table = KeyedTable.of(spark.range(100), str(tmp_path), "id")
    assert get_shuffle_keys(table.read(matching=spark.range(3))) == []


def test_csv_header_detection_does_not_sort(spark, tmp_path, monkeypatch):
    (tmp_path / "loans.csv").write_text("id,amount\n1,2.5\n")
    describe = csv_tables._describe_files
    captured = []
    monkeypatch.setattr(
        csv_tables,
        "_describe_files",
        lambda lines: captured.append(describe(lines)) or captured[0],
    )
    assert CsvTable(spark, str(tmp_path), EXPORT_DIALECT).types == {
        "id": "bigint",
        "amount": "double",
    }
    assert "Sort" not in get_physical_plan(captured[0])


def test_wide_features_are_written_by_split_without_a_sort(spark, tmp_path):
    df = spark.range(100).selectExpr(
        "IF(id % 5 = 0, 'test', 'train') AS split", "id AS sk_id_curr", "id / 2 AS x"
    )
    stored_df = feature_tables.store_features_and_labels(
        df, df.selectExpr("*", "1 AS target"), str(tmp_path)
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(10)
    )
    plans = [
        executions.apply(index).physicalPlanDescription()
        for index in range(executions.size())
    ]
    write_plans = [
        plan for plan in plans if tmp_path.name in plan and "WriteFiles" in plan
    ]
    assert len(write_plans) == 2 and not any("Sort" in plan for plan in write_plans)
    assert sorted(stored_df.collect()) == sorted(df.collect())
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
