import math

import pytest

from riskweave import features
from riskweave.functions.names import labels
from riskweave.operators import vocabulary
from riskweave.operators.rollup import STATISTICS, Rollup, recent_rollup, roll_up


def collect_by_key(df):
    column_labels = labels(df)
    return {
        row[0]: {column_labels[name]: value for name, value in row.asDict().items()}
        for row in df.collect()
    }


def get_statistics(record, prefix):
    return [record[f"{prefix}__{statistic}"] for statistic in STATISTICS]


def test_statistics_skip_missing_values_and_null_keys(spark):
    rows = [
        (1, 10.0),
        (1, None),
        (1, 30.0),
        (2, None),
        (2, math.nan),
        (3, math.inf),
        (3, 1.0),
        (None, 5.0),
    ]
    records_by_key = collect_by_key(
        roll_up(spark.createDataFrame(rows, "k int, x double"), "k", "h")
    )
    assert {
        key: get_statistics(record, "h__x") for key, record in records_by_key.items()
    } == {
        1: [2, 20.0, 10.0, 30.0, 40.0],
        2: [0, None, None, None, 0.0],
        3: [2, None, 1.0, None, None],
    }


def test_levels_differing_only_in_case_stay_distinct_after_parquet_round_trip(
    spark, tmp_path
):
    history_df = spark.createDataFrame(
        [(1, s) for s in ("Open", "OPEN", "nan", None)], "k int, s string"
    )
    roll_up(history_df, "k", "h").write.parquet(f"{tmp_path}/block")
    rollup_df = spark.read.parquet(f"{tmp_path}/block")
    record = collect_by_key(rollup_df)[1]
    assert record == {
        "k": 1,
        "h__s_OPEN__mean": 0.25,
        "h__s_Open__mean": 0.25,
        "h__s_nan__mean": 0.5,
    }


def test_column_names_may_contain_spaces_and_dots(spark):
    history_df = spark.createDataFrame(
        [(1, 2, True)], "`my.key` int, `net amt.` int, `is ok` boolean"
    )
    record = collect_by_key(roll_up(history_df, "my.key", "h"))[1]
    assert (record["h__net amt.__sum"], record["h__is ok_True__mean"]) == (2.0, 1.0)


def test_out_of_vocabulary_level_counts_only_in_denominator(spark):
    history_df = spark.createDataFrame([(1, "A"), (1, "new")], "k int, s string")
    record = collect_by_key(roll_up(history_df, "k", "h", {"s": ["A", "B"]}))[1]
    assert record == {
        "k": 1,
        "h__s_A__mean": 0.5,
        "h__s_B__mean": 0.0,
        "h__s_nan__mean": 0.0,
    }


def test_recent_windows_include_lower_bound_and_are_null_when_empty(spark):
    rows = [
        *((1, month, "now") for month in (-13, -12, -7, -6, 0, 1)),
        (2, -9, "now"),
        (3, -40, "old"),
    ]
    history_df = spark.createDataFrame(rows, "k int, t int, s string")
    records_by_key = collect_by_key(
        recent_rollup(history_df, "k", "t", "h", (6, 12)).features()
    )
    assert set(records_by_key) == {1, 2}
    assert (
        records_by_key[1]["h_last6__t__count"],
        records_by_key[1]["h_last12__t__count"],
    ) == (3, 5)
    assert records_by_key[1]["h_last6__s_old__mean"] == 0
    assert {
        value for name, value in records_by_key[2].items() if name.startswith("h_last6")
    } == {None}


def test_string_time_column_is_cast_to_numeric(spark):
    history_df = spark.createDataFrame(
        [(1, t) for t in ("-2.0", "-3", "M-3", "NaN", None)], "k int, t string"
    )
    record = collect_by_key(recent_rollup(history_df, "k", "t", "h", [6]).features())[1]
    assert get_statistics(record, "h_last6__t") == [2, -2.5, -3.0, -2.0, -5.0]


def test_accounts_are_weighted_equally_regardless_of_history_length(spark):
    bureau_df = spark.createDataFrame(
        [(10, 1), (11, 1), (12, 1)], "sk_id_bureau int, sk_id_curr int"
    )
    monthly_df = spark.createDataFrame(
        [(10, "1"), *[(11, "0")] * 3], "sk_id_bureau int, status string"
    )
    accounts_df = features.join_monthly_rollup(
        bureau_df, features.with_delinquency(monthly_df), "bb"
    )
    record = collect_by_key(roll_up(accounts_df, "sk_id_curr", "b"))[1]
    assert get_statistics(record, "b__bb__bb_delinq_flag__mean") == [
        2,
        0.5,
        0.0,
        1.0,
        1.0,
    ]


def test_merged_partial_aggregates_match_full_aggregation(spark):
    history_df = spark.range(200).selectExpr(
        "id % 7 AS k", "nullif(id % 5, 0) AS x", "string(id % 3) AS s"
    )
    levels = vocabulary.fit_levels(history_df)
    full_rollup, left_rollup, right_rollup = (
        Rollup(history_df.where(predicate), "k", {"h": None}, levels)
        for predicate in ("true", "s = '0'", "s <> '0'")
    )
    merged_df = full_rollup.merge(left_rollup.totals().union(right_rollup.totals()))
    assert sorted(merged_df.collect()) == sorted(full_rollup.totals().collect())


def test_high_cardinality_column_raises_instead_of_dropping_levels(spark):
    history_df = spark.range(vocabulary.DEFAULT_MAX_LEVEL_COLUMNS + 1).selectExpr(
        "1 AS k", "string(id) AS note"
    )
    with pytest.raises(ValueError, match="category levels"):
        roll_up(history_df, "k", "h")
