"""Test that range-partitioned ranks match a standard window function and that the ranges are not skewed."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from riskweave import workspace
from riskweave.operators import sampling
from riskweave.operators.ordering import (
    MIN_ROWS_SETTING,
    RANGE,
    order_by_hash,
    order_by,
    choose_range_count,
)

N_ROWS = 60_000
VALUE_DISTRIBUTIONS = {
    "one tie holds a third": "IF(id % 3 = 0, 0.25D, pmod(xxhash64(id), 100000) / 100000)",
    "constant": "0D",
    "ten grades": "double(id % 10)",
    "crowded": "0.5D + pmod(xxhash64(id), 1000000) * 1e-15",
    "extremes": "DOUBLE(array('0', '-0', 'inf', '-inf', '1e-320', '-1e-320')[int(id % 6)])",
}


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("value", VALUE_DISTRIBUTIONS.values(), ids=VALUE_DISTRIBUTIONS)
def test_running_totals_are_exact_and_ranges_are_balanced(spark, value, descending):
    group_expr = (
        "CASE WHEN id % 7 < 4 THEN 'hot' WHEN id % 7 < 6 THEN string(id % 50) END AS g"
    )
    df = workspace.materialize(
        spark.range(N_ROWS).selectExpr("id", group_expr, f"{value} AS v", "id % 4 AS w")
    )
    ordered = order_by(df, ["g"], "-v" if descending else "v", "id")
    window_expr = (
        f"sum(w) OVER (PARTITION BY g ORDER BY v {'DESC' if descending else ''}, id)"
    )
    comparison_df = ordered.running_totals({"w": "w"}).selectExpr(
        f"w_through = {window_expr} AND w_before = w_through - w AND w_total = sum(w) OVER (PARTITION BY g) AS ok"
    )
    assert comparison_df.where("ok").count() == N_ROWS
    max_range_size = ordered.rows.groupBy(RANGE).count().agg(F.max("count")).first()[0]
    assert max_range_size < 2 * N_ROWS / choose_range_count(spark, N_ROWS) < N_ROWS / 10


def test_small_table_collects_only_range_boundaries_despite_many_shuffle_partitions(
    spark, setting, monkeypatch
):
    setting("spark.sql.shuffle.partitions", "4000")
    setting(MIN_ROWS_SETTING, "1024")
    input_df = spark.range(8000)
    original_collect = type(input_df).collect
    collected_rows = []

    def collect_spy(df):
        collected_rows.extend(result := original_collect(df))
        return result

    monkeypatch.setattr(type(input_df), "collect", collect_spy)
    assert order_by(input_df, [], "id").rows.select(RANGE).distinct().count() == 8
    assert len(collected_rows) == 7


def test_rank_filter_returns_exactly_the_matching_rows(spark):
    df = spark.range(5000).selectExpr("id", "double(id * 7 % 5000) AS v")
    filtered_df = order_by(df, [], "v").ranks(
        expr("rank_before < 1234 AND rank_through >= 1233")
    )
    assert sorted(filtered_df.select("v", "rank_through").collect()) == [
        (1232.0, 1233),
        (1233.0, 1234),
    ]


def test_hash_ordering_is_a_permutation(spark):
    ranks_df = order_by_hash(spark.range(3000), [], "id", seed=1).ranks()
    assert sorted(row.rank_before for row in ranks_df.collect()) == list(range(3000))


@pytest.fixture(scope="module")
def applicants(spark):
    return spark.range(2003).selectExpr(
        "id * 5 + 4294967296 AS id", "int(id % 13 = 0) AS y"
    )


def test_folds_are_balanced_within_each_class(applicants):
    fold_sizes = Counter(
        (row.y, row.fold)
        for row in sampling.assign_folds(applicants, "id", "y").collect()
    )
    assert [fold_sizes[1, fold] for fold in range(1, 6)] == [31] * 5
    assert [fold_sizes[0, fold] for fold in range(1, 6)] == [370, 370, 370, 369, 369]


@pytest.mark.parametrize("assign", [sampling.assign_folds, sampling.assign_holdout])
def test_splits_depend_on_seed_but_not_on_row_order_or_partitioning(applicants, assign):
    baseline = sorted(assign(applicants, "id", "y").collect())
    assert (
        sorted(
            assign(applicants.orderBy(desc("id")).repartition(7), "id", "y").collect()
        )
        == baseline
    )
    assert sorted(assign(applicants, "id", "y", seed=43).collect()) != baseline


@pytest.mark.parametrize("n", [0, 1, 20, 2003])
def test_holdout_has_exact_size_and_is_stratified(applicants, n):
    rows = sampling.assign_holdout(
        applicants.orderBy("id").limit(n), "id", "y"
    ).collect()
    holdout_labels = [row.y for row in rows if row.in_holdout]
    assert (len(rows), len(holdout_labels)) == (n, math.ceil(0.15 * n))
    assert (
        abs(
            sum(holdout_labels)
            - len(holdout_labels) * sum(row.y for row in rows) / max(n, 1)
        )
        <= 0.5
    )
