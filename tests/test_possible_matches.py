"""Test prefiltering a table by join key, using synthetic keys."""

import pytest

from riskweave.operators.joins import BROADCAST_LIMIT_SETTING, prefilter_by_join_key


@pytest.mark.parametrize("limit, most", [(0, 3000), (1000, 450), (1 << 24, 300)])
def test_prefilter_preserves_matches_and_partitioning_for_any_bitmap_size(
    spark, setting, limit, most
):
    setting(BROADCAST_LIMIT_SETTING, str(limit))
    df = spark.range(3000, numPartitions=3).selectExpr(
        "id", "nullif(id % 1000 - 500, 1) AS key"
    )
    keys_df = spark.range(200).selectExpr("id % 100 * 10 - 500 AS key")
    filtered_rows = (
        prefilter_by_join_key(df, keys_df, "key")
        .selectExpr("*", "spark_partition_id() AS part")
        .collect()
    )
    assert [row.id for row in filtered_rows if row.id % 10 == 0] == list(
        range(0, 3000, 10)
    )
    assert len(filtered_rows) <= most and all(
        row.part == row.id // 1000 for row in filtered_rows
    )


@pytest.mark.parametrize("kind", ["int", "double", "decimal(12, 2)", "string"])
def test_prefilter_coerces_key_types_like_a_join(spark, kind):
    keys_df = spark.range(5).selectExpr(f"CAST(nullif(id, 3) AS {kind}) AS id")
    assert [
        row.id
        for row in prefilter_by_join_key(spark.range(50), keys_df, "id").collect()
    ] == [0, 1, 2, 4]


def test_prefilter_passes_through_non_numeric_keys(spark):
    df = spark.range(3).selectExpr("concat('a', id) AS key")
    assert (
        prefilter_by_join_key(df, df.where("key = 'a1'"), "key").collect()
        == df.collect()
    )
