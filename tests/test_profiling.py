import math
from riskweave.operators.reshape import conform_to_schema
from riskweave.plans import profiles
from tests.compare import assert_matches_sql


def test_narrowing_column_types_preserves_values(spark, data_dir):
    narrowed_df = profiles.narrow_column_types(spark, data_dir)
    assert dict(narrowed_df.dtypes)["months_balance"] == "tinyint"
    original_schema = spark.read.parquet(f"{data_dir}/pos_balance.parquet").schema
    assert_matches_sql(
        conform_to_schema(narrowed_df, original_schema), "FROM pos_balance", data_dir
    )
