import math
import re

import pandas as pd
import pytest

from riskweave.features import KEY_COLUMNS, V3
from riskweave.functions.names import passthrough_fields
from riskweave.operators.encoding import OrdinalEncoder, one_hot
from riskweave.operators.matrix import FeatureMatrix
from riskweave.operators.reshape import union_splits
from riskweave.operators.vocabulary import fit_vocabulary
from riskweave.plans import applications, feature_tables, feature_tables_sql
from riskweave.sources.tables import read_tables
from tests.compare import run_sql


def collect_features_by_key(matrix):
    return {row[0]: row.features for row in matrix.packed().collect()}


@pytest.mark.parametrize("max_inline", [1000, 0], ids=["inline", "joined"])
def test_ordinal_encoder_sorts_by_code_point_and_treats_unseen_levels_as_missing(
    spark, max_inline
):
    train_df = spark.createDataFrame(
        [(s,) for s in ("b", "😀", "B", "～", None, "b")], "s string"
    )
    test_df = spark.createDataFrame(
        list(enumerate(["B", "b", "～", "😀", "D", None])), "k int, s string"
    )
    encoder = OrdinalEncoder(fit_vocabulary({"train": train_df}), "train", max_inline)
    assert collect_features_by_key(encoder.transform(test_df, ["k"])) == {
        0: [0],
        1: [1],
        2: [2],
        3: [3],
        4: [-1],
        5: [-1],
    }


def test_ordinal_encoding_is_exact_for_high_cardinality_column(spark):
    df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, '0', lpad(id, 6, '0')) AS s"
    )
    codes = collect_features_by_key(OrdinalEncoder.fit(df).transform(df, ["id"]))
    assert codes == {
        key: [0 if key % 3 == 0 else key - key // 3] for key in range(30_000)
    }


def test_union_splits_uses_training_schema_and_widens_numeric_types(spark):
    train_df = spark.createDataFrame(
        [(1, 0, "A7", True, 2)], "k int, y int, code string, ok boolean, x int"
    )
    test_df = spark.createDataFrame(
        [(2.5, None, 7, 2)], "x double, ok double, code int, k int"
    )
    combined_df = union_splits(train_df, test_df, "k", "y")
    assert sorted(combined_df.collect()) == [
        ("test", 2, None, "7", None, 2.5),
        ("train", 1, 0, "A7", True, 2.0),
    ]


def test_one_hot_distinguishes_null_from_nan_string(spark):
    rows = [(1, "a", 1e300), (2, "nan", math.nan), (3, None, 1.5), (4, "new", None)]
    matrix = one_hot(
        spark.createDataFrame(rows, "k int, s string, x double"),
        ["k"],
        {"s": ["a", "nan"]},
    )
    assert matrix.names == ["x", "s_a", "s_nan", "s_nan_1"]
    assert collect_features_by_key(matrix) == {
        1: [None, 1, 0, 0],
        2: [None, 0, 1, 0],
        3: [1.5, 0, 0, 1],
        4: [None, 0, 0, 0],
    }


def test_materialized_matrix_preserves_layout_and_selects_features_by_name(spark):
    left = FeatureMatrix.of(
        spark.createDataFrame([(1, 10), (2, 20)], "k int, a int"),
        ["k"],
        passthrough_fields(["a"]),
    )
    right = FeatureMatrix.of(
        spark.createDataFrame([(1, 5), (9, 6)], "k int, b int"),
        ["k"],
        passthrough_fields(["b"]),
    )
    materialized = left.join([right]).materialize()
    assert collect_features_by_key(materialized.select(["b", "absent", "a"])) == {
        1: [5, None, 10],
        2: [None, None, 20],
    }


def test_feature_names_are_sanitized_and_match_output_columns(spark, odd_dir, tmp_path):
    mapping = sorted(
        applications.rename_features(spark, odd_dir, str(tmp_path)).collect()
    )
    safe_names = [row.safe_name for row in mapping]
    assert [row.position for row in mapping] == list(range(1, len(mapping) + 1))
    assert all(
        re.fullmatch(r"[0-9A-Za-z]+(_[0-9A-Za-z]+)*", name) for name in safe_names
    )
    assert spark.read.parquet(f"{tmp_path}/features/split=test").columns == safe_names
    raw_to_safe = {row.raw_name: row.safe_name for row in mapping}
    deduplicated_names = [
        raw_to_safe[f"education_{level}"] for level in ("a b", "a-b", "a.b", "a_b_1")
    ]
    assert deduplicated_names == [
        "education_a_b",
        "education_a_b_1",
        "education_a_b_2",
        "education_a_b_1_1",
    ]


@pytest.mark.parametrize(
    "job, sql",
    [
        (feature_tables.model_matrix_v2, feature_tables_sql.ALL_HISTORY_FEATURES),
        (feature_tables.model_matrix_v3, feature_tables_sql.BEHAVIOUR_FEATURES),
    ],
    ids=["v2", "v3"],
)
def test_model_matrices_contain_all_feature_values(spark, odd_dir, tmp_path, job, sql):
    matrix = (
        job(spark, odd_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
        .set_index(["split", "sk_id_curr"])
    )
    assert set(map(str, matrix.dtypes)) == {"float32"}
    raw_to_safe = {
        row.raw_name: row.safe_name
        for row in spark.read.parquet(f"{tmp_path}/feature_names").collect()
    }
    expected_pdf = (
        run_sql(sql, odd_dir)
        .to_pandas()
        .dropna(subset="value")
        .set_index(["split", "sk_id_curr"])
    )
    for feature, expected in expected_pdf.groupby("feature")["value"]:
        assert matrix[raw_to_safe[feature]].dropna().to_dict() == pytest.approx(
            expected.to_dict()
        ), feature
    assert spark.read.parquet(f"{tmp_path}/labels").columns == list(KEY_COLUMNS[1:])

    splits = {
        s: pd.read_parquet(f"{odd_dir}/app_{s}.parquet").set_index("sk_id_curr")
        for s in ("train", "test")
    }
    assert (
        dict(spark.read.parquet(f"{tmp_path}/labels").collect())
        == splits["train"].target.to_dict()
    )
    applicants = pd.concat(splits).loc[matrix.index]
    raw_names = [
        row.raw_name
        for row in sorted(spark.read.parquet(f"{tmp_path}/feature_names").collect())
    ]
    for column in (
        "code_gender",
        "contract_type",
        "education",
        "occupation",
        "branch_code",
    ):
        if job is feature_tables.model_matrix_v3:
            codes = {
                level: code
                for code, level in enumerate(
                    sorted(splits["train"][column].dropna().unique())
                )
            }
            assert list(matrix[column]) == [
                codes.get(level, -1) for level in applicants[column]
            ]
        else:
            levels = [*sorted(applicants[column].dropna().unique()), None]
            indicators = matrix.loc[
                :, [name.startswith(f"{column}_") for name in raw_names]
            ]
            assert indicators.values.tolist() == [
                [value == level for level in levels] for value in applicants[column]
            ]


def test_behaviour_features_raise_on_missing_required_column(spark, data_dir):
    tables = dict(read_tables(spark, data_dir, V3.tables))
    tables["card_balance"] = tables["card_balance"].drop("amt_drawings_current")
    with pytest.raises(
        ValueError, match="card_balance lacks required columns: amt_drawings_current"
    ):
        V3.table(tables)
