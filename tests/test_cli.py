"""End-to-end tests of the CLI jobs, using CSV files with headers."""

import json

import duckdb
import pandas as pd
import pytest

from riskweave import cli, schema
from riskweave.features import V3
from riskweave.plans.validation import check_outputs
from riskweave.sources.tables import SOURCE_FILE_NAMES, read_tables
from tests.brute_force import auc
from tests.test_outputs import read_csv_output


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory, data_dir):
    """Write the loan tables as CSV under their source file names, with upper-case headers and NA for nulls."""
    root = tmp_path_factory.mktemp("csv")
    for table_name, file_name in SOURCE_FILE_NAMES.items():
        output_dir = root / ("raw" if table_name in schema.RAW_TABLES else "processed")
        output_dir.mkdir(exist_ok=True)
        table = duckdb.read_parquet(f"{data_dir}/{table_name}.parquet")
        renamed_table = table.select(
            ", ".join(f"{column} AS {column.upper()}" for column in table.columns)
        )
        renamed_table.write_csv(str(output_dir / file_name), header=True, na_rep="NA")
    return root


def command(name, *flags, **path_options):
    cli.main(
        [name, *flags, *(f"--{option}={path}" for option, path in path_options.items())]
    )


def test_csv_and_parquet_produce_same_features(spark, csv_dir, data_dir):
    csv_matrix = V3.ordinal_matrix(
        read_tables(spark, f"{csv_dir}/processed", V3.tables, f"{csv_dir}/raw")
    )
    parquet_matrix = V3.ordinal_matrix(read_tables(spark, data_dir, V3.tables))
    assert csv_matrix.labels == parquet_matrix.labels
    sorted_results = (
        sorted(matrix.packed().collect()) for matrix in (csv_matrix, parquet_matrix)
    )
    for actual, expected in zip(*sorted_results, strict=True):
        assert actual == expected or actual.features == pytest.approx(expected.features)


def test_holdout_job_writes_model_and_matching_test_matrix(spark, csv_dir, tmp_path):
    command(
        "holdout",
        "--quick",
        processed=csv_dir / "processed",
        raw=csv_dir / "raw",
        output=tmp_path,
    )
    scores = pd.read_parquet(tmp_path / "scores")
    assert list(scores) == [
        "sk_id_curr",
        "target",
        "in_holdout",
        "p",
        "pos_weight",
        "holdout_auc",
    ]
    holdout_pdf = scores[scores.in_holdout]
    train_pdf = scores[~scores.in_holdout]
    assert train_pdf.p.isna().all() and holdout_pdf.p.between(0, 1).all()
    assert set(scores.pos_weight) == {
        (train_pdf.target == 0).sum() / train_pdf.target.sum()
    }
    assert (
        0.60
        < auc(holdout_pdf.target, holdout_pdf.p)
        == pytest.approx(scores.holdout_auc[0])
    )
    features = json.loads((tmp_path / "model/model_card.json").read_text())["features"]
    assert list(pd.read_parquet(tmp_path / "test_matrix").columns) == [
        "sk_id_curr",
        *features,
    ]


def test_report_on_existing_scores_omits_only_submission_file(
    spark, data_dir, tmp_path, capsys
):
    command(
        "report",
        scores=f"{data_dir}/scorecard_scores.parquet",
        data=data_dir,
        output=tmp_path,
    )
    command("validate", output=tmp_path)
    assert capsys.readouterr().out.count("|[submission]|") == 5


def test_training_and_scoring_as_separate_commands(spark, odd_dir, tmp_path):
    command(
        "train", "--quick", "--feature-set=v3", data=odd_dir, scorer=tmp_path / "scorer"
    )
    command("score", scorer=tmp_path / "scorer", data=odd_dir, output=tmp_path)
    submission = read_csv_output(tmp_path, "v3", "submission")
    assert sorted(submission.SK_ID_CURR) == sorted(
        pd.read_parquet(f"{odd_dir}/app_test.parquet").sk_id_curr
    )
    assert submission.TARGET.between(0, 1).all()
