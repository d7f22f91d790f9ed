"""Test the jobs' output files by reading them back without Spark."""

import json
import shutil

import pandas as pd
import pytest

from riskweave import reporting
from riskweave.plans import calibration, evaluation, evaluation_sql
from riskweave.plans.validation import EXPECTED_OUTPUTS, check_outputs
from tests.compare import run_sql


def list_output_files(root, scorecard, name):
    return sorted((root / f"scorecard={scorecard}" / f"output={name}").glob("part-*"))


def read_csv_output(root, scorecard, name):
    parts = (
        pd.read_csv(path, float_precision="round_trip")
        for path in list_output_files(root, scorecard, name)
    )
    return pd.concat(parts, ignore_index=True)


@pytest.fixture(scope="module")
def report_dir(spark, large_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("reports")
    evaluation.evaluation_report_run(spark, large_dir, str(output_dir))
    calibration.calibrated_score_export(spark, large_dir, str(output_dir))
    return output_dir


@pytest.mark.parametrize(
    "name, sql, order",
    [
        (reporting.CALIBRATION_TABLE, evaluation_sql.RELIABILITY_TABLE, "bin"),
        (reporting.RISK_CAPTURE, evaluation_sql.RISK_CAPTURE, "top_pct"),
        (reporting.GENDER_REPORT, evaluation_sql.GENDER_REPORT, "auc DESC"),
        (reporting.AGE_REPORT, evaluation_sql.AGE_REPORT, "auc DESC"),
        (reporting.HISTOGRAM, evaluation_sql.SCORE_HISTOGRAM, "split, bin"),
    ],
    ids=["calibration", "capture", "gender", "age", "histogram"],
)
def test_report_files_match_reference_sql_in_sort_order(
    report_dir, large_dir, name, sql, order
):
    reference_pdf = run_sql(f"FROM ({sql}) ORDER BY {order}", large_dir).to_pandas()
    for scorecard, scorecard_pdf in reference_pdf.groupby("scorecard"):
        expected = scorecard_pdf.drop(columns="scorecard").reset_index(drop=True)
        assert len(list_output_files(report_dir, scorecard, name)) == 1
        actual = read_csv_output(report_dir, scorecard, name)
        pd.testing.assert_frame_equal(
            actual.fillna(""), expected.fillna(""), check_dtype=False, rtol=1e-9
        )


def test_empty_report_includes_header(report_dir):
    (path,) = list_output_files(report_dir, "pilot", reporting.GENDER_REPORT)
    assert path.read_text() == "code_gender,n,target_rate,mean_pred,auc,pr_auc,brier\n"


def test_summary_matches_metrics_record(report_dir):
    (record,) = (
        json.loads(path.read_text())
        for path in list_output_files(report_dir, "champion", "metrics")
    )
    (summary,) = (
        path.read_text()
        for path in list_output_files(report_dir, "champion", reporting.SUMMARY)
    )
    assert record["model"] == "champion" and record["gini"] == pytest.approx(
        2 * record["oof_auc"] - 1
    )
    assert f"| KS statistic | {record['ks']:.6f} |" in summary
    assert all(name in summary for name in reporting.REPORTS)


def test_calibrated_files_are_named_after_their_calibrator(report_dir):
    for scorecard, calibrator in (("champion", "isotonic"), ("reseller", "platt")):
        raw_pdf = read_csv_output(report_dir, scorecard, "submission")
        calibrated_pdf = read_csv_output(
            report_dir, scorecard, f"submission_calibrated_{calibrator}"
        )
        assert list(calibrated_pdf.columns) == ["SK_ID_CURR", "TARGET"]
        assert sorted(calibrated_pdf.SK_ID_CURR) == sorted(raw_pdf.SK_ID_CURR)


def test_complete_output_directories_pass_validation(spark, report_dir):
    results_by_scorecard = {
        row.scorecard: row for row in check_outputs(spark, str(report_dir)).collect()
    }
    assert len(results_by_scorecard) == 5
    for scorecard, row in results_by_scorecard.items():
        assert (row.missing, row.header) == ([], ["SK_ID_CURR", "TARGET"])
        submission_pdf = read_csv_output(report_dir, scorecard, "submission")
        assert row[4:] == pytest.approx(tuple(submission_pdf.TARGET.describe()))
    (pilot_result,) = check_outputs(spark, f"{report_dir}/scorecard=pilot/").collect()
    assert pilot_result[:5] == results_by_scorecard["pilot"][:5]


def test_validation_handles_missing_and_incomplete_directories(spark, tmp_path):
    (missing_result,) = check_outputs(spark, f"{tmp_path}/nothing").collect()
    assert (missing_result.missing, missing_result.header, missing_result.n_rows) == (
        list(EXPECTED_OUTPUTS),
        None,
        0,
    )

    (tmp_path / "submission.csv").write_text("TARGET,id\n0.5,1\n,2\n")
    (tmp_path / "metrics.json").write_text("{}")
    (result,) = check_outputs(spark, str(tmp_path)).collect()
    assert (result.missing, result.header) == (
        list(EXPECTED_OUTPUTS[2:]),
        ["TARGET", "id"],
    )
    assert (result.n_rows, result.n_scores, result.p_q50, result.p_std) == (
        2,
        1,
        0.5,
        None,
    )


@pytest.mark.parametrize(
    "job",
    [
        calibration.sink_scores_csv,
        evaluation.sink_metrics_json,
        evaluation.sink_report_csv,
    ],
)
def test_rerun_excludes_scorecard_removed_from_input(spark, data_dir, tmp_path, job):
    def run_and_collect_scorecards(input_dir):
        return {
            row.scorecard for row in job(spark, input_dir, f"{tmp_path}/out").collect()
        }

    for name in ("app_train", "app_test"):
        shutil.copyfile(f"{data_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    scores_df = spark.read.parquet(f"{data_dir}/scorecard_scores.parquet")
    scores_df.where("scorecard != 'pilot'").write.parquet(
        f"{tmp_path}/scorecard_scores.parquet"
    )
    assert run_and_collect_scorecards(data_dir) - run_and_collect_scorecards(
        str(tmp_path)
    ) == {"pilot"}


def test_changing_best_calibrator_removes_stale_calibrated_output(spark, tmp_path):
    schema = "scorecard string, sk_id_curr bigint, p double, p_calibrated double, calibrator string"
    for best_calibrator in ("isotonic", "platt"):
        rows = [("a", 1, 0.5, 0.4, best_calibrator), ("b", 1, 0.5, 0.4, "isotonic")]
        reporting.write_score_files(spark.createDataFrame(rows, schema), str(tmp_path))
    assert sorted(
        str(path.relative_to(tmp_path))
        for path in tmp_path.glob("*/output=*calibrated*")
    ) == [
        "scorecard=a/output=submission_calibrated_platt",
        "scorecard=b/output=submission_calibrated_isotonic",
    ]
