"""Check every batch job that has an exact result against its DuckDB reference query."""

import pytest

from riskweave import schema
from riskweave.operators.joins import BROADCAST_LIMIT_SETTING
from riskweave.plans import (
    applications,
    applications_sql,
    calibration,
    calibration_sql,
    evaluation,
    evaluation_sql,
    feature_tables,
    feature_tables_sql,
    histories,
    histories_sql,
    profiles,
    profiles_sql,
    rollups,
    rollups_sql,
)
from tests import odd_tables
from tests.compare import assert_matches_sql

SQL_BY_JOB = {
    profiles.profile_column_types: profiles_sql.COLUMN_PROFILE,
    profiles.input_key_audit: profiles_sql.KEY_AUDIT,
    profiles.category_vocabulary: profiles_sql.CATEGORY_VOCABULARY,
    applications.split_label_align: applications_sql.ALIGNED_APPLICANTS,
    applications.conform_schema: applications_sql.CONFORMED_APPLICATIONS,
    applications.age_bands: applications_sql.AGE_BANDS,
    applications.encode_ordinal: applications_sql.TRAINING_ORDINAL_MATRIX,
    applications.encode_ordinal_saved: applications_sql.NEW_ORDINAL_MATRIX,
    applications.encode_one_hot: applications_sql.ONE_HOT_ARRAYS,
    applications.class_weights: applications_sql.CLASS_WEIGHTS,
    histories.payment_delay: histories_sql.PAYMENT_DELAYS,
    histories.payment_ratio: histories_sql.PAYMENT_RATIOS,
    histories.card_utilization: histories_sql.CARD_UTILIZATION,
    histories.delinquency_flag: histories_sql.DELINQUENCY_FLAGS,
    histories.filter_recent: histories_sql.RECENT_LOAN_MONTHS,
    histories.finite_float_block: histories_sql.FINITE_BUREAU_ACCOUNTS,
    rollups.agg_numeric_stats: rollups_sql.INSTALMENT_STATISTICS,
    rollups.payment_behaviour: rollups_sql.PAYMENT_BEHAVIOUR,
    rollups.agg_category_shares: rollups_sql.APPLICATION_SHARES,
    rollups.entity_rollup: rollups_sql.BUREAU_BLOCK,
    rollups.recent_rollup_pos: rollups_sql.RECENT_LOAN_BLOCKS,
    rollups.recent_rollup_backfill: rollups_sql.TRAILING_DAYS_PAST_DUE,
    rollups.join_child_rollup: rollups_sql.ACCOUNTS_WITH_MONTHS,
    rollups.two_level_rollup: rollups_sql.TWO_LEVEL_BLOCK,
    rollups.join_feature_blocks: rollups_sql.JOINED_AMOUNTS,
    rollups.rollup_saved_vocabulary: rollups_sql.NEW_APPLICATION_SHARES,
    feature_tables.features_v1: feature_tables_sql.BASE_FEATURES,
    feature_tables.features_v2: feature_tables_sql.ALL_HISTORY_FEATURES,
    feature_tables.features_v3: feature_tables_sql.BEHAVIOUR_FEATURES,
    feature_tables.feature_auc_screen: feature_tables_sql.FEATURE_AUCS,
    feature_tables.train_test_feature_profile: feature_tables_sql.FEATURE_PROFILE,
    evaluation.join_scores_attributes: evaluation_sql.SCORES_WITH_ATTRIBUTES,
    evaluation.filter_cohort: evaluation_sql.GENDER_COHORT,
    evaluation.sink_metrics_json: evaluation_sql.FULL_METRICS_RECORDS,
    evaluation.sink_report_csv: evaluation_sql.RISK_CAPTURE,
    evaluation.roc_auc_gini: evaluation_sql.AUC_AND_GINI,
    evaluation.average_precision: evaluation_sql.AVERAGE_PRECISION,
    evaluation.ks_statistic: evaluation_sql.KS_STATISTIC,
    evaluation.brier_log_loss: evaluation_sql.BRIER_AND_LOG_LOSS,
    evaluation.calibration_error: evaluation_sql.CALIBRATION_ERROR,
    evaluation.threshold_curve: evaluation_sql.THRESHOLD_CURVE,
    evaluation.auc_by_month: evaluation_sql.MONTHLY_AUC,
    evaluation.metrics_summary: evaluation_sql.METRICS_RECORDS,
    evaluation.calibration_table: evaluation_sql.RELIABILITY_TABLE,
    evaluation.risk_capture: evaluation_sql.RISK_CAPTURE,
    evaluation.late_payer_capture: evaluation_sql.LATE_PAYER_CAPTURE,
    evaluation.top_risk_applicants: evaluation_sql.RISKIEST_APPLICANTS,
    evaluation.score_histogram: evaluation_sql.SCORE_HISTOGRAM,
    evaluation.score_summary: evaluation_sql.SCORE_SUMMARY,
    evaluation.group_report_gender: evaluation_sql.GENDER_REPORT,
    evaluation.group_report_age: evaluation_sql.AGE_REPORT,
    evaluation.group_report_branch: evaluation_sql.BRANCH_REPORT,
    evaluation.score_drift: evaluation_sql.SCORE_DRIFT,
    evaluation.approval_rates_by_group: evaluation_sql.DECISION_RATES,
    evaluation.scorecard_comparison: evaluation_sql.PAIRED_AUCS,
    evaluation.evaluation_report_run: evaluation_sql.HEADLINE_FIGURES,
    calibration.calibrate_isotonic: calibration_sql.ISOTONIC_SCORES,
    calibration.calibrate_platt: calibration_sql.PLATT_SCORES,
    calibration.calibrator_selection: calibration_sql.CALIBRATOR_COMPARISON,
    calibration.calibrator_backtest: calibration_sql.CALIBRATOR_BACKTEST,
    calibration.calibration_by_group: calibration_sql.CALIBRATION_BY_AGE,
    calibration.calibrated_score_export: calibration_sql.CALIBRATED_NEW_SCORES,
    calibration.apply_calibrator: calibration_sql.CALIBRATED_SCORES,
    calibration.sink_scores_csv: calibration_sql.COMPLETE_SCORE_FILES,
}


def get_jobs_in_modules(*modules):
    return [
        job
        for job in SQL_BY_JOB
        if job.__module__ in [module.__name__ for module in modules]
    ]


@pytest.fixture(scope="module")
def applications_only_dir(tmp_path_factory, data_dir):
    output_dir = tmp_path_factory.mktemp("applications_only")
    tables = odd_tables.build_tables(data_dir)
    empty_tables = {
        name: table.slice(0, 0)
        for name, table in tables.items()
        if name not in schema.APPLICATION_TABLES
    }
    odd_tables.write(tables | empty_tables, output_dir)
    return str(output_dir)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_matches_sql_on_typical_data(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_matches_sql_on_edge_case_data(spark, odd_dir, job):
    assert_matches_sql(job(spark, odd_dir), SQL_BY_JOB[job], odd_dir)


@pytest.mark.parametrize(
    "job",
    [
        *get_jobs_in_modules(profiles, rollups, evaluation, calibration),
        feature_tables.features_v3,
        feature_tables.feature_auc_screen,
        feature_tables.train_test_feature_profile,
    ],
)
def test_matches_sql_with_empty_history_and_score_tables(
    spark, applications_only_dir, job
):
    assert_matches_sql(
        job(spark, applications_only_dir), SQL_BY_JOB[job], applications_only_dir
    )


@pytest.mark.parametrize(
    "job",
    [
        evaluation.auc_by_month,
        evaluation.risk_capture,
        evaluation.score_histogram,
        calibration.calibrator_backtest,
    ],
)
def test_matches_sql_with_shuffle_joins_and_non_default_time_zone(
    spark, odd_dir, setting, job
):
    setting(BROADCAST_LIMIT_SETTING, "0")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "23")
    setting("spark.sql.session.timeZone", "Pacific/Auckland")
    assert_matches_sql(job(spark, odd_dir), SQL_BY_JOB[job], odd_dir)
