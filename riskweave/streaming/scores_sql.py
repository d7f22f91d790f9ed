"""DuckDB reference SQL for the output of the ``scores`` streams after all input is processed."""

from riskweave.plans import sql_parts as sql
from riskweave.plans.calibration_sql import isotonic_calibration_sql

MONTHLY_QUALITY = f"""
    SELECT scorecard, score_month, n, target_rate, mean_pred, brier, logloss, ece AS ece_15
    FROM {sql.score_metrics(sql.LABELLED_SCORES, "scorecard, score_month")}
    WHERE score_month IS NOT NULL"""

CALIBRATION_OUTCOMES = f"""
    SELECT scorecard, sk_id_curr,
           CASE WHEN NOT coalesce(s.p BETWEEN 0 AND 1, false) THEN 'bad_score'
                WHEN p_isotonic IS NULL THEN 'no_calibrator' ELSE 'ok' END AS outcome,
           p_isotonic AS p_calibrated
    FROM (FROM scorecard_scores ANTI JOIN app_train USING (sk_id_curr)) s
    LEFT JOIN {isotonic_calibration_sql(sql.LABELLED_SCORES, sql.VALID_SCORES)} USING (scorecard, sk_id_curr)"""
