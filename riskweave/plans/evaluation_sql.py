"""DuckDB reference queries for the exact results of ``evaluation``."""

from riskweave.plans import sql_parts as sql

_SCORECARD_METRICS = sql.score_metrics(sql.LABELLED_SCORES, "scorecard")
_NON_MISSING_SCORES = """(
    SELECT scorecard, p, target AS y
    FROM scorecard_scores JOIN app_train USING (sk_id_curr) WHERE NOT isnan(p))"""
_SCORES_BY_SPLIT = f"""(
    SELECT scorecard, 'train' AS split, p FROM {sql.LABELLED_SCORES}
    UNION ALL SELECT scorecard, 'test', p FROM {sql.NEW_SCORES})"""


def _risk_capture_sql(source: str) -> str:
    return f"""
        WITH ranked AS (
            SELECT *, row_number() OVER (PARTITION BY scorecard ORDER BY p DESC, sk_id_curr) AS place,
                   count(*) OVER (PARTITION BY scorecard) AS n,
                   sum(y) OVER (PARTITION BY scorecard) AS n_bad
            FROM {source})
        SELECT scorecard, top_pct, count(*) AS n_customers, sum(y)::BIGINT AS bad_captured,
               sum(y) / nullif(max(n_bad), 0) AS bad_capture_rate, avg(y) AS precision_in_top
        FROM ranked, unnest([1, 2, 5, 10, 15, 20, 30, 40, 50]) tops(top_pct)
        WHERE place <= ceil(n * (top_pct / 100)) GROUP BY scorecard, top_pct"""


def _group_report_sql(group_column: str, condition: str = "true") -> str:
    return f"""
        SELECT scorecard, {group_column}, n, target_rate, mean_pred, auc, pr_auc, brier
        FROM {sql.score_metrics(sql.LABELLED_SCORES, f"scorecard, {group_column}")}
        WHERE n >= 500 AND n_pos > 0 AND n_neg > 0 AND {condition}"""


SCORES_WITH_ATTRIBUTES = f"""
    SELECT scorecard, sk_id_curr, y, p, code_gender, age, age_band,
           coalesce(code_gender IN ('F', 'M'), false) AS in_gender_cohort
    FROM {sql.LABELLED_SCORES}"""

GENDER_COHORT = f"""
    SELECT scorecard, sk_id_curr, y, p, code_gender
    FROM {sql.LABELLED_SCORES} WHERE code_gender IN ('F', 'M')"""

AUC_AND_GINI = f"SELECT scorecard, n, n_pos, auc, gini FROM {_SCORECARD_METRICS}"

AVERAGE_PRECISION = f"SELECT scorecard, n, n_pos, pr_auc FROM {_SCORECARD_METRICS}"

KS_STATISTIC = f"SELECT scorecard, n_pos, n_neg, ks FROM {_SCORECARD_METRICS}"

BRIER_AND_LOG_LOSS = f"SELECT scorecard, n, brier, logloss FROM {_SCORECARD_METRICS}"

CALIBRATION_ERROR = f"""
    SELECT scorecard, n, n_outside, ece FROM {sql.score_metrics(_NON_MISSING_SCORES, "scorecard")}"""

HEADLINE_FIGURES = f"""
    SELECT scorecard, auc, pr_auc, logloss, brier, ece AS ece_15, ks, gini FROM {_SCORECARD_METRICS}"""

METRICS_RECORDS = f"""
    SELECT scorecard AS model, auc AS oof_auc, pr_auc AS oof_pr_auc, brier AS oof_brier,
           logloss AS oof_logloss, ece AS oof_ece_15bins, mean_pred AS oof_mean_pred, target_rate,
           test_mean_pred, test_min, test_max
    FROM {_SCORECARD_METRICS} LEFT JOIN (
        SELECT scorecard, avg(p) AS test_mean_pred, min(p) AS test_min, max(p) AS test_max
        FROM {sql.NEW_SCORES} GROUP BY scorecard) USING (scorecard)"""

FULL_METRICS_RECORDS = f"""
    SELECT scorecard, records.*, ks, gini
    FROM ({METRICS_RECORDS}) records JOIN {_SCORECARD_METRICS} ON model = scorecard"""

MONTHLY_AUC = f"""
    SELECT scorecard, score_month, n, n_pos, auc,
           avg(auc) OVER (PARTITION BY scorecard) AS auc_mean,
           stddev_pop(auc) OVER (PARTITION BY scorecard) AS auc_std
    FROM {sql.score_metrics(sql.LABELLED_SCORES, "scorecard, score_month")}
    WHERE score_month IS NOT NULL"""

THRESHOLD_CURVE = f"""
    SELECT DISTINCT scorecard, dense_rank() OVER falling AS point, p AS threshold,
           (sum(y) OVER falling)::BIGINT AS tp, (sum(1 - y) OVER falling)::BIGINT AS fp,
           tp / nullif(sum(y) OVER (PARTITION BY scorecard), 0) AS tpr,
           fp / nullif(sum(1 - y) OVER (PARTITION BY scorecard), 0) AS fpr,
           tp / (tp + fp) AS precision_at
    FROM {sql.LABELLED_SCORES} WINDOW falling AS (PARTITION BY scorecard ORDER BY p DESC)"""

RELIABILITY_TABLE = f"""
    WITH sorted AS (
        SELECT scorecard, list(p ORDER BY p) AS ps FROM {sql.LABELLED_SCORES} GROUP BY scorecard),
    positions AS (SELECT *, (len(ps) - 1) * unnest(range(11)) AS tenths FROM sorted),
    edges AS (
        SELECT DISTINCT scorecard, ps[tenths // 10 + 1]
               + (ps[(tenths + 9) // 10 + 1] - ps[tenths // 10 + 1]) * (tenths % 10 / 10) AS edge
        FROM positions),
    placed AS (
        SELECT scorecard, y, p, greatest(count(*) FILTER (edge < p), 1) AS slot
        FROM {sql.LABELLED_SCORES} JOIN edges USING (scorecard) GROUP BY scorecard, sk_id_curr, y, p)
    SELECT scorecard, (row_number() OVER (PARTITION BY scorecard ORDER BY slot))::INT AS bin,
           count(*) AS n, avg(p) AS avg_pred, avg(y) AS event_rate, min(p) AS p_min, max(p) AS p_max
    FROM placed GROUP BY scorecard, slot"""

RISK_CAPTURE = _risk_capture_sql(sql.LABELLED_SCORES)

_LATE_PAYMENT_RATES = """(
    SELECT 'late' AS scorecard, sk_id_curr, target AS y,
           avg(coalesce(days_entry_payment > days_instalment
                        AND NOT isnan(days_entry_payment), false)::DOUBLE) AS p
    FROM app_train LEFT JOIN installments USING (sk_id_curr) GROUP BY sk_id_curr, target)"""

LATE_PAYER_CAPTURE = (
    f"SELECT * EXCLUDE (scorecard) FROM ({_risk_capture_sql(_LATE_PAYMENT_RATES)})"
)

RISKIEST_APPLICANTS = f"""
    SELECT scorecard, sk_id_curr, p, risk_rank, min(k) AS top_pct
    FROM (SELECT *, count(*) OVER (PARTITION BY scorecard) AS n,
                 row_number() OVER (PARTITION BY scorecard ORDER BY p DESC, sk_id_curr) AS risk_rank
          FROM {sql.NEW_SCORES}), unnest([1, 2, 5, 10]) tops(k)
    WHERE risk_rank <= ceil(n * (k / 100)) GROUP BY ALL"""

SCORE_HISTOGRAM = f"""
    WITH ranges AS (
        SELECT scorecard, split, min(p) - (min(p) = max(p))::INT / 2 AS lo,
               max(p) + (min(p) = max(p))::INT / 2 AS hi
        FROM {_SCORES_BY_SPLIT} GROUP BY scorecard, split),
    bins AS (
        SELECT scorecard, split, i::INT AS bin, lo + (i - 1) * ((hi - lo) / 50) AS bin_lo,
               CASE WHEN i = 50 THEN hi ELSE lo + i * ((hi - lo) / 50) END AS bin_hi
        FROM ranges, range(1, 51) numbers(i))
    SELECT b.*, count(p) AS n
    FROM bins b LEFT JOIN {_SCORES_BY_SPLIT} s
      ON s.scorecard = b.scorecard AND s.split = b.split AND p >= bin_lo AND (p < bin_hi OR bin = 50)
    GROUP BY ALL"""

SCORE_SUMMARY = f"""
    SELECT scorecard, split, count(*) AS n, {sql.summary_statistics("p", "p_")}
    FROM {_SCORES_BY_SPLIT} GROUP BY scorecard, split"""

GENDER_REPORT = _group_report_sql("code_gender", "code_gender IN ('F', 'M')")

AGE_REPORT = _group_report_sql("age_band")

BRANCH_REPORT = _group_report_sql("branch_code")

DECISION_RATES = f"""
    SELECT scorecard, attribute, group_value, count(*) AS n, sum(y)::BIGINT AS n_pos,
           sum(declined)::BIGINT AS n_declined, avg(declined) AS decline_rate,
           avg(declined) FILTER (y = 0) AS false_decline_rate,
           avg(1 - declined) FILTER (y = 1) AS missed_default_rate
    FROM (SELECT *, (p >= 2e-1)::INT AS declined
          FROM (SELECT scorecard, y, p, 'gender' AS attribute, code_gender AS group_value FROM ({GENDER_COHORT})
                UNION ALL SELECT scorecard, y, p, 'age_band', age_band FROM {sql.LABELLED_SCORES}))
    GROUP BY ALL"""

SCORE_DRIFT = f"""
    WITH bins AS (
        SELECT scorecard, bin, p_max, n AS n_train, lag(p_max, 1, -1) OVER rising AS above,
               IF(lead(bin) OVER rising IS NULL, 1, p_max) AS up_to
        FROM ({RELIABILITY_TABLE}) WINDOW rising AS (PARTITION BY scorecard ORDER BY bin)),
    shares AS (
        SELECT *, n_train / sum(n_train) OVER (PARTITION BY scorecard) AS train_share,
               n_test / nullif(sum(n_test) OVER (PARTITION BY scorecard), 0) AS test_share
        FROM (SELECT bins.scorecard, bin, p_max, n_train, count(p) AS n_test
              FROM bins LEFT JOIN {sql.NEW_SCORES} arrived
                ON arrived.scorecard = bins.scorecard AND p > above AND p <= up_to
              GROUP BY ALL))
    SELECT * EXCLUDE (a, b), (b - a) * ln(b / a) AS psi_part, sum(psi_part) OVER (PARTITION BY scorecard) AS psi
    FROM (SELECT *, greatest(train_share, 1e-6) AS a, greatest(test_share, 1e-6) AS b
          FROM shares WHERE test_share IS NOT NULL)"""


def _placement_sql(score_column: str) -> str:
    """Build the SQL expression for a row's DeLong placement value.

    The overall midrank minus the within-class midrank counts the opposite-class rows ranked below it.
    """
    pair_keys = "scorecard_a, scorecard_b"
    class_keys = "scorecard_a, scorecard_b, y"
    overall_midrank, class_midrank = (
        f"(rank() OVER (PARTITION BY {keys} ORDER BY {score_column}) + count(*) OVER (PARTITION BY {keys}, {score_column}) / 2)"
        for keys in (pair_keys, class_keys)
    )
    opposite_class_count = f"count(*) OVER (PARTITION BY {pair_keys}) - count(*) OVER (PARTITION BY {class_keys})"
    return f"abs(1 - y - ({overall_midrank} - {class_midrank}) / nullif({opposite_class_count}, 0))"


PAIRED_AUCS = f"""
    WITH pairs AS (
        SELECT one.scorecard AS scorecard_a, other.scorecard AS scorecard_b, one.y, one.p AS p_a, other.p AS p_b
        FROM {sql.LABELLED_SCORES} one JOIN {sql.LABELLED_SCORES} other USING (sk_id_curr)
        WHERE one.scorecard < other.scorecard)
    SELECT scorecard_a, scorecard_b, count(*) AS n, sum(y)::BIGINT AS n_pos,
           avg(a) FILTER (y = 1) AS auc_a, avg(b) FILTER (y = 1) AS auc_b, auc_a - auc_b AS auc_diff,
           sqrt(var_samp(a - b) FILTER (y = 1) / n_pos + var_samp(a - b) FILTER (y = 0) / (n - n_pos)) AS std_error
    FROM (SELECT *, {_placement_sql("p_a")} AS a, {_placement_sql("p_b")} AS b FROM pairs)
    GROUP BY scorecard_a, scorecard_b"""
