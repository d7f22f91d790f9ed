"""DuckDB reference queries for the ``calibration`` jobs.

Isotonic regression is computed as the lower convex hull of the cumulative default counts, one
vertex per recursive step. Platt scaling uses 40 undamped Newton iterations starting from zero.
"""

from riskweave.plans import sql_parts as sql


def isotonic_calibration_sql(train_sql: str, scores_sql: str) -> str:
    """Build a query that adds ``p_isotonic`` to ``scores_sql``, keeping only scorecards in ``train_sql``."""
    return f"""(
        WITH RECURSIVE cumulative AS MATERIALIZED (
            SELECT scorecard, p, sum(count(*)) OVER rising AS n, sum(sum(y)) OVER rising AS bad
            FROM {train_sql} GROUP BY scorecard, p
            WINDOW rising AS (PARTITION BY scorecard ORDER BY p)),
        hull(scorecard, n, bad, rate) AS (
            SELECT DISTINCT scorecard, 0::HUGEINT, 0::HUGEINT, NULL::DOUBLE FROM cumulative
            UNION ALL
            SELECT c.scorecard, c.n, c.bad, (c.bad - h.bad) / (c.n - h.n) AS slope
            FROM hull h JOIN cumulative c ON c.scorecard = h.scorecard AND c.n > h.n
            QUALIFY row_number() OVER (PARTITION BY c.scorecard ORDER BY slope, c.n DESC) = 1),
        knots AS MATERIALIZED (
            SELECT c.scorecard, c.p, rate
            FROM cumulative c ASOF JOIN hull h ON c.scorecard = h.scorecard AND c.n <= h.n)
        SELECT r.*, coalesce(below.rate + (above.rate - below.rate) * (r.p - below.p)
                             / nullif(above.p - below.p, 0), below.rate, above.rate) AS p_isotonic
        FROM {scores_sql} r
        ASOF LEFT JOIN knots below ON r.scorecard = below.scorecard AND r.p >= below.p
        ASOF LEFT JOIN knots above ON r.scorecard = above.scorecard AND r.p <= above.p
        WHERE p_isotonic IS NOT NULL)"""


def _platt_calibration_sql(train_sql: str, scores_sql: str) -> str:
    return f"""(
        WITH RECURSIVE fitting AS MATERIALIZED (SELECT scorecard, p, y FROM {train_sql}),
        newton(scorecard, step, slope, intercept) AS (
            SELECT scorecard, 0, 0::DOUBLE, 0::DOUBLE
            FROM fitting GROUP BY scorecard HAVING min(y) < max(y)
            UNION ALL
            SELECT scorecard, step + 1, slope - (h0 * g1 - h1 * g0) / (h0 * h2 - h1 * h1),
                   intercept - (h2 * g0 - h1 * g1) / (h0 * h2 - h1 * h1)
            FROM (SELECT scorecard, step, slope, intercept, sum(q - y) AS g0,
                         sum((q - y) * p) + slope AS g1, sum(q * (1 - q)) AS h0,
                         sum(q * (1 - q) * p) AS h1, sum(q * (1 - q) * p * p) + 1 AS h2
                  FROM (SELECT *, 1 / (1 + exp(-(slope * p + intercept))) AS q
                        FROM newton JOIN fitting USING (scorecard) WHERE step < 40)
                  GROUP BY scorecard, step, slope, intercept))
        SELECT r.*, 1 / (1 + exp(-(slope * p + intercept))) AS p_platt, slope, intercept
        FROM {scores_sql} r JOIN newton USING (scorecard) WHERE step = 40)"""


def _candidates(train_sql: str, scores_sql: str) -> str:
    """Build a query with a row per score and candidate ``name``, with output ``p`` and input ``p_raw``."""
    return f"""(
        SELECT * EXCLUDE (p), m.p AS p_raw, unnest(['raw', 'isotonic', 'platt']) AS name,
               unnest([m.p, p_isotonic, p_platt]) AS p
        FROM {_platt_calibration_sql(train_sql, isotonic_calibration_sql(train_sql, scores_sql))} m)"""


ISOTONIC_SCORES = f"""
    SELECT scorecard, sk_id_curr, p, p_isotonic
    FROM {isotonic_calibration_sql(sql.LABELLED_SCORES, sql.VALID_SCORES)}"""

PLATT_SCORES = f"""
    SELECT scorecard, sk_id_curr, p, p_platt, slope, intercept
    FROM {_platt_calibration_sql(sql.LABELLED_SCORES, sql.VALID_SCORES)}"""

CALIBRATOR_COMPARISON = f"""
    SELECT scorecard, name, auc, brier, logloss,
           CASE WHEN ece < 1e-9 THEN 0 ELSE ece END AS ece_15, mean_pred,
           row_number() OVER (PARTITION BY scorecard
                              ORDER BY brier + (name = 'platt')::INT * 1e-12, name) = 1 AS chosen
    FROM {sql.score_metrics(_candidates(sql.LABELLED_SCORES, sql.LABELLED_SCORES), "scorecard, name")}
    WHERE name <> 'raw'"""

CALIBRATED_SCORES = f"""
    WITH candidates AS MATERIALIZED {_candidates(sql.LABELLED_SCORES, sql.VALID_SCORES)},
    comparison AS MATERIALIZED ({CALIBRATOR_COMPARISON})
    SELECT scorecard, sk_id_curr, p_raw AS p, name AS calibrator, candidates.p AS p_calibrated
    FROM candidates JOIN comparison USING (scorecard, name) WHERE chosen"""

CALIBRATED_NEW_SCORES = (
    f"SELECT * FROM ({CALIBRATED_SCORES}) SEMI JOIN app_test USING (sk_id_curr)"
)

_SCORES_BEFORE_CUTOFF = f"(FROM {sql.LABELLED_SCORES} WHERE scored_at < '2023-07-01')"
_SCORES_FROM_CUTOFF = f"(FROM {sql.LABELLED_SCORES} WHERE scored_at >= '2023-07-01')"

CALIBRATOR_BACKTEST = f"""
    SELECT scorecard, name, n_fit, n AS n_check, brier, logloss, mean_pred, target_rate
    FROM {sql.score_metrics(_candidates(_SCORES_BEFORE_CUTOFF, _SCORES_FROM_CUTOFF), "scorecard, name")}
    JOIN (SELECT scorecard, count(*) AS n_fit FROM {_SCORES_BEFORE_CUTOFF} GROUP BY scorecard) USING (scorecard)"""

CALIBRATION_BY_AGE = f"""
    SELECT scorecard, age_band, count(*) AS n, avg(y) AS target_rate, avg(p) AS mean_pred,
           avg(p_isotonic) AS mean_calibrated, avg((p - y) * (p - y)) AS brier,
           avg((p_isotonic - y) * (p_isotonic - y)) AS brier_calibrated
    FROM {isotonic_calibration_sql(sql.LABELLED_SCORES, sql.LABELLED_SCORES)} GROUP BY scorecard, age_band"""

COMPLETE_SCORE_FILES = f"""
    SELECT scorecard, sk_id_curr, p
    FROM (SELECT scorecard, sk_id_curr FROM app_test, (SELECT DISTINCT scorecard FROM scorecard_scores))
    LEFT JOIN {sql.VALID_SCORES} USING (scorecard, sk_id_curr)"""
