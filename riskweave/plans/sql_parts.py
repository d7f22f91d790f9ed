"""Fragments of DuckDB SQL that the ``*_sql`` modules share.

That SQL states each result the plain, single-machine way and imports nothing from the jobs, so
it is an independent check on them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

APPLICATION_COLUMNS = (
    "code_gender days_birth days_employed cnt_children amt_income amt_credit amt_annuity"
    " credit_to_income ext_rating_1 ext_rating_2 ext_rating_3 owns_car contract_type education"
    " occupation branch_code"
).split()

COLUMNS = {
    "app_train": ["sk_id_curr", "target", *APPLICATION_COLUMNS, "cnt_documents"],
    "app_test": ["sk_id_curr", "intake_channel", *APPLICATION_COLUMNS],
    "bureau": (
        "sk_id_bureau sk_id_curr credit_active credit_type days_credit amt_credit_sum"
        " amt_credit_debt amt_overdue debt_ratio"
    ).split(),
    "bureau_balance": "sk_id_bureau months_balance status".split(),
    "prev_applications": (
        "sk_id_prev sk_id_curr contract_type decision loan_purpose is_insured amt_application"
        " amt_credit cnt_payment days_decision"
    ).split(),
    "installments": (
        "sk_id_prev sk_id_curr num_instalment_number days_instalment days_entry_payment"
        " amt_instalment amt_payment"
    ).split(),
    "pos_balance": (
        "sk_id_prev sk_id_curr months_balance cnt_instalment cnt_instalment_future"
        " name_contract_status sk_dpd sk_dpd_def"
    ).split(),
    "card_balance": (
        "sk_id_prev sk_id_curr months_balance amt_balance amt_credit_limit_actual"
        " amt_drawings_atm_current amt_drawings_current amt_drawings_pos_current"
        " amt_drawings_other_current cnt_drawings_atm_current cnt_drawings_current"
        " cnt_drawings_pos_current cnt_drawings_other_current"
    ).split(),
}
STRING_COLUMNS = (
    "code_gender contract_type education occupation branch_code intake_channel credit_active"
    " credit_type status decision loan_purpose name_contract_status"
).split()
BOOLEAN_COLUMNS = ["owns_car", "is_insured"]

APPLICANTS = f"""(
    SELECT 'train' AS split, sk_id_curr, target, {", ".join(APPLICATION_COLUMNS)} FROM app_train
    UNION ALL
    SELECT 'test', sk_id_curr, NULL, {", ".join(APPLICATION_COLUMNS)} FROM app_test)"""

AGE = "-days_birth / 365.25::DOUBLE"
AGE_BAND = f"""CASE WHEN {AGE} < 18 THEN NULL
    WHEN {AGE} < 25 THEN '[18, 25)' WHEN {AGE} < 35 THEN '[25, 35)'
    WHEN {AGE} < 45 THEN '[35, 45)' WHEN {AGE} < 55 THEN '[45, 55)'
    WHEN {AGE} < 65 THEN '[55, 65)' WHEN {AGE} < 120 THEN '[65, 120)' END"""

VALID_SCORES = "(SELECT * FROM scorecard_scores WHERE p BETWEEN 0 AND 1)"
LABELLED_SCORES = f"""(
    SELECT s.*, target AS y, code_gender, branch_code, {AGE} AS age, {AGE_BAND} AS age_band,
           strftime(scored_at, '%Y-%m') AS score_month
    FROM {VALID_SCORES} s JOIN app_train USING (sk_id_curr))"""
NEW_SCORES = f"(SELECT s.* FROM {VALID_SCORES} s JOIN app_test USING (sk_id_curr))"


def get_numeric_columns(table: str, key: str | None = None) -> list[str]:
    return [
        column
        for column in COLUMNS[table]
        if column not in (key, *STRING_COLUMNS, *BOOLEAN_COLUMNS)
    ]


def get_categorical_columns(table: str) -> list[str]:
    return [
        column
        for column in COLUMNS[table]
        if column in (*STRING_COLUMNS, *BOOLEAN_COLUMNS)
    ]


def union(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def nan_to_null(number: str) -> str:
    return f"CASE WHEN NOT isnan({number}) THEN {number} END"


def finite_or_null(number: str) -> str:
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def to_single_precision(number: str) -> str:
    """Single precision, with overflow to infinity and NaN as null."""
    return nan_to_null(
        f"coalesce(try_cast({number} AS FLOAT), sign({number}) * 'inf'::FLOAT)"
    )


def finite_single(number: str) -> str:
    return finite_or_null(f"try_cast({number} AS FLOAT)")


def level(column: str) -> str:
    if column in BOOLEAN_COLUMNS:
        return f"CASE WHEN {column} THEN 'True' WHEN NOT {column} THEN 'False' END"
    return column


PAYMENTS = f"""(
    SELECT *, coalesce(payment_delay > 0, false)::INT AS late_flag,
           coalesce(payment_ratio < 0.9::FLOAT, false)::INT AS underpay_flag
    FROM (SELECT *, {to_single_precision("days_entry_payment - days_instalment")} AS payment_delay,
                 {to_single_precision("amt_payment / (amt_instalment + 1e-6)")} AS payment_ratio
          FROM installments))"""
PAYMENT_SIGNALS = ["payment_delay", "payment_ratio", "late_flag", "underpay_flag"]
CARD_MONTHS = f"""(
    SELECT *, {to_single_precision("amt_balance / (amt_credit_limit_actual + 1e-6)")} AS utilization
    FROM card_balance)"""
BUREAU_MONTHS = """(
    SELECT *, coalesce(status IN ('1', '2', '3', '4', '5'), false)::INT AS bb_delinq_flag
    FROM bureau_balance)"""


def statistic_expressions(column: str) -> Mapping[str, str]:
    value = nan_to_null(f"{column}::DOUBLE")
    return {
        "count": f"count({value})",
        "mean": finite_or_null(f"avg({value})"),
        "min": finite_or_null(f"min({value})"),
        "max": finite_or_null(f"max({value})"),
        "sum": finite_or_null(f"coalesce(sum({value}), 0)"),
    }


def statistic_columns(prefix: str, columns: Iterable[str]) -> str:
    return ",\n".join(
        f"{sql} AS {prefix}__{column}__{name}"
        for column in columns
        for name, sql in statistic_expressions(column).items()
    )


def unpivot_columns(source: str, key: str, columns: Sequence[str]) -> str:
    """Rows ``(id, feature, value)`` of the named numeric columns."""
    return f"""
        SELECT {key} AS id, unnest({list(columns)}) AS feature,
               unnest([{", ".join(f"{column}::DOUBLE" for column in columns)}]) AS value
        FROM {source} WHERE {key} IS NOT NULL"""


def cell_statistics(rows: str, prefix: str) -> str:
    aggregates = statistic_expressions("v")
    return f"""
        SELECT id, '{prefix}__' || f || '__' || unnest({list(aggregates)}) AS feature,
               unnest([{", ".join(aggregates.values())}]) AS value
        FROM ({rows}) t(id, f, v) GROUP BY id, f"""


def category_shares(
    source: str, key: str, prefix: str, column: str, levels_from: str
) -> str:
    text = f"coalesce({level(column)}, 'nan')"
    return f"""
        SELECT {key} AS id, '{prefix}__{column}_' || known || '__mean' AS feature,
               avg(({text} = known)::INT) AS value
        FROM {source}, (SELECT {text} AS known FROM {levels_from} UNION SELECT 'nan')
        WHERE {key} IS NOT NULL GROUP BY {key}, known"""


def rollup_block(
    table: str,
    prefix: str,
    key: str = "sk_id_curr",
    source: str = "",
    derived: Sequence[str] = (),
) -> str:
    """The roll-up of ``table``, or of its rows in ``source``, as ``(id, feature, value)``."""
    source = source or table
    numeric = cell_statistics(
        unpivot_columns(source, key, [*get_numeric_columns(table, key), *derived]),
        prefix,
    )
    return union(
        [
            numeric,
            *(
                category_shares(source, key, prefix, c, table)
                for c in get_categorical_columns(table)
            ),
        ]
    )


def recent_rollup_blocks(
    table: str, prefix: str, source: str = "", derived: Sequence[str] = ()
) -> str:
    return union(
        rollup_block(
            table,
            f"{prefix}_last{window}",
            source=f"(FROM {source or table} WHERE months_balance >= -{window})",
            derived=derived,
        )
        for window in (6, 12)
    )


def two_level_rollup_block(
    prefix: str, child_prefix: str, derived: Sequence[str] = ()
) -> str:
    child = rollup_block(
        "bureau_balance", child_prefix, "sk_id_bureau", BUREAU_MONTHS, derived
    )
    attached = f"""
        WITH child AS ({child})
        SELECT sk_id_curr, every.feature, value
        FROM bureau CROSS JOIN (SELECT DISTINCT feature FROM child) every
        LEFT JOIN child ON id = sk_id_bureau AND child.feature = every.feature"""
    return union([rollup_block("bureau", prefix), cell_statistics(attached, prefix)])


def score_metrics(rows: str, by: str) -> str:
    """Every metric of the ``rows`` with ``y`` and ``p``, per group. The AUC is from mid-ranks."""
    clipped = "least(greatest(p, 1e-6), 1 - 1e-6)"
    edges_reached = " + ".join(
        f"(p >= {edge} * (1 / 15))::INT" for edge in range(1, 15)
    )
    return f"""(
        WITH binned AS (
            SELECT *, CASE WHEN p BETWEEN 0 AND 1 THEN {edges_reached} END AS ece_bin FROM {rows}),
        ranked AS (
            SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
                   avg(y) OVER (PARTITION BY {by} ORDER BY p DESC) AS precision_at,
                   sum(y) OVER rising / (sum(y) OVER (PARTITION BY {by}) + 1e-9)
                     - sum(1 - y) OVER rising / (sum(1 - y) OVER (PARTITION BY {by}) + 1e-9) AS gap,
                   avg(y - p) OVER (PARTITION BY {by}, ece_bin) AS bin_gap
            FROM binned WINDOW rising AS (PARTITION BY {by} ORDER BY p))
        SELECT {by}, count(*) AS n, sum(y)::BIGINT AS n_pos, n - n_pos AS n_neg,
               n - count(ece_bin) AS n_outside, avg(y) AS target_rate, avg(p) AS mean_pred,
               (sum(y * mid_rank) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc,
               2 * auc - 1 AS gini, max(abs(gap)) AS ks,
               CASE WHEN n_neg > 0 THEN avg(precision_at) FILTER (y = 1) END AS pr_auc,
               avg((p - y) * (p - y)) AS brier,
               avg(-ln(CASE WHEN y = 1 THEN {clipped} ELSE 1 - {clipped} END)) AS logloss,
               avg(CASE WHEN ece_bin IS NULL THEN 0 ELSE abs(bin_gap) END) AS ece
        FROM ranked GROUP BY {by})"""


def summary_statistics(column: str, prefix: str, with_std: bool = True) -> str:
    std = f"stddev_samp({column}) AS {prefix}std," if with_std else ""
    quartiles = "".join(
        f"quantile_cont({column}, {percent / 100}) AS {prefix}q{percent}, "
        for percent in (25, 50, 75)
    )
    return (
        f"avg({column}) AS {prefix}mean, {std} min({column}) AS {prefix}min, {quartiles}"
        f"max({column}) AS {prefix}max"
    )
