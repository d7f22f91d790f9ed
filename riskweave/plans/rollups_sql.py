"""DuckDB reference queries for ``rollups``."""

from riskweave.plans import sql_parts as sql


def _key_by_applicant_sql(query: str) -> str:
    return f"SELECT id AS sk_id_curr, feature, value FROM ({query})"


def _application_shares_sql(source: str, category_source: str) -> str:
    return _key_by_applicant_sql(
        sql.union(
            sql.category_shares(source, "sk_id_curr", "prev", column, category_source)
            for column in sql.get_categorical_columns("prev_applications")
        )
    )


def _join_count_and_sum_sql(table: str, prefix: str, column: str) -> str:
    aggregates = ", ".join(
        f"{sql.finite_single(sql.statistic_expressions(column)[name])} AS {prefix}__{column}__{name}"
        for name in ("count", "sum")
    )
    return f"LEFT JOIN (SELECT sk_id_curr, {aggregates} FROM {table} GROUP BY 1) USING (sk_id_curr)"


INSTALMENT_STATISTICS = f"""
    SELECT sk_id_curr, {sql.statistic_columns("inst", sql.get_numeric_columns("installments", "sk_id_curr"))}
    FROM installments WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr"""

PAYMENT_BEHAVIOUR = f"""
    SELECT sk_id_curr, {sql.statistic_columns("inst2", sql.PAYMENT_SIGNALS)}
    FROM {sql.PAYMENTS} WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr"""

APPLICATION_SHARES = _application_shares_sql("prev_applications", "prev_applications")

NEW_APPLICATION_SHARES = _application_shares_sql(
    "(FROM prev_applications SEMI JOIN app_test USING (sk_id_curr))",
    "(FROM prev_applications SEMI JOIN app_train USING (sk_id_curr))",
)

BUREAU_BLOCK = _key_by_applicant_sql(sql.rollup_block("bureau", "bureau"))

RECENT_LOAN_BLOCKS = _key_by_applicant_sql(
    sql.recent_rollup_blocks("pos_balance", "pos")
)

TWO_LEVEL_BLOCK = _key_by_applicant_sql(
    sql.two_level_rollup_block("bureau3", "bb2", ["bb_delinq_flag"])
)

ACCOUNTS_WITH_MONTHS = f"""
    SELECT * FROM bureau LEFT JOIN (
        SELECT sk_id_bureau, {sql.statistic_columns("bb2", ["months_balance", "bb_delinq_flag"])}
        FROM {sql.BUREAU_MONTHS} GROUP BY sk_id_bureau) USING (sk_id_bureau)"""

JOINED_AMOUNTS = f"""
    SELECT * FROM (SELECT split, sk_id_curr FROM {sql.APPLICANTS})
    {_join_count_and_sum_sql("bureau", "bureau", "amt_credit_sum")}
    {_join_count_and_sum_sql("prev_applications", "prev", "amt_credit")}
    {_join_count_and_sum_sql("installments", "inst", "amt_payment")}
    {_join_count_and_sum_sql("pos_balance", "pos", "sk_dpd")}
    {_join_count_and_sum_sql("card_balance", "cc", "amt_balance")}"""

TRAILING_DAYS_PAST_DUE = """
    SELECT sk_id_curr, (months_balance + ahead)::INT AS as_of_month, count(*) AS n_rows,
           count(sk_dpd) AS dpd_count, avg(sk_dpd) AS dpd_mean, min(sk_dpd)::DOUBLE AS dpd_min,
           max(sk_dpd)::DOUBLE AS dpd_max, coalesce(sum(sk_dpd), 0)::DOUBLE AS dpd_sum
    FROM pos_balance, range(6) offsets(ahead)
    WHERE sk_id_curr IS NOT NULL AND months_balance + ahead <= -1
    GROUP BY 1, 2"""
