"""DuckDB reference queries for the results of ``histories``."""

from riskweave.plans import sql_parts as sql

PAYMENT_DELAYS = f"""
    SELECT sk_id_prev, sk_id_curr, num_instalment_number, payment_delay, late_flag
    FROM {sql.PAYMENTS}"""

PAYMENT_RATIOS = f"""
    SELECT sk_id_prev, sk_id_curr, num_instalment_number, payment_ratio, underpay_flag
    FROM {sql.PAYMENTS}"""

CARD_UTILIZATION = f"""
    SELECT sk_id_prev, sk_id_curr, months_balance, utilization FROM {sql.CARD_MONTHS}"""

DELINQUENCY_FLAGS = f"SELECT * FROM {sql.BUREAU_MONTHS}"

RECENT_LOAN_MONTHS = """
    SELECT *, months_balance >= -6 AS in_last6 FROM pos_balance WHERE months_balance >= -12"""

_BUREAU_NUMERIC_COLUMNS = (
    "days_credit",
    "amt_credit_sum",
    "amt_credit_debt",
    "amt_overdue",
    "debt_ratio",
)

FINITE_BUREAU_ACCOUNTS = f"""
    SELECT sk_id_bureau, sk_id_curr, credit_active, credit_type,
           {", ".join(f"{sql.finite_single(column)} AS {column}" for column in _BUREAU_NUMERIC_COLUMNS)}
    FROM bureau"""
