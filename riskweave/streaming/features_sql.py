"""DuckDB reference SQL for the output of the ``features`` streams after all input is processed."""

from riskweave.plans import sql_parts as sql


def _utilization_sql(window_months: int) -> str:
    return f"""(
        SELECT sk_id_curr, {sql.statistic_columns(f"cc_last{window_months}", ["utilization"])}
        FROM {sql.CARD_MONTHS} WHERE months_balance >= -{window_months} AND sk_id_curr IS NOT NULL
        GROUP BY sk_id_curr)"""


RECENT_UTILIZATION = f"""
    SELECT * FROM {_utilization_sql(6)} RIGHT JOIN {_utilization_sql(12)} USING (sk_id_curr)"""

BUREAU_DELINQUENCY = f"""
    SELECT sk_id_curr, {sql.statistic_columns("bureau3", ["bb2__bb_delinq_flag__mean"])},
           sum(months)::BIGINT AS n_months
    FROM (SELECT sk_id_curr, avg(bb_delinq_flag) AS bb2__bb_delinq_flag__mean, count(*) AS months
          FROM {sql.BUREAU_MONTHS} JOIN bureau USING (sk_id_bureau)
          GROUP BY sk_id_bureau, sk_id_curr)
    GROUP BY sk_id_curr"""
