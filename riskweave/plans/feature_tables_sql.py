"""DuckDB reference queries for the exact results of ``feature_tables``."""

from riskweave.plans import sql_parts as sql

_STRING_COLUMNS = [
    column for column in sql.APPLICATION_COLUMNS if column in sql.STRING_COLUMNS
]
_NUMERIC_COLUMNS = [
    column
    for column in sql.APPLICATION_COLUMNS
    if column in sql.get_numeric_columns("app_train")
]
_BASE_PREFIXES = {"bureau": "bureau", "prev_applications": "prev"}
_BASE_STATISTICS = [
    f"{prefix}__{column}__{statistic}"
    for table, prefix in _BASE_PREFIXES.items()
    for column in sql.get_numeric_columns(table, "sk_id_curr")
    for statistic in sql.statistic_expressions(column)
]


def _application_cells_sql(source: str, keys: str, columns: list[str]) -> str:
    return f"""
        SELECT {keys}, unnest({columns}) AS feature,
               unnest([{", ".join(map(sql.finite_single, columns))}]) AS value
        FROM {source}"""


def _feature_cells_sql(*block_queries: str) -> str:
    return f"""
        SELECT * FROM (
            {_application_cells_sql(sql.APPLICANTS, "split, sk_id_curr", [*_NUMERIC_COLUMNS, "owns_car"])}
            UNION ALL BY NAME
            SELECT split, sk_id_curr, feature, {sql.finite_single("value")} AS value
            FROM {sql.APPLICANTS} JOIN ({sql.union(block_queries)}) ON id = sk_id_curr
            UNION ALL BY NAME
            SELECT split, sk_id_curr, unnest({_STRING_COLUMNS}) AS feature,
                   unnest([{", ".join(_STRING_COLUMNS)}]) AS text_value
            FROM {sql.APPLICANTS})
        WHERE value IS NOT NULL OR text_value IS NOT NULL"""


def _numeric_base_cells_sql(source: str, key: str, columns: list[str]) -> str:
    """Build a query with one row per applicant and numeric base feature, including null values."""
    blocks_sql = sql.union(
        sql.cell_statistics(
            sql.unpivot_columns(
                table, "sk_id_curr", sql.get_numeric_columns(table, "sk_id_curr")
            ),
            prefix,
        )
        for table, prefix in _BASE_PREFIXES.items()
    )
    return f"""(
        WITH blocks AS ({blocks_sql})
        SELECT {key}, every.feature, {sql.finite_single("value")} AS value
        FROM {source} CROSS JOIN unnest({_BASE_STATISTICS}) every(feature)
        LEFT JOIN blocks ON id = sk_id_curr AND blocks.feature = every.feature
        UNION ALL {_application_cells_sql(source, key, columns)})"""


_BUREAU_ROLLUP = sql.rollup_block("bureau", "bureau")
_PREV_APPLICATIONS_ROLLUP = sql.rollup_block("prev_applications", "prev")

BASE_FEATURES = _feature_cells_sql(_BUREAU_ROLLUP, _PREV_APPLICATIONS_ROLLUP)

ALL_HISTORY_FEATURES = _feature_cells_sql(
    sql.two_level_rollup_block("bureau2", "bb"),
    _PREV_APPLICATIONS_ROLLUP,
    sql.rollup_block("installments", "inst"),
    sql.rollup_block("pos_balance", "pos"),
    sql.rollup_block("card_balance", "cc"),
)

BEHAVIOUR_FEATURES = _feature_cells_sql(
    _BUREAU_ROLLUP,
    _PREV_APPLICATIONS_ROLLUP,
    sql.two_level_rollup_block("bureau3", "bb2", ["bb_delinq_flag"]),
    sql.cell_statistics(
        sql.unpivot_columns(sql.PAYMENTS, "sk_id_curr", sql.PAYMENT_SIGNALS), "inst2"
    ),
    sql.recent_rollup_blocks("pos_balance", "pos"),
    sql.recent_rollup_blocks("card_balance", "cc", sql.CARD_MONTHS, ["utilization"]),
)

_TRAINING_CELLS = _numeric_base_cells_sql(
    "app_train", "target", [*_NUMERIC_COLUMNS, "cnt_documents"]
)
_FEATURES_AS_SCORES = f"""(
    SELECT feature, target AS y, value::DOUBLE AS p FROM {_TRAINING_CELLS} WHERE value IS NOT NULL)"""

FEATURE_AUCS = f"""
    SELECT feature, coalesce(n, 0) AS n, coalesce(n_pos, 0) AS n_pos, auc
    FROM unnest({[*_NUMERIC_COLUMNS, "cnt_documents", *_BASE_STATISTICS]}) every(feature)
    LEFT JOIN {sql.score_metrics(_FEATURES_AS_SCORES, "feature")} USING (feature)"""

FEATURE_PROFILE = f"""
    SELECT feature, split, count(value) AS n, count(*) - count(value) AS n_missing,
           {sql.summary_statistics("value::DOUBLE", "v_", with_std=False)}
    FROM {_numeric_base_cells_sql(sql.APPLICANTS, "split", _NUMERIC_COLUMNS)} GROUP BY feature, split"""
