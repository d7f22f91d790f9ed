"""DuckDB reference queries for the exact results of ``profiles``."""

from riskweave.plans import sql_parts as sql


def _column_profile_sql(table: str, column: str) -> str:
    missing_condition = f"{column} IS NULL"
    cardinality = "NULL::BIGINT"
    narrow_type = "'boolean'"
    if column in sql.STRING_COLUMNS:
        cardinality = f"count(DISTINCT {column}) + (count({column}) < count(*))::INT"
        narrow_type = "CASE WHEN n_levels <= 200 THEN 'category' ELSE 'string' END"
    elif column not in sql.BOOLEAN_COLUMNS:
        missing_condition += f" OR isnan({column})"
        rounding_error = (
            f"abs({column} - coalesce(try_cast({column} AS FLOAT), 'inf')::DOUBLE)"
        )
        narrow_type = f"""CASE
            WHEN typeof(any_value({column})) = 'DOUBLE' THEN
                CASE WHEN bool_or(isfinite({column}) AND {rounding_error} > 5e-4)
                     THEN 'double' ELSE 'float' END
            WHEN bool_or(try_cast({column} AS INT) IS DISTINCT FROM {column}) THEN 'bigint'
            WHEN bool_or(try_cast({column} AS SMALLINT) IS DISTINCT FROM {column}) THEN 'int'
            WHEN bool_or(try_cast({column} AS TINYINT) IS DISTINCT FROM {column}) THEN 'smallint'
            ELSE 'tinyint' END"""
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) FILTER ({missing_condition}) AS n_missing, {cardinality} AS n_levels,
               {narrow_type} AS narrow_type
        FROM {table}"""


def _key_audit_sql(table: str) -> str:
    key = "sk_id_curr"
    parent_keys = f"(SELECT DISTINCT sk_id_curr FROM {sql.APPLICANTS})"
    if table == "bureau_balance":
        key = "sk_id_bureau"
        parent_keys = "(SELECT DISTINCT sk_id_bureau FROM bureau)"
    return f"""
        SELECT '{table}' AS table_name, count(*) AS n_rows,
               count(*) - count({key}) AS n_null_keys,
               count({key}) FILTER ({key} NOT IN {parent_keys}) AS n_orphan_rows,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_repeated_rows,
               count(DISTINCT {key}) AS n_keys,
               (SELECT coalesce(max(n), 0)
                FROM (SELECT count({key}) AS n FROM {table} GROUP BY {key})) AS max_rows_per_key,
               (SELECT count(*) FROM {parent_keys} ANTI JOIN {table} USING ({key}))
                   AS n_parents_without_rows
        FROM {table}"""


def _levels(table: str, column: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name,
               (row_number() OVER (ORDER BY {column}) - 1)::INT AS code,
               {sql.level(column)} AS level, count(*) AS n_rows
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}
        UNION ALL
        SELECT '{table}', '{column}', -1, NULL, count(*) - count({column}) FROM {table}"""


COLUMN_PROFILE = sql.union(
    _column_profile_sql(table, column)
    for table, columns in sql.COLUMNS.items()
    for column in columns
)

KEY_AUDIT = sql.union(
    _key_audit_sql(table) for table in sql.COLUMNS if not table.startswith("app_")
)

CATEGORY_VOCABULARY = sql.union(
    _levels(table, column)
    for table in sql.COLUMNS
    for column in sql.get_categorical_columns(table)
)
