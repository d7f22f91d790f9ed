"""DuckDB reference queries for the exact results of the ``applications`` jobs."""

from riskweave.plans import sql_parts as sql

_STRING_COLUMNS = [
    column for column in sql.APPLICATION_COLUMNS if column in sql.STRING_COLUMNS
]
_NON_STRING_COLUMNS = [
    column for column in sql.APPLICATION_COLUMNS if column not in sql.STRING_COLUMNS
]


def _levels(column: str, source: str) -> str:
    return (
        f"(SELECT coalesce(list_sort(list_distinct(list({column}))), []) FROM {source})"
    )


def _ordinal_matrix_sql(table: str, columns: list[str]) -> str:
    def encode_column(column: str) -> str:
        if column not in sql.STRING_COLUMNS:
            return sql.finite_single(column)
        return f"(coalesce(list_position({_levels(column, 'app_train')}, t.{column}), 0) - 1)::FLOAT"

    return f"SELECT sk_id_curr, {', '.join(f'{encode_column(c)} AS {c}' for c in columns)} FROM {table} t"


def _one_hot_array_sql(column: str) -> str:
    return f"[({column} IS NOT DISTINCT FROM known)::FLOAT FOR known IN {column}_levels || [NULL]]"


ALIGNED_APPLICANTS = f"SELECT * FROM {sql.APPLICANTS}"

CONFORMED_APPLICATIONS = f"""
    SELECT sk_id_curr, {", ".join(sql.APPLICATION_COLUMNS)}, NULL::INT AS cnt_documents
    FROM app_test"""

AGE_BANDS = f"""
    SELECT split, sk_id_curr, {sql.AGE} AS age, {sql.AGE_BAND} AS age_band FROM {sql.APPLICANTS}"""

TRAINING_ORDINAL_MATRIX = _ordinal_matrix_sql(
    "app_train", [*sql.APPLICATION_COLUMNS, "cnt_documents"]
)

NEW_ORDINAL_MATRIX = _ordinal_matrix_sql("app_test", sql.APPLICATION_COLUMNS)

ONE_HOT_ARRAYS = f"""
    SELECT split, sk_id_curr,
           [{", ".join(map(sql.finite_single, _NON_STRING_COLUMNS))}]
           || {" || ".join(map(_one_hot_array_sql, _STRING_COLUMNS))} AS features
    FROM {sql.APPLICANTS},
         (SELECT {", ".join(f"{_levels(c, sql.APPLICANTS)} AS {c}_levels" for c in _STRING_COLUMNS)})"""

CLASS_WEIGHTS = """
    SELECT sk_id_curr, target,
           CASE WHEN target = 0 THEN 1
                ELSE sum(1 - target) OVER () / greatest(sum(target) OVER (), 1) END AS weight
    FROM app_train"""
