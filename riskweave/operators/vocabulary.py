"""Category levels that are fitted once, saved as a table and reused to encode batches consistently.

A *vocabulary* is a DataFrame ``(table_name, column_name, level, n_rows)`` with one row per observed
level, including null. Levels are not normalized: case, whitespace and Unicode form all matter.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from riskweave import workspace
from riskweave.functions.names import (
    categorical_columns,
    string_array_literal,
    text_literal,
)
from riskweave.functions.values import category_level
from riskweave.operators.joins import collect_at_most, create_local_table, union_all
from riskweave.operators.ordering import order_by

# The sorted non-null levels of one table, by column.
Levels = Mapping[str, list[str]]

COLUMN_KEY = ("table_name", "column_name")
MISSING_CODE = -1
# Placeholder for the missing level in feature names.
MISSING_LEVEL = "nan"
# Limit on collected levels: each becomes a column, and Spark cannot plan much wider tables.
MAX_LEVEL_COLUMNS_SETTING = "spark.riskweave.maxLevelColumns"
DEFAULT_MAX_LEVEL_COLUMNS = 10_000


def fit_vocabulary(
    tables: Mapping[str, DataFrame], exclude: Sequence[str] = ()
) -> DataFrame:
    """Count rows per level for all string and boolean columns, with one scan per table."""
    return union_all(
        _count_levels(table_name, df, exclude) for table_name, df in tables.items()
    )


def _count_levels(table_name: str, df: DataFrame, exclude: Sequence[str]) -> DataFrame:
    columns = categorical_columns(df, exclude)
    if not columns:
        schema = "table_name string, column_name string, level string, n_rows bigint"
        return create_local_table(df.sparkSession, [], schema)
    stack_args = ", ".join(
        f"{position}, {category_level(df, column)}"
        for position, column in enumerate(columns)
    )
    return (
        df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (position, level)")
        .groupBy("position", "level")
        .count()
        .selectExpr(
            f"{text_literal(table_name)} AS table_name",
            f"{string_array_literal(columns)}[position] AS column_name",
            "level",
            "count AS n_rows",
        )
    )


def with_codes(vocabulary: DataFrame) -> DataFrame:
    """Return the non-null levels with ``code``, their zero-based rank per column in code point order."""
    levels_df = vocabulary.where(col("level").isNotNull()).select(
        *COLUMN_KEY, "level", "n_rows"
    )
    ranked_df = order_by(workspace.materialize(levels_df), COLUMN_KEY, "level").ranks()
    code = col("rank_before").cast("int").alias("code")
    return ranked_df.select(*COLUMN_KEY, code, "level", "n_rows")


def collect_levels(vocabulary: DataFrame) -> Mapping[str, Levels]:
    """Collect each table's levels to the driver, for operators that create one column per level."""
    error_hint = (
        "category levels to turn into columns; drop or ordinal-encode free-text columns"
    )
    limit = int(
        vocabulary.sparkSession.conf.get(
            MAX_LEVEL_COLUMNS_SETTING, str(DEFAULT_MAX_LEVEL_COLUMNS)
        )
    )
    return group_levels(
        collect_at_most(
            vocabulary, limit, f"{error_hint}, or raise {MAX_LEVEL_COLUMNS_SETTING}"
        )
    )


def group_levels(rows: Iterable[Row]) -> Mapping[str, Levels]:
    """Group non-null levels by table and column. A table without levels maps to an empty dict."""
    levels = defaultdict(dict)
    non_null_rows = (row for row in rows if row.level is not None)
    for row in sorted(non_null_rows, key=lambda row: row.level):
        levels[row.table_name].setdefault(row.column_name, []).append(row.level)
    return levels


def fit_levels(df: DataFrame, exclude: Sequence[str] = ()) -> Levels:
    """Fit the levels of a single table. No Spark job runs if it has no categorical columns."""
    if not categorical_columns(df, exclude):
        return {}
    return collect_levels(fit_vocabulary({"table": df}, exclude))["table"]
