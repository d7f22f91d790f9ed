"""SQL expressions that normalise values. Missing values are always returned as null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType

from riskweave.functions.names import quoted


def nan_to_null(expr: str) -> str:
    """Return SQL that casts ``expr`` to double and replaces NaN with null. Infinities are preserved."""
    return f"nanvl(CAST({expr} AS DOUBLE), NULL)"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces infinities and NaN (which Spark orders above infinity) with null."""
    return f"IF(abs({expr}) < DOUBLE('Infinity'), {expr}, NULL)"


def finite_float_or_null(expr: str) -> str:
    """Return SQL that casts ``expr`` to float32, giving null if it is not finite *after* the cast."""
    return finite_or_null(f"CAST({expr} AS FLOAT)")


def category_level(df: DataFrame, column: str) -> str:
    """Return SQL for the category level of a string or boolean column. Booleans map to 'True' and 'False'."""
    if isinstance(df.schema[column].dataType, BooleanType):
        return (
            f"CASE {quoted(column)} WHEN true THEN 'True' WHEN false THEN 'False' END"
        )
    return quoted(column)
