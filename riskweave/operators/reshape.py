"""Align, conform and unpivot tables. None of these operations requires a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from riskweave.functions import names, values
from riskweave.functions.names import LABEL_KEY, Field, quoted
from riskweave.schema import SPLIT


def union_splits(
    train_df: DataFrame, test_df: DataFrame, key: str, label: str
) -> DataFrame:
    """Union both splits, selecting ``split, key, label`` and the shared columns in training order.

    Features built on the union are computed once and are consistent across splits. If column types
    differ, as can happen when they are inferred from a few rows, the training type is used. Columns
    that are numeric in both tables are not explicitly cast.
    """
    shared_fields = [
        field
        for field in train_df.schema
        if field.name in {*test_df.columns} - {key, label}
    ]
    numeric_in_both = {*names.numeric_columns(train_df)} & {
        *names.numeric_columns(test_df)
    }

    def align_column(field: StructField) -> str:
        column = quoted(field.name)
        if field.name in numeric_in_both:
            return column
        return f"try_cast({column} AS {field.dataType.simpleString()}) AS {column}"

    def project_split(df: DataFrame, split: str, label_sql: str) -> DataFrame:
        target_sql = f"CAST({label_sql} AS INT) AS {quoted(label)}"
        return df.selectExpr(
            f"'{split}' AS {SPLIT}",
            quoted(key),
            target_sql,
            *map(align_column, shared_fields),
        )

    return project_split(train_df, "train", quoted(label)).unionByName(
        project_split(test_df, "test", "NULL")
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` by name, filling missing columns with null."""
    fields = []
    for target_field in schema:
        source = (
            quoted(target_field.name) if target_field.name in df.columns else "NULL"
        )
        sql = f"CAST({source} AS {target_field.dataType.simpleString()})"
        fields.append(
            Field(target_field.name, sql, target_field.metadata.get(LABEL_KEY))
        )
    return names.project(df, fields)


def select_categorical_columns(df: DataFrame, key: str) -> DataFrame:
    return df.select(*map(quoted, [key, *names.categorical_columns(df, exclude=[key])]))


def cast_to_finite_floats(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Select ``keep`` unchanged, then the rest with numerics and booleans cast to finite floats or null."""
    string_columns = names.string_columns(df)
    fields = [
        (
            field
            if field.name in string_columns
            else field._replace(sql=values.finite_float_or_null(field.sql))
        )
        for field in names.get_fields(df, exclude=keep)
    ]
    return names.project(df, [*names.passthrough_fields(keep), *fields])


def melt(
    wide_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    value_type: str = "double",
) -> DataFrame:
    """Unpivot to ``(keys, feature, value)`` rows, keeping nulls. ``feature`` is the column's label."""
    column_labels = names.labels(wide_df)
    if columns is None:
        columns = [column for column in wide_df.columns if column not in keys]
    elements_sql = ", ".join(
        f"CAST({quoted(column)} AS {value_type})" for column in columns
    )
    array_sql = f"CAST(array({elements_sql}) AS ARRAY<{value_type}>)"
    return explode_cells(
        wide_df, keys, array_sql, [column_labels[column] for column in columns]
    )


def explode_cells(
    df: DataFrame, keys: Sequence[str], array_sql: str, labels: Sequence[str]
) -> DataFrame:
    """Explode ``array_sql`` into one row per element, named by position from ``labels``.

    Unlike ``unpivot``, which generates one projection per column, this generates a loop of fixed
    code size. ``posexplode_outer`` stops Catalyst from rebuilding the array to check it is non-empty.
    """
    quoted_keys = [quoted(key) for key in keys]
    return (
        df.selectExpr(*quoted_keys, f"{array_sql} AS _cells")
        .selectExpr(*quoted_keys, "posexplode_outer(_cells) AS (_position, value)")
        .where("_position IS NOT NULL")
        .selectExpr(
            *quoted_keys,
            f"{names.string_array_literal(labels)}[_position] AS feature",
            "value",
        )
    )
