"""Column names, feature labels, and quoting for generated SQL.

Feature names include category levels, but Spark column names are case-insensitive, so ``Open`` and
``OPEN`` would collide. Each column therefore gets a sanitised, unique *name* and stores its original
*label* in column metadata, which is preserved through joins and Parquet round trips.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

LABEL_KEY = "label"


class Field(NamedTuple):
    """An output column's name, SQL expression, and label (if different from the name)."""

    name: str
    sql: str
    label: str | None = None


def safe_name(raw: str) -> str:
    """Sanitise ``raw`` by joining its runs of ASCII letters and digits with single underscores."""
    return "_".join(re.findall(r"[0-9A-Za-z]+", raw)) or "unnamed"


def make_unique_names(names: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Resolve case-insensitive name collisions by appending the first unused suffix (``_1``, ``_2``, ...)."""
    used_names = {name.lower() for name in reserved}
    unique_names = []
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(1)))
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(unique_name.lower())
        unique_names.append(unique_name)
    return unique_names


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Return ``text`` as a SQL literal that is unaffected by escape rules and variable substitution."""
    if re.fullmatch(r"[0-9A-Za-z_ .-]*", text):
        return f"'{text}'"
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def string_array_literal(values: Iterable[str]) -> str:
    return f"CAST(array({', '.join(map(text_literal, values))}) AS ARRAY<STRING>)"


def labels(df: DataFrame) -> dict[str, str]:
    """Return each column's original label, keyed by column name."""
    return {
        field.name: field.metadata.get(LABEL_KEY, field.name) for field in df.schema
    }


def passthrough_fields(columns: Iterable[str]) -> list[Field]:
    return [Field(column, quoted(column)) for column in columns]


def get_fields(df: DataFrame, exclude: Sequence[str] = ()) -> list[Field]:
    """Return passthrough fields for the columns of ``df``, preserving their labels."""
    return [
        Field(name, quoted(name), label)
        for name, label in labels(df).items()
        if name not in exclude
    ]


def project(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Select ``fields`` and attach their labels.

    Feature tables have hundreds of columns. Passing them as SQL strings is several times faster
    than building ``Column`` expression trees, which cost several JVM calls per operator.
    """

    def to_column(field: Field) -> Column:
        if field.label in (None, field.name):
            return expr(f"{field.sql} AS {quoted(field.name)}")
        return expr(field.sql).alias(field.name, metadata={LABEL_KEY: field.label})

    return df.select(*map(to_column, fields))


def _get_columns_by_type(
    df: DataFrame, types: tuple[type[DataType], ...], exclude: Iterable[str]
) -> list[str]:
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in excluded
    ]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    return _get_columns_by_type(df, (NumericType,), exclude)


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    return _get_columns_by_type(df, (StringType,), exclude)


def categorical_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    return _get_columns_by_type(df, (StringType, BooleanType), exclude)
