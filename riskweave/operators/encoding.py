"""Encode DataFrames with string columns as numeric matrices with sanitized, unique feature names."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from riskweave.functions import names
from riskweave.functions.names import quoted
from riskweave.operators import vocabulary as vocabularies
from riskweave.operators.joins import broadcast_if_small
from riskweave.operators.matrix import FeatureMatrix
from riskweave.operators.vocabulary import MISSING_CODE, MISSING_LEVEL, Levels

# Vocabularies with up to this many levels are inlined in the query plan; larger ones use a join.
MAX_INLINE_LEVELS = 1_000


class OrdinalEncoder:
    """Encode each string as the index of its level in a vocabulary. Nulls and unseen levels map to -1."""

    def __init__(
        self,
        vocabulary: DataFrame,
        table: str,
        max_inline_levels: int = MAX_INLINE_LEVELS,
    ):
        levels_df = vocabulary.where(col("table_name") == table)
        level_rows = levels_df.limit(max_inline_levels + 1).collect()
        self._levels: Levels = {}
        self._codes: DataFrame | None = None
        if len(level_rows) <= max_inline_levels:
            self._levels = vocabularies.group_levels(level_rows)[table]
        else:
            self._codes = broadcast_if_small(vocabularies.with_codes(levels_df))

    @classmethod
    def fit(cls, train_df: DataFrame) -> OrdinalEncoder:
        return cls(vocabularies.fit_vocabulary({"train": train_df}), "train")

    def transform(self, df: DataFrame, keys: Sequence[str]) -> FeatureMatrix:
        """Convert all columns except ``keys`` to features, preserving column order."""
        string_cols = names.string_columns(df)
        fields = []
        for field in names.get_fields(df, exclude=keys):
            if field.name in string_cols:
                df, code_sql = self._look_up(df, field.name)
                field = field._replace(sql=f"coalesce({code_sql}, {MISSING_CODE})")
            fields.append(field)
        return FeatureMatrix.of(df, keys, fields).with_safe_names()

    def _look_up(self, df: DataFrame, column: str) -> tuple[DataFrame, str]:
        code_col = f"_code_{column}"
        if self._codes is None:
            index_sql = _level_index_sql(self._levels.get(column, []), column)
            return df.withColumn(code_col, expr(index_sql)), quoted(code_col)
        codes_df = self._codes.where(col("column_name") == column).select(
            col("level").alias(column), col("code").alias(code_col)
        )
        return df.join(codes_df, column, "left"), quoted(code_col)


def one_hot(
    df: DataFrame, keys: Sequence[str], levels: Levels | None = None
) -> FeatureMatrix:
    """Return the non-string columns followed by one-hot encoded string columns, each with a null indicator.

    If omitted, ``levels`` is fitted on ``df``. Unseen levels are encoded as all zeros.
    """
    string_cols = names.string_columns(df, exclude=keys)
    if levels is None:
        levels = vocabularies.fit_levels(df, exclude=keys)
    numeric_matrix = FeatureMatrix.of(
        df, keys, names.get_fields(df, exclude=[*keys, *string_cols])
    )
    column_labels = names.labels(df)
    parts = [*numeric_matrix.parts]
    labels = [*numeric_matrix.labels]
    for column in string_cols:
        known_levels = levels.get(column, [])
        index_sql = f"IF({quoted(column)} IS NULL, {len(known_levels)}, {_level_index_sql(known_levels, column)})"
        df = df.withColumn(column, expr(index_sql))
        parts.append(_one_hot_array_sql(quoted(column), len(known_levels) + 1))
        labels += [
            f"{column_labels[column]}_{level}"
            for level in [*known_levels, MISSING_LEVEL]
        ]
    return FeatureMatrix(df, keys, parts, labels, labels).with_safe_names()


def _level_index_sql(levels: Iterable[str], column: str) -> str:
    return f"int(array_position({names.string_array_literal(levels)}, {quoted(column)})) - 1"


def _one_hot_array_sql(index_sql: str, size: int) -> str:
    """Build SQL for a one-hot array with a 1 at ``index_sql``. The code does not grow with ``size``."""
    one_hot_sql = f"concat(array_repeat(0F, {index_sql}), array(1F), array_repeat(0F, {size - 1} - {index_sql}))"
    return f"IF({index_sql} >= 0, {one_hot_sql}, array_repeat(0F, {size}))"
