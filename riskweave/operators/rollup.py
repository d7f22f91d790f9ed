"""Aggregate a one-to-many history table into one row of features per key.

A numeric column ``C`` produces ``PREFIX__C__STAT`` for count, mean, min, max and sum, ignoring null
and NaN. A string or boolean column produces ``PREFIX__C_LEVEL__mean``, the share of the key's rows
at each level. Non-finite results become null, and rows with a null key are dropped.

The rollup has two steps. ``totals`` computes counts, sums, minima and maxima in one aggregation.
Spark combines these map-side, so a hot key shuffles only one row per task. ``features`` derives the
statistics from these partial aggregates, which can also be merged to support streaming and upserts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, least, lit, sequence
from pyspark.sql.types import IntegralType

from riskweave.functions import names, values
from riskweave.functions.names import Field, quoted
from riskweave.operators.matrix import FeatureMatrix
from riskweave.operators.vocabulary import MISSING_LEVEL, Levels, fit_levels

STATISTICS = ("count", "mean", "min", "max", "sum")


class _PartialAggregate(NamedTuple):
    name: str
    aggregate: str
    merged_by: str


class Rollup:
    """Per-key feature aggregation over a batch or streaming history table.

    ``scopes`` maps each feature prefix to a SQL filter condition, or to None to include all rows.
    All scopes share one scan and one shuffle; if a key has no rows in a scope, all features of
    that scope are null. ``levels`` determines the category share columns, and is fitted on
    ``history`` if not given. Rows with an unknown level count only in the denominator.
    """

    def __init__(
        self,
        history: DataFrame,
        key: str,
        scopes: Mapping[str, str | None],
        levels: Levels | None = None,
    ):
        self.history = history
        self.key = key
        self._inputs = {key: quoted(key)}
        self._totals: list[_PartialAggregate] = []
        self._features: dict[str, list[Field]] = {}
        if levels is None:
            levels = fit_levels(history, exclude=[key])
        for prefix, condition in scopes.items():
            self._features[prefix] = list(
                self._declare_scope(prefix, condition, levels)
            )

    def totals(self) -> DataFrame:
        """Compute one row of partial aggregates per key. Their names start with an underscore."""
        input_exprs = (f"{sql} AS {quoted(name)}" for name, sql in self._inputs.items())
        input_df = self.history.where(f"{quoted(self.key)} IS NOT NULL").selectExpr(
            *input_exprs
        )
        agg_exprs = (
            expr(f"{partial.aggregate} AS {quoted(partial.name)}")
            for partial in self._totals
        )
        return input_df.groupBy(quoted(self.key)).agg(*agg_exprs)

    def merge(self, totals_df: DataFrame, *other_aggregates: Column) -> DataFrame:
        """Merge partial aggregates into one row per key."""
        merge_exprs = (
            expr(
                f"{partial.merged_by}({quoted(partial.name)}) AS {quoted(partial.name)}"
            )
            for partial in self._totals
        )
        return totals_df.groupBy(quoted(self.key)).agg(*merge_exprs, *other_aggregates)

    def fields(self, prefix: str | None = None) -> list[Field]:
        """Return feature expressions over the partial aggregates, for one scope or all scopes."""
        prefixes = self._features if prefix is None else [prefix]
        return [
            (
                field
                if field.name.endswith("__count")
                else field._replace(sql=values.finite_or_null(field.sql))
            )
            for scope in prefixes
            for field in self._features[scope]
        ]

    def features(self) -> DataFrame:
        """Compute one row of features per key."""
        return names.project(
            self.totals(), [*names.passthrough_fields([self.key]), *self.fields()]
        )

    def matrix(self) -> FeatureMatrix:
        """Return a single-precision feature matrix, packed for joining with other features."""
        fields = [
            field for scope_fields in self._features.values() for field in scope_fields
        ]
        return FeatureMatrix.of(self.totals(), [self.key], fields)

    def _input(self, name: str, sql: str) -> str:
        self._inputs[name] = sql
        return quoted(name)

    def _total(self, name: str, aggregate: str, merged_by: str = "sum") -> str:
        self._totals.append(_PartialAggregate(f"_{name}", aggregate, merged_by))
        return quoted(f"_{name}")

    def _declare_scope(
        self, prefix: str, condition: str | None, levels: Levels
    ) -> Iterator[Field]:
        filter_clause = (
            f" FILTER (WHERE {self._input(f'_in_{prefix}', condition)})"
            if condition
            else ""
        )
        n_rows = self._total(f"{prefix}__rows", f"count(1){filter_clause}")
        column_labels = names.labels(self.history)

        def build_feature(name: str, label: str, statistic: str, sql: str) -> Field:
            if condition and statistic in ("count", "sum"):
                sql = f"IF({n_rows} > 0, {sql}, NULL)"
            return Field(
                f"{prefix}__{name}__{statistic}", sql, f"{prefix}__{label}__{statistic}"
            )

        for column in names.numeric_columns(self.history, exclude=[self.key]):
            value_sql = self._input(column, values.nan_to_null(quoted(column)))
            for statistic, sql in self._statistics(
                f"{prefix}__{column}", value_sql, filter_clause
            ).items():
                yield build_feature(column, column_labels[column], statistic, sql)

        for name, column, level in self._share_columns(levels):
            level_sql = f"coalesce({values.category_level(self.history, column)}, '{MISSING_LEVEL}')"
            matches_level = (
                f"{self._input(column, level_sql)} = {names.text_literal(level)}"
            )
            n_matches = self._total(
                f"{prefix}__{name}__rows",
                f"count(IF({matches_level}, 1, NULL)){filter_clause}",
            )
            yield build_feature(
                name,
                f"{column_labels[column]}_{level}",
                "mean",
                f"try_divide({n_matches}, {n_rows})",
            )

    def _statistics(
        self, prefix: str, value_sql: str, filter_clause: str
    ) -> dict[str, str]:
        count_sql = self._total(
            f"{prefix}__count", f"count({value_sql}){filter_clause}"
        )
        sum_sql = self._total(f"{prefix}__sum", f"sum({value_sql}){filter_clause}")
        min_sql = self._total(
            f"{prefix}__min", f"min({value_sql}){filter_clause}", merged_by="min"
        )
        max_sql = self._total(
            f"{prefix}__max", f"max({value_sql}){filter_clause}", merged_by="max"
        )
        return {
            "count": count_sql,
            "mean": f"try_divide({sum_sql}, {count_sql})",
            "min": min_sql,
            "max": max_sql,
            "sum": f"coalesce({sum_sql}, 0D)",
        }

    def _share_columns(self, levels: Levels) -> list[tuple[str, str, str]]:
        """Return ``(unique name, source column, level)`` for each category share column."""
        column_levels = [
            (column, level)
            for column in names.categorical_columns(self.history, exclude=[self.key])
            for level in [
                *(
                    known_level
                    for known_level in levels.get(column, ())
                    if known_level != MISSING_LEVEL
                ),
                MISSING_LEVEL,
            ]
        ]
        candidate_names = (
            f"{column}_{names.safe_name(level)}" for column, level in column_levels
        )
        unique_names = names.make_unique_names(
            candidate_names, reserved=self.history.columns
        )
        return [
            (name, *column_level)
            for name, column_level in zip(unique_names, column_levels)
        ]


def roll_up(
    history: DataFrame, key: str, prefix: str, levels: Levels | None = None
) -> DataFrame:
    """Compute numeric column statistics and category level shares per key."""
    return Rollup(history, key, {prefix: None}, levels).features()


def filter_recent_rows(history: DataFrame, time_column: str, window: int) -> DataFrame:
    """Keep rows with ``time_column >= -window``, dropping those with a missing or non-numeric time."""
    if not isinstance(history.schema[time_column].dataType, IntegralType):
        numeric_time_sql = values.nan_to_null(
            f"try_cast({quoted(time_column)} AS DOUBLE)"
        )
        history = history.withColumn(time_column, expr(numeric_time_sql))
    return history.where(col(quoted(time_column)) >= -window)


def recent_rollup(
    history: DataFrame,
    key: str,
    time_column: str,
    prefix: str,
    windows: Sequence[int],
    levels: Levels | None = None,
) -> Rollup:
    """Build a rollup with a ``PREFIX_lastW`` scope for each lookback window.

    By default, levels are fitted on the full history, so one found only in older rows has a share of 0.
    """
    if levels is None:
        levels = fit_levels(history, exclude=[key, time_column])
    scopes = {
        f"{prefix}_last{window}": f"{quoted(time_column)} >= {-window}"
        for window in windows
    }
    return Rollup(
        filter_recent_rows(history, time_column, max(windows)), key, scopes, levels
    )


def trailing_rollup(
    history: DataFrame,
    key: str,
    time_column: str,
    value_column: str,
    window: int,
    until: int,
) -> DataFrame:
    """Compute rolling statistics of ``value_column`` over ``window`` periods ending at each ``as_of <= until``.

    Rows are pre-aggregated by key and period before being exploded into the windows they belong
    to. Every window that contains history produces a row, even if its last period is empty.
    """
    value = expr(values.nan_to_null(quoted(value_column)))
    period_totals_df = (
        history.where(col(key).isNotNull() & (col(time_column) <= until))
        .groupBy(key, time_column)
        .agg(
            count("*").alias("n_rows"),
            count(value).alias("n_values"),
            F.sum(value).alias("total"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )
    window_ends = sequence(
        col(time_column), least(col(time_column) + (window - 1), lit(until))
    )
    # Repartition before exploding so each period is shuffled once instead of once per window.
    exploded_df = period_totals_df.repartition(key).withColumn(
        "as_of", explode(window_ends)
    )
    return exploded_df.groupBy(key, "as_of").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_values").alias("count"),
        expr(values.finite_or_null("try_divide(sum(total), sum(n_values))")).alias(
            "mean"
        ),
        expr(values.finite_or_null("min(low)")).alias("min"),
        expr(values.finite_or_null("max(high)")).alias("max"),
        expr(values.finite_or_null("coalesce(sum(total), 0D)")).alias("sum"),
    )
