"""Exact summary statistics for a numeric column per group: moments, quartiles and histograms."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from riskweave import workspace
from riskweave.functions.names import quoted
from riskweave.functions.values import finite_or_null, nan_to_null
from riskweave.operators.joins import broadcast_if_small, join_groups
from riskweave.operators.ordering import order_by

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
HISTOGRAM_BINS = 50


def describe(
    df: DataFrame, by: Sequence[str], column: str, prefix: str = ""
) -> DataFrame:
    """Compute ``n_rows``, the non-missing count ``n``, mean, std, min, max and quartiles per group.

    Quartiles are exact, interpolated at sorted position ``(n - 1) * q``. Spark's ``percentile``
    would hold an entire group in one buffer, so this counts occurrences of each value and sorts
    only the few value ranges that contain a quartile position.
    """
    value_expr = expr(f"{nan_to_null(quoted(column))} AS _value")
    counts_df = workspace.materialize(
        df.groupBy(*by, value_expr).agg(count("*").alias("_times"))
    )
    count_sql = "coalesce(sum(_times) FILTER (WHERE _value IS NOT NULL), 0)"
    mean_sql = f"try_divide(sum(_times * _value), {count_sql})"
    # Derive the weighted squared deviations from covariances; raw squares risk catastrophic cancellation.
    squared_deviations_sql = f"count(_value) * (covar_pop(_times * _value, _value) - {mean_sql} * covar_pop(_times, _value))"
    moments_df = counts_df.groupBy(*by).agg(
        expr("coalesce(sum(_times), 0) AS n_rows"),
        expr(f"{count_sql} AS n"),
        expr(f"{mean_sql} AS mean"),
        expr(
            f"sqrt(abs(try_divide({squared_deviations_sql}, {count_sql} - 1))) AS std"
        ),
        F.min("_value").alias("min"),
        F.max("_value").alias("max"),
    )
    quartiles_df = _compute_quartiles(counts_df.where(col("_value").isNotNull()), by)
    stat_exprs = (
        f"{name} AS {prefix}{name}"
        for name in ("mean", "std", "min", *QUARTILES, "max")
    )
    summary_df = join_groups(moments_df, quartiles_df, by, "left")
    return summary_df.selectExpr(*map(quoted, by), "n_rows", "n", *stat_exprs)


def _compute_quartiles(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    positions = {
        name: f"((rank_total - 1) * {probability}D)"
        for name, probability in QUARTILES.items()
    }
    quartile_filter = " OR ".join(
        f"(rank_before <= ceil({position}) AND rank_through > floor({position}))"
        for position in positions.values()
    )
    bounds_df = order_by(counts_df, by, "_value").running_totals(
        {"rank": "_times"}, expr(quartile_filter)
    )

    def interpolation_sql(position: str) -> str:
        low, high = (
            f"max(IF(rank_before <= {round_fn}({position}), _value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"IF({low} = {high}, {low}, {low} + ({high} - {low}) * max({position} - floor({position})))"

    quartile_exprs = (
        expr(f"{interpolation_sql(position)} AS {name}")
        for name, position in positions.items()
    )
    return bounds_df.groupBy(*by).agg(*quartile_exprs)


def add_bin_index(
    df: DataFrame,
    value_sql: str,
    edge_sql: Callable[[str], str],
    n_edges: int,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, counting how many of a row's ``n_edges`` non-decreasing edges are ``<= value_sql``.

    ``edge_sql`` maps the SQL for a 1-based index to the SQL for that edge. The binary search is
    unrolled into one projection per step so that it runs in generated code.
    """
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(n_edges.bit_length())):
        probe_index = f"({output_col} + {1 << bit})"
        at_or_above_edge = (
            f"{probe_index} <= {n_edges} AND {edge_sql(probe_index)} <= {value_sql}"
        )
        df = df.withColumn(
            output_col, expr(f"IF({at_or_above_edge}, {probe_index}, {output_col})")
        )
    return df


def compute_histogram(
    df: DataFrame, by: Sequence[str], column: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count each group's finite values in equal-width bins between its minimum and maximum.

    Bins include their lower edge, and the last bin also includes its upper edge. Empty bins are kept.
    If all values in a group are equal, its range is padded by 0.5 on each side.
    """
    value_sql = finite_or_null(f"CAST({quoted(column)} AS DOUBLE)")
    values_df = workspace.materialize(
        df.selectExpr(*map(quoted, by), f"{value_sql} AS _value").where(
            "_value IS NOT NULL"
        )
    )
    padding_sql = "IF(min(_value) = max(_value), 0.5D, 0D)"
    ranges_df = broadcast_if_small(
        values_df.groupBy(*by).agg(
            expr(f"min(_value) - {padding_sql} AS _lo"),
            expr(f"max(_value) + {padding_sql} AS _hi"),
        )
    ).where("_lo IS NOT NULL")

    def edge_sql(index_sql: str) -> str:
        return (
            f"IF({index_sql} = {bins}, _hi, _lo + {index_sql} * ((_hi - _lo) / {bins}))"
        )

    binned_df = add_bin_index(
        join_groups(values_df, ranges_df, by), "_value", edge_sql, bins - 1, "_bin"
    )
    group_cols = [*map(quoted, by), "_lo", "_hi"]
    empty_bins_df = ranges_df.selectExpr(
        *group_cols, f"explode(sequence(1, {bins})) AS bin", "0L AS n"
    )
    return (
        binned_df.selectExpr(*group_cols, "_bin + 1 AS bin", "1L AS n")
        .unionByName(empty_bins_df)
        .groupBy(*group_cols, "bin")
        .agg(F.sum("n").alias("n"))
        .selectExpr(
            *map(quoted, by),
            "bin",
            f"{edge_sql('(bin - 1)')} AS bin_lo",
            f"{edge_sql('bin')} AS bin_hi",
            "n",
        )
    )
