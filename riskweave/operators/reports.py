"""Scorecard report tables: risk capture, reliability and per-group performance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    row_number,
    try_divide,
    when,
)

from riskweave import workspace
from riskweave.functions.names import quoted
from riskweave.functions.scores import required_score
from riskweave.operators.metrics import evaluate
from riskweave.operators.ordering import OrderedRanges, order_by

# Top-risk percentages at which capture rates are reported.
TOP_PERCENTS = (1, 2, 5, 10, 15, 20, 30, 40, 50)
# Metrics for smaller groups are too noisy to report.
MIN_GROUP_ROWS = 500
RELIABILITY_BINS = 10


def _top_count_sql(percent: str | int) -> str:
    return f"ceil(rank_total * ({percent} / 100D))"


def _order_by_descending_risk(
    df: DataFrame, by: Sequence[str], score: str, key: str
) -> OrderedRanges:
    materialized_df = workspace.materialize(
        df.withColumn(score, expr(required_score(score)))
    )
    return order_by(materialized_df, by, f"-{quoted(score)}", quoted(key))


def build_capture_table(
    scored_df: DataFrame,
    key: str,
    by: Sequence[str] = (),
    label: str = "y",
    score: str = "p",
    percents: Sequence[int] = TOP_PERCENTS,
) -> DataFrame:
    """Count the defaults captured in the riskiest ``top_pct`` percent of each group.

    Ties are broken by ascending ``key``. Only ranges that contain a cutoff are sorted.
    """
    df = scored_df.select(*by, key, label, score)
    cutoff_filter = " OR ".join(
        f"(rank_before < {count_sql} AND {count_sql} <= rank_through)"
        for count_sql in map(_top_count_sql, percents)
    )
    cutoff_rows_df = _order_by_descending_risk(df, by, score, key).running_totals(
        {"rank": "1", "bad": f"CAST({quoted(label)} AS INT)"}, expr(cutoff_filter)
    )
    return (
        cutoff_rows_df.withColumn("top_pct", explode(lit(list(percents))))
        .where(f"rank_through = {_top_count_sql('top_pct')}")
        .select(
            *by,
            "top_pct",
            col("rank_through").alias("n_customers"),
            col("bad_through").alias("bad_captured"),
            try_divide("bad_through", "bad_total").alias("bad_capture_rate"),
            try_divide("bad_through", "rank_through").alias("precision_in_top"),
        )
    )


def select_highest_risk_rows(
    scored_df: DataFrame,
    key: str,
    percents: Sequence[int],
    by: Sequence[str] = (),
    score: str = "p",
) -> DataFrame:
    """Return each group's top ``max(percents)`` percent, with ``risk_rank`` and the smallest matching ``top_pct``."""
    df = scored_df.select(*by, key, score)
    top_risk_filter = expr(f"rank_before < {_top_count_sql(max(percents))}")
    ranked_df = _order_by_descending_risk(df, by, score, key).ranks(top_risk_filter)
    when_clauses = " ".join(
        f"WHEN rank_through <= {_top_count_sql(percent)} THEN {percent}"
        for percent in sorted(percents)
    )
    top_pct = expr(f"CASE {when_clauses} END").alias("top_pct")
    return ranked_df.select(
        *by, key, score, col("rank_through").alias("risk_rank"), top_pct
    )


def reliability_table(
    curve_df: DataFrame, by: Sequence[str] = (), bins: int = RELIABILITY_BINS
) -> DataFrame:
    """Compute predicted and observed default rates in exact quantile bins of a ranking curve.

    Edge ``k`` lies at sorted position ``(n - 1) * k / bins``, and each bin includes its upper edge.
    A score is therefore assigned to the first edge at or after its first position. The curve already
    provides that position, so edge values are never computed. Edges equal to the lowest score all
    count as edge 0, so that score is assigned to the first edge after its *last* position.
    """
    positions_df = curve_df.selectExpr(
        "*",
        "pos_total + neg_total - pos_through - neg_through AS _below",
        "greatest(pos_total + neg_total - 1, 1) AS _last",
    )
    edge_index = expr(
        f"IF(_below = 0, (pos + neg - 1) * {bins} DIV _last + 1,"
        f" (_below * {bins} + _last - 1) DIV _last)"
    )
    bin_stats_df = positions_df.groupBy(*by, edge_index.alias("bin")).agg(
        expr("sum(pos + neg) AS n"),
        expr("sum((pos + neg) * p) / sum(pos + neg) AS avg_pred"),
        expr("sum(pos) / sum(pos + neg) AS event_rate"),
        F.min("p").alias("p_min"),
        F.max("p").alias("p_max"),
    )
    return bin_stats_df.withColumn(
        "bin", row_number().over(Window.partitionBy(*by).orderBy("bin"))
    )


def compute_group_metrics(
    scored_df: DataFrame,
    by: Sequence[str],
    label: str = "y",
    score: str = "p",
    min_rows: int = MIN_GROUP_ROWS,
) -> DataFrame:
    """Compute metrics for each group with at least ``min_rows`` rows and both classes, including null groups."""
    return (
        evaluate(scored_df, by, label, score)
        .where((col("n") >= min_rows) & col("auc").isNotNull())
        .select(*by, "n", "target_rate", "mean_pred", "auc", "pr_auc", "brier")
    )


def decision_rates(
    scored_df: DataFrame,
    cutoff: float,
    by: Sequence[str] = (),
    label: str = "y",
    score: str = "p",
) -> DataFrame:
    """Compute counts and decline, false decline and missed default rates when declining scores ``>= cutoff``."""
    declined = col(score) >= cutoff
    defaulted = col(label) == 1
    return scored_df.groupBy(*by).agg(
        count("*").alias("n"),
        count_if(defaulted).alias("n_pos"),
        count_if(declined).alias("n_declined"),
        avg(declined.cast("int")).alias("decline_rate"),
        avg(when(~defaulted, declined.cast("int"))).alias("false_decline_rate"),
        avg(when(defaulted, (~declined).cast("int"))).alias("missed_default_rate"),
    )
