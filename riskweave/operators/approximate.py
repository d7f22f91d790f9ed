"""Approximate score reports based on quantile sketches, for datasets too large to sort frequently.

Each report takes two passes and does not shuffle the input rows: the first estimates cut points per
group, and the second computes exact counts between them. Only the cut points are approximate. Their
rank error has a deterministic bound, which also holds for tied or tightly clustered scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, try_divide

from riskweave import workspace
from riskweave.functions.names import quoted
from riskweave.operators.distribution import add_bin_index
from riskweave.operators.joins import broadcast_if_small, join_groups
from riskweave.operators.metrics import to_weighted_scores
from riskweave.operators.reports import RELIABILITY_BINS, TOP_PERCENTS

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
RANKING_CUTS = 2_047


def _compute_approx_quantiles(
    df: DataFrame, by: Sequence[str], value_sql: str, probabilities: Sequence[float]
) -> DataFrame:
    """Compute approximate quantiles per group, materialized so all downstream tasks see the same values."""
    probabilities_sql = ", ".join(f"{probability!r}D" for probability in probabilities)
    cuts = expr(
        f"percentile_approx({value_sql}, array({probabilities_sql}), {SKETCH_ACCURACY}) AS _cuts"
    )
    return broadcast_if_small(df.groupBy(*by).agg(cuts))


def _join_quantile_cuts(
    scored_df: DataFrame,
    by: Sequence[str],
    label: str,
    score: str,
    value_sql: str,
    probabilities: Sequence[float],
) -> DataFrame:
    weighted_df = workspace.materialize(to_weighted_scores(scored_df, by, label, score))
    return join_groups(
        weighted_df,
        _compute_approx_quantiles(weighted_df, by, value_sql, probabilities),
        by,
    )


def _aggregate_and_unpivot(
    df: DataFrame, by: Sequence[str], agg_exprs: Sequence[str]
) -> DataFrame:
    """Aggregate in one pass, returning one row per group for each SQL list of aggregates in ``agg_exprs``."""
    structs_sql = ", ".join(f"struct({agg_sql})" for agg_sql in agg_exprs)
    totals_df = df.groupBy(*by).agg(
        count("*").alias("n_total"),
        F.sum("pos").alias("n_pos"),
        expr(f"array({structs_sql}) AS _entries"),
    )
    return totals_df.where("n_total > 0").selectExpr("*", "inline(_entries)")


def ranking_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), label: str = "y", score: str = "p"
) -> DataFrame:
    """Estimate AUC and KS to within 0.001, and average precision to within 0.005.

    The cut points are quantiles of the *defaults'* scores. Scores equal to a cut point get their own
    bin, which is exact, and fewer than 0.07% of defaults lie between adjacent cut points. Treating each
    bin as one score therefore misranks at most that fraction of defaults, regardless of class imbalance.
    """
    probabilities = [index / (RANKING_CUTS - 1) for index in range(RANKING_CUTS)]
    with_cuts_df = _join_quantile_cuts(
        scored_df, by, label, score, "IF(pos > 0, p, NULL)", probabilities
    )
    binned_df = add_bin_index(
        with_cuts_df, "p", "get(_cuts, {} - 1)".format, RANKING_CUTS, "_reached"
    )
    bin_index = expr("2 * _reached - int(p <=> get(_cuts, _reached - 1)) AS _cell")
    bin_counts_df = binned_df.groupBy(*by, bin_index).agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )

    # Each group now has at most two bins per cut point, so it fits in a single window partition.
    partition_clause = f"PARTITION BY {', '.join(map(quoted, by))}" if by else ""
    curve_df = bin_counts_df.selectExpr(
        "*",
        f"sum(pos) OVER ({partition_clause} ORDER BY _cell DESC) AS tp",
        f"sum(neg) OVER ({partition_clause} ORDER BY _cell DESC) AS fp",
        f"nullif(sum(pos) OVER ({partition_clause}), 0) AS all_pos",
        f"nullif(sum(neg) OVER ({partition_clause}), 0) AS all_neg",
    )
    return curve_df.groupBy(*by).agg(
        expr("sum(pos + neg) AS n"),
        expr("sum(pos) AS n_pos"),
        expr("sum(neg / all_neg * (tp - pos / 2) / all_pos) AS auc"),
        expr("sum(IF(all_neg > 0, pos / all_pos * tp / (tp + fp), NULL)) AS pr_auc"),
        expr("max(abs(tp / all_pos - fp / all_neg)) AS ks"),
    )


def reliability_table(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    label: str = "y",
    score: str = "p",
    bins: int = RELIABILITY_BINS,
) -> DataFrame:
    """Compute exact default rates in approximate quantile bins. Duplicate edges produce empty bins."""
    with_cuts_df = _join_quantile_cuts(
        scored_df, by, label, score, "p", [index / bins for index in range(1, bins)]
    )
    edges_below_sql = "".join(
        f" + int(p > _cuts[{index}])" for index in range(bins - 1)
    )
    upper_edges = [*(f"_cuts[{index}]" for index in range(bins - 1)), "p"]
    agg_exprs = [
        f"{bin_number} AS bin, max({edge}) AS upper_edge, count_if(_bin = {bin_number}) AS n,"
        f" avg(IF(_bin = {bin_number}, p, NULL)) AS avg_pred,"
        f" avg(IF(_bin = {bin_number}, pos, NULL)) AS event_rate"
        for bin_number, edge in enumerate(upper_edges, start=1)
    ]
    report_df = _aggregate_and_unpivot(
        with_cuts_df.selectExpr("*", f"1{edges_below_sql} AS _bin"), by, agg_exprs
    )
    return report_df.select(
        *by, "bin", "upper_edge", "n", "avg_pred", "event_rate", "n_total"
    )


def risk_cutoffs(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    label: str = "y",
    score: str = "p",
    percents: Sequence[int] = TOP_PERCENTS,
) -> DataFrame:
    """Estimate the score cutoff for each top-risk percentage, with exact capture counts at that cutoff."""
    with_cuts_df = _join_quantile_cuts(
        scored_df, by, label, score, "p", [1 - percent / 100 for percent in percents]
    )
    agg_exprs = [
        f"{percent} AS top_pct, max(_cuts[{index}]) AS cutoff,"
        f" count_if(p >= _cuts[{index}]) AS n_customers,"
        f" sum(IF(p >= _cuts[{index}], pos, 0)) AS bad_captured"
        for index, percent in enumerate(percents)
    ]
    capture_rate = try_divide("bad_captured", "n_pos").alias("bad_capture_rate")
    report_df = _aggregate_and_unpivot(with_cuts_df, by, agg_exprs)
    return report_df.select(
        *by, "top_pct", "n_total", "cutoff", "n_customers", "bad_captured", capture_rate
    )
