"""Measure score drift between populations and compare AUCs between scorecards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    lit,
    ln,
    sort_array,
    struct,
    try_divide,
)

from riskweave import workspace
from riskweave.operators import metrics, reports
from riskweave.operators.joins import broadcast_if_small, join_groups

# Lower bound on bin shares, which keeps the population stability index (PSI) finite.
MIN_BIN_SHARE = 1e-6
# Differences within this tolerance are treated as floating-point error and reported as 0.
NOISE_TOLERANCE = 1e-9


def compute_score_drift(
    reference_df: DataFrame, current_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Bin the scores ``p`` of ``current_df`` by the exact deciles of ``reference_df``, for groups in both.

    ``psi`` is the group's population stability index, and ``psi_part`` is each bin's contribution.
    """
    counts_df = metrics.count_labels_by_score(reference_df.withColumn("y", lit(0)), by)
    deciles_df = reports.reliability_table(
        metrics.compute_ranking_curve(counts_df, by), by
    )
    bins = sort_array(collect_list(struct("bin", "p_max", col("n").alias("n_train"))))
    edges_df = broadcast_if_small(deciles_df.groupBy(*by).agg(bins.alias("bins")))
    bin_index = expr(
        "least(size(filter(bins, one -> one.p_max < p)) + 1, size(bins)) AS bin"
    )
    current_counts_df = (
        join_groups(current_df, edges_df, by)
        .groupBy(*by, bin_index)
        .agg(count("*").alias("n_test"))
    )

    group_window = Window.partitionBy(*by)
    bin_counts_df = join_groups(
        edges_df.select(*by, inline("bins")), current_counts_df, [*by, "bin"], "left"
    ).fillna(0, ["n_test"])
    share_cols = {
        f"{split}_share": try_divide(
            f"n_{split}", F.sum(f"n_{split}").over(group_window)
        )
        for split in ("train", "test")
    }
    expected, actual = (
        greatest(share_col, lit(MIN_BIN_SHARE)) for share_col in share_cols
    )
    return (
        bin_counts_df.withColumns(share_cols)
        .where(col("test_share").isNotNull())
        .withColumn("psi_part", (actual - expected) * ln(actual / expected))
        .withColumn("psi", F.sum("psi_part").over(group_window))
    )


def compare_paired_aucs(
    scored_df: DataFrame, key: str, scorecard_col: str
) -> DataFrame:
    """Compare the AUCs of each pair of scorecards on their shared keys, using DeLong's method.

    A row's *placement value* is the fraction of the opposite class it is correctly ranked against. AUC is
    the mean placement value of the defaults, and the variance of the paired differences gives the standard error.
    """
    pair_cols = [f"{scorecard_col}_a", f"{scorecard_col}_b"]
    left_df = scored_df.select(
        key, "y", col(scorecard_col).alias(pair_cols[0]), col("p").alias("p_a")
    )
    right_df = scored_df.select(
        key, col(scorecard_col).alias(pair_cols[1]), col("p").alias("p_b")
    )
    # Aggregate rows with the same label and scores to avoid skew from heavily tied scores.
    counts_df = workspace.materialize(
        left_df.join(right_df, key)
        .where(col(pair_cols[0]) < col(pair_cols[1]))
        .groupBy(*pair_cols, "y", "p_a", "p_b")
        .count()
    )
    unpivoted_df = counts_df.selectExpr(
        *pair_cols,
        "stack(2, 'a', p_a, 'b', p_b) AS (side, p)",
        "y * count AS pos",
        "(1 - y) * count AS neg",
    )
    placements_df = broadcast_if_small(
        metrics.compute_ranking_curve(
            metrics.aggregate_tied_scores(unpivoted_df, [*pair_cols, "side"]),
            [*pair_cols, "side"],
        ).selectExpr(
            *pair_cols,
            "side",
            "p",
            "array(try_divide(pos_before + pos / 2, pos_total),"
            " try_divide(neg_total - neg_through + neg / 2, neg_total)) AS by_label",
        )
    )
    for side in "ab":
        side_placements_df = placements_df.where(col("side") == side).select(
            *pair_cols, col("p").alias(f"p_{side}"), "by_label"
        )
        counts_df = (
            counts_df.join(side_placements_df, [*pair_cols, f"p_{side}"])
            .withColumn(side, expr("by_label[y]"))
            .drop("by_label")
        )

    count_sql = "sum(count)"
    sum_sql = "sum(count * (a - b))"
    sum_squares_sql = "sum(count * (a - b) * (a - b))"
    squared_deviations_sql = f"IF(max(a - b) - min(a - b) < 1e-14, 0, greatest({sum_squares_sql} - {sum_sql} * {sum_sql} / {count_sql}, 0))"
    class_stats_df = counts_df.groupBy(*pair_cols, "y").agg(
        expr(f"{count_sql} AS n"),
        *(expr(f"sum(count * {side}) / {count_sql} AS auc_{side}") for side in "ab"),
        expr(
            f"try_divide({squared_deviations_sql}, {count_sql} - 1) / {count_sql} AS variance"
        ),
    )
    comparison_df = class_stats_df.groupBy(*pair_cols).agg(
        expr("sum(n) AS n"),
        expr("sum(n * y) AS n_pos"),
        *(expr(f"max(IF(y = 1, auc_{side}, NULL)) AS auc_{side}") for side in "ab"),
        expr("max(IF(y = 1, auc_a - auc_b, NULL)) AS auc_diff"),
        expr("IF(count(variance) = 2, sqrt(sum(variance)), NULL) AS std_error"),
    )
    return comparison_df.withColumns(
        {
            c: expr(f"IF(abs({c}) <= {NOISE_TOLERANCE}D, 0D, {c})")
            for c in ("auc_diff", "std_error")
        }
    )
