"""Exact evaluation metrics for default-risk scores, computed overall or grouped by the columns in ``by``.

Scores are neither binned nor rounded. Rows are first aggregated by distinct score to avoid skew
from ties, then range-partitioned and sorted to scale to large groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, stddev_pop, try_divide

from riskweave import workspace
from riskweave.functions import scores
from riskweave.functions.names import quoted
from riskweave.operators.ordering import order_by


def to_weighted_scores(
    scored_df: DataFrame, by: Sequence[str] = (), label: str = "y", score: str = "p"
) -> DataFrame:
    """Convert each row to ``(by, p, pos, neg)``, failing on missing scores or labels other than 0 or 1."""
    label_sql = f"CAST({quoted(label)} AS DOUBLE)"
    pos_sql = f"CASE {label_sql} WHEN 0 THEN 0L WHEN 1 THEN 1L ELSE raise_error('labels must be 0 or 1') END"
    validated_df = scored_df.selectExpr(
        *map(quoted, by), f"{scores.required_score(score)} AS p", f"{pos_sql} AS pos"
    )
    return validated_df.selectExpr("*", "1 - pos AS neg")


def aggregate_tied_scores(weighted_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate weighted scores to one row per group and distinct score, and materialize the result."""
    counts_df = weighted_df.groupBy(*by, "p").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
    return workspace.materialize(counts_df)


def count_labels_by_score(
    scored_df: DataFrame, by: Sequence[str] = (), label: str = "y", score: str = "p"
) -> DataFrame:
    """Count defaults (``pos``) and non-defaults (``neg``) for each distinct score."""
    return aggregate_tied_scores(to_weighted_scores(scored_df, by, label, score), by)


def compute_ranking_curve(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add running totals for both classes to the score counts, in descending score order."""
    return order_by(counts_df, by, "-p").running_totals(
        {"pos": "pos", "neg": "neg", "point": "1"}
    )


def compute_accuracy_metrics(
    weighted_df: DataFrame, by: Sequence[str] = (), bins: int = scores.ECE_BINS
) -> DataFrame:
    """Compute counts, ``target_rate``, ``mean_pred``, ``brier``, ``logloss`` and ``ece`` per group.

    This is a single aggregation over weighted scores, so it also supports streaming DataFrames.
    """
    binned_df = weighted_df.withColumn("p_bin", scores.probability_bin(bins))
    return binned_df.groupBy(*by).agg(*scores.accuracy_aggregates(bins))


def compute_accuracy_sums(weighted_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the sums underlying ``compute_accuracy_metrics``, which are additive across batches."""
    sum_exprs = (
        expr(f"sum({sql}) AS {name}") for name, sql in scores.accuracy_terms().items()
    )
    return (
        weighted_df.withColumn("p_bin", scores.probability_bin())
        .groupBy(*by)
        .agg(*sum_exprs)
    )


def compute_curve_metrics(curve_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the accuracy metrics plus ``auc``, ``gini``, ``pr_auc`` and ``ks`` from a ranking curve."""
    binned_df = curve_df.withColumn("p_bin", scores.probability_bin())
    return binned_df.groupBy(*by).agg(
        *scores.accuracy_aggregates(), *scores.ranking_aggregates()
    )


def evaluate(
    scored_df: DataFrame, by: Sequence[str] = (), label: str = "y", score: str = "p"
) -> DataFrame:
    """Return all metrics per group. Only the metrics the caller selects are computed."""
    return compute_curve_metrics(
        compute_ranking_curve(count_labels_by_score(scored_df, by, label, score), by),
        by,
    )


def compute_auc_stability(
    scored_df: DataFrame,
    period_col: str,
    by: Sequence[str] = (),
    label: str = "y",
    score: str = "p",
) -> DataFrame:
    """Compute AUC per period (fold or month), with its mean and population standard deviation across periods."""
    group_window = Window.partitionBy(*by)
    return evaluate(scored_df, [*by, period_col], label, score).select(
        *by,
        period_col,
        "n",
        "n_pos",
        "auc",
        avg("auc").over(group_window).alias("auc_mean"),
        stddev_pop("auc").over(group_window).alias("auc_std"),
    )


def build_threshold_table(curve_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute true/false positive counts, rates and precision for declining at or above each distinct score."""
    return curve_df.select(
        *by,
        col("point_through").alias("point"),
        col("p").alias("threshold"),
        col("pos_through").alias("tp"),
        col("neg_through").alias("fp"),
        try_divide("pos_through", "pos_total").alias("tpr"),
        try_divide("neg_through", "neg_total").alias("fpr"),
        expr("pos_through / (pos_through + neg_through)").alias("precision_at"),
    )
