"""Aggregate expressions for score evaluation metrics.

The inputs are *weighted scores*: rows with a score ``p`` and the counts of defaults (``pos``) and
non-defaults (``neg``) with that score. One row per applicant and one row per distinct score give
the same results, so batch jobs, calibrators and streams share these definitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, substring_index

from riskweave.functions.names import quoted
from riskweave.functions.values import nan_to_null

# The log loss clips scores to this distance from 0 and 1.
LOG_LOSS_CLIP = 1e-6
# Added to both class sizes in the KS statistic, which keeps it defined for a single class.
KS_EPSILON = 1e-9
# Number of equal-width bins for the expected calibration error (ECE).
ECE_BINS = 15


def is_probability(score_col: str = "p") -> Column:
    """Check that the score is in [0, 1]. False for null, NaN and out-of-range scores from failed scoring calls."""
    return col(score_col).isNotNull() & col(score_col).between(0.0, 1.0)


def required_score(score_col: str) -> str:
    """Return SQL that casts ``score_col`` to double and fails the job if a score is null or NaN."""
    return f"coalesce({nan_to_null(quoted(score_col))}, raise_error('scores must not be missing'))"


def calendar_month(timestamp_col: str) -> Column:
    """Format a timezone-naive timestamp as ``YYYY-MM``, regardless of the session time zone."""
    return substring_index(col(timestamp_col).cast("date").cast("string"), "-", 2)


def probability_bin(n_bins: int = ECE_BINS) -> Column:
    """Return the zero-based bin index of ``p``, using left-closed bins with edges ``i * (1 / n_bins)``.

    The last bin includes 1, and scores outside [0, 1] get null. ``floor(p * n_bins)`` can be off
    by one near an edge, so it is corrected against the actual edges.
    """
    approx_bin = f"floor(p * {n_bins})"
    width = f"{1 / n_bins!r}D"
    exact_bin = f"{approx_bin} - int(p < {approx_bin} * {width}) + int(p >= ({approx_bin} + 1) * {width})"
    return expr(f"IF(p >= 0 AND p <= 1, int(least({exact_bin}, {n_bins - 1})), NULL)")


def accuracy_terms(n_bins: int = ECE_BINS) -> dict[str, str]:
    """Return SQL for the per-row terms summed by the accuracy metrics. Requires a ``p_bin`` column."""
    clipped = f"least(greatest(p, {LOG_LOSS_CLIP!r}D), {1 - LOG_LOSS_CLIP!r}D)"
    return {
        "_pos": "pos",
        "_neg": "neg",
        "_outside": "IF(p_bin IS NULL, pos + neg, 0)",
        "_score": "(pos + neg) * p",
        "_squared_error": "IF(pos > 0, pos * (1 - p) * (1 - p), 0) + IF(neg > 0, neg * p * p, 0)",
        "_log_likelihood": f"pos * ln({clipped}) + neg * ln(1 - {clipped})",
        **{
            f"_gap_{index}": f"IF(p_bin = {index}, pos - (pos + neg) * p, 0D)"
            for index in range(n_bins)
        },
    }


def accuracy_aggregates(n_bins: int = ECE_BINS) -> list[Column]:
    """Return aggregates for the metrics that need no sorting. Requires ``p_bin`` from ``probability_bin``."""
    return _accuracy_metrics(
        {name: f"sum({sql})" for name, sql in accuracy_terms(n_bins).items()}
    )


def accuracy_from_sums(n_bins: int = ECE_BINS) -> list[Column]:
    """Return the accuracy metrics for a row of pre-aggregated ``accuracy_terms`` sums."""
    return _accuracy_metrics({name: name for name in accuracy_terms(n_bins)})


def _accuracy_metrics(sums: dict[str, str]) -> list[Column]:
    n = f"({sums['_pos']} + {sums['_neg']})"
    abs_gap_sum = " + ".join(
        f"abs({total})" for name, total in sums.items() if name.startswith("_gap_")
    )
    return _alias_expressions(
        n=n,
        n_pos=sums["_pos"],
        n_neg=sums["_neg"],
        n_outside=sums["_outside"],
        target_rate=f"{sums['_pos']} / {n}",
        mean_pred=f"{sums['_score']} / {n}",
        brier=f"{sums['_squared_error']} / {n}",
        logloss=f"-{sums['_log_likelihood']} / {n}",
        ece=f"({abs_gap_sum}) / {n}",
    )


def ranking_aggregates() -> list[Column]:
    """Return ranking metrics over distinct scores with class counts accumulated in descending score order.

    AUC, Gini and average precision are null unless both classes are present.
    """
    has_both_classes = "sum(pos) > 0 AND sum(neg) > 0"
    auc = f"IF({has_both_classes}, sum(neg * (pos_before + pos / 2)) / sum(pos) / sum(neg), NULL)"
    precision = "pos_through / (pos_through + neg_through)"
    pos_cdf, neg_cdf = (
        f"({label}_total - {label}_before) / ({label}_total + {KS_EPSILON!r}D)"
        for label in ("pos", "neg")
    )
    return _alias_expressions(
        auc=auc,
        gini=f"2 * {auc} - 1",
        pr_auc=f"IF({has_both_classes}, sum(pos * ({precision})) / sum(pos), NULL)",
        ks=f"max(abs({pos_cdf} - {neg_cdf}))",
    )


def _alias_expressions(**expressions: str) -> list[Column]:
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]
