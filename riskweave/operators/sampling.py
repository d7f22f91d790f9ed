"""Exact stratified splits and class weights for a 0/1 label.

Split assignment depends only on the keys, the labels and the seed, so it is deterministic across
retries, repartitioning and restarts.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, when

from riskweave.operators.ordering import order_by_hash

# Default seed, number of folds and holdout fraction.
SEED = 42
FOLDS = 5
HOLDOUT_SHARE = 0.15

_RANK_COLUMNS = ("_positive", "rank_before", "rank_through", "rank_total")


def count_classes(rows: DataFrame, label: str) -> tuple[int, int]:
    """Return the negative and positive class counts, in that order."""
    return tuple(rows.agg(count_if(col(label) == 0), count_if(col(label) == 1)).first())


def _rank_randomly_within_class(
    rows: DataFrame, key: str, label: str, seed: int
) -> DataFrame:
    flagged_df = rows.withColumn("_positive", col(label) == 1)
    return order_by_hash(flagged_df, ["_positive"], key, seed).ranks()


def assign_folds(
    rows: DataFrame, key: str, label: str, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a one-based ``fold`` column. Within each class, fold sizes differ by at most one."""
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    fold = (col("rank_before") % folds + 1).cast("int")
    ranked_df = _rank_randomly_within_class(rows, key, label, seed)
    return ranked_df.withColumn("fold", fold).drop(*_RANK_COLUMNS)


def assign_holdout(
    rows: DataFrame,
    key: str,
    label: str,
    share: float = HOLDOUT_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Flag ``ceil(share * n)`` rows as ``in_holdout``, stratified using rounded per-class quotas."""
    if not 0 < share < 1:
        raise ValueError("the held-out share must lie between 0 and 1")
    n_negative, n_positive = count_classes(rows, label)
    holdout_size = math.ceil(share * (n_negative + n_positive))
    positive_quota = round(
        Fraction(holdout_size * n_positive, max(n_negative + n_positive, 1))
    )
    quota = when(col("_positive"), positive_quota).otherwise(
        holdout_size - positive_quota
    )
    ranked_df = _rank_randomly_within_class(rows, key, label, seed)
    return ranked_df.withColumn("in_holdout", col("rank_before") < quota).drop(
        *_RANK_COLUMNS
    )


def compute_positive_weight(rows: DataFrame, label: str) -> float:
    """Return the positive class weight that balances the two classes."""
    n_negative, n_positive = count_classes(rows, label)
    return n_negative / max(n_positive, 1)


def class_weight(label: str, positive_weight: float) -> Column:
    """Return a sample weight column: ``positive_weight`` for positive rows, otherwise 1."""
    return when(col(label) == 1, float(positive_weight)).otherwise(1.0)
