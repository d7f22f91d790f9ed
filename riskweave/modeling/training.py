"""Train a single model on a feature matrix, either with a validation fold or with class weights and a holdout.

The matrix's keys include ``sk_id_curr`` and ``target``, which is null for new applicants. The matrix
is scanned more than once, so materialize it first if it is built from joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskweave import workspace
from riskweave.modeling import boosting
from riskweave.modeling.boosting import BoostedModel, BoostingSettings
from riskweave.operators import sampling
from riskweave.operators.matrix import FeatureMatrix
from riskweave.schema import APPLICANT_ID, TARGET


@dataclass(frozen=True)
class FitResult:
    """A fitted model and its labelled rows. Rows flagged ``in_holdout`` were excluded from training."""

    model: BoostedModel
    rows: DataFrame
    pos_weight: float = 1.0

    def holdout_scores(self) -> DataFrame:
        """Return ``sk_id_curr``, ``target`` and ``p`` for the applicants in the holdout set."""
        return self.model.with_score(self.rows.where("in_holdout")).select(
            APPLICANT_ID, TARGET, "p"
        )


def select_labels(matrix: FeatureMatrix) -> DataFrame:
    return matrix.source.select(APPLICANT_ID, TARGET).where(col(TARGET).isNotNull())


def fit_with_validation(
    matrix: FeatureMatrix,
    settings: BoostingSettings = boosting.THOROUGH,
    labels_df: DataFrame | None = None,
) -> FitResult:
    """Fit on four of five stratified folds, using the fifth only for early stopping.

    If ``labels_df`` is supplied from a cheaper source, the matrix is scanned only once.
    """
    labels_df = select_labels(matrix) if labels_df is None else labels_df
    folds_df = sampling.assign_folds(
        labels_df, APPLICANT_ID, TARGET, seed=settings.seed
    )
    is_last_fold = (col("fold") == sampling.FOLDS).alias("in_holdout")
    return _fit(
        matrix,
        workspace.materialize(folds_df.select(APPLICANT_ID, TARGET, is_last_fold)),
        settings,
    )


def fit_weighted(
    matrix: FeatureMatrix,
    settings: BoostingSettings = boosting.THOROUGH_WEIGHTED,
    holdout_fraction: float = sampling.HOLDOUT_SHARE,
) -> FitResult:
    """Set aside a stratified holdout and fit on the remaining rows with balanced class weights."""
    assignment_df = workspace.materialize(
        sampling.assign_holdout(
            select_labels(matrix), APPLICANT_ID, TARGET, holdout_fraction, settings.seed
        )
    )
    pos_weight = sampling.compute_positive_weight(
        assignment_df.where("NOT in_holdout"), TARGET
    )
    return _fit(matrix, assignment_df, settings, pos_weight)


def _fit(
    matrix: FeatureMatrix,
    assignment_df: DataFrame,
    settings: BoostingSettings,
    pos_weight: float = 1.0,
) -> FitResult:
    labelled_df = boosting.prepare_training_data(matrix, assignment_df, settings)
    # With no negative examples the positive class weight is 0, which would give every row zero weight.
    weight = sampling.class_weight(TARGET, pos_weight or 1.0)
    return FitResult(
        boosting.fit_boosted_model(
            labelled_df, col("in_holdout"), matrix.names, settings, weight
        ),
        labelled_df,
        pos_weight,
    )
