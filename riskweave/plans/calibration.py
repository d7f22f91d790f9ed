"""Jobs that calibrate existing scorecards and export their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, lit, when

from riskweave import reporting, workspace
from riskweave.functions import credit
from riskweave.functions.scores import is_probability
from riskweave.modeling.calibration import CALIBRATORS, Calibrators, ChosenCalibrators
from riskweave.modeling.isotonic import IsotonicMaps, fit_isotonic
from riskweave.modeling.platt import fit_platt, platt_score
from riskweave.operators import metrics
from riskweave.operators.joins import broadcast_if_small
from riskweave.plans.scorecards import (
    get_labelled_scores,
    read_labelled_scores,
    read_labelled_and_new_scores,
    read_scores_and_applications,
)
from riskweave.reporting import GROUP_KEYS
from riskweave.schema import APPLICANT_ID, SCORECARD
from riskweave.session import SHUFFLE_PARTITIONS
from riskweave.sources import outputs

# The backtest fits on scores before this date and evaluates on the rest.
BACKTEST_CUTOFF = "2023-07-01"
# An expected calibration error (ECE) below this is rounding noise and is reported as 0.
ECE_TOLERANCE = 1e-9


def calibrate_isotonic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save an isotonic regression on observed default rates, and apply it to all valid scores."""
    output_path = workspace.resolve_output_dir(spark, output_dir, "calibrate_isotonic")
    scores, app_train = read_scores_and_applications(spark, data_dir, "app_train")
    counts_df = metrics.count_labels_by_score(
        get_labelled_scores(scores, app_train), GROUP_KEYS
    )
    isotonic_maps = IsotonicMaps(
        workspace.publish_table(
            fit_isotonic(counts_df, GROUP_KEYS), f"{output_path}/isotonic_blocks"
        ),
        GROUP_KEYS,
    )
    return isotonic_maps.apply(
        scores.where(is_probability()).select(SCORECARD, APPLICANT_ID, "p"),
        "p_isotonic",
    )


def calibrate_platt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling for each scorecard, and apply it to all valid scores."""
    scores, app_train = read_scores_and_applications(spark, data_dir, "app_train")
    parameters_df = fit_platt(
        metrics.count_labels_by_score(
            get_labelled_scores(scores, app_train), GROUP_KEYS
        ),
        GROUP_KEYS,
    )
    return (
        scores.where(is_probability())
        .join(parameters_df, SCORECARD)
        .select(
            SCORECARD,
            APPLICANT_ID,
            "p",
            platt_score().alias("p_platt"),
            "slope",
            "intercept",
        )
    )


def calibrator_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in-sample metrics for both calibrators, flagging each scorecard's best as ``chosen``."""
    counts_df = metrics.count_labels_by_score(
        read_labelled_scores(spark, data_dir), GROUP_KEYS
    )
    calibrators = Calibrators.fit(counts_df, GROUP_KEYS)
    group_columns = [*GROUP_KEYS, "name"]
    candidates_df = metrics.aggregate_tied_scores(
        calibrators.candidates(counts_df), group_columns
    )
    metrics_df = metrics.compute_curve_metrics(
        metrics.compute_ranking_curve(candidates_df, group_columns), group_columns
    )
    return metrics_df.join(calibrators.winners(counts_df), SCORECARD).select(
        *group_columns,
        "auc",
        "brier",
        "logloss",
        when(col("ece") < ECE_TOLERANCE, 0.0).otherwise(col("ece")).alias("ece_15"),
        "mean_pred",
        (col("name") == col("calibrator")).alias("chosen"),
    )


def calibrator_backtest(
    spark: SparkSession, data_dir: str, cutoff: str = BACKTEST_CUTOFF
) -> DataFrame:
    """Fit both calibrators on scores before ``cutoff``, and evaluate calibrated and raw scores on the rest."""
    timestamped_df = read_labelled_scores(spark, data_dir).where(
        col("scored_at").isNotNull()
    )
    is_before_cutoff = col("scored_at") < lit(cutoff).cast("timestamp_ntz")
    counts_df = metrics.count_labels_by_score(
        timestamped_df.withColumn("fitting", is_before_cutoff), [*GROUP_KEYS, "fitting"]
    )
    train_df = counts_df.where("fitting")
    validation_df = counts_df.where("NOT fitting")
    candidates_df = Calibrators.fit(train_df, GROUP_KEYS).candidates(
        validation_df, ["raw", *CALIBRATORS]
    )
    train_sizes_df = train_df.groupBy(*GROUP_KEYS).agg(expr("sum(pos + neg) AS n_fit"))
    metric_exprs = (
        "n_fit",
        "n AS n_check",
        "brier",
        "logloss",
        "mean_pred",
        "target_rate",
    )
    metrics_df = metrics.compute_accuracy_metrics(candidates_df, [*GROUP_KEYS, "name"])
    return metrics_df.join(train_sizes_df, SCORECARD).selectExpr(
        SCORECARD, "name", *metric_exprs
    )


def calibration_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each scorecard's overall isotonic calibration for over- or under-prediction by age band."""
    labelled_df = read_labelled_scores(spark, data_dir, "days_birth")
    group_columns = [*GROUP_KEYS, "age_band"]
    banded_df = labelled_df.withColumn(
        "age_band", credit.age_band(credit.age_in_years())
    )
    weighted_df = workspace.materialize(
        metrics.to_weighted_scores(banded_df, group_columns)
    )
    isotonic_maps = IsotonicMaps(
        fit_isotonic(
            metrics.aggregate_tied_scores(weighted_df, GROUP_KEYS), GROUP_KEYS
        ),
        GROUP_KEYS,
    )
    return (
        isotonic_maps.apply(weighted_df, "q")
        .groupBy(*group_columns)
        .agg(
            count("*").alias("n"),
            avg("pos").alias("target_rate"),
            avg("p").alias("mean_pred"),
            avg("q").alias("mean_calibrated"),
            expr("avg((p - pos) * (p - pos)) AS brier"),
            expr("avg((q - pos) * (q - pos)) AS brier_calibrated"),
        )
    )


def calibrated_score_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select and save each scorecard's calibrator, and write new applicants' raw and calibrated scores."""
    output_path = workspace.resolve_output_dir(
        spark, output_dir, "calibrated_score_export"
    )
    labelled_df, new_scores_df = read_labelled_and_new_scores(spark, data_dir)
    counts_df = metrics.count_labels_by_score(labelled_df, GROUP_KEYS)
    chosen_calibrators = Calibrators.fit(counts_df, GROUP_KEYS).choose(counts_df)
    chosen_calibrators.save(f"{output_path}/calibrators")
    calibrated_df = workspace.materialize(
        chosen_calibrators.apply(new_scores_df.select(SCORECARD, APPLICANT_ID, "p"))
    )
    reporting.write_score_files(calibrated_df, output_path)
    return calibrated_df


def apply_saved_calibrators(scores: DataFrame, calibrators_dir: str) -> DataFrame:
    """Load each scorecard's saved calibrator and apply it to the valid probabilities in ``scores``."""
    chosen_calibrators = ChosenCalibrators.load(
        scores.sparkSession, calibrators_dir, GROUP_KEYS
    )
    return chosen_calibrators.apply(
        scores.where(is_probability()).select(SCORECARD, APPLICANT_ID, "p")
    )


def apply_calibrator(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select and save each scorecard's calibrator, then reload it and apply it to all valid scores."""
    output_path = workspace.resolve_output_dir(spark, output_dir, "apply_calibrator")
    scores, app_train = read_scores_and_applications(spark, data_dir, "app_train")
    counts_df = metrics.count_labels_by_score(
        get_labelled_scores(scores, app_train), GROUP_KEYS
    )
    Calibrators.fit(counts_df, GROUP_KEYS).choose(counts_df).save(
        f"{output_path}/calibrators"
    )
    return apply_saved_calibrators(scores, f"{output_path}/calibrators")


def sink_scores_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one score CSV per scorecard with a row for every new applicant, and read the files back."""
    output_path = workspace.resolve_output_dir(spark, output_dir, "sink_scores_csv")
    scores, app_test = read_scores_and_applications(spark, data_dir, "app_test")
    # Salted cross join: hash applicants into buckets and replicate the scorecard names to each one.
    n_buckets = int(spark.conf.get(SHUFFLE_PARTITIONS))
    scorecards_df = (
        scores.select(SCORECARD)
        .distinct()
        .selectExpr("*", f"explode(sequence(0L, {n_buckets - 1})) AS block")
    )
    applicants_df = app_test.selectExpr(
        APPLICANT_ID, f"pmod(xxhash64({APPLICANT_ID}), {n_buckets}) AS block"
    )
    applicant_scorecards_df = applicants_df.join(
        broadcast_if_small(scorecards_df), "block"
    )
    valid_scores_df = scores.where(is_probability())
    published = outputs.write_scores(
        applicant_scorecards_df.join(
            valid_scores_df, [SCORECARD, APPLICANT_ID], "left"
        ),
        output_path,
    )
    return outputs.read_scores(spark, published)
