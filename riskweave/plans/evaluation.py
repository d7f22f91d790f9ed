"""Scorecard evaluation jobs. Each job evaluates all scorecards in a single query plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, create_map, explode, lit, when

from riskweave import features, reporting, workspace
from riskweave.functions import credit
from riskweave.functions.scores import calendar_month
from riskweave.operators import approximate, comparison, distribution, metrics, reports
from riskweave.plans import scorecards
from riskweave.plans.scorecards import (
    read_labelled_scores,
    read_labelled_and_new_scores,
    read_scores_and_applications,
)
from riskweave.reporting import ATTRIBUTES, GROUP_KEYS
from riskweave.schema import APPLICANT_ID, SCORECARD, SPLIT, TARGET
from riskweave.sources import outputs
from riskweave.sources.tables import read_tables

# Applicants with at least this probability of default are declined.
DECLINE_CUTOFF = 0.2


def join_scores_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled scores with the gender, age and age band used by the group reports."""
    labelled_scores = read_labelled_scores(spark, data_dir, *ATTRIBUTES).select(
        SCORECARD,
        APPLICANT_ID,
        "y",
        "p",
        "code_gender",
        credit.age_in_years().alias("age"),
    )
    return labelled_scores.withColumns(
        {
            "age_band": credit.age_band(col("age")),
            "in_gender_cohort": credit.in_gender_cohort(),
        }
    )


def filter_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter labelled scores to the gender report cohort: applicants coded exactly F or M."""
    cohort = read_labelled_scores(spark, data_dir, "code_gender").where(
        credit.in_gender_cohort()
    )
    return cohort.select(SCORECARD, APPLICANT_ID, "y", "p", "code_gender")


def roc_auc_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and the Gini coefficient for each scorecard."""
    metrics_df = metrics.evaluate(read_labelled_scores(spark, data_dir), GROUP_KEYS)
    return metrics_df.select(SCORECARD, "n", "n_pos", "auc", "gini")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision per scorecard: the mean of the precision at each default's score."""
    metrics_df = metrics.evaluate(read_labelled_scores(spark, data_dir), GROUP_KEYS)
    return metrics_df.select(SCORECARD, "n", "n_pos", "pr_auc")


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic between default and non-default score distributions."""
    metrics_df = metrics.evaluate(read_labelled_scores(spark, data_dir), GROUP_KEYS)
    return metrics_df.select(SCORECARD, "n_pos", "n_neg", "ks")


def brier_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score and log loss for each scorecard."""
    weighted_scores = metrics.to_weighted_scores(
        read_labelled_scores(spark, data_dir), GROUP_KEYS
    )
    return metrics.compute_accuracy_metrics(weighted_scores, GROUP_KEYS).select(
        SCORECARD, "n", "brier", "logloss"
    )


def calibration_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected calibration error. Scores outside [0, 1] are not binned but stay in the row count."""
    scores, app_train = read_scores_and_applications(spark, data_dir, "app_train")
    non_missing_scores = scorecards.with_labels(scores.dropna(subset="p"), app_train)
    metrics_df = metrics.compute_accuracy_metrics(
        metrics.to_weighted_scores(non_missing_scores, GROUP_KEYS), GROUP_KEYS
    )
    return metrics_df.select(SCORECARD, "n", "n_outside", "ece")


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC and precision-recall points, using each distinct score as the decline threshold."""
    label_counts = metrics.count_labels_by_score(
        read_labelled_scores(spark, data_dir), GROUP_KEYS
    )
    return metrics.build_threshold_table(
        metrics.compute_ranking_curve(label_counts, GROUP_KEYS), GROUP_KEYS
    )


def auc_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorecard's AUC per calendar month, with the mean and standard deviation across months."""
    dated_scores = read_labelled_scores(spark, data_dir).where(
        col("scored_at").isNotNull()
    )
    monthly_scores = dated_scores.withColumn("score_month", calendar_month("scored_at"))
    return metrics.compute_auc_stability(monthly_scores, "score_month", GROUP_KEYS)


def metrics_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each scorecard's metrics record as one JSON object and return the records."""
    folder = workspace.resolve_output_dir(spark, output_dir, "metrics_summary")
    labelled_scores, new_scores = read_labelled_and_new_scores(spark, data_dir)
    records = workspace.materialize(
        reporting.build_metrics_records(
            metrics.evaluate(labelled_scores, GROUP_KEYS), new_scores
        )
    )
    outputs.write_records(records, folder, reporting.METRICS)
    return records.drop(SCORECARD)


def sink_metrics_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each scorecard's metrics record, including KS and Gini, as JSON and read it back."""
    folder = workspace.resolve_output_dir(spark, output_dir, "sink_metrics_json")
    labelled_scores, new_scores = read_labelled_and_new_scores(spark, data_dir)
    records = reporting.build_metrics_records(
        metrics.evaluate(labelled_scores, GROUP_KEYS), new_scores, "ks", "gini"
    )
    published = outputs.write_records(records, folder, reporting.METRICS)
    return outputs.read_output(
        spark, published, records.drop(SCORECARD).schema.toDDL(), "json"
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed default rates by exact score decile."""
    label_counts = metrics.count_labels_by_score(
        read_labelled_scores(spark, data_dir), GROUP_KEYS
    )
    return reports.reliability_table(
        metrics.compute_ranking_curve(label_counts, GROUP_KEYS), GROUP_KEYS
    )


def risk_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default capture rate for each scorecard's riskiest 1% to 50% of applicants."""
    return reports.build_capture_table(
        read_labelled_scores(spark, data_dir), APPLICANT_ID, GROUP_KEYS
    )


def sink_report_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each scorecard's risk-capture table as CSV, sorted by cutoff, and read it back."""
    folder = workspace.resolve_output_dir(spark, output_dir, "sink_report_csv")
    scores, app_train = read_scores_and_applications(spark, data_dir, "app_train")
    capture_table = reports.build_capture_table(
        scorecards.get_labelled_scores(scores, app_train), APPLICANT_ID, GROUP_KEYS
    )
    all_scorecards = scores.select(SCORECARD).distinct()
    published = outputs.write_table(
        capture_table, all_scorecards, folder, reporting.RISK_CAPTURE, ["top_pct"]
    )
    return outputs.read_output(
        spark, published, capture_table.drop(SCORECARD).schema.toDDL()
    )


def late_payer_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline risk capture without a model, ranking applicants by late payment rate."""
    tables = read_tables(spark, data_dir, ["installments", "app_train"])
    payment_features = features.build_payment_rollup(tables["installments"]).features()
    late_rate = coalesce("inst2__late_flag__mean", lit(0.0))
    scored = (
        tables["app_train"]
        .join(payment_features, APPLICANT_ID, "left")
        .withColumn("p", late_rate)
    )
    return reports.build_capture_table(scored, APPLICANT_ID, label=TARGET)


def top_risk_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the riskiest 10% of new applicants per scorecard, ranked for manual review."""
    new_scores = scorecards.get_new_applicant_scores(
        *read_scores_and_applications(spark, data_dir, "app_test")
    )
    return reports.select_highest_risk_rows(
        new_scores, APPLICANT_ID, (1, 2, 5, 10), GROUP_KEYS
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a score histogram with 50 equal-width bins for each scorecard and split."""
    scores = reporting.union_scores_by_split(
        *read_labelled_and_new_scores(spark, data_dir)
    )
    return distribution.compute_histogram(scores, [*GROUP_KEYS, SPLIT], "p")


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score mean, standard deviation, min, max and exact quartiles per scorecard and split."""
    scores = reporting.union_scores_by_split(
        *read_labelled_and_new_scores(spark, data_dir)
    )
    return distribution.describe(scores, [*GROUP_KEYS, SPLIT], "p", "p_").drop("n_rows")


def _store_group_report(
    report: DataFrame, scores: DataFrame, folder: str, name: str
) -> DataFrame:
    materialized_report = workspace.materialize(report)
    reporting.write_group_report(
        materialized_report, scores.select(SCORECARD).distinct(), folder, name
    )
    return materialized_report


def group_report_gender(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each scorecard's performance metrics by gender as CSV and return them."""
    folder = workspace.resolve_output_dir(spark, output_dir, "group_report_gender")
    scores, app_train = read_scores_and_applications(spark, data_dir, "app_train")
    report = reporting.build_gender_report(
        scorecards.get_labelled_scores(scores, app_train, "code_gender")
    )
    return _store_group_report(report, scores, folder, reporting.GENDER_REPORT)


def group_report_age(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each scorecard's performance metrics by age band as CSV and return them."""
    folder = workspace.resolve_output_dir(spark, output_dir, "group_report_age")
    scores, app_train = read_scores_and_applications(spark, data_dir, "app_train")
    report = reporting.build_age_report(
        scorecards.get_labelled_scores(scores, app_train, "days_birth")
    )
    return _store_group_report(report, scores, folder, reporting.AGE_REPORT)


def group_report_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorecard's metrics by originating branch to identify where it underperforms."""
    return reports.compute_group_metrics(
        read_labelled_scores(spark, data_dir, "branch_code"),
        [*GROUP_KEYS, "branch_code"],
    )


def approval_rates_by_group(
    spark: SparkSession, data_dir: str, cutoff: float = DECLINE_CUTOFF
) -> DataFrame:
    """Compute each scorecard's decline and error rates at ``cutoff``, by gender and by age band."""
    gender = when(credit.in_gender_cohort(), col("code_gender"))
    attribute_map = create_map(
        lit("gender"), gender, lit("age_band"), credit.age_band(credit.age_in_years())
    )
    exploded_scores = (
        read_labelled_scores(spark, data_dir, *ATTRIBUTES)
        .select("*", explode(attribute_map).alias("attribute", "group_value"))
        .where("attribute = 'age_band' OR group_value IS NOT NULL")
    )
    return reports.decision_rates(
        exploded_scores, cutoff, [*GROUP_KEYS, "attribute", "group_value"]
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of new scores against each scorecard's training deciles."""
    return comparison.compute_score_drift(
        *read_labelled_and_new_scores(spark, data_dir), GROUP_KEYS
    )


def scorecard_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC difference and its standard error per scorecard pair, on applicants scored by both."""
    return comparison.compare_paired_aucs(
        read_labelled_scores(spark, data_dir), APPLICANT_ID, SCORECARD
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate AUC, average precision and KS within fixed error bounds, without sorting the scores."""
    return approximate.ranking_metrics(
        read_labelled_scores(spark, data_dir), GROUP_KEYS
    )


def approx_calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed default rates by approximate score decile."""
    return approximate.reliability_table(
        read_labelled_scores(spark, data_dir), GROUP_KEYS
    )


def approx_risk_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate score cutoffs for the riskiest 1% to 50%, with the defaults each captures."""
    return approximate.risk_cutoffs(read_labelled_scores(spark, data_dir), GROUP_KEYS)


def write_score_reports(
    scores: DataFrame, app_train: DataFrame, app_test: DataFrame, output_dir: str
) -> DataFrame:
    """Write all reports for scores ``(scorecard, sk_id_curr, p)`` and return the summary metrics."""
    labelled_scores = scorecards.get_labelled_scores(scores, app_train, *ATTRIBUTES)
    summary = reporting.write_reports(
        labelled_scores,
        scorecards.get_new_applicant_scores(scores, app_test),
        output_dir,
    )
    reporting.write_summary(summary, output_dir)
    return summary


def evaluation_report_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``write_score_reports`` for the external scorecards."""
    folder = workspace.resolve_output_dir(spark, output_dir, "evaluation_report_run")
    return write_score_reports(
        *read_scores_and_applications(spark, data_dir, "app_train", "app_test"), folder
    )
