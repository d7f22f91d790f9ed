"""Build and write all reports and score files for any number of scorecards.

*Labelled* scores have ``scorecard``, ``sk_id_curr``, ``p`` and the label ``y``, plus ``code_gender``
and ``days_birth`` for the group reports. *New* scores have the first three columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    desc,
    format_number,
    format_string,
    lit,
)

from riskweave import workspace
from riskweave.functions import credit
from riskweave.modeling.calibration import CALIBRATORS
from riskweave.operators import distribution, metrics, reports
from riskweave.schema import APPLICANT_ID, SCORECARD, SPLIT
from riskweave.session import run_concurrently
from riskweave.sources import outputs

GROUP_KEYS = (SCORECARD,)
ATTRIBUTES = ("code_gender", "days_birth")

METRICS = "metrics"
CALIBRATION_TABLE = "calibration_table"
GENDER_REPORT = "fairness_gender"
AGE_REPORT = "fairness_age"
RISK_CAPTURE = "risk_capture"
HISTOGRAM = "score_histogram"
SUMMARY = "report_summary"
REPORTS = (
    METRICS,
    CALIBRATION_TABLE,
    GENDER_REPORT,
    AGE_REPORT,
    RISK_CAPTURE,
    HISTOGRAM,
)
CALIBRATED_PREFIX = f"{outputs.SUBMISSION}_calibrated_"

# Maps each metric to its field name in the metrics record.
RECORD_FIELDS = {
    "auc": "oof_auc",
    "pr_auc": "oof_pr_auc",
    "brier": "oof_brier",
    "logloss": "oof_logloss",
    "ece": "oof_ece_15bins",
    "mean_pred": "oof_mean_pred",
    "target_rate": "target_rate",
}
HEADLINE_TITLES = {
    "auc": "ROC AUC",
    "pr_auc": "Average precision",
    "logloss": "Log loss",
    "brier": "Brier score",
    "ece_15": "Expected calibration error",
    "ks": "KS statistic",
    "gini": "Gini coefficient",
}


def build_gender_report(labelled_df: DataFrame) -> DataFrame:
    return reports.compute_group_metrics(
        labelled_df.where(credit.in_gender_cohort()), [*GROUP_KEYS, "code_gender"]
    )


def build_age_report(labelled_df: DataFrame) -> DataFrame:
    banded_df = labelled_df.withColumn(
        "age_band", credit.age_band(credit.age_in_years())
    )
    return reports.compute_group_metrics(banded_df, [*GROUP_KEYS, "age_band"])


def write_group_report(
    report: DataFrame, scorecards: DataFrame, root: str, name: str
) -> None:
    """Write a group report sorted by descending AUC, breaking ties by the group column."""
    outputs.write_table(
        report, scorecards, root, name, [desc("auc"), report.columns[len(GROUP_KEYS)]]
    )


def union_scores_by_split(labelled_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union labelled and new scores into ``scorecard``, ``split`` and ``p`` columns."""
    train_df = labelled_df.select(*GROUP_KEYS, lit("train").alias(SPLIT), "p")
    return train_df.union(new_df.select(*GROUP_KEYS, lit("test"), "p"))


def build_metrics_records(
    metrics_df: DataFrame, new_df: DataFrame, *extra_cols: str | Column
) -> DataFrame:
    """Combine each scorecard's evaluation metrics with its mean, min and max score on new applicants."""
    test_stats = new_df.groupBy(*GROUP_KEYS).agg(
        avg("p").alias("test_mean_pred"),
        F.min("p").alias("test_min"),
        F.max("p").alias("test_max"),
    )
    return metrics_df.join(test_stats, SCORECARD, "left").select(
        SCORECARD,
        col(SCORECARD).alias("model"),
        *(col(metric).alias(field) for metric, field in RECORD_FIELDS.items()),
        "test_mean_pred",
        "test_min",
        "test_max",
        *extra_cols,
    )


def write_score_files(calibrated_df: DataFrame, root: str) -> None:
    """Write raw and calibrated scores, naming each calibrated output after its ``calibrator``.

    Any stale output from a different calibrator is removed.
    """
    spark = calibrated_df.sparkSession
    output_name = concat(lit(CALIBRATED_PREFIX), "calibrator")
    _, published = run_concurrently(
        spark,
        lambda: outputs.write_scores(calibrated_df, root),
        lambda: outputs.write_scores(calibrated_df, root, output_name, "p_calibrated"),
    )
    outputs.retire_alternatives(
        spark, published, [CALIBRATED_PREFIX + calibrator for calibrator in CALIBRATORS]
    )


def write_reports(
    labelled_df: DataFrame,
    new_df: DataFrame,
    root: str,
    extra_metrics: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Write all ``REPORTS`` and return each scorecard's summary metrics.

    ``extra_metrics`` are added to the metrics record.
    """
    spark = labelled_df.sparkSession
    labelled_df, new_df = run_concurrently(
        spark,
        lambda: workspace.materialize(
            labelled_df.select(*GROUP_KEYS, APPLICANT_ID, "y", "p", *ATTRIBUTES)
        ),
        lambda: workspace.materialize(new_df.select(*GROUP_KEYS, "p")),
    )
    scorecards = labelled_df.select(*GROUP_KEYS).distinct()

    def write_curve_reports() -> DataFrame:
        curve = metrics.compute_ranking_curve(
            metrics.count_labels_by_score(labelled_df, GROUP_KEYS), GROUP_KEYS
        )
        reliability = reports.reliability_table(curve, GROUP_KEYS)
        metrics_df, _ = run_concurrently(
            spark,
            lambda: workspace.materialize(
                metrics.compute_curve_metrics(curve, GROUP_KEYS)
            ),
            lambda: outputs.write_table(
                reliability, scorecards, root, CALIBRATION_TABLE, ["bin"]
            ),
        )
        extra_cols = (
            column.alias(name) for name, column in (extra_metrics or {}).items()
        )
        outputs.write_records(
            build_metrics_records(metrics_df, new_df, "ks", "gini", *extra_cols),
            root,
            METRICS,
        )
        return metrics_df

    def write_risk_capture() -> None:
        table = reports.build_capture_table(labelled_df, APPLICANT_ID, GROUP_KEYS)
        outputs.write_table(table, scorecards, root, RISK_CAPTURE, ["top_pct"])

    def write_histograms() -> None:
        scores = union_scores_by_split(labelled_df, new_df)
        table = distribution.compute_histogram(scores, [*GROUP_KEYS, SPLIT], "p")
        outputs.write_table(
            table,
            scores.select(*GROUP_KEYS).distinct(),
            root,
            HISTOGRAM,
            [SPLIT, "bin"],
        )

    metrics_df, *_ = run_concurrently(
        spark,
        write_curve_reports,
        write_risk_capture,
        write_histograms,
        lambda: write_group_report(
            build_gender_report(labelled_df), scorecards, root, GENDER_REPORT
        ),
        lambda: write_group_report(
            build_age_report(labelled_df), scorecards, root, AGE_REPORT
        ),
    )
    return metrics_df.withColumnRenamed("ece", "ece_15").select(
        *GROUP_KEYS, *HEADLINE_TITLES
    )


def write_summary(
    summary_df: DataFrame, root: str, other_outputs: Sequence[str] = ()
) -> None:
    """Write a Markdown summary listing the metrics and the names of the reports and ``other_outputs``."""
    template = [
        "# Scorecard %s",
        "",
        "| Figure | Value |",
        "| --- | --- |",
        *(f"| {title} | %s |" for title in HEADLINE_TITLES.values()),
        "",
        "Outputs beside this summary: %s.",
    ]
    formatted_metrics = (
        coalesce(format_number(name, 6), lit("undefined")) for name in HEADLINE_TITLES
    )
    output_names = lit(", ".join([*other_outputs, *REPORTS]))
    text = format_string(
        "\n".join(template), SCORECARD, *formatted_metrics, output_names
    )
    outputs.write_text(summary_df, root, SUMMARY, text)
