"""The command line: ``python -m riskweave COMMAND --help``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from riskweave.features import FEATURE_SETS
from riskweave.modeling import boosting
from riskweave.modeling.scorer import ApplicantScorer
from riskweave.plans import (
    calibration,
    deliveries,
    evaluation,
    feature_tables,
    models,
    profiles,
    runs,
    validation,
)
from riskweave.reporting import write_score_files
from riskweave.schema import APPLICATION_TABLES, SPLIT
from riskweave.session import build_session
from riskweave.sources.tables import read_scores, read_tables

MAX_DISPLAY_ROWS = 100

FOLDER_HELP = {
    "processed": "folder of app_train, app_test, bureau and prev_applications",
    "raw": "folder of installments, pos_balance, card_balance and bureau_balance",
    "data": "folder of the loan tables",
    "scores": "Parquet table or CSV file with scorecard, sk_id_curr and p",
    "scorer": "folder of the saved scorer",
    "saved-run": "output folder of an earlier run",
    "calibrators": "folder of the saved calibrators",
    "deliveries": "folder with one subfolder of CSV files per feed",
    "output": "output folder",
}


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Cross-validate on the behaviour features, then write calibrated scores and all reports."""
    settings = boosting.QUICK if args.quick else boosting.THOROUGH
    scores = runs.default_scoring_run(
        spark, args.processed, args.output, args.raw, settings, args.resume
    )
    return scores.groupBy(SPLIT, "calibrator").agg(
        count("*").alias("n"), avg("p").alias("mean_pred")
    )


def holdout(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit one class-weighted model on the all-history features, and measure it on a holdout."""
    settings = boosting.QUICK_WEIGHTED if args.quick else boosting.THOROUGH_WEIGHTED
    scores = runs.holdout_model_run(
        spark, args.processed, args.output, args.raw, settings
    )
    return scores.groupBy("in_holdout", "pos_weight", "holdout_auc").count()


def features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a feature set's train and test tables, and the labels."""
    feature_tables.feature_cells(
        spark, args.data, FEATURE_SETS[args.feature_set], args.output
    )


def train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit one model, and save it with everything that scoring needs."""
    feature_set = FEATURE_SETS[args.feature_set]
    settings = boosting.QUICK if args.quick else boosting.THOROUGH
    scorer = ApplicantScorer.fit(
        read_tables(spark, args.data, feature_set.tables), feature_set, settings
    )
    scorer.save(args.scorer)
    return scorer.model.split_counts(spark).where(col("position") <= runs.TOP_FEATURES)


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score new applicants with a saved scorer."""
    models.score_new_applicants(spark, args.scorer, args.data, args.output)


def explain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write how much each feature raises or lowers every new applicant's score."""
    models.explain_new_applicants(spark, args.scorer, args.data, args.output)


def rescore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score later applicants with the fold models and the calibrator of an earlier run."""
    runs.score_with_saved_run(
        spark, args.saved_run, args.processed, args.output, args.raw
    )


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write every evaluation report for existing scores."""
    app_train, app_test = read_tables(spark, args.data, APPLICATION_TABLES).values()
    return evaluation.write_score_reports(
        read_scores(spark, args.scores), app_train, app_test, args.output
    )


def calibrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Map later scores through saved calibrators, and write the raw and calibrated score files."""
    calibrated = calibration.apply_saved_calibrators(
        read_scores(spark, args.scores), args.calibrators
    )
    write_score_files(calibrated, args.output)


def validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the outputs that a folder lacks, and describe its score files."""
    return validation.check_outputs(spark, args.output)


def audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the null keys, orphans, repeated rows and skew of every history."""
    return profiles.input_key_audit(spark, args.data)


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn delivered CSV files into one typed table per feed."""
    return deliveries.load_csv_feeds(spark, args.deliveries, args.output)


def convert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn the CSV files of the eight loan tables into typed Parquet tables."""
    return deliveries.load_loan_tables(spark, args.processed, args.output, args.raw)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskweave")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *folders: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for folder in folders:
            options.add_argument(f"--{folder}", required=True, help=FOLDER_HELP[folder])
        if command in (run, holdout, train):
            options.add_argument(
                "--quick",
                action="store_true",
                help="take larger steps with smaller trees",
            )
        if command in (features, train):
            options.add_argument("--feature-set", choices=FEATURE_SETS, default="v3")
        return options

    add(run, "processed", "raw", "output").add_argument(
        "--resume",
        action="store_true",
        help="reuse the features and folds that a stopped run finished",
    )
    add(holdout, "processed", "raw", "output")
    add(features, "data", "output")
    add(train, "data", "scorer")
    add(score, "scorer", "data", "output")
    add(explain, "scorer", "data", "output")
    add(rescore, "saved-run", "processed", "raw", "output")
    add(report, "scores", "data", "output")
    add(calibrate, "scores", "calibrators", "output")
    add(validate, "output")
    add(audit, "data")
    add(load, "deliveries", "output")
    add(convert, "processed", "raw", "output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("riskweave").setLevel(logging.INFO)
    result = args.command(build_session(), args)
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
