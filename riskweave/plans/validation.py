"""Validate completed output folders before their scores are delivered."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote, unquote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, min_by, regexp_extract, replace, url_decode

from riskweave import filesystem, reporting
from riskweave.operators import distribution
from riskweave.operators.joins import create_local_table
from riskweave.schema import SCORECARD
from riskweave.sources.csv_files import CsvFiles
from riskweave.sources.outputs import (
    OUTPUT,
    SCORE_HEADER,
    SUBMISSION,
    scorecard_folders,
)

EXPECTED_OUTPUTS = (
    SUBMISSION,
    reporting.METRICS,
    reporting.CALIBRATION_TABLE,
    reporting.GENDER_REPORT,
    reporting.RISK_CAPTURE,
    reporting.SUMMARY,
)


def check_outputs(
    spark: SparkSession, output_dir: str, expected: Sequence[str] = EXPECTED_OUTPUTS
) -> DataFrame:
    """Return the ``missing`` outputs, score file header and score statistics for each scorecard folder.

    If ``output_dir`` has no scorecard folders, it is checked directly. An output may be a folder written
    by this library or a single file such as ``submission.csv``. Missing outputs do not raise an error.
    """
    root = output_dir.rstrip("/")
    paths = [f"{root}/{name}" for name in scorecard_folders(spark, root)] or [root]
    folder_rows, submission_paths = [], []
    for path in paths:
        existing = {
            _parse_output_name(name): name
            for name in filesystem.list_child_names(spark, path)
        }
        folder = path.rpartition("/")[2]
        folder_rows.append(
            (
                folder,
                _parse_scorecard_name(folder),
                [name for name in expected if name not in existing],
            )
        )
        if SUBMISSION in existing:
            submission_paths.append(f"{path}/{existing[SUBMISSION]}")
    folders = create_local_table(
        spark, folder_rows, f"folder string, {SCORECARD} string, missing array<string>"
    )

    files = CsvFiles.read(spark, submission_paths)
    if len(paths) == 1:
        folder_col = lit(folder_rows[0][0])
    else:
        encoded = regexp_extract("path", f".*/({SCORECARD}=[^/]*)/", 1)
        folder_col = url_decode(replace(encoded, lit("+"), lit("%2B")))
    headers = files.headers.groupBy(folder_col.alias("folder")).agg(
        min_by("header", "path").alias("header")
    )
    scores = files.table({SCORE_HEADER: "double"}).withColumn("folder", folder_col)
    score_stats = distribution.describe(scores, ["folder"], SCORE_HEADER, "p_")
    report = folders.join(headers, "folder", "left").join(score_stats, "folder", "left")
    return (
        report.drop("folder")
        .fillna(0, ["n_rows", "n"])
        .withColumnRenamed("n", "n_scores")
    )


def _parse_output_name(entry: str) -> str:
    return entry.removeprefix(f"{OUTPUT}=").partition(".")[0]


def _parse_scorecard_name(folder: str) -> str | None:
    """Decode the scorecard name, reversing Spark's partition escaping and then the writer's URL encoding."""
    key, _, value = folder.partition("=")
    if key != SCORECARD:
        return None
    return "" if value == "__HIVE_DEFAULT_PARTITION__" else unquote_plus(unquote(value))
