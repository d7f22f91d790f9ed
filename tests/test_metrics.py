import numpy as np
import pandas as pd
import pytest

from riskweave.operators import distribution, metrics, reports
from tests import brute_force


def create_scores_df(spark, y, p):
    rows = list(zip(range(len(y)), map(int, y), map(float, p)))
    return spark.createDataFrame(rows, "id int, y int, p double")


def test_metrics_match_hand_computed_values(spark):
    result = metrics.evaluate(
        create_scores_df(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    ).first()
    expected = {
        "auc": 0.75,
        "gini": 0.5,
        "pr_auc": 5 / 6,
        "ks": 0.5,
        "brier": 0.158125,
        "ece": 0.3375,
    }
    assert {name: result[name] for name in expected} == pytest.approx(expected)
    assert result.logloss == pytest.approx(0.472288, abs=1e-6)


def test_ranking_metrics_match_brute_force_with_tied_scores(spark):
    rng = np.random.default_rng(1)
    p = rng.random(3000).round(2)
    y = (rng.random(3000) < p / 3).astype(int)
    result = metrics.evaluate(create_scores_df(spark, y, p)).first()
    expected = [
        brute_force.auc(y, p),
        brute_force.average_precision(y, p),
        brute_force.ks(y, p),
    ]
    assert [result.auc, result.pr_auc, result.ks] == pytest.approx(expected, rel=1e-9)


def test_constant_scores_have_no_discriminatory_power(spark):
    result = metrics.evaluate(create_scores_df(spark, [0, 0, 0, 1], [1.0] * 4)).first()
    actual = [result.auc, result.pr_auc, result.ks, result.ece]
    assert actual == pytest.approx([0.5, 0.25, 0, 0.75], abs=1e-8)


def test_ranking_metrics_are_null_for_single_class(spark):
    result = metrics.evaluate(create_scores_df(spark, [1, 1], [0.0, 0.6])).first()
    assert (result.auc, result.gini, result.pr_auc) == (None, None, None)
    assert result.logloss == pytest.approx(-(np.log(1e-6) + np.log(0.6)) / 2)


@pytest.mark.parametrize(
    "row, message",
    [
        ((None, 0.5), "labels"),
        ((2, 0.5), "labels"),
        ((1, None), "scores"),
        ((1, float("nan")), "scores"),
    ],
)
def test_invalid_labels_and_scores_are_rejected(spark, row, message):
    with pytest.raises(Exception, match=f"{message} must"):
        metrics.to_weighted_scores(
            spark.createDataFrame([row], "y int, p double")
        ).collect()


def test_capture_table_uses_floating_point_cutoff_and_breaks_ties_by_id(spark):
    capture_df = reports.build_capture_table(
        create_scores_df(spark, [1] * 5 + [0] * 95, [0.5] * 100), "id", percents=[7]
    )
    assert capture_df.collect() == [(7, 8, 5, 1.0, 5 / 8)]


def test_capture_rate_is_null_without_defaults(spark):
    capture_df = reports.build_capture_table(
        create_scores_df(spark, [0, 0], [0.1, 0.2]), "id", percents=[1, 50]
    )
    assert sorted(capture_df.collect()) == [(1, 1, 0, None, 0.0), (50, 1, 0, None, 0.0)]


@pytest.mark.parametrize(
    "p",
    [
        [0.1, 0.1, 0.1, 0.2, 0.5, 0.9],
        [0.1] * 5 + [0.2, 0.3, 0.4, 0.5],
        [0.1, 0.2] + [0.9] * 7,
        [0.1, 0.9],
    ],
)
def test_reliability_bins_are_quantile_bins_with_ties_kept_together(spark, p):
    curve = metrics.compute_ranking_curve(
        metrics.count_labels_by_score(create_scores_df(spark, [0] * len(p), p))
    )
    bin_sizes = [
        row.n for row in sorted(reports.reliability_table(curve, bins=4).collect())
    ]
    assert bin_sizes == [
        n for n in pd.qcut(p, 4, duplicates="drop").value_counts() if n
    ]


def test_group_metrics_exclude_small_and_single_class_groups_but_keep_null_group(spark):
    scores_df = spark.range(1599).selectExpr(
        "CASE WHEN id < 499 THEN 'small' WHEN id < 1099 THEN 'one class' END AS g",
        "int(id % 2 = 0 AND id NOT BETWEEN 499 AND 1098) AS y",
        "id / 2000 AS p",
    )
    assert reports.compute_group_metrics(scores_df, ["g"]).select(
        "g", "n"
    ).collect() == [(None, 500)]


@pytest.mark.parametrize("spread", [0.0, 1e-9, 0.1])
def test_stddev_is_numerically_stable_for_tied_and_near_constant_values(spark, spread):
    values = 0.7 + spread * np.random.default_rng(2).geometric(0.3, 500)
    summary = distribution.describe(
        create_scores_df(spark, [0] * len(values), values), [], "p"
    ).first()
    assert summary["std"] == pytest.approx(
        np.std(values - 0.7, ddof=1), rel=1e-6, abs=0
    )


@pytest.mark.parametrize(
    "values", [[0.3], [0.0, 0.1, 0.3, 0.6, 0.7, 1.0], np.linspace(0.01, 0.93, 151)]
)
def test_histograms_and_quartiles_match_numpy(spark, values):
    scores_df = create_scores_df(spark, [0] * len(values), values)
    bins = sorted(distribution.compute_histogram(scores_df, [], "p").collect())
    counts, edges = np.histogram(values, 50)
    assert [row.n for row in bins] == list(counts)
    assert [bins[0].bin_lo, *(row.bin_hi for row in bins)] == list(edges)
    summary = distribution.describe(scores_df, [], "p").first()
    assert [summary.q25, summary.q50, summary.q75] == pytest.approx(
        np.quantile(values, [0.25, 0.5, 0.75])
    )
