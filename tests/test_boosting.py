"""Tests for boosting and cross-validation on small synthetic matrices with a known signal."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from riskweave import filesystem
from riskweave.functions.names import passthrough_fields
from riskweave.modeling import boosting, training
from riskweave.modeling.binning import LOWER_BOUND_SENTINEL, Bins
from riskweave.modeling.boosting import BoostedModel, BoostingSettings
from riskweave.modeling.forest import Forest, Node
from riskweave.operators.matrix import FeatureMatrix
from tests import brute_force

SMALL_MODEL_SETTINGS = BoostingSettings(
    learning_rate=0.4, leaves=4, bins=16, max_rounds=4, patience=2
)


def create_synthetic_applicants(
    spark, default_rate="IF(blank IS NULL, 0.7, 0.1 * signal)", rows=3000
):
    """Generate applicants whose risk depends mostly on whether ``blank`` is null. Every tenth is unlabelled."""

    def uniform_expr(salt):
        return f"pmod(xxhash64(id, {salt}), 1000) / 1000"

    df = spark.range(rows).selectExpr(
        "id AS sk_id_curr",
        f"{uniform_expr(1)} AS noise",
        f"{uniform_expr(2)} AS signal",
        f"IF({uniform_expr(3)} > 0.2, {uniform_expr(4)}, NULL) AS blank",
        f"IF(id % 10 > 0, int({uniform_expr(5)} < {default_rate}), NULL) AS target",
    )
    return FeatureMatrix.of(
        df, ["sk_id_curr", "target"], passthrough_fields(["noise", "signal", "blank"])
    )


def compute_auc(scores_df):
    scores_pdf = scores_df.toPandas()
    return brute_force.auc(scores_pdf.target, scores_pdf.p)


@pytest.mark.parametrize(
    "aucs, expected",
    [
        ([0.6], (1, 1)),
        ([0.6, 0.7, 0.8], (3, 3)),
        ([0.6, 0.7, 0.7, 0.7, 0.9], (2, 4)),
        ([0.7, 0.6, 0.8, 0.7], (3, 4)),
    ],
)
def test_early_stopping_respects_patience_and_selects_first_best_round(aucs, expected):
    assert boosting.find_early_stopping_point(aucs, patience=2) == expected


def test_model_learns_from_missing_values_and_round_trips(spark, tmp_path):
    matrix = create_synthetic_applicants(spark)
    fit = training.fit_with_validation(matrix, SMALL_MODEL_SETTINGS)
    assert fit.model.valid_auc > 0.8
    assert compute_auc(fit.holdout_scores()) == pytest.approx(fit.model.valid_auc)

    fit.model.save(spark, f"{tmp_path}/model")
    loaded = BoostedModel.load(spark, f"{tmp_path}/model")
    assert loaded.settings == SMALL_MODEL_SETTINGS
    reordered = matrix.select(["blank", "noise", "signal"])
    assert sorted(loaded.score(reordered).collect()) == sorted(
        fit.model.score(matrix).collect()
    )

    splits = loaded.split_counts(spark).collect()
    n_internal_nodes = (len(loaded.nodes) - loaded.n_trees) // 2
    assert (
        sum(row.importance for row in splits)
        == splits[0].total_splits
        == n_internal_nodes
    )


def test_early_stopping_fits_and_validates_each_tree_once(spark, monkeypatch):
    matrix = create_synthetic_applicants(spark, default_rate="signal * signal")
    tree_counts = []
    validated_trees = []
    original_fit = GBTRegressor.fit
    original_validate = boosting._validation_aucs
    monkeypatch.setattr(
        GBTRegressor,
        "fit",
        lambda self, df: tree_counts.append(self.getMaxIter())
        or original_fit(self, df),
    )
    monkeypatch.setattr(
        boosting,
        "_validation_aucs",
        lambda df, trees: validated_trees.extend(trees) or original_validate(df, trees),
    )
    settings = replace(SMALL_MODEL_SETTINGS, leaves=2, max_rounds=12_000)
    model = training.fit_with_validation(matrix, settings).model
    assert (
        2 * settings.patience
        < len(model.valid_aucs)
        == model.n_trees + settings.patience
        < 40
    )
    assert (
        len(model.valid_aucs)
        <= sum(tree_counts)
        == len(validated_trees)
        < len(model.valid_aucs) + settings.patience
    )

    capped_settings = replace(settings, max_rounds=3)
    assert (
        training.fit_with_validation(matrix, capped_settings).model.valid_aucs
        == model.valid_aucs[:3]
    )


def test_base_score_matches_default_rate(spark):
    settings = replace(
        SMALL_MODEL_SETTINGS,
        learning_rate=boosting.THOROUGH.learning_rate,
        max_rounds=1,
    )
    fit = training.fit_with_validation(
        create_synthetic_applicants(spark, default_rate="0.04 * signal"), settings
    )
    train_pdf = (
        fit.model.with_score(fit.rows.where("NOT in_holdout"))
        .select("target", "p")
        .toPandas()
    )
    assert 1 / (1 + math.exp(-fit.model.base)) == pytest.approx(train_pdf.target.mean())
    assert train_pdf.p.mean() == pytest.approx(train_pdf.target.mean(), rel=0.002)


def get_decision_path(tree, feature_names, row):
    """Return the nodes visited by a row, from root to leaf."""
    path = [tree[0]]
    while (node := path[-1]).feature is not None:
        value = row.features[feature_names.index(node.feature)]
        path.append(
            tree[
                (
                    node.left_node
                    if value is None or value <= node.threshold
                    else node.right_node
                )
                - 1
            ]
        )
    return path


def test_regularization_shrinks_leaf_values(spark):
    def fit_leaf_magnitudes(**penalties):
        model = training.fit_with_validation(
            create_synthetic_applicants(spark),
            replace(SMALL_MODEL_SETTINGS, max_rounds=1, **penalties),
        ).model
        return np.abs([node.leaf_value for node in model.nodes if node.feature is None])

    baseline = fit_leaf_magnitudes()
    assert (fit_leaf_magnitudes(l1=5) < baseline).all() and (
        fit_leaf_magnitudes(l2=50) < baseline
    ).all()


@pytest.mark.parametrize("one_in", [100, 1000])
def test_reloaded_model_separates_rare_nulls_exactly(spark, tmp_path, one_in):
    df = spark.range(40_000).selectExpr(
        "id AS sk_id_curr",
        f"IF(id % {one_in} = 0, NULL, id) AS x",
        f"int(id % {one_in} = 0) AS target",
    )
    matrix = FeatureMatrix.of(df, ["sk_id_curr", "target"], passthrough_fields(["x"]))
    stump_settings = replace(
        SMALL_MODEL_SETTINGS, leaves=2, max_rounds=1, min_rows_per_leaf=5
    )
    training.fit_with_validation(matrix, stump_settings).model.save(
        spark, f"{tmp_path}/model"
    )
    loaded = BoostedModel.load(spark, f"{tmp_path}/model")
    scores = sorted(loaded.score(matrix).select("p", "target").distinct().collect())
    assert [row.target for row in scores] == [0, 1] and scores[0].p < scores[1].p


def test_training_partition_count_scales_with_data_size(spark):
    small, large = (
        boosting.estimate_partition_count(n_rows, 474, boosting.THOROUGH)
        for n_rows in (10**7, 10**9)
    )
    assert large == pytest.approx(100 * small, rel=0.01)
    matrix = create_synthetic_applicants(spark)
    train_df = boosting.prepare_training_data(
        matrix,
        training.select_labels(matrix),
        replace(SMALL_MODEL_SETTINGS, partition_bytes=100_000),
    )
    assert train_df.rdd.getNumPartitions() == 7


def test_class_weights_use_training_split_and_increase_scores(spark):
    fit = training.fit_weighted(
        create_synthetic_applicants(spark, default_rate="0.1"), SMALL_MODEL_SETTINGS
    )
    train_labels = fit.rows.where("NOT in_holdout").select("target").toPandas().target
    assert fit.pos_weight == (train_labels == 0).sum() / train_labels.sum()
    assert fit.holdout_scores().toPandas().p.mean() > 0.4


@pytest.mark.parametrize("default_rate", ["0", "2"])
def test_single_class_produces_scores_without_auc(spark, default_rate):
    fit = training.fit_weighted(
        create_synthetic_applicants(spark, default_rate, rows=40), SMALL_MODEL_SETTINGS
    )
    assert fit.model.valid_auc is None
    assert all(round(row.p) == row.target for row in fit.holdout_scores().collect())


def test_leaf_aggregation_does_not_read_features(spark, monkeypatch):
    calls = []
    original_leaf_sums = boosting._leaf_sums

    def spy_leaf_sums(df, *args):
        calls.append(
            (df.is_cached, any(dtype.startswith("array") for _, dtype in df.dtypes))
        )
        return original_leaf_sums(df, *args)

    monkeypatch.setattr(boosting, "_leaf_sums", spy_leaf_sums)
    training.fit_with_validation(
        create_synthetic_applicants(spark), replace(SMALL_MODEL_SETTINGS, max_rounds=2)
    )
    assert calls == [(True, False)] * 2


def test_derivative_sums_are_exact_beyond_bigint_range(spark):
    terms = [1e8] * 50 + [-0.3, 2.0**-36, -7e7, 0.1]
    (total,) = (
        spark.createDataFrame(zip(terms), "term double")
        .agg(boosting._exact_sum("term"))
        .first()
    )
    assert (
        boosting._decode_exact_sum(total)
        == sum(round(term * 2**36) for term in terms) / 2**36
    )


def test_training_retains_only_latest_checkpoint_and_cleans_up(spark, monkeypatch):
    matrix = create_synthetic_applicants(spark)
    train_df = boosting.prepare_training_data(
        matrix, training.select_labels(matrix), SMALL_MODEL_SETTINGS
    )

    def list_checkpoints():
        return set(
            filesystem.list_child_names(spark, spark.sparkContext.getCheckpointDir())
        )

    preexisting = list_checkpoints()
    checkpoint_counts = []
    original_fit = GBTRegressor.fit
    monkeypatch.setattr(
        GBTRegressor,
        "fit",
        lambda *args: checkpoint_counts.append(len(list_checkpoints() - preexisting))
        or original_fit(*args),
    )
    three_block_settings = replace(
        SMALL_MODEL_SETTINGS, learning_rate=1.0, max_rounds=5, patience=5
    )
    boosting.fit_boosted_model(
        train_df, train_df.sk_id_curr % 5 == 1, matrix.names, three_block_settings
    )
    assert checkpoint_counts == [1, 1, 1] and not list_checkpoints() - preexisting
    assert train_df.count() == 2700


@pytest.mark.parametrize("n_bins, kind", [(126, "tinyint"), (127, "smallint")])
def test_bins_use_tinyint_when_max_index_fits(spark, n_bins, kind):
    bins = Bins.fit(np.arange(n_bins, dtype=np.float32)[:, None], n_bins)
    binned_df = bins.transform(
        spark.createDataFrame([([None],), ([0.0],), ([1e9],)], "features array<float>"),
        "bins",
    )
    assert binned_df.dtypes == [("bins", f"array<{kind}>")]
    assert [row.bins for row in binned_df.collect()] == [[1], [2], [n_bins + 1]]


def test_training_does_not_duplicate_features_in_memory(spark, monkeypatch):
    def get_rdd_memory_sizes():
        return {
            info.id(): info.memSize()
            for info in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        }

    def spy_fit(self, df):
        df.collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        new_rdd_sizes.extend(
            size
            for rdd_id, size in get_rdd_memory_sizes().items()
            if rdd_id not in preexisting
        )
        return original_fit(self, df)

    preexisting = get_rdd_memory_sizes()
    new_rdd_sizes = []
    original_fit = GBTRegressor.fit
    monkeypatch.setattr(GBTRegressor, "fit", spy_fit)
    training.fit_weighted(
        create_synthetic_applicants(spark), replace(SMALL_MODEL_SETTINGS, max_rounds=1)
    )
    assert new_rdd_sizes == [0]


def test_scoring_uses_vectorized_double_precision_comparisons(monkeypatch):
    low = np.nextafter(np.float32(1), np.float32(2))
    high = np.nextafter(low, np.float32(2))
    nodes = [
        Node(1, 1, "x", LOWER_BOUND_SENTINEL, 2, 3),
        Node(1, 2, leaf_value=1.0),
        Node(1, 3, "x", (float(low) + float(high)) / 2, 4, 5),
        Node(1, 4, leaf_value=2.0),
        Node(1, 5, leaf_value=4.0),
        Node(2, 1, leaf_value=0.5),
    ]
    monkeypatch.delattr(Forest, "_descend")
    assert list(
        Forest(nodes, ["x"]).log_odds(np.array([[np.nan], [low], [high]], np.float32))
    ) == [1.5, 2.5, 4.5]
