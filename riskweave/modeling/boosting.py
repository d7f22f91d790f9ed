"""Gradient-boosted default risk models with missing value support, regularization and early stopping on AUC.

Each row stores its current margin, and training resumes from it one block of trees at a time. MLlib
finds a block's splits by regressing on the per-row Newton step. One aggregation by leaf then computes
each tree's regularized leaf values, and only the new trees are validated. No tree is grown or
evaluated twice.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import Broadcast
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, exp, floor, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ByteType, DataType, IntegerType, StructType

from riskweave import filesystem, workspace
from riskweave.executors import ship_package_to_executors
from riskweave.modeling import batches, training_state
from riskweave.modeling.binning import Bins, to_arrow, to_numpy
from riskweave.modeling.forest import NODE_SCHEMA, Forest, Node
from riskweave.modeling.regression_input import checked_once
from riskweave.operators.joins import collect_at_most, create_local_table
from riskweave.operators.matrix import FEATURES, FeatureMatrix
from riskweave.operators.sampling import SEED
from riskweave.schema import APPLICANT_ID, TARGET
from riskweave.session import CapacityLimiter

_MODEL_CARD_FILE = "model_card.json"
# Cap on a block's total learning rate, since all its splits use the margins from the start of the block.
_LEARNING_RATE_PER_BLOCK = 2.0
_MAX_TREES_PER_BLOCK = 50
# MLlib samples maxBins squared rows to find split candidates. This minimum keeps rare bins in the sample.
_MIN_MLLIB_BINS = 128
# Derivatives are summed as integer multiples of this unit, so the result is independent of summation order.
_FIXED_POINT_UNIT = 2.0**-36
# The low and high bits of the fixed-point values are summed separately to avoid bigint overflow.
_LOW_BITS = 20
_MIN_PROBABILITY = 1e-9
# Margins are tracked for this many rows of the binning sample, to choose which bins sparse vectors can omit.
_TRACKED_SAMPLE_ROWS = 10_000
_BUCKETS_PER_UNIT = 4096
_PARTITIONS_PER_LEAF_TASK = 32
# Measured as in ``estimate_partition_count``. MLlib keeps about half as much in memory.
_FITTING_BYTES_PER_CORE = 512 << 20

_fit_limiter = CapacityLimiter()


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Trees grow level-wise, to the depth that gives ``leaves`` leaves.

    Bin edges are fitted on at most ``bin_sample_rows`` training rows; the trees use the full training set.
    Training uses one partition per ``partition_bytes`` of data, regardless of cluster size.
    """

    learning_rate: float = 0.03
    leaves: int = 64
    min_rows_per_leaf: int = 50
    row_sample: float = 0.8
    column_sample: float = 0.8
    bins: int = 255
    l1: float = 0.0
    l2: float = 0.0
    max_rounds: int = 12_000
    patience: int = 200
    seed: int = SEED
    bin_sample_rows: int = 50_000
    partition_bytes: int = 128 << 20

    def __post_init__(self) -> None:
        if self.leaves < 2 or self.max_rounds < 1 or self.patience < 1:
            raise ValueError(
                "boosting needs at least two leaves, one tree and a patience of one"
            )


# Default presets: many rounds at a low learning rate.
THOROUGH = BoostingSettings()
THOROUGH_WEIGHTED = BoostingSettings(
    learning_rate=0.02, row_sample=1.0, l1=0.1, l2=0.1, patience=300
)
# Higher learning rate, smaller trees and lower patience. These presets still rely on early stopping to finish.
_QUICK_OVERRIDES = {
    "learning_rate": 0.2,
    "leaves": 8,
    "bins": 32,
    "patience": 10,
    "partition_bytes": 32 << 20,
}
QUICK = replace(THOROUGH, **_QUICK_OVERRIDES)
QUICK_WEIGHTED = replace(THOROUGH_WEIGHTED, **_QUICK_OVERRIDES)


@dataclass(frozen=True)
class BoostedModel:
    """A tree ensemble truncated at the best validation AUC, with the AUC history of all rounds tried.

    ``base`` is the initial log odds, before any tree is applied.
    """

    nodes: Sequence[Node]
    base: float
    features: Sequence[str]
    settings: BoostingSettings
    valid_aucs: Sequence[float]

    @property
    def n_trees(self) -> int:
        return self.nodes[-1].tree

    @property
    def valid_auc(self) -> float | None:
        """The best validation AUC. None if the validation set lacked a class, in which case one block was kept."""
        return max(self.valid_aucs, default=None)

    @property
    def mean_log_odds(self) -> float:
        """The mean log odds over the training rows, which is the baseline for ``with_contributions``."""
        return self.base + self._forest.mean_log_odds

    def score(self, matrix: FeatureMatrix) -> DataFrame:
        """Return the matrix's keys and ``p``, the probability of default. Features are matched by name."""
        return self.with_score(matrix.select(self.features).packed()).drop(FEATURES)

    def with_score(self, packed_df: DataFrame, name: str = "p") -> DataFrame:
        """Add the probability of default. The packed features must match the model's features."""
        forest = self._shared_forest(packed_df.sparkSession)
        n_features = len(self.features)

        def predict_log_odds(features: pa.Array) -> pa.Array:
            return pa.array(forest.value.log_odds(to_numpy(features, n_features)))

        return packed_df.withColumn(
            name,
            1 / (1 + exp(-self.base - arrow_udf(predict_log_odds, "double")(FEATURES))),
        )

    def changed_scores(
        self, packed_df: DataFrame, scenarios: Sequence[Mapping[int, float | None]]
    ) -> DataFrame:
        """Score every row under each scenario, returning ``p`` and the 0-based scenario index ``change``.

        A scenario maps feature indices to override values, where None means missing.
        """
        forest = self._shared_forest(packed_df.sparkSession)
        n_features = len(self.features)

        def predict_log_odds(features: pa.Array) -> pa.Array:
            return to_arrow(
                forest.value.changed_log_odds(to_numpy(features, n_features), scenarios)
            )

        log_odds_df = packed_df.select(
            arrow_udf(predict_log_odds, "array<double>")(FEATURES).alias("cases")
        )
        exploded_df = log_odds_df.selectExpr(
            "posexplode_outer(cases) AS (change, log_odds)"
        )
        return exploded_df.select(
            "change", (1 / (1 + exp(-self.base - col("log_odds")))).alias("p")
        )

    def with_contributions(
        self, packed_df: DataFrame, name: str = "contributions"
    ) -> DataFrame:
        """Add an array column with each feature's contribution to the row's log odds."""
        forest = self._shared_forest(packed_df.sparkSession)
        n_features = len(self.features)

        def compute_contributions(features: pa.Array) -> pa.Array:
            return to_arrow(forest.value.contributions(to_numpy(features, n_features)))

        return packed_df.withColumn(
            name, arrow_udf(compute_contributions, "array<double>")(FEATURES)
        )

    def node_table(self, spark: SparkSession) -> DataFrame:
        return create_local_table(spark, self.nodes, NODE_SCHEMA)

    def split_counts(self, spark: SparkSession) -> DataFrame:
        """Return each feature's split count as ``importance`` and its rank by that count as ``position``."""
        counts = Counter(
            node.feature for node in self.nodes if node.feature is not None
        )
        ranked = sorted(self.features, key=lambda name: (-counts[name], name))
        rows = [
            (position, name, counts[name], counts.total())
            for position, name in enumerate(ranked, start=1)
        ]
        return create_local_table(
            spark,
            rows,
            "position int, feature string, importance bigint, total_splits bigint",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the node table as Parquet and the model card (base, features, settings and AUCs) as JSON."""
        model_card = {
            "base": self.base,
            "features": list(self.features),
            "settings": asdict(self.settings),
            "valid_aucs": list(self.valid_aucs),
        }
        with filesystem.publishing(spark, path) as staging_path:
            self.node_table(spark).coalesce(1).write.parquet(f"{staging_path}/nodes")
            filesystem.publish_json(
                spark, f"{staging_path}/{_MODEL_CARD_FILE}", model_card
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        model_card = filesystem.read_json(spark, f"{path}/{_MODEL_CARD_FILE}")
        settings = model_card["settings"] = BoostingSettings(**model_card["settings"])
        nodes_df = spark.read.schema(NODE_SCHEMA).parquet(f"{path}/nodes")
        rows = collect_at_most(
            nodes_df, 2 * settings.leaves * settings.max_rounds, "nodes"
        )
        if not rows:
            raise ValueError(f"the model at {path} has no trees")
        return cls(sorted(Node(*row) for row in rows), **model_card)

    @cached_property
    def _forest(self) -> Forest:
        return Forest(self.nodes, self.features)

    def _shared_forest(self, spark: SparkSession) -> Broadcast[Forest]:
        """Broadcast the forest. Its size is bounded by ``2 * leaves * max_rounds`` nodes."""
        ship_package_to_executors(spark)
        return spark.sparkContext.broadcast(self._forest)


def estimate_partition_count(
    n_rows: int, n_features: int, settings: BoostingSettings
) -> int:
    """Estimate the partition count, assuming one double per feature plus about 200 bytes of overhead per row."""
    return max(1, math.ceil(n_rows * (8 * n_features + 200) / settings.partition_bytes))


def prepare_training_data(
    matrix: FeatureMatrix, assignment_df: DataFrame, settings: BoostingSettings
) -> DataFrame:
    """Join a materialized ``assignment_df`` to its applicants' packed features and checkpoint the result.

    Partitioning and row order depend only on the data and settings, so the model is reproducible on any cluster.
    """
    n_rows = assignment_df.count()
    if not n_rows or not matrix.names:
        raise ValueError("a model needs labelled applicants and at least one feature")
    n_partitions = estimate_partition_count(n_rows, len(matrix.names), settings)
    labelled_df = (
        matrix.where(col(TARGET).isNotNull()).packed().select(APPLICANT_ID, FEATURES)
    )
    # Unless its own partition count is higher, Spark reuses this partitioning for the join and skips the final shuffle.
    assignment_df, labelled_df = (
        df.repartition(n_partitions, APPLICANT_ID)
        for df in (assignment_df, labelled_df)
    )
    joined_df = assignment_df.join(labelled_df.hint("merge"), APPLICANT_ID)
    return workspace.checkpoint(
        joined_df.repartition(n_partitions, APPLICANT_ID).sortWithinPartitions(
            APPLICANT_ID
        )
    )


def fit_boosted_model(
    rows: DataFrame,
    is_held_out: Column,
    features: Sequence[str],
    settings: BoostingSettings = THOROUGH,
    weight: Column | float = 1.0,
) -> BoostedModel:
    """Fit on ``prepare_training_data`` output until the exact holdout AUC has not improved for ``patience`` trees.

    Concurrent fits run in parallel while their data fits in executor memory, and are queued otherwise.
    """
    estimated_bytes = rows.rdd.getNumPartitions() * settings.partition_bytes
    capacity_bytes = (
        rows.sparkSession.sparkContext.defaultParallelism * _FITTING_BYTES_PER_CORE
    )
    rows = rows.select(
        APPLICANT_ID,
        TARGET,
        is_held_out.alias("held_out"),
        lit(weight).alias("weight"),
        FEATURES,
    )
    with _fit_limiter.room_for(
        estimated_bytes, capacity_bytes
    ), workspace.rolling_checkpoint() as checkpoint:
        base, bins, sample = _initialize_boosting(
            rows.where("NOT held_out"), len(features), settings
        )
        assigned_df = rows.where("held_out IS NOT NULL").drop(APPLICANT_ID)
        return _run_boosting(
            assigned_df, base, bins, sample, features, settings, checkpoint
        )


def _run_boosting(
    rows: DataFrame,
    base: float,
    bins: Bins,
    sample: pa.RecordBatch,
    features: Sequence[str],
    settings: BoostingSettings,
    checkpoint: workspace.Checkpointer,
) -> BoostedModel:
    state = checkpoint(batches.pack(rows, partial(training_state.started, bins, base)))
    block_size = min(
        math.ceil(_LEARNING_RATE_PER_BLOCK / settings.learning_rate),
        settings.patience,
        _MAX_TREES_PER_BLOCK,
    )
    common_schema = (
        rows.drop(FEATURES).withColumn("margin", lit(base)).schema.toNullable()
    )
    leaf_type = ByteType() if settings.leaves <= 128 else IntegerType()

    trees: list[list[Node]] = []
    aucs: list[float] = []
    # Leaf values from the latest block, not yet added to the margins in the state.
    pending: list[list[float]] = []
    while True:
        n_trees = min(block_size, settings.max_rounds - len(trees))
        zero_bins = training_state.find_zero_bins(pending, sample)
        train_df = _build_fit_input(state, common_schema, zero_bins, pending)
        new_trees = _grow_tree_block(
            train_df, len(trees), n_trees, features, zero_bins, settings
        )
        forest = Forest([node for splits in new_trees for node in splits], features)
        assign_leaves = partial(
            training_state.placed, forest, to_arrow_type(leaf_type), pending
        )
        state = checkpoint(batches.update(state, assign_leaves))
        sample = assign_leaves(sample)
        margins, step_exprs, pending = ["margin"], [], []
        # Each tree requires a pass over the rows, so cache them without the unused features.
        with workspace.cached(
            _select_leaf_assignments(state, common_schema, n_trees, leaf_type)
        ) as leaves_df:
            for index, splits in enumerate(new_trees):
                sums = _leaf_sums(
                    leaves_df, f"leaf_{index}", " + ".join(["margin", *step_exprs])
                )
                trees.append(
                    _compute_node_values(
                        [_unbin_threshold(node, bins, features) for node in splits],
                        sums,
                        settings,
                    )
                )
                pending.append(
                    [node.leaf_value for node in trees[-1] if node.feature is None]
                )
                values_sql = ", ".join(f"{value!r}D" for value in pending[-1])
                step_exprs.append(f"array({values_sql})[leaf_{index}]")
                margins.append(f"margin_{index}")
            margin_exprs = [
                f"{prev} + {step} AS {alias}"
                for prev, step, alias in zip(margins, step_exprs, margins[1:])
            ]
            aucs += _validation_aucs(
                leaves_df.selectExpr("*", *margin_exprs), margins[1:]
            )
        best_round, last_round = (
            find_early_stopping_point(aucs, settings.patience)
            if aucs
            else (len(trees), 0)
        )
        if (
            not aucs
            or last_round - best_round >= settings.patience
            or len(trees) == settings.max_rounds
        ):
            return BoostedModel(
                [node for tree in trees[:best_round] for node in tree],
                base,
                features,
                settings,
                aucs[:last_round],
            )


def _build_fit_input(
    state: DataFrame,
    common_schema: StructType,
    zero_bins: np.ndarray,
    pending: training_state.LeafValues,
) -> DataFrame:
    """Return the training rows with updated margins and their bin indices in a ``vector`` column."""
    with_vectors = partial(
        training_state.with_vectors,
        to_arrow_type(VectorUDT.sqlType()),
        zero_bins,
        pending,
    )
    return batches.unpack(
        state, with_vectors, StructType([*common_schema]).add("vector", VectorUDT())
    )


def _select_leaf_assignments(
    state: DataFrame, common_schema: StructType, n_trees: int, leaf_type: DataType
) -> DataFrame:
    """Return the rows with their leaf indices and without their bins, coalesced into fewer partitions.

    The rows are so narrow that task startup would otherwise dominate. Their sums are exact under any partitioning.
    """
    schema = StructType([*common_schema])
    for index in range(n_trees):
        schema.add(f"leaf_{index}", leaf_type)
    n_cores = state.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(
        state.rdd.getNumPartitions() / (n_cores * _PARTITIONS_PER_LEAF_TASK)
    )
    return batches.unpack(
        state.coalesce(n_cores * tasks_per_core),
        lambda batch: batch.drop_columns("bins"),
        schema,
    )


def find_early_stopping_point(aucs: Sequence[float], patience: int) -> tuple[int, int]:
    """Return the tree count with the best AUC (earliest on ties) and the count at which the search stops."""
    best_round = 1
    for n_trees, auc in enumerate(aucs, start=1):
        if auc > aucs[best_round - 1]:
            best_round = n_trees
        if n_trees - best_round >= patience:
            return best_round, n_trees
    return best_round, len(aucs)


def _exact_sum(expr: str) -> Column:
    """Sum ``expr`` in fixed point, as high and low integer parts that ``_decode_exact_sum`` combines.

    A decimal sum would allocate for every row.
    """
    scaled = f"bigint(rint(({expr}) * {1 / _FIXED_POINT_UNIT!r}D))"
    return F.expr(
        f"struct(sum(shiftright({scaled}, {_LOW_BITS})) AS high, sum({scaled} & {2**_LOW_BITS - 1}) AS low)"
    )


def _decode_exact_sum(exact_sum: Row) -> float:
    return ((exact_sum.high << _LOW_BITS) + exact_sum.low) * _FIXED_POINT_UNIT


def _initialize_boosting(
    train_df: DataFrame, n_features: int, settings: BoostingSettings
) -> tuple[float, Bins, pa.RecordBatch]:
    """Return the log odds of the weighted default rate, the fitted bins and the tracked sample's initial state."""
    n_rows, total_weight, positive_weight = train_df.agg(
        count("*"), _exact_sum("weight"), _exact_sum(f"weight * {TARGET}")
    ).first()
    if not n_rows:
        raise ValueError("a model needs labelled applicants that are not held out")
    default_rate = min(
        max(
            _decode_exact_sum(positive_weight) / _decode_exact_sum(total_weight),
            _MIN_PROBABILITY,
        ),
        1 - _MIN_PROBABILITY,
    )
    if n_rows > settings.bin_sample_rows:
        hash_bucket = pmod(xxhash64(APPLICANT_ID), lit(n_rows))
        sampled_df = train_df.where(hash_bucket < settings.bin_sample_rows)
        train_df = sampled_df.orderBy(hash_bucket, APPLICANT_ID).limit(
            settings.bin_sample_rows
        )
    sample = train_df.select(col("weight").cast("double"), FEATURES).toArrow()
    values = to_numpy(sample[FEATURES].combine_chunks(), n_features)
    base = math.log(default_rate / (1 - default_rate))
    bins = Bins.fit(values, settings.bins)
    subsample = slice(None, None, math.ceil(len(values) / _TRACKED_SAMPLE_ROWS))
    tracked_sample = pa.record_batch(
        {
            "weight": sample["weight"].to_numpy()[subsample],
            FEATURES: to_arrow(values[subsample]),
        }
    )
    return base, bins, training_state.started(bins, base, tracked_sample)


def _grow_tree_block(
    train_df: DataFrame,
    n_existing_trees: int,
    n_trees: int,
    features: Sequence[str],
    zero_bins: np.ndarray,
    settings: BoostingSettings,
) -> list[list[Node]]:
    """Find the splits for the next block of trees. Each threshold is the highest bin index that goes left.

    Hessian-weighted least squares on the Newton steps gives the second-order split gain of the log loss.
    """
    estimator = GBTRegressor(
        featuresCol="vector",
        labelCol="step",
        weightCol="curvature",
        maxIter=n_trees,
        stepSize=settings.learning_rate,
        maxDepth=int(math.log2(settings.leaves)),
        minInstancesPerNode=settings.min_rows_per_leaf,
        subsamplingRate=settings.row_sample,
        featureSubsetStrategy=str(float(settings.column_sample)),
        maxBins=max(settings.bins + 2, _MIN_MLLIB_BINS),
        seed=settings.seed + n_existing_trees,
    )
    steps_df = train_df.selectExpr(
        "vector",
        "1 / (1 + exp(-margin)) AS q",
        f"greatest(q * (1 - q), {_MIN_PROBABILITY}D) AS variance",
        f"({TARGET} - q) / variance AS step",
        "weight * variance AS curvature",
    )
    with checked_once(
        steps_df.drop("q", "variance"), "step", "curvature", "vector"
    ) as validated_df:
        gbt_model = estimator.fit(validated_df)
    numbered_trees = enumerate(gbt_model.trees, start=n_existing_trees + 1)
    return [
        list(
            _extract_splits(
                tree._java_obj.rootNode(), Node(tree_id, 1), features, zero_bins
            )
        )
        for tree_id, tree in numbered_trees
    ]


def _extract_splits(
    java_node: JavaObject, node: Node, features: Sequence[str], zero_bins: np.ndarray
) -> Iterator[Node]:
    """Yield the nodes of an MLlib subtree in preorder. Uses Py4J because PySpark doesn't wrap tree nodes."""
    if java_node.getClass().getSimpleName() == "LeafNode":
        yield node
        return
    split = java_node.split()
    feature_index = split.featureIndex()
    feature = features[feature_index]
    last_left_bin = int(split.threshold() + int(zero_bins[feature_index]))
    left_subtree = list(
        _extract_splits(
            java_node.leftChild(),
            node._replace(node=node.node + 1),
            features,
            zero_bins,
        )
    )
    right_child = node._replace(node=node.node + 1 + len(left_subtree))
    yield node._replace(
        feature=feature,
        threshold=last_left_bin,
        left_node=node.node + 1,
        right_node=right_child.node,
    )
    yield from left_subtree
    yield from _extract_splits(java_node.rightChild(), right_child, features, zero_bins)


def _unbin_threshold(node: Node, bins: Bins, features: Sequence[str]) -> Node:
    """Convert the node's threshold from a bin index to a raw feature value."""
    if node.feature is None:
        return node
    return node._replace(
        threshold=float(
            bins.upper_edges[features.index(node.feature)][node.threshold - 1]
        )
    )


def _leaf_sums(
    state: DataFrame, leaf: str, margin: str
) -> dict[int, tuple[int, float, float]]:
    """Aggregate the training row count, gradient and Hessian by ``leaf``, at the SQL expression ``margin``."""
    train_df = state.where("NOT held_out").selectExpr(
        leaf, TARGET, "weight", f"1 / (1 + exp(-({margin}))) AS q"
    )
    sums_df = train_df.groupBy(leaf).agg(
        count("*"),
        _exact_sum(f"weight * (q - {TARGET})"),
        _exact_sum("weight * q * (1 - q)"),
    )
    return {
        leaf_index: (n_rows, _decode_exact_sum(grad), _decode_exact_sum(hess))
        for leaf_index, n_rows, grad, hess in sums_df.collect()
    }


def _compute_node_values(
    splits: list[Node],
    leaf_sums: dict[int, tuple[int, float, float]],
    settings: BoostingSettings,
) -> list[Node]:
    """Compute each node's row count, gradient and Hessian, and each leaf's L1/L2-regularized Newton step."""
    nodes = {}
    for leaf_index, leaf in enumerate(node for node in splits if node.feature is None):
        n_rows, grad, hess = leaf_sums.get(leaf_index, (0, 0.0, 0.0))
        thresholded_grad = math.copysign(max(abs(grad) - settings.l1, 0), grad)
        value = (
            -settings.learning_rate * thresholded_grad / (hess + settings.l2)
            if hess + settings.l2
            else 0.0
        )
        nodes[leaf.node] = leaf._replace(
            n_rows=n_rows, grad=grad, hess=hess, leaf_value=value
        )
    for node in reversed(splits):
        if node.feature is not None:
            left, right = nodes[node.left_node], nodes[node.right_node]
            sums = {
                name: getattr(left, name) + getattr(right, name)
                for name in ("n_rows", "grad", "hess")
            }
            nodes[node.node] = node._replace(**sums)
    return sorted(nodes.values())


def _validation_aucs(state: DataFrame, margins: Sequence[str]) -> list[float]:
    """Return the exact holdout AUC for each margin column, or an empty list if either class is absent.

    Log odds have a known scale, so scores are range-partitioned into narrow fixed-width buckets for sorting.
    Concordant pairs are counted within each bucket and then across buckets.
    """

    def negatives_below_expr(partition_by: str, order_by: str) -> str:
        return f"sum(neg) OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING) - neg AS beaten"

    class_counts = (F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    aucs_df = (
        state.where("held_out")
        .selectExpr(
            f"double({TARGET}) AS pos",
            f"posexplode(array({', '.join(margins)})) AS (tree, score)",
        )
        .withColumn("neg", 1 - col("pos"))
        .groupBy("tree", "score")
        .agg(*class_counts, floor(col("score") * _BUCKETS_PER_UNIT).alias("slice"))
        .selectExpr("*", negatives_below_expr("tree, slice", "score"))
        .groupBy("tree", "slice")
        .agg(*class_counts, F.expr("sum(pos * (beaten + neg / 2)) AS within"))
        .selectExpr("*", negatives_below_expr("tree", "slice"))
        .groupBy("tree")
        .agg(F.expr("try_divide(sum(within + pos * beaten), sum(pos) * sum(neg))"))
    )
    return [auc for _, auc in sorted(aucs_df.collect()) if auc is not None]
