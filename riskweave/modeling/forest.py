"""Node-table representation of fitted trees, with vectorized batch prediction."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

NODE_SCHEMA = (
    "tree int, node int, feature string, threshold double, left_node int, right_node int,"
    " n_rows bigint, grad double, hess double, leaf_value double"
)


class Node(NamedTuple):
    """A split or leaf node. At a split, a row goes left if its feature is missing or at most the threshold.

    Tree and node IDs are 1-based, with nodes numbered in preorder. ``n_rows`` counts the training rows
    that reach the node; ``grad`` and ``hess`` sum the gradients and Hessians of their weighted loss.
    """

    tree: int
    node: int
    feature: str | None = None
    threshold: float | None = None
    left_node: int | None = None
    right_node: int | None = None
    n_rows: int = 0
    grad: float = 0.0
    hess: float = 0.0
    leaf_value: float | None = None


class Forest:
    """Array-backed tree ensemble. ``nodes`` must be sorted by tree and node; ``features`` names the input columns."""

    def __init__(self, nodes: Sequence[Node], features: Sequence[str]):
        feature_indices = {name: index for index, name in enumerate(features)}
        self._roots = [index for index, node in enumerate(nodes) if node.node == 1]
        self._column = np.array(
            [feature_indices.get(node.feature, -1) for node in nodes]
        )
        self._threshold = np.array([node.threshold for node in nodes], float)
        # A node's value is the mean of its leaf values, weighted by training row count.
        self._value = np.array([node.leaf_value for node in nodes], float)
        self._children = np.zeros((len(nodes), 2), np.int64)
        for index, node in reversed(list(enumerate(nodes))):
            if node.feature is not None:
                children = self._children[index] = [
                    index - node.node + n for n in (node.left_node, node.right_node)
                ]
                self._value[index] = sum(
                    nodes[n].n_rows * self._value[n] for n in children
                ) / max(node.n_rows, 1)

    @property
    def mean_log_odds(self) -> float:
        """The sum of the tree outputs, averaged over the training rows."""
        return float(self._value[self._roots].sum())

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of the tree outputs for each row, excluding the base log odds."""
        columns = np.ascontiguousarray(values.T)
        total = np.zeros(len(values))
        for root in self._roots:
            total += self._value.take(self._leaves(root, columns))
        return total

    def leaf_numbers(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's leaf index, one array per tree. Leaf indices are 0-based, in preorder."""
        for root, end in pairwise([*self._roots, len(self._column)]):
            leaf_indices = np.cumsum(self._column[root:end] < 0) - 1
            yield np.full(
                len(values), leaf_indices.take(self._leaves(root, values.T) - root)
            )

    def changed_log_odds(
        self, values: np.ndarray, scenarios: Sequence[Mapping[int, float | None]]
    ) -> np.ndarray:
        """Return the sum of the tree outputs for each row under each scenario's feature overrides.

        Only the trees that split on an overridden feature are re-evaluated.
        """
        columns = np.ascontiguousarray(values.T)
        totals = np.zeros((len(scenarios), len(values)))
        scenario_inputs = [
            [
                np.float32(overrides[index]) if index in overrides else column
                for index, column in enumerate(columns)
            ]
            for overrides in scenarios
        ]
        for root, end in pairwise([*self._roots, len(self._column)]):
            split_features = set(self._column[root:end].tolist())
            baseline = self._value.take(self._leaves(root, columns))
            for total, overrides, inputs in zip(totals, scenarios, scenario_inputs):
                total += (
                    baseline
                    if split_features.isdisjoint(overrides)
                    else self._value.take(self._leaves(root, inputs))
                )
        return totals.T

    def contributions(self, values: np.ndarray) -> np.ndarray:
        """Sum the changes in node value along each row's decision paths, grouped by split feature."""
        contributions = np.zeros(values.shape)
        for root in self._roots:
            for row_indices, parents, children in self._descend(values, root):
                contributions[row_indices, self._column[parents]] += (
                    self._value[children] - self._value[parents]
                )
        return contributions

    def _leaves(self, node_index: int, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Find each row's leaf in a subtree. Comparing whole columns is much faster than per-row indexing."""
        if self._column[node_index] < 0:
            return np.int32(node_index)
        left, right = (
            self._leaves(child, columns) for child in self._children[node_index]
        )
        return left + (
            columns[self._column[node_index]] > self._threshold[node_index]
        ) * (right - left)

    def _descend(
        self, values: np.ndarray, root: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For each tree level, yield the rows not yet at a leaf, their current nodes and the children they move to."""
        row_indices = np.arange(len(values))
        nodes = np.full(len(values), root)
        while (is_internal := self._column[nodes] >= 0).any():
            row_indices = row_indices[is_internal]
            parents = nodes[is_internal]
            goes_right = (
                values[row_indices, self._column[parents]] > self._threshold[parents]
            )
            nodes = self._children[parents, goes_right.astype(np.intp)]
            yield row_indices, parents, nodes
