"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, and never increases the edge count. The number of steps is
logarithmic in the component size. To avoid skew, neighbourhoods are never collected in one partition:
a high-degree node's minimum is pre-aggregated, and its edges are salted in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskweave.llm import frames


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where ``root`` is the smallest node in its component.

    ``edges`` must be a materialised table of two integer columns. The result has the same form,
    so it can be extended with more edges.
    """
    pairs = edges.toDF("a", "b").where("a != b")
    n_edges = edges.count()
    stars = frames.store_rows(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct(),
        n_edges,
    )
    while not _is_star_forest(stars):
        bidirectional_edges = stars.selectExpr(
            "stack(2, node, root, root, node) AS (node, root)"
        )
        # Large-star: connect each node's larger neighbours to the smallest node in its neighbourhood.
        large_star = _with_min_root(bidirectional_edges).where("root > node")
        large_star = frames.store_rows(
            large_star.selectExpr("root AS node", "least(node, smallest) AS root"),
            n_edges,
        )
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        small_star = _with_min_root(large_star).selectExpr(
            "IF(root = smallest, node, root) AS node", "smallest AS root"
        )
        stars = frames.store_rows(small_star.distinct(), n_edges)
    return stars


def _with_min_root(edges: DataFrame) -> DataFrame:
    return frames.with_group_aggregates(
        edges, ["node"], "root", smallest=("min", "root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(points) AND count(*) > 1 AS loose"))
        .where("loose")
        .count()
        == 0
    )
