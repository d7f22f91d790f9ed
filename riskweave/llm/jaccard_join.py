"""Exact Jaccard similarity join on word n-grams, using size-banded tiles and bitmap signatures.

Two documents match when the Jaccard similarity of their shingle sets is at least the threshold.
Every filter below uses a conservative bound, so there are no false negatives:

1. Documents with the same set are collapsed into one *node*. Nodes with too many shingles unique
   to them cannot reach the threshold and are pruned. This removes most of a corpus.
2. With shingles sorted by ascending frequency, matching sets share a shingle in their short
   prefixes, and their sizes fall in the same or adjacent bands. Nodes that share a prefix shingle
   and a band form a *tile*. Boilerplate sorts last, so it forms no tiles.
3. Each tile is split into cells of bounded size. Within a cell, the popcount of two hashed bitmaps
   gives an upper bound on the pair's overlap.
4. The remaining candidate pairs are verified by intersecting their sorted arrays.

When computing connected components, pairs that are already connected are skipped, so the cost of
a near-duplicate cluster is roughly linear in its size rather than quadratic.

Text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than ``n``
words is a single shingle. A null or blank text has no shingles and matches nothing, not even other
null or blank texts. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from riskweave import workspace
from riskweave.llm import frames, shingles, tasks
from riskweave.llm.components import connected_components
from riskweave.operators.joins import broadcast_if_small, join_groups
from riskweave.session import SHUFFLE_PARTITIONS, settings_changed

SHINGLES_PER_BUCKET = 1_000_000
# Approximate number of sets on each side of a cell; reduced when their bitmaps are large.
SETS_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 4_000_000
# Tile members first probe the leader and about FIRST_TRIES other sets, then verify FIRST_PARTNERS candidates each.
FIRST_TRIES = 4
FIRST_PARTNERS = 16
TILE = ["leader", "band"]
PAIR = ["node", "partner"]
# Each step materializes its output, after which its shuffle files can be deleted.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, n: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, including its own. Non-null
    ids take precedence over null, and rows that share an id are each evaluated on their own text.
    """
    return _assign_components(docs, threshold, n).selectExpr(
        "doc_id", "size AS n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, n: int = 5
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate cluster."""
    status = _assign_components(docs, threshold, n).selectExpr(
        "doc_id", "text_hash AS digest", "kept"
    )
    return frames.drop_duplicate_rows(
        docs.select("doc_id", _text_hash().alias("digest"), frames.row_struct(docs)),
        status,
    )


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.75, n: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``other_id``, ``n_common`` and ``n_either`` for each matching pair of distinct sets.

    Documents with the same set are represented by their smallest id. ``doc_id`` is the smaller id of the pair.
    """

    def build_pairs(join: _JaccardJoin) -> DataFrame:
        doc_ids = join.nodes.selectExpr("node", "first.doc_id AS id")
        pairs = (
            join.all_links()
            .join(doc_ids, "node")
            .join(doc_ids.toDF("partner", "partner_id"), "partner")
        )
        return pairs.selectExpr(
            "IF(partner_id < id, partner_id, id) AS doc_id",
            "IF(partner_id < id, id, partner_id) AS other_id",
            "n_common",
            "n_either",
        )

    return _run_join(docs, threshold, n, build_pairs)


def _assign_components(docs: DataFrame, threshold: float, n: int) -> DataFrame:
    def build_assignments(join: _JaccardJoin) -> DataFrame:
        node_roots = join.nodes.join(join.components(), "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        representatives = frames.with_group_aggregates(
            node_roots, ["root"], "node", winner=("min", "first")
        )
        duplicate_groups = (
            join.distinct_sets.join(
                representatives.select("digest", "winner"), "digest", "left"
            )
            .where("n_rows > 1 OR winner != first")
            .selectExpr("digest", "n_rows", "coalesce(winner, first) AS winner")
        )
        return frames.skew_join(join.sets, duplicate_groups, "digest").selectExpr(
            "doc_id",
            "text_hash",
            "size",
            "IF(winner IS NULL, doc_id, winner.doc_id) AS component_id",
            "winner IS NULL OR (doc_id <=> winner.doc_id AND text_hash = winner.text_hash) AS kept",
        )

    return _run_join(docs, threshold, n, build_assignments)


def _run_join(
    docs: DataFrame,
    threshold: float,
    n: int,
    result_fn: Callable[[_JaccardJoin], DataFrame],
) -> DataFrame:
    """Run the join, materialize the output of ``result_fn`` and clean up the intermediate tables."""
    if not 0 < threshold <= 1 or n < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and n at least 1"
        )
    spark = docs.sparkSession
    path = workspace.new_scratch_path(spark)
    with workspace.scratch_scope(spark), settings_changed(spark, SHUFFLE_CLEANUP_CONF):
        return workspace.materialize(
            result_fn(_JaccardJoin(docs, Fraction(threshold).limit_denominator(), n)),
            path,
        )


def _text_hash() -> Column:
    return xxhash64(frames.text_or_empty())


class _JaccardJoin:
    """Holds the materialized tables of one join and runs similarity searches over them."""

    def __init__(self, docs: DataFrame, threshold: Fraction, n: int):
        self._threshold, self._n = threshold, n
        self._texts = frames.select_texts(docs).withColumn("text_hash", _text_hash())
        self.sets = workspace.materialize(
            tasks.map_chunks(
                self._texts,
                partial(shingles.describe_sets, n=n),
                "doc_id long, text_hash long, digest binary, size long",
            )
        )
        first_doc = expr(
            "min(struct(doc_id IS NULL AS nameless, doc_id, text_hash)) AS first"
        )
        by_set = self.sets.where("size > 0").groupBy("digest", "size")
        self.distinct_sets = by_set.agg(count("*").alias("n_rows"), first_doc)
        nodes = self._linkable_sets().withColumn("node", monotonically_increasing_id())
        self.nodes = frames.store_rows(nodes, self.sets.count())
        # Downstream tables have at most a few rows for each of these nodes' shingles.
        self._store = partial(
            frames.store_rows, at_most=self.nodes.agg(F.sum("size")).first()[0] or 0
        )
        self._arrays = self._store(self._spelled_out())
        self._tiles = self._store(self._tiled(self._store(self._prefixes())))

    def components(self) -> DataFrame:
        """Return the connected components of the matched nodes as ``(node, root)`` rows.

        Each tile member first probes a small sample of the tile, which connects most of any cluster.
        Members outside their tile's largest component then probe the whole tile, verifying only
        their top candidates. This repeats with a higher candidate limit until no node reaches it.
        """
        is_sampled = pmod(xxhash64("node", "leader"), col("n_members")) < FIRST_TRIES
        seed_members = self._tiles.withColumns(
            {
                "component": col("node"),
                "asks": lit(True),
                "answers": is_sampled | (col("node") == col("leader")),
                "n_asking": col("n_members"),
                "n_answering": lit(FIRST_TRIES),
            }
        )
        roots = connected_components(
            self._verified(self._candidates(seed_members, 1))
            .where("links")
            .select(PAIR)
        )
        max_partners = FIRST_PARTNERS
        while True:
            verified_pairs = self._verified(
                self._candidates(self._unsettled_tiles(roots), max_partners)
            )
            has_matches, max_rank = verified_pairs.agg(
                bool_or("links"), F.max("place")
            ).first()
            if has_matches:
                roots = connected_components(
                    roots.union(verified_pairs.where("links").select(PAIR))
                )
            if max_rank != max_partners:
                return roots
            max_partners *= FIRST_PARTNERS

    def all_links(self) -> DataFrame:
        role_exprs = (
            "true AS asks",
            "true AS answers",
            "n_members AS n_asking",
            "n_members AS n_answering",
        )
        all_members = self._tiles.selectExpr("*", "node AS component", *role_exprs)
        return self._verified(self._candidates(all_members, None)).where("links")

    def _least_overlap(self) -> Column:
        """Return the minimum number of shingles a set must share with another to match it."""
        threshold = self._threshold
        return expr(
            f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
        )

    def _linkable_sets(self) -> DataFrame:
        """Return the distinct sets that share enough shingles with the rest of the corpus to possibly match."""
        (n_shingles,) = self.sets.agg(F.sum("size")).first()
        n_partitions = int(self.sets.sparkSession.conf.get(SHUFFLE_PARTITIONS))
        n_buckets = n_partitions * math.ceil(
            (n_shingles or 1) / SHINGLES_PER_BUCKET / n_partitions
        )
        pack = partial(shingles.pack_postings, n=self._n, n_buckets=n_buckets)
        count_ddl = "sharers binary, counts binary"
        shared_counts = (
            tasks.map_batches(
                self._texts.select("text"),
                pack,
                f"bucket int, marks binary, owners binary, {count_ddl}",
            )
            .repartitionById(n_partitions, "bucket")
            .groupBy("bucket")
            .applyInArrow(
                lambda postings: shingles.count_shared(postings, n_buckets),
                f"bucket int, {count_ddl}",
            )
            .groupBy("bucket")
            .applyInArrow(shingles.total_credits, "owner long, n_shared long")
        )
        keyed = self.distinct_sets.selectExpr(
            "*", "bigint(conv(hex(substr(digest, 1, 7)), 16, 10)) AS owner"
        )
        eligible = keyed.join(shared_counts.hint("merge"), "owner").where(
            col("n_shared") >= self._least_overlap()
        )
        return eligible.select("digest", "size", "first")

    def _spelled_out(self) -> DataFrame:
        """Build each node's sorted shingle array and bitmap from the text of its first document."""
        first_docs = broadcast_if_small(
            self.nodes.select("node", "first.doc_id", "first.text_hash")
        )
        texts = (
            join_groups(self._texts, first_docs, ["doc_id", "text_hash"])
            .select("node", "text")
            .distinct()
        )
        build_arrays = partial(shingles.spell_out_sets, n=self._n)
        return tasks.map_chunks(
            texts, build_arrays, "node long, shingles array<long>, bitmap binary"
        )

    def _prefixes(self) -> DataFrame:
        """Return each node's shared prefix shingles for prefix filtering.

        ``room`` counts the node's shingles from this one onward in ascending frequency order. It is
        an upper bound on the overlap of any pair whose first common shingle is this one.
        """
        postings = self._arrays.selectExpr(
            "node", "size(shingles) AS size", "explode(shingles) AS shingle"
        )
        shared_shingles = postings.groupBy("shingle").count().where("count > 1")
        rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
        return (
            postings.join(shared_shingles, "shingle")
            .groupBy("node", "size")
            .agg(rarest_first.alias("ordered"), count("*").alias("n_shared"))
            .withColumn(
                "n_prefix",
                greatest(col("n_shared") - self._least_overlap() + 1, lit(0)),
            )
            .selectExpr(
                "node",
                "size",
                "n_shared",
                "posexplode(slice(ordered, 1, int(n_prefix))) AS (place, shingle)",
            )
            .selectExpr(
                "shingle",
                "node",
                "size",
                "n_shared - place AS room",
                "1 - n_shared / size AS oddness",
            )
        )

    def _tiled(self, prefixes: DataFrame) -> DataFrame:
        """Assign nodes to tiles. Each set is placed in its own size band and replicated to the band below.

        Near duplicates co-occur under dozens of shingles, so all shingles with the same ``leader``
        (the set with the highest fraction of shared shingles) are merged into one tile keyed by it.
        """
        band_width = math.log(1.01 / self._threshold)
        banded = prefixes.selectExpr("*", "explode(array(0, 1)) AS guest").selectExpr(
            "*", f"floor(ln(size) / {band_width}D) - guest AS band"
        )
        leader = F.min(struct("oddness", "node"))["node"].alias("leader")
        has_candidates = expr("count(*) > 1 AND min(guest) = 0 AS useful")
        leaders = (
            banded.groupBy("shingle", "band")
            .agg(leader, has_candidates)
            .where("useful")
        )
        with_leaders = banded.join(leaders, ["shingle", "band"])
        members = with_leaders.groupBy(*TILE, "node", "size").agg(
            F.max("room").alias("room")
        )
        block_capacity = SHINGLES_PER_BLOCK / exp(col("band") * band_width)
        block_size = greatest(lit(1), least(lit(SETS_PER_BLOCK), block_capacity))
        with_block_size = self._store(members.withColumn("block_size", block_size))
        return frames.with_group_aggregates(
            with_block_size, TILE, "node", n_members=("sum", "1")
        )

    def _unsettled_tiles(self, roots: DataFrame) -> DataFrame:
        """Return the members of multi-component tiles, marking those outside the largest component as probes."""
        members = self._tiles.join(roots, "node", "left").withColumn(
            "component", coalesce("root", "node")
        )
        largest_components = (
            members.groupBy(*TILE, "component")
            .count()
            .groupBy(*TILE)
            .agg(
                F.max(struct("count", "component")).alias("largest"),
                count("*").alias("n_components"),
            )
            .where("n_components > 1")
        )
        return members.join(
            broadcast_if_small(self._store(largest_components)), TILE
        ).selectExpr(
            "*",
            "component != largest.component AS asks",
            "true AS answers",
            "n_members - largest.count AS n_asking",
            "n_members AS n_answering",
        )

    def _candidates(self, members: DataFrame, partners: int | None) -> DataFrame:
        """Return each probe node's top ``partners`` candidates by bitmap bound, ranked from 1 in ``place``.

        A tile's probe side (``asks``) is hash-partitioned into row blocks and its build side
        (``answers``) into column blocks. Each cell compares one row block with one column block.
        """
        grid = (
            members.where("asks OR answers")
            .join(self._arrays.select("node", "bitmap"), "node")
            .selectExpr(
                "*",
                "ceil(n_asking / block_size) AS n_across",
                "ceil(n_answering / block_size) AS n_down",
            )
        )
        cell_assignments_sql = """concat(
            IF(asks, transform(sequence(0, n_down - 1), down -> named_struct(
                'across', pmod(xxhash64(node), n_across), 'down', down, 'asks', true)), array()),
            IF(answers, transform(sequence(0, n_across - 1), across -> named_struct(
                'across', across, 'down', pmod(xxhash64(node), n_down), 'asks', false)), array()))"""
        cells = (
            grid.withColumn("seat", explode(expr(cell_assignments_sql)))
            .groupBy(*TILE, "seat.across", "seat.down")
            .agg(
                collect_list(
                    struct("node", "component", "size", "room", "seat.asks", "bitmap")
                ).alias("members")
            )
        )
        compute_bounds = partial(
            shingles.bound_overlaps, threshold=self._threshold, partners=partners
        )
        pairs = tasks.map_batches(
            cells.select("members"),
            compute_bounds,
            "node long, partner long, bound double",
        )
        if partners is None:
            return pairs.withColumn("place", lit(0))
        rank = row_number().over(
            Window.partitionBy("node").orderBy(desc("bound"), "partner")
        )
        distinct_pairs = (
            pairs.repartition("node")
            .groupBy("node", "partner")
            .agg(F.min("bound").alias("bound"))
        )
        return distinct_pairs.withColumn("place", rank).where(col("place") <= partners)

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Materialize each pair's exact overlap and whether it meets the threshold (``links``).

        The partner join runs while the pair rows are still narrow, so that a partition skewed by
        a hot partner can be split.
        """
        arrays = self._arrays.select("node", "shingles")
        pairs = candidates.groupBy(least(*PAIR), greatest(*PAIR)).agg(
            F.min("node").alias("node"),
            F.max("partner").alias("partner"),
            F.max("place").alias("place"),
        )
        with_arrays = pairs.join(
            arrays.toDF("partner", "partner_shingles"), "partner"
        ).join(arrays, "node")
        overlaps = tasks.map_batches(
            with_arrays.select(*PAIR, "place", "shingles", "partner_shingles"),
            shingles.intersect,
            "node long, partner long, place int, n_common long, n_either long",
        )
        is_match = (
            col("n_common") * self._threshold.denominator
            >= col("n_either") * self._threshold.numerator
        )
        return self._store(overlaps.withColumn("links", is_match))
