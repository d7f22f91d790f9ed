"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from riskweave import workspace
from riskweave.functions.names import quoted
from riskweave.operators.joins import (
    broadcast_if_small,
    join_groups,
    create_local_table,
)
from riskweave.session import SHUFFLE_PARTITIONS

# Input columns are nested in this struct to avoid name collisions with internal columns.
ROW_COLUMN = "row"
DEFAULT_SUPPORT = 0.001
ROWS_PER_TASK = 500_000


def row_struct(docs: DataFrame) -> Column:
    return struct(*map(quoted, docs.columns)).alias(ROW_COLUMN)


def content_hash(docs: DataFrame) -> Column:
    """Hash the ``ROW_COLUMN`` struct of ``docs``, giving a stable sort key across passes regardless of ids."""
    # Spark cannot hash maps or variants, so rows that contain them are hashed as JSON.
    schema_string = docs.schema.simpleString()
    return xxhash64(
        to_json(ROW_COLUMN)
        if "map<" in schema_string or "variant" in schema_string
        else ROW_COLUMN
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long, and ``text`` with nulls replaced by empty strings."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def store_rows(rows: DataFrame, at_most: int) -> DataFrame:
    """Materialize ``rows``, coalescing to avoid unnecessary tasks and small files.

    The partition count is based on the core count and ``at_most``, an upper bound on the rows processed.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return workspace.materialize(rows.coalesce(max(n_cores, at_most // ROWS_PER_TASK)))


def find_heavy_hitters(
    rows: DataFrame, key: str, *aggregates: Column, support: float = DEFAULT_SUPPORT
) -> DataFrame:
    """Return duplicate keys whose share of the rows exceeds ``support``, with ``n_rows`` and ``aggregates``.

    ``freqItems`` computes a Misra-Gries summary: each task keeps ``1 / support`` counters and
    decrements them all when none is free for a new key, and summaries are merged by the same rule.
    It has no false negatives but may have false positives, so the candidates are recounted exactly.
    There are at most ``1 / support`` candidates regardless of data size, so they are safe to broadcast.
    """
    (candidates,) = rows.freqItems([key], support).first()
    candidates = create_local_table(
        rows.sparkSession, zip(candidates), rows.select(key).schema
    )
    return (
        rows.join(broadcast(candidates), key, "left_semi")
        .groupBy(key)
        .agg(count("*").alias("n_rows"), *aggregates)
        .where(col("n_rows") > max(1, support * rows.count()))
    )


def join_hot_and_cold(
    rows: DataFrame, hot_lookup: DataFrame, cold_lookup: DataFrame, key: str
) -> DataFrame:
    """Left join on ``key``, broadcasting the small ``hot_lookup`` so that hot-key rows are never shuffled."""
    hot_rows = rows.join(broadcast(hot_lookup), key)
    cold_rows = rows.join(broadcast(hot_lookup), key, "left_anti").join(
        cold_lookup, key, "left"
    )
    return hot_rows.unionByName(cold_rows)


def skew_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join materialized ``rows`` to ``lookup``, whose ``n_rows`` column is the row count per key.

    Keys with over ``DEFAULT_SUPPORT`` of the rows are broadcast; there are fewer than a thousand of them.
    """
    lookup = broadcast_if_small(lookup)
    hot_lookup = lookup.where(col("n_rows") > DEFAULT_SUPPORT * rows.count())
    return join_hot_and_cold(rows, hot_lookup, lookup, key).drop("n_rows")


def drop_duplicate_rows(keyed_docs: DataFrame, dedup_status: DataFrame) -> DataFrame:
    """Drop duplicates and unpack ``ROW_COLUMN``. Identical rows marked ``kept`` are returned only once.

    Both inputs have ``doc_id`` and a text ``digest``, and ``dedup_status`` also has ``kept``. Only the
    keys of duplicate rows are joined to the documents, so no text is shuffled when there are few of them.
    """
    join_keys = ["doc_id", "digest"]
    duplicate_keys = broadcast_if_small(
        dedup_status.groupBy(*join_keys, "kept")
        .count()
        .where("NOT kept OR count > 1")
        .drop("count")
    )
    deduped = join_groups(keyed_docs, duplicate_keys, join_keys, "left_anti")
    repeated_kept_keys = duplicate_keys.where("kept")
    if not repeated_kept_keys.isEmpty():
        grouped = join_groups(
            keyed_docs, repeated_kept_keys, join_keys, "left_semi"
        ).groupBy(*join_keys)
        deduped = deduped.unionByName(
            grouped.agg(min_by(ROW_COLUMN, to_json(ROW_COLUMN)).alias(ROW_COLUMN))
        )
    return deduped.select(f"{ROW_COLUMN}.*")


def with_group_aggregates(
    rows: DataFrame, keys: list[str], salt_by: str, **aggregates: tuple[str, str]
) -> DataFrame:
    """Add per-group aggregates to ``rows``, like a window but without moving a whole group to one partition.

    Each aggregate is a function name (``min``, ``max`` or ``sum``) and a SQL expression. Groups are
    salted by ``salt_by``, and each non-empty salt bucket is joined to its own copy of the group totals.
    """
    n_salts = int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    salted = rows.withColumn("salt", pmod(xxhash64(salt_by), lit(n_salts)))
    partial_aggs = salted.groupBy(*keys, "salt").agg(
        *(
            expr(f"{function}({sql}) AS {name}")
            for name, (function, sql) in aggregates.items()
        )
    )
    window = Window.partitionBy(*keys)
    final_aggs = {
        name: expr(f"{function}({name})").over(window)
        for name, (function, _) in aggregates.items()
    }
    return salted.join(partial_aggs.withColumns(final_aggs), [*keys, "salt"]).drop(
        "salt"
    )
