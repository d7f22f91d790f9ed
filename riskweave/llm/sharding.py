"""Stratified sharding that preserves the corpus's source distribution, using only DataFrame functions.

Rows are ranked within each source by a seeded hash. Dividing the rank by the source's row count
gives a fractional rank, and sorting the corpus by it interleaves the sources proportionally. Any
contiguous range of this order, including a shard or part of one, has the overall source distribution.

Both rankings are range-partitioned, so they tolerate arbitrarily skewed source sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, lit, shiftrightunsigned, xxhash64

from riskweave import workspace
from riskweave.functions.names import quoted, make_unique_names
from riskweave.llm import frames
from riskweave.operators.ordering import (
    RANGE,
    OrderedRanges,
    order_by_hash,
    choose_range_count,
)

PLACEMENT_COLUMNS = ("shard", "slot")


def assign_shards(
    df: DataFrame, n_shards: int, by: str = "source", seed: int = 0
) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards - 1``) and ``slot`` (consecutive zero-based position in the shard).

    Shard sizes differ by at most one row. The result depends on row content and the seed, not on
    input order or partitioning. Null is treated as its own source, duplicate rows each get a slot,
    and some shards are empty if there are fewer rows than shards. An existing ``shard`` or ``slot``
    column in ``df`` is renamed with a suffix, e.g. ``shard_1``.
    """
    packed = df.select(col(quoted(by)).alias("stratum"), frames.row_struct(df))
    hashed = packed.withColumn("content", frames.content_hash(df))
    ranked = order_by_hash(hashed, ["stratum"], "content", seed).ranks()

    # Give each source its own offset; otherwise all small sources would cluster in the middle shard.
    offset = shiftrightunsigned(xxhash64(lit(seed), "stratum"), 11) / 2.0**53
    fractional_rank = (col("rank_before") + offset) / col("rank_total")
    bucketed = ranked.select(
        "stratum",
        frames.ROW_COLUMN,
        fractional_rank.alias("fraction"),
        floor(fractional_rank * choose_range_count(df.sparkSession)).alias(RANGE),
    )
    interleaved = OrderedRanges(bucketed, [], "fraction, stratum").ranks()

    sharded = interleaved.withColumn(
        "shard", expr(f"int(rank_before * {n_shards} div rank_total)")
    )
    slot = expr(f"rank_before - (shard * rank_total + {n_shards - 1}) div {n_shards}")
    return sharded.select(f"{frames.ROW_COLUMN}.*", "shard", slot).toDF(
        *make_unique_names(df.columns, PLACEMENT_COLUMNS), *PLACEMENT_COLUMNS
    )


def write_shards(
    df: DataFrame, path: str, n_shards: int, by: str = "source", seed: int = 0
) -> DataFrame:
    """Write ``assign_shards`` output as Parquet partitioned by ``shard``, each file sorted by ``slot``, and read it back."""
    sharded = assign_shards(df, n_shards, by, seed)
    return workspace.publish_table(
        sharded.sortWithinPartitions(*PLACEMENT_COLUMNS), path, partition_by="shard"
    )
