"""Join and union helpers, plus the size checks that guard every broadcast and collect."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from riskweave import workspace
from riskweave.functions.names import quoted

BROADCAST_LIMIT_SETTING = "spark.riskweave.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024
FIELD_BYTES = 8


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a lookup table and mark it for broadcast if its in-memory size is within the limit.

    Larger tables use a sort-merge join, where adaptive query execution handles skewed keys.
    """
    observation = Observation()
    size_expr = expr(f"coalesce(sum({_row_size_sql(df.schema)}), 0) AS bytes")
    materialized_df = workspace.materialize(df.observe(observation, size_expr))
    limit_bytes = _get_broadcast_limit(df.sparkSession)
    # Without the merge hint, Spark would decide whether to broadcast from the compressed file size.
    return (
        broadcast(materialized_df)
        if observation.get["bytes"] <= limit_bytes
        else materialized_df.hint("merge")
    )


def prefilter_by_join_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose numeric ``key`` may be in ``keys_df``. Follow with an exact join to drop false positives.

    The keys are hashed into a Bloom-style bitmap that fits the broadcast limit at any cardinality. ``df`` is
    never shuffled, so a downstream aggregation still combines a hot key's rows map-side, in the same order.
    """
    n_words = max(_get_broadcast_limit(df.sparkSession) // (3 * FIELD_BYTES), 1)
    # Cast to double so keys that match in a join get the same hash regardless of type.
    hash_sql = f"xxhash64(try_cast({quoted(key)} AS DOUBLE))"
    word_index_sql = f"pmod(shiftright({hash_sql}, 6), {n_words})"
    bitmask_sql = f"shiftleft(1L, int({hash_sql} & 63))"
    bitmap_df = keys_df.groupBy(expr(f"{word_index_sql} AS _word")).agg(
        expr(f"bit_or({bitmask_sql}) AS _bits")
    )
    return df.join(
        broadcast(bitmap_df),
        expr(f"_word = {word_index_sql} AND (_bits & {bitmask_sql}) != 0"),
        "left_semi",
    )


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def _row_size_sql(schema: StructType) -> str:
    """Build SQL that estimates a row's in-memory size in bytes."""
    size_exprs = [f"{FIELD_BYTES * (len(schema) + 1)}L"]
    for field in schema:
        column = quoted(field.name)
        data_type = field.dataType
        if isinstance(data_type, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({column}), 0)")
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            size_exprs.append(f"coalesce({FIELD_BYTES}L * array_size({column}), 0)")
        elif isinstance(data_type, (ArrayType, MapType, StructType)):
            size_exprs.append(f"coalesce(octet_length(to_json({column})), 0)")
    return " + ".join(size_exprs)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``ValueError`` instead of truncating if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return rows


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a local relation from a few Python rows, so scanning it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def join_groups(
    left_df: DataFrame,
    right_df: DataFrame,
    by: Sequence[str],
    how: str = "inner",
    extra_condition: Column | None = None,
) -> DataFrame:
    """Join on null-safe equality of the group columns ``by``, plus ``extra_condition`` if given."""
    key_aliases = {column: f"_other_{column}" for column in by}
    key_conditions = (
        col(column).eqNullSafe(col(alias)) for column, alias in key_aliases.items()
    )
    condition = reduce(
        operator.and_,
        key_conditions,
        lit(True) if extra_condition is None else extra_condition,
    )
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_blocks(
    entities_df: DataFrame, blocks: Iterable[DataFrame], key: str
) -> DataFrame:
    """Left join feature blocks with one row per key. Unmatched entities get nulls, even for counts.

    Each block is already partitioned by ``key`` from its aggregation, so only ``entities_df`` is
    shuffled, and hot keys have been reduced to one row before the join.
    """
    return reduce(
        lambda joined_df, block_df: joined_df.join(block_df, key, "left"),
        blocks,
        entities_df,
    )
