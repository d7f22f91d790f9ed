"""Exact deduplication with heavy-hitter skew handling, using only DataFrame functions.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space.
Misra-Gries finds the hot digests, which are confirmed by an exact count and broadcast with the id to
keep, so their duplicates are resolved map-side. No remaining digest accounts for more than
``support`` of the rows, so the rest go through a regular shuffle.

Null text is treated as empty. Each duplicate group keeps its smallest ``doc_id``; a null id is kept
only if all ids in the group are null. Texts are hashed without truncation, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    sha2,
    when,
)

from riskweave import workspace
from riskweave.llm import frames
from riskweave.operators.joins import broadcast_if_small


def find_exact_duplicates(
    docs: DataFrame, support: float = frames.DEFAULT_SUPPORT
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    A row that occurs twice counts twice in ``group_size``, and both occurrences get the same ``kept`` flag.
    """
    digests, hot_groups, cold_groups = _split_duplicate_groups(docs, support)
    return _with_dedup_status(
        frames.join_hot_and_cold(digests, hot_groups, cold_groups, "digest")
    ).select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def drop_exact_duplicates(
    docs: DataFrame, support: float = frames.DEFAULT_SUPPORT
) -> DataFrame:
    """Return exactly one row of ``docs`` per distinct text, even when entire rows are duplicated."""
    digests, hot_groups, cold_groups = _split_duplicate_groups(docs, support)

    def drop_hot_duplicates(df: DataFrame) -> DataFrame:
        should_keep = col("n_rows").isNull() | col("doc_id").eqNullSafe(col("keep_id"))
        return (
            df.join(broadcast(hot_groups), "digest", "left")
            .where(should_keep)
            .select(df.columns)
        )

    keyed_docs = docs.select("doc_id", _text_digest(), frames.row_struct(docs))
    dedup_status = _with_dedup_status(
        drop_hot_duplicates(digests).join(cold_groups, "digest", "left")
    )
    return frames.drop_duplicate_rows(drop_hot_duplicates(keyed_docs), dedup_status)


def _text_digest() -> Column:
    # A single space is already normalised, so the pattern skips it.
    normalised = regexp_replace(
        frames.text_or_empty(), r"[\x09-\x0D][\x20\x09-\x0D]*| [\x20\x09-\x0D]+", " "
    )
    return sha2(normalised, 256).alias("digest")


def _split_duplicate_groups(
    docs: DataFrame, support: float
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the per-row digests, then the hot and cold duplicate groups with their size and id to keep."""
    digests = workspace.materialize(docs.select("doc_id", _text_digest()))
    keep_id = F.min("doc_id").alias("keep_id")
    hot_groups = workspace.materialize(
        frames.find_heavy_hitters(digests, "digest", keep_id, support=support)
    )
    cold_groups = (
        digests.join(broadcast(hot_groups), "digest", "left_anti")
        .groupBy("digest")
        .agg(count("*").alias("n_rows"), keep_id)
        .where("n_rows > 1")
    )
    return digests, hot_groups, broadcast_if_small(cold_groups)


def _with_dedup_status(df: DataFrame) -> DataFrame:
    """Set ``keep_id``, ``group_size`` and ``kept``, treating unmatched rows as singleton groups."""
    keep_id = when(col("n_rows").isNull(), col("doc_id")).otherwise(col("keep_id"))
    return df.withColumns(
        {
            "keep_id": keep_id,
            "group_size": coalesce("n_rows", lit(1)),
            "kept": col("doc_id").eqNullSafe(keep_id),
        }
    )
