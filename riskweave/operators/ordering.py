"""Exact ranks and running totals within groups of any size.

A window over an entire group sorts it in a single task. To avoid that, the sort order is split into
ranges of roughly equal size. Each range is aggregated without shuffling its rows, those totals give
each range its starting offset, and the window is then partitioned by range. The range boundaries
affect only load balancing, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, lit, to_json
from pyspark.sql.types import ArrayType

from riskweave.functions.names import quoted
from riskweave.operators.joins import broadcast_if_small, join_groups
from riskweave.session import SHUFFLE_PARTITIONS

RANGE = "_range"
# Keep ranges small and, if there are enough rows, numerous enough to use every shuffle partition.
MAX_RANGES = 65_536
RANGES_PER_PARTITION = 4
MAX_ROWS_PER_RANGE = 2_000_000
MIN_ROWS_SETTING = "spark.riskweave.minRowsPerRange"
DEFAULT_MIN_ROWS_PER_RANGE = 1024
SAMPLES_PER_RANGE = 32


@dataclass(frozen=True)
class OrderedRanges:
    """Rows with a ``RANGE`` column that is non-decreasing within each group when sorted by the SQL ``order``."""

    rows: DataFrame
    by: Sequence[str]
    order: str

    def running_totals(
        self, count_exprs: Mapping[str, str], condition: Column | None = None
    ) -> DataFrame:
        """Add ``NAME_before``, ``NAME_through`` and ``NAME_total`` for each integer SQL expression.

        These are the exclusive running sum, the inclusive running sum and the total within each
        group. ``condition`` filters rows on these columns. It is first used to prune entire ranges
        before the shuffle, so it must be true for a range whenever it is true for any row in
        that range.
        """
        partition_cols = [*self.by, RANGE]
        offsets_df = self._range_totals(count_exprs)
        if condition is not None:
            offsets_df = offsets_df.where(condition)
        offsets_df = offsets_df.selectExpr(
            *map(quoted, partition_cols),
            *(f"{name}_before AS {name}_offset" for name in count_exprs),
            *(f"{name}_total" for name in count_exprs),
        )
        window_sql = f"OVER ({_partition_by_clause(partition_cols)} ORDER BY {self.order} ROWS UNBOUNDED PRECEDING)"
        totals_df = (
            join_groups(self.rows, broadcast_if_small(offsets_df), partition_cols)
            .selectExpr(
                "*",
                *(
                    f"{name}_offset + sum({sql}) {window_sql} AS {name}_through"
                    for name, sql in count_exprs.items()
                ),
            )
            .selectExpr(
                "*",
                *(
                    f"{name}_through - ({sql}) AS {name}_before"
                    for name, sql in count_exprs.items()
                ),
            )
            .drop(RANGE, *(f"{name}_offset" for name in count_exprs))
        )
        return totals_df if condition is None else totals_df.where(condition)

    def ranks(self, condition: Column | None = None) -> DataFrame:
        """Add 0-based (``rank_before``) and 1-based (``rank_through``) ranks, and the group size ``rank_total``."""
        return self.running_totals({"rank": "1"}, condition)

    def _range_totals(self, count_exprs: Mapping[str, str]) -> DataFrame:
        """Compute running totals on one row per group and range, limiting each window to ``MAX_RANGES`` rows."""
        window_prefix = f"{_partition_by_clause(self.by)} ORDER BY {RANGE} ROWS BETWEEN UNBOUNDED PRECEDING AND"
        return (
            self.rows.groupBy(*self.by, RANGE)
            .agg(
                *(
                    expr(f"sum({sql}) AS {name}_within")
                    for name, sql in count_exprs.items()
                )
            )
            .selectExpr(
                "*",
                *(
                    f"sum({name}_within) OVER ({window_prefix} CURRENT ROW) AS {name}_through"
                    for name in count_exprs
                ),
                *(
                    f"sum({name}_within) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS {name}_total"
                    for name in count_exprs
                ),
            )
            .selectExpr(
                "*",
                *(
                    f"{name}_through - {name}_within AS {name}_before"
                    for name in count_exprs
                ),
            )
        )


def order_by(df: DataFrame, by: Sequence[str], *sort_keys: str) -> OrderedRanges:
    """Order each group ascending by the SQL expressions ``sort_keys``, which must uniquely identify its rows.

    Range boundaries are sampled, as in ``repartitionByRange``, but are embedded in the plan as literals
    so that every pass and task retry assigns a row to the same range. ``df`` is read once per pass,
    so it should be materialized.
    """
    fields_sql = ", ".join(
        f"{sql} AS k{index}" for index, sql in enumerate([*map(quoted, by), *sort_keys])
    )
    ranged_df = df.selectExpr("*", f"struct({fields_sql}) AS _key", f"0 AS {RANGE}")
    n_rows = df.count()
    boundaries = _cuts(
        ranged_df.select("_key"), n_rows, choose_range_count(df.sparkSession, n_rows)
    )
    key_array_type = ArrayType(ranged_df.schema["_key"].dataType)
    stride = len(boundaries) + 1
    while stride > 1:
        # One binary search step: split each current range at its median.
        medians = boundaries[stride // 2 - 1 :: stride]
        median = from_json(lit(f"[{','.join(medians)}]"), key_array_type)[col(RANGE)]
        ranged_df = ranged_df.withColumn(
            RANGE, 2 * col(RANGE) + (col("_key") >= median).cast("int")
        )
        stride //= 2
    return OrderedRanges(ranged_df.drop("_key"), by, ", ".join(sort_keys))


def order_by_hash(
    df: DataFrame, by: Sequence[str], key: str, seed: int
) -> OrderedRanges:
    """Order rows pseudorandomly by a seeded hash of a unique key, independent of input order and retries.

    Hashes are uniformly distributed, so their leading bits define the ranges without sampling.
    """
    hash_sql = f"xxhash64({int(seed)}L, {quoted(key)})"
    leading_bits = expr(
        f"shiftright({hash_sql}, {65 - choose_range_count(df.sparkSession).bit_length()})"
    )
    return OrderedRanges(
        df.withColumn(RANGE, leading_bits), by, f"{hash_sql}, {quoted(key)}"
    )


def choose_range_count(spark: SparkSession, n_rows: int | None = None) -> int:
    """Return a power-of-two range count. Without ``n_rows``, base it on the shuffle partition count alone."""
    target_ranges = RANGES_PER_PARTITION * int(spark.conf.get(SHUFFLE_PARTITIONS))
    if n_rows is not None:
        min_rows_per_range = int(
            spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS_PER_RANGE))
        )
        target_ranges = max(
            min(target_ranges, n_rows / min_rows_per_range),
            n_rows / MAX_ROWS_PER_RANGE,
            1,
        )
    return 2 ** math.ceil(math.log2(min(target_ranges, MAX_RANGES)))


def _partition_by_clause(columns: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(map(quoted, columns))}" if columns else ""


def _cuts(keys_df: DataFrame, n_rows: int, n_ranges: int) -> list[str]:
    """Return ``n_ranges - 1`` JSON-encoded sort keys that split a random sample evenly, collecting only those."""
    if n_ranges == 1:
        return []
    sample_size = min(SAMPLES_PER_RANGE * n_ranges, n_rows)
    sample_df = keys_df.sample(sample_size / n_rows, seed=0).limit(2 * sample_size)
    bucketed_df = sample_df.selectExpr(
        "_key", f"ntile({n_ranges}) OVER (ORDER BY _key) AS part"
    )
    lower_bounds_df = (
        bucketed_df.groupBy("part").agg(to_json(F.min("_key"))).where("part > 1")
    )
    boundaries = [key for _, key in sorted(lower_bounds_df.collect())]
    # If the sample has fewer keys than ranges, pad with the last boundary, which creates empty ranges.
    return boundaries + boundaries[-1:] * (n_ranges - 1 - len(boundaries))
