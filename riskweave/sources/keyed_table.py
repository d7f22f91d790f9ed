"""A Parquet table with exactly-once batch upserts and key lookups.

Rows are range-partitioned by the hash of one column, and a range is split when it exceeds a row
limit. A lookup reads only the ranges of its keys, and a batch writes only to the affected ranges,
so their cost scales with their own size rather than the table's.

A batch appends its rows to a range as a new part, or compacts the range if it has too many parts or
rows. It then commits a small version file that lists the active parts. Readers load the latest
version file and take each key's latest row, so a failure before the commit leaves the previous
version intact. Only one writer at a time is supported, and superseded parts are never removed.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from riskweave import filesystem, workspace
from riskweave.operators.distribution import add_bin_index
from riskweave.operators.joins import broadcast_if_small, create_local_table

MAX_PARTS = 8
ROWS_PER_RANGE_SETTING = "spark.riskweave.rowsPerKeyRange"
DEFAULT_ROWS_PER_RANGE = 1_000_000

_VERSION_FILE = re.compile(r"\d+(?:-batch-(-?\d+))?\.json")
_HASH_END = 2**62


class _HashRange(NamedTuple):
    """The hash range ``[start, end)``. ``n_rows`` includes superseded rows."""

    start: int
    end: int
    n_rows: int = 0
    folders: Sequence[str] = ()


class KeyedTable:
    """A table at ``path`` with primary key ``keys``, created from ``schema`` if it does not exist.

    ``locator`` is the column hashed to assign a row to a range, by default the first key. Its value
    must never change for a given key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        locator: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        if not self._version_files():
            if schema is None:
                raise FileNotFoundError(f"no keyed table at {path}")
            self._layout = {"schema": schema.jsonValue(), "locator": locator or keys[0]}
            self._publish(0, "", [_HashRange(0, _HASH_END)])
        self._layout = self._current()

    @classmethod
    def of(cls, df: DataFrame, path: str, key: str) -> KeyedTable:
        """Store ``df`` as a static lookup table keyed by ``key``, unless a previous run already did."""
        table = cls(df.sparkSession, path, [key], df.schema)
        table.upsert(df, batch=0)
        return table

    def applied_batches(self) -> set[int]:
        batch_ids = (_VERSION_FILE.fullmatch(name)[1] for name in self._version_files())
        return {int(batch_id) for batch_id in batch_ids if batch_id is not None}

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the locator values in ``matching``."""
        ranges = self._ranges()
        if matching is None:
            return self._latest(self._scan(ranges), ranges).drop("_version")
        lookup_df = broadcast_if_small(
            matching.select(self._layout["locator"]).distinct()
        )
        if len(ranges) > 1:
            lookup_counts = self._counts(lookup_df, ranges)
            ranges = [
                hash_range for hash_range in ranges if hash_range.start in lookup_counts
            ]
        return self._latest(
            self._scan(ranges).join(lookup_df, lookup_df.columns, "left_semi"), ranges
        ).drop("_version")

    def upsert(self, df: DataFrame, batch: int) -> bool:
        """Upsert ``df``, which must have one row per key. Return False if ``batch`` was already applied."""
        if batch in self.applied_batches():
            return False
        version = len(self._version_files())
        folder = uuid.uuid4().hex
        with workspace.scratch_scope(self._spark):
            staged_df = workspace.materialize(df.withColumn("_version", lit(version)))
            ranges, ranges_to_rewrite = self._rearranged(
                counts := self._counts(staged_df, self._ranges())
            )
            if any(hash_range.folders for hash_range in ranges_to_rewrite):
                staged_df = workspace.materialize(
                    self._newest(staged_df.unionByName(self._scan(ranges_to_rewrite)))
                )
            if ranges_to_rewrite:
                counts = self._counts(staged_df, ranges)
            partitioned_df = self._located(staged_df, ranges).repartition("_start")
            partitioned_df.write.partitionBy("_start").parquet(
                f"{self._path}/data/{folder}"
            )
        for index, hash_range in enumerate(ranges):
            if hash_range.start in counts:
                ranges[index] = hash_range._replace(
                    n_rows=hash_range.n_rows + counts[hash_range.start],
                    folders=[*hash_range.folders, folder],
                )
        self._publish(version, f"-batch-{batch}", ranges)
        return True

    def _rearranged(
        self, incoming_counts: dict[int, int]
    ) -> tuple[list[_HashRange], list[_HashRange]]:
        """Return the ranges for the next version, and the current ranges to split or compact."""
        max_rows = int(
            self._spark.conf.get(ROWS_PER_RANGE_SETTING, str(DEFAULT_ROWS_PER_RANGE))
        )
        ranges, ranges_to_rewrite = [], []
        for hash_range in self._ranges():
            n_rows = hash_range.n_rows + incoming_counts.get(hash_range.start, 0)
            if hash_range.start not in incoming_counts or (
                n_rows <= max_rows and len(hash_range.folders) < MAX_PARTS
            ):
                ranges.append(hash_range)
                continue
            n_splits = math.ceil(2 * n_rows / max_rows) if n_rows > max_rows else 1
            bounds = sorted(
                {
                    hash_range.start
                    + (hash_range.end - hash_range.start) * i // n_splits
                    for i in range(n_splits + 1)
                }
            )
            ranges += map(_HashRange, bounds, bounds[1:])
            ranges_to_rewrite.append(hash_range)
        return ranges, ranges_to_rewrite

    def _located(self, df: DataFrame, ranges: Sequence[_HashRange]) -> DataFrame:
        """Add each row's range ``_start``. The locator is hashed as a string so all integer types agree."""
        starts_sql = f"from_json('{json.dumps([hash_range.start for hash_range in ranges])}', 'array<bigint>')"
        locator = col(self._layout["locator"]).cast("string")
        hashed_df = df.withColumn("_hash", shiftrightunsigned(xxhash64(locator), 2))
        binned_df = add_bin_index(
            hashed_df,
            "_hash",
            lambda index: f"get({starts_sql}, {index})",
            len(ranges) - 1,
            "_start",
        )
        return binned_df.withColumn("_start", expr(f"{starts_sql}[_start]")).drop(
            "_hash"
        )

    def _counts(self, df: DataFrame, ranges: Sequence[_HashRange]) -> dict[int, int]:
        return dict(self._located(df, ranges).groupBy("_start").count().collect())

    def _scan(self, ranges: Sequence[_HashRange]) -> DataFrame:
        schema = StructType.fromJson(self._layout["schema"]).add("_version", "integer")
        paths = [
            f"{self._path}/data/{folder}/_start={hash_range.start}"
            for hash_range in ranges
            for folder in hash_range.folders
        ]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_table(self._spark, [], schema)
        )

    def _latest(self, df: DataFrame, ranges: Sequence[_HashRange]) -> DataFrame:
        projected_df = df.select(
            *StructType.fromJson(self._layout["schema"]).names, "_version"
        )
        return (
            self._newest(projected_df)
            if any(len(hash_range.folders) > 1 for hash_range in ranges)
            else projected_df
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self._keys).orderBy(desc("_version"))
        return (
            df.withColumn("_age", row_number().over(newest_first))
            .where("_age = 1")
            .drop("_age")
        )

    def _version_files(self) -> list[str]:
        children = filesystem.list_child_names(self._spark, f"{self._path}/versions")
        return [name for name in children if _VERSION_FILE.fullmatch(name)]

    def _current(self) -> dict:
        return filesystem.read_json(
            self._spark, f"{self._path}/versions/{self._version_files()[-1]}"
        )

    def _ranges(self) -> list[_HashRange]:
        return [_HashRange(*fields) for fields in self._current()["ranges"]]

    def _publish(self, version: int, suffix: str, ranges: Sequence[_HashRange]) -> None:
        path = f"{self._path}/versions/{version:010d}{suffix}.json"
        filesystem.publish_json(self._spark, path, {**self._layout, "ranges": ranges})
