"""DataFrames stored as one binary value per Arrow batch, for loops that repeatedly checkpoint and read them.

Checkpointing serializes row by row, and Arrow conversion works value by value. A packed batch goes
through both as a single value. Partitioning and row order are preserved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskweave.executors import ship_package_to_executors

BatchTransform = Callable[[pa.RecordBatch], pa.RecordBatch]

_PACKED_SCHEMA = "batch binary"
# Small batches also limit the size of the intermediate arrays derived from them.
_BATCH_BYTES = 1 << 20


def pack(df: DataFrame, transform: BatchTransform) -> DataFrame:
    """Apply ``transform`` to each Arrow batch and serialize the results as non-empty packed batches."""
    ship_package_to_executors(df.sparkSession)
    return df.mapInArrow(
        lambda batches: _serialise_batches(_slice_batches(map(transform, batches))),
        _PACKED_SCHEMA,
    )


def update(packed_df: DataFrame, transform: BatchTransform) -> DataFrame:
    """Apply ``transform`` to each packed batch and serialize the result again."""
    return packed_df.mapInArrow(
        lambda batches: _serialise_batches(
            map(transform, _deserialise_batches(batches))
        ),
        _PACKED_SCHEMA,
    )


def unpack(
    packed_df: DataFrame, transform: BatchTransform, schema: StructType | str
) -> DataFrame:
    """Apply ``transform`` to each packed batch and return a regular DataFrame with ``schema``."""
    return packed_df.mapInArrow(
        lambda batches: map(transform, _deserialise_batches(batches)), schema
    )


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        rows_per_slice = max(1, len(batch) * _BATCH_BYTES // batch.nbytes)
        yield from (
            batch.slice(start, rows_per_slice)
            for start in range(0, len(batch), rows_per_slice)
        )


def _serialise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stream = pa.BufferOutputStream()
        with pa.ipc.new_stream(stream, batch.schema) as writer:
            writer.write_batch(batch)
        yield pa.record_batch(
            {"batch": pa.array([stream.getvalue().to_pybytes()], pa.binary())}
        )


def _deserialise_batches(
    packed_batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for packed_batch in packed_batches:
        for payload in packed_batch["batch"]:
            yield from pa.ipc.open_stream(payload.as_buffer())
