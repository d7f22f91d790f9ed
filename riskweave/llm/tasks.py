"""Helpers for running NumPy code on executors over size-bounded Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from riskweave.executors import ship_package_to_executors

# Intermediate arrays use tens of bytes per character, so text is processed in chunks of this size.
CHUNK_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000

Batches = Iterator[pa.RecordBatch]
State = TypeVar("State")

# State cached in this worker process for the most recently executed step.
_worker_state: dict[str, Any] = {}


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size unless the session already sets it.

    Several copies of each batch are held in memory, in the Python worker and off-heap on the executor.
    """
    ship_package_to_executors(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def begin_task(step_id: str) -> None:
    """Clear state cached by a previous step and release unused Arrow memory. Runs on a worker."""
    if _worker_state.get("step") != step_id:
        _worker_state.clear()
        _worker_state["step"] = step_id
    pa.default_memory_pool().release_unused()


def get_step_state(factory: Callable[[], State]) -> State:
    """Get or create the single worker-local object, such as a cache, shared by the current step's tasks."""
    if "state" not in _worker_state:
        _worker_state["state"] = factory()
    return _worker_state["state"]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    step_id = uuid.uuid4().hex

    def process_partition(batches: Batches) -> Batches:
        begin_task(step_id)
        return func(batches)

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    n_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of consecutive rows containing about ``n_bytes`` of ``text`` each."""

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in split_into_chunks(batch["text"], n_bytes):
                yield func(batch[chunk])

    return map_batches(df, process_partition, schema)


def split_into_chunks(texts: pa.Array, n_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return non-empty slices of about ``n_bytes`` each, without splitting any individual text."""
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // n_bytes
    offsets = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return [slice(start, end) for start, end in zip(offsets, offsets[1:])]
