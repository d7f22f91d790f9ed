"""Intermediate tables and default output directories in the cluster's shared directory.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. These tables survive
executor loss, and later scans benefit from column pruning, filter pushdown and size statistics.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from riskweave import filesystem
from riskweave.functions.names import quoted

logger = logging.getLogger(__name__)

Checkpointer = Callable[[DataFrame], DataFrame]

_scratch_roots: dict[str, str] = {}
_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskweave-"))
    return sc.getCheckpointDir()


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for this run under the shared directory."""
    job_dir = (
        output_dir or f"{get_shared_dir(spark)}/riskweave/{job_name}-{uuid.uuid4().hex}"
    )
    logger.info("%s writes to %s", job_name, job_dir)
    return job_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up with the current ``scratch_scope``, or else the application."""
    return f"{_scope_dir.get() or get_application_dir(spark)}/{uuid.uuid4().hex}"


def get_application_dir(spark: SparkSession) -> str:
    """Return this application's shared scratch directory, which is deleted when the application ends."""
    shared_dir = get_shared_dir(spark)
    if shared_dir not in _scratch_roots:
        _scratch_roots[shared_dir] = filesystem.make_temp_folder(
            spark, shared_dir, "riskweave-scratch"
        )
    return _scratch_roots[shared_dir]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every scratch table created within the context.

    To keep a result beyond the scope, write it to a ``new_scratch_path`` obtained before entering.
    """
    with filesystem.staging_folder(spark, get_application_dir(spark)) as scratch_dir:
        token = _scope_dir.set(scratch_dir)
        try:
            yield
        finally:
            _scope_dir.reset(token)


def publish_table(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Publish ``frame`` as the Parquet table at ``path``, and return a scan of that table."""
    with filesystem.publishing(frame.sparkSession, path) as staging_path:
        frame.write.parquet(staging_path, partitionBy=partition_by)
    published_df = _scan(frame, path)
    # Spark reads a partition column back last, so restore the original column order.
    return (
        published_df.selectExpr(*map(quoted, frame.columns))
        if partition_by
        else published_df
    )


def materialize(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``frame`` to ``path`` or a ``new_scratch_path`` and read it back, to avoid recomputing it."""
    path = path or new_scratch_path(frame.sparkSession)
    frame.write.parquet(path, compression="zstd")
    return _scan(frame, path)


def _scan(source_df: DataFrame, path: str) -> DataFrame:
    return source_df.sparkSession.read.schema(source_df.schema).parquet(path)


@contextmanager
def cached(
    frame: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``frame`` within the context and unpersist it on exit."""
    frame.persist(level)
    try:
        yield frame
    finally:
        frame.unpersist()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame``. Unlike ``materialize``, this preserves partitioning and row order exactly."""
    spark = frame.sparkSession
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return frame.checkpoint()


@contextmanager
def rolling_checkpoint() -> Iterator[Checkpointer]:
    """Yield a ``checkpoint`` function for loops that keeps only the latest checkpoint and deletes it on exit.

    Spark itself would retain every checkpoint until garbage collection, and by default indefinitely.
    """
    cleanup_stack = ExitStack()

    def replace_checkpoint(frame: DataFrame) -> DataFrame:
        checkpointed_df = checkpoint(frame)
        cleanup_stack.close()
        checkpoint_path = (
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        fs, hadoop_path = filesystem.resolve_path(frame.sparkSession, checkpoint_path)
        cleanup_stack.callback(fs.delete, hadoop_path, True)
        return checkpointed_df

    with cleanup_stack:
        yield replace_checkpoint
