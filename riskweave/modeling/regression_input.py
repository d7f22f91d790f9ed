"""Validate MLlib regression input once instead of on every pass.

A tree regressor scans its input three times: to count rows, find split candidates and bin features. Each
scan checks every value for NaN and infinity in an interpreted loop, which costs far more than the read.
Spark reuses cached results for equivalent query plans, so caching the rows with identical checks avoids the
repeated work. Casts and error messages must match too. A mismatch would only make the fit slower.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    lit,
    raise_error,
    unwrap_udt,
    when,
)

from riskweave import workspace


@contextmanager
def checked_once(
    rows: DataFrame, label: str, weight: str, vector: str
) -> Iterator[DataFrame]:
    """Validate and cache the three columns, then yield ``rows`` for fitting a regressor within the context."""
    cast_df = rows.withColumn(label, col(label).cast("double")).withColumn(
        weight, col(weight).cast("double")
    )
    validated_df = cast_df.select(
        _validate_label(label), _validate_weight(weight), _validate_vector(vector)
    )
    # Cache on disk: these vectors are twice the size of MLlib's own cached copy and would evict it from memory.
    with workspace.cached(validated_df, StorageLevel.DISK_ONLY):
        # Materialize eagerly, or MLlib's first-row lookup would cache one partition while the other cores sit idle.
        validated_df.count()
        yield rows


def _validate_label(col_name: str) -> Column:
    label = col(col_name).cast("double")
    return (
        when(
            label.isNull() | label.isNaN(),
            raise_error("Labels MUST NOT be Null or NaN"),
        )
        .when(
            (label == -math.inf) | (label == math.inf),
            _raise_validation_error("Labels MUST NOT be Infinity", label),
        )
        .otherwise(label)
    )


def _validate_weight(col_name: str) -> Column:
    weight = col(col_name).cast("double")
    return (
        when(
            weight.isNull() | weight.isNaN(),
            raise_error("Weights MUST NOT be Null or NaN"),
        )
        .when(
            (weight < 0) | (weight == math.inf),
            _raise_validation_error("Weights MUST NOT be Negative or Infinity", weight),
        )
        .otherwise(weight)
    )


def _validate_vector(col_name: str) -> Column:
    vector = col(col_name)
    has_non_finite = exists(
        unwrap_udt(vector).getField("values"),
        lambda x: x.isNaN() | (x == -math.inf) | (x == math.inf),
    )
    return (
        when(vector.isNull(), raise_error("Vectors MUST NOT be Null"))
        .when(
            has_non_finite,
            _raise_validation_error(
                "Vector values MUST NOT be NaN or Infinity", vector.cast("string")
            ),
        )
        .otherwise(vector)
    )


def _raise_validation_error(message: str, value: Column) -> Column:
    return raise_error(concat(lit(f"{message}, but got "), value))
