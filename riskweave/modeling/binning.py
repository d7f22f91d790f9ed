"""Discretize features into compact bin indices, with a dedicated bin for missing values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from riskweave.executors import ship_package_to_executors
from riskweave.operators.matrix import FEATURES

# Split threshold that sends only missing values left, as it is below every finite float32 value.
LOWER_BOUND_SENTINEL = -1e40


def to_numpy(features: pa.Array, n_features: int) -> np.ndarray:
    """Convert packed features to a matrix, with NaN for missing values."""
    return (
        features.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(features), n_features)
    )


def to_arrow(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


@dataclass(frozen=True)
class Bins:
    """Upper bin edges for each feature. The first bin is reserved for missing values.

    Bin indices are 1-based because MLlib only estimates the frequency of 0 and would miss it if rare.
    """

    upper_edges: Sequence[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, n_bins: int) -> Bins:
        """Fit up to ``n_bins`` roughly equal-frequency bins to the non-missing values of each column."""
        return cls(
            [_upper_edges(column[~np.isnan(column)], n_bins) for column in sample.T]
        )

    def numbers(self, values: np.ndarray) -> np.ndarray:
        """Return the bin index of each value, as int8 if the number of bins allows."""
        bins = np.ones(values.T.shape, self._dtype)
        for column, bin_indices, edges in zip(values.T, bins, self.upper_edges):
            # Vectorized comparison is faster than a per-value search. NaN never exceeds an edge.
            bin_indices += (column.astype(float) > edges[:, None]).sum(
                axis=0, dtype=bins.dtype
            )
        return bins.T

    def transform(self, packed_df: DataFrame, output_col: str) -> DataFrame:
        """Replace the packed features with an array of bin indices in ``output_col``."""
        sql_type = "tinyint" if self._dtype is np.int8 else "smallint"

        def bin_features(features: pa.Array) -> pa.Array:
            return to_arrow(self.numbers(to_numpy(features, len(self.upper_edges))))

        ship_package_to_executors(packed_df.sparkSession)
        return packed_df.withColumn(
            output_col, arrow_udf(bin_features, f"array<{sql_type}>")(FEATURES)
        ).drop(FEATURES)

    @property
    def _dtype(self) -> type[np.integer]:
        return (
            np.int8
            if max(map(len, self.upper_edges)) < np.iinfo(np.int8).max
            else np.int16
        )


def _upper_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute bin edges as midpoints between values, so last-digit rounding cannot change a value's bin."""
    distinct, counts = np.unique(values.astype(float), return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) > n_bins:
        # Cap the counts so that a frequent value takes up only one bin.
        cumulative_counts = np.cumsum(np.minimum(counts, len(values) / n_bins))
        edge_indices = cumulative_counts.searchsorted(
            cumulative_counts[-1] * np.arange(1, n_bins) / n_bins
        )
        midpoints = np.unique(midpoints.take(edge_indices, mode="clip"))
    return np.append(LOWER_BOUND_SENTINEL, midpoints)
