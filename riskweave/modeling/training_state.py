"""Per-batch updates to the boosting state between blocks of trees.

A batch holds each row's ``weight``, ``margin`` and ``bins`` and, from the second block on, its leaf index
in each tree of the previous block. Those leaf values are *pending*: not yet added to the margins.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from riskweave.modeling.binning import Bins, to_arrow, to_numpy
from riskweave.modeling.forest import Forest
from riskweave.operators.matrix import FEATURES

LeafValues = Sequence[Sequence[float]]

# MLlib estimates the weight of value 0 from a sample, to within about 1%, so it won't miss a bin with this share.
_MIN_ZERO_BIN_SHARE = 0.2
_SPARSE, _DENSE = 0, 1


def started(bins: Bins, base: float, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Replace the packed features with bin indices and initialize every margin to ``base``."""
    bin_indices = to_arrow(
        bins.numbers(to_numpy(batch[FEATURES], len(bins.upper_edges)))
    )
    margin = pa.array(np.full(len(batch), base))
    return (
        batch.drop_columns(FEATURES)
        .append_column("margin", margin)
        .append_column("bins", bin_indices)
    )


def placed(
    forest: Forest, leaf_type: pa.DataType, pending: LeafValues, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Update the margins and add a leaf index column per tree in ``forest``, whose thresholds are bin indices."""
    batch = _update_margins(pending, batch)
    for index, leaf_indices in enumerate(forest.leaf_numbers(_extract_bins(batch))):
        batch = batch.append_column(f"leaf_{index}", pa.array(leaf_indices, leaf_type))
    return batch


def find_zero_bins(pending: LeafValues, sample: pa.RecordBatch) -> np.ndarray:
    """Return each feature's bin with the largest Hessian share, or 0 if that is below ``_MIN_ZERO_BIN_SHARE``."""
    sample = _update_margins(pending, sample)
    curvature = sample["weight"].to_numpy() / (
        1 + np.cosh(sample["margin"].to_numpy().clip(-20, 20))
    )
    bins = _extract_bins(sample)
    shares = (np.bincount(column, curvature) / curvature.sum() for column in bins.T)
    return np.array(
        [
            share.argmax() if share.max() >= _MIN_ZERO_BIN_SHARE else 0
            for share in shares
        ],
        bins.dtype,
    )


def with_vectors(
    layout: pa.StructType, zeros: np.ndarray, pending: LeafValues, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the training rows with updated margins and ``bins - zeros`` as a ``vector`` in MLlib's ``layout``.

    Vectors are built directly because ``array_to_vector`` would box every value. Mostly-zero batches use
    sparse vectors because MLlib validates every stored value on each pass.
    """
    train_mask = ~batch["held_out"].to_numpy(zero_copy_only=False)
    matrix = _extract_bins(batch)[train_mask] - zeros
    fields = (
        _build_sparse_vector_fields(matrix)
        if 2 * np.count_nonzero(matrix) < matrix.size
        else _build_dense_vector_fields(matrix)
    )
    arrays = [
        fields.get(field.name, pa.nulls(len(matrix))).cast(field.type)
        for field in layout
    ]
    vectors = pa.StructArray.from_arrays(arrays, fields=list(layout))
    return (
        _update_margins(pending, batch)
        .drop_columns("bins")
        .filter(train_mask)
        .append_column("vector", vectors)
    )


def _build_dense_vector_fields(matrix: np.ndarray) -> dict[str, pa.Array]:
    return {"type": pa.repeat(_DENSE, len(matrix)), "values": to_arrow(matrix)}


def _build_sparse_vector_fields(matrix: np.ndarray) -> dict[str, pa.Array]:
    n_rows, n_features = matrix.shape
    nonzero_indices = np.flatnonzero(matrix != 0).astype(np.int32)
    row_offsets = nonzero_indices.searchsorted(
        np.arange(n_rows + 1, dtype=np.int32) * n_features
    )
    return {
        "type": pa.repeat(_SPARSE, n_rows),
        "size": pa.repeat(n_features, n_rows),
        "indices": pa.ListArray.from_arrays(row_offsets, nonzero_indices % n_features),
        "values": pa.ListArray.from_arrays(row_offsets, matrix.take(nonzero_indices)),
    }


def _update_margins(pending: LeafValues, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Add the pending leaf values to the margins in tree order, then drop the leaf columns."""
    margin = batch["margin"].to_numpy()
    leaf_cols = [f"leaf_{index}" for index in range(len(pending))]
    for leaf_col, leaf_values in zip(leaf_cols, pending):
        margin = margin + np.take(leaf_values, batch[leaf_col].to_numpy())
    return batch.set_column(
        batch.column_names.index("margin"), "margin", pa.array(margin)
    ).drop_columns(leaf_cols)


def _extract_bins(batch: pa.RecordBatch) -> np.ndarray:
    return to_numpy(batch["bins"], len(batch["bins"][0]))
