"""Helpers for double-precision cosine similarity between blocks of vectors within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def normalise_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise finite, non-zero vectors, zero-padding shorter ones to a common dimension."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    matrix /= abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
