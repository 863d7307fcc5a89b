"""Moving vectors between Arrow columns and NumPy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long vectors as a matrix of doubles, one row per vector."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), -1)


def to_unit_vectors(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix scaled to length 1, as a column in which a row of zeros is null."""
    lengths = np.sqrt(np.square(matrix).sum(axis=1))
    has_direction = lengths > 0
    offsets = np.concatenate([[0], np.cumsum(has_direction * matrix.shape[1])]).astype(
        np.int32
    )
    units = matrix[has_direction] / lengths[has_direction, None]
    return pa.ListArray.from_arrays(
        offsets, units.ravel(), mask=pa.array(~has_direction)
    )
