"""NumPy kernels and Arrow conversions used inside Arrow-batched Python stages.

These run on executors inside ``mapInArrow``/``mapInPandas``; every call
handles one Arrow batch, never a whole table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def list_to_matrix(arr: pa.Array, width: int | None = None) -> np.ndarray:
    """A list<float|double> Arrow column of equal-length rows as an (n, d) float64 matrix."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return np.zeros((0, width or 0), dtype=np.float64)
    offsets = arr.offsets.to_numpy()
    lengths = np.diff(offsets)
    d = int(lengths[0])
    if not np.all(lengths == d):
        raise ValueError("vectors in one batch have different lengths")
    if width is not None and d != width:
        raise ValueError(f"vector length {d} does not match the model input width {width}")
    values = arr.values.slice(int(offsets[0]), int(offsets[-1] - offsets[0]))
    return values.to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(n, d)


def matrix_to_list(mat: np.ndarray) -> pa.Array:
    """An (n, d) matrix as an Arrow list<double> column."""
    n, d = mat.shape
    offsets = pa.array(np.arange(0, (n + 1) * d, d, dtype=np.int32) if n else np.zeros(1, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(mat, dtype=np.float64).reshape(-1)))


def relu(x: np.ndarray) -> np.ndarray:
    return np.maximum(x, 0.0)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1.0)


def softmax_rows(z: np.ndarray) -> np.ndarray:
    """Softmax along the last axis."""
    z = z - z.max(axis=-1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=-1, keepdims=True)
