"""NumPy and Arrow array utilities shared across tasks."""

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given sizes, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def as_lists(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.ListArray:
    """Split `values` at `bounds` into a list array; by default, a single list holds all values."""
    offsets = np.array([0, len(values)] if bounds is None else bounds, np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def as_binary(matrix: np.ndarray) -> list[bytes]:
    """Serialize each matrix row to bytes for use as a binary column."""
    return [row.tobytes() for row in matrix]


def as_matrix(column: pa.BinaryArray, dtype: type) -> np.ndarray:
    """Deserialize a column produced by `as_binary` into a matrix."""
    buffer = b"".join(column.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, dtype).reshape(len(column), -1)


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components of each `left`/`right` pair in place, labeling by lowest index."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, labels[labels]):
            labels[:] = labels[labels]
