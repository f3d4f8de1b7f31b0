"""Conversions between Arrow batches and NumPy matrices, for executor-side steps that run fastest as matrix products."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def incidence_matrix(
    lists: pa.Array, vocabulary: pa.Array, trim_chars: str = ""
) -> np.ndarray:
    """Multi-hot encode lists as a matrix with one row per list and one column per vocabulary entry.

    Entries are first stripped of `trim_chars`. Duplicates count once; nulls and out-of-vocabulary entries are ignored.
    """
    entries = lists.flatten()
    if trim_chars:
        entries = pc.utf8_trim(entries, trim_chars)
    col_indices = pc.index_in(entries, vocabulary).fill_null(-1).to_numpy()
    row_indices = np.repeat(np.arange(len(lists)), list_lengths(lists))
    in_vocabulary = col_indices >= 0
    matrix = np.zeros((len(lists), len(vocabulary)), dtype=np.float32)
    matrix[row_indices[in_vocabulary], col_indices[in_vocabulary]] = 1
    return matrix


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert numeric lists of length `width` to matrix rows, with null elements as NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top `k` positive scores, ordered by row, then descending score.

    Modifies `scores` in place by zeroing the selected entries.
    """
    row_indices = np.arange(len(scores))
    top_indices = np.empty((len(scores), min(k, scores.shape[1])), dtype=np.int64)
    for rank in range(top_indices.shape[1]):
        max_indices = scores.argmax(axis=1)
        top_indices[:, rank] = np.where(
            scores[row_indices, max_indices] > 0, max_indices, -1
        )
        scores[row_indices, max_indices] = 0
    return np.nonzero(top_indices >= 0)[0], top_indices[top_indices >= 0]
