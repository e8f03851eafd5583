"""NumPy helpers for ragged arrays, stored as flat values with ``offsets`` marking the start of each list."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each flattened value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or zero for an empty list."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def interleave(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.column_stack([first, second]).ravel()


def intervals_with_min_coverage(
    min_coverage: int, starts: np.ndarray, ends: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return starts, ends and groups of ranges covered by at least ``min_coverage`` half-open intervals in a group."""
    positions = np.concatenate([starts, ends])
    group_ids = np.concatenate([groups, groups])
    order = np.lexsort((positions, group_ids))
    is_covered = np.cumsum(np.where(order < len(starts), 1, -1)) >= min_coverage
    start_idx, end_idx = (
        order[np.flatnonzero(np.diff(is_covered, prepend=False))].reshape(-1, 2).T
    )
    is_nonempty = positions[start_idx] < positions[end_idx]
    return (
        positions[start_idx[is_nonempty]],
        positions[end_idx[is_nonempty]],
        group_ids[start_idx[is_nonempty]],
    )


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets_and_values(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of an Arrow list array. Null lists are treated as empty."""
    return lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    ), lists.flatten().to_numpy(zero_copy_only=False)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def list_array_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
