"""NumPy helpers for runs of equal values and ragged arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within that group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - offsets(counts)[group_ids]


def concat_lists(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups whose sizes are given by ``counts``."""
    group_offsets = offsets(lists.value_lengths().to_numpy())[offsets(counts)]
    return pa.ListArray.from_arrays(
        pa.array(group_offsets, pa.int32()), lists.flatten()
    )
