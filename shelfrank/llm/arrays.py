"""Small NumPy and Arrow helpers for code that runs on executors."""

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers to uint64 with the SplitMix64 finaliser. Each seed gives a different hash function."""
    mixed = values.view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows across the equal-length ``columns``."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate ``values`` by sorting, which is several times faster than ``np.unique`` for hashes."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(_lengths_to_offsets(lengths), values)


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Like :func:`to_list_array`, but store each list as raw bytes so that Spark can copy it in bulk."""
    buffers = map(
        pa.py_buffer,
        (_lengths_to_offsets(lengths * values.itemsize), values.view(np.uint8)),
    )
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, *buffers])


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
