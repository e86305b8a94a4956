"""NumPy and Arrow helpers for code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 over the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, followed by their total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes, each member's group and its number within it."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - lengths_to_offsets(counts)[groups]


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by the number of values."""
    is_border = np.empty(len(values) + 1, bool)
    is_border[0] = is_border[-1] = True
    np.not_equal(values[1:], values[:-1], out=is_border[1:-1])
    return is_border.nonzero()[0]


def run_starts(values: np.ndarray) -> np.ndarray:
    """The index of the first item of each run of equal values."""
    return run_boundaries(values)[:-1]


def uint64_windows(values: np.ndarray) -> np.ndarray:
    """For each item and for the end, the next eight bytes as one integer, padded with zeros."""
    padded = np.concatenate([values.view(np.uint8), np.zeros(8, np.uint8)])
    return np.ndarray(len(values) + 1, "<u8", padded, strides=(values.itemsize,))


def quick_hashes(strings: pa.StringArray) -> np.ndarray:
    """A hash of each string's length and its first, middle and last eight bytes."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    words = uint64_windows(np.frombuffer(data, np.uint8))
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    spare = np.maximum(lengths - 8, 0)
    beyond = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    hashes = lengths.astype(np.uint64)
    for skipped in (0, spare // 2, spare):
        hashes = (
            hashes ^ hashes >> 32 ^ words[starts + skipped] << beyond
        ) * HASH_MULTIPLIER
    return hashes


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The byte strings between consecutive offsets, without copying them."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose ``column`` exceeds ``n_bytes`` by one value at most."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        for first, end in pairwise(run_boundaries(starts // n_bytes)):
            yield batch.slice(first, end - first)
