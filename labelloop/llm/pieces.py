"""Split texts into overlapping chunks so that identical windows can be routed to the same shard.

A window's minimizer is the smallest hash of its k-mers, or fixed-length substrings (Roberts et al.,
2004). It depends only on the window's bytes, and adjacent windows usually share it. A chunk is a
run of windows with the same minimizer, so every window belongs to exactly one chunk.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from labelloop.llm.arrays import (
    HASH_MULTIPLIER,
    binary_array,
    expand_group_indices,
    lengths_to_offsets,
    run_boundaries,
    run_starts,
    uint64_windows,
)

# Chunk metadata: its source location and its target shard within a bundle.
RECORD = np.dtype(
    [
        ("rank", "<i8"),
        ("tag", "<i4"),
        ("offset", "<i4"),
        ("length", "<i4"),
        ("shard", "<i4"),
    ]
)

_WINDOWS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class Pieces:
    """Byte chunks stored at offsets ``starts`` in ``data``, each with a metadata record."""

    data: np.ndarray
    starts: np.ndarray
    records: np.ndarray

    @classmethod
    def end_to_end(cls, data: np.ndarray, records: np.ndarray) -> "Pieces":
        """Create an instance from chunks stored contiguously in ``data``."""
        return cls(data, lengths_to_offsets(records["length"])[:-1], records)

    def __len__(self) -> int:
        return len(self.starts)

    def take(self, indices: np.ndarray) -> "Pieces":
        """Select the chunks at ``indices`` without copying the data buffer."""
        return Pieces(self.data, self.starts.take(indices), self.records.take(indices))

    def where(self, mask: np.ndarray) -> "Pieces":
        """Select the chunks where ``mask`` is true."""
        return self.take(mask.nonzero()[0])

    def split(self, group_ids: np.ndarray) -> Iterator[tuple[int, "Pieces"]]:
        """Yield each group id with its chunks, ordered by start offset."""
        order = np.argsort(group_ids.astype(np.int64) << 32 | self.starts)
        for start, end in pairwise(run_boundaries(group_ids[order])):
            yield int(group_ids[order[start]]), self.take(order[start:end])

    def compact(self) -> "Pieces":
        """Copy the chunks into a contiguous buffer. Intended for short chunks."""
        lengths = self.records["length"]
        width = lengths.max(initial=0)
        # Fixed-width rows are fastest to copy. Rows near the end of the buffer shift left to fit.
        row_starts = np.minimum(self.starts, len(self.data) - width)
        prefix_masks = np.tri(width + 1, width, -1, bool)
        shifts = self.starts - row_starts
        mask = prefix_masks.take(shifts + lengths, axis=0)
        shifted_rows = shifts.nonzero()[0]
        mask[shifted_rows] ^= prefix_masks[shifts[shifted_rows]]
        rows = sliding_window_view(self.data, width)[row_starts]
        return Pieces.end_to_end(rows[mask], self.records)

    def merge_copies(self) -> tuple["Pieces", np.ndarray]:
        """Deduplicate chunks across documents, keeping the occurrences in the earliest document.

        Return the retained chunks and the records of the dropped ones. Any remaining duplicates
        belong to the same document and point to the same bytes.
        """
        packed = self.compact()
        strings = binary_array(packed.data, np.append(packed.starts, len(packed.data)))
        codes = strings.dictionary_encode().indices.to_numpy().astype(np.int64)
        ranks = self.records["rank"]
        min_ranks = np.full(len(self), np.iinfo(np.int64).max)
        np.minimum.at(min_ranks, codes, ranks)
        shared_starts = np.empty(len(self), np.int64)
        shared_starts[codes] = packed.starts
        is_duplicate = ranks > min_ranks[codes]
        merged = Pieces(packed.data, shared_starts[codes], self.records)
        return merged.where(~is_duplicate), self.records.compress(is_duplicate)

    def to_block(self) -> tuple[bytes, bytes]:
        """Compress the records and data. A negative length reuses the previous chunk's bytes."""
        first_indices = run_starts(self.starts)
        records = self.records.copy()
        records["length"] *= -1
        records["length"][first_indices] *= -1
        byte_planes = np.ascontiguousarray(
            records.view(np.uint8).reshape(-1, RECORD.itemsize).T
        )
        data = self.take(first_indices).compact().data
        return zstandard.compress(byte_planes, 1), zstandard.compress(data, 1)

    @classmethod
    def from_blocks(cls, blocks: Iterable[tuple[bytes, bytes]]) -> "Pieces":
        """Decompress and concatenate blocks produced by ``to_block``."""
        all_records, data = bytearray(), bytearray()
        for block_records, block_data in blocks:
            byte_planes = np.frombuffer(zstandard.decompress(block_records), np.uint8)
            all_records += byte_planes.reshape(RECORD.itemsize, -1).T.tobytes()
            data += zstandard.decompress(block_data)
        records = np.frombuffer(all_records, RECORD)
        ends = np.maximum(records["length"], 0).cumsum()
        records["length"] = np.abs(records["length"])
        return cls(np.frombuffer(data, np.uint8), ends - records["length"], records)


def anchor_runs(texts: Pieces, window: int, kmer_size: int) -> tuple[np.ndarray, ...]:
    """Find runs of windows with the same minimizer in contiguously stored texts.

    Return each run's minimizer, text index, start offset and window count.
    """
    minimizers = _window_anchors(texts.data, window, kmer_size)
    stops = texts.starts + texts.records["length"] - window + 1
    is_boundary = np.ones(len(minimizers) + 1, bool)
    np.not_equal(minimizers[1:], minimizers[:-1], out=is_boundary[1:-1])
    is_boundary[texts.starts] = is_boundary[stops] = True
    boundaries = is_boundary.nonzero()[0]
    first_runs = boundaries.searchsorted(texts.starts)
    text_indices, positions = expand_group_indices(
        boundaries.searchsorted(stops) - first_runs
    )
    runs = first_runs[text_indices] + positions
    starts = boundaries[runs]
    return minimizers[starts], text_indices, starts, boundaries[runs + 1] - starts


def split_into_chunks(
    texts: Pieces, window: int, kmer_size: int
) -> tuple[Pieces, np.ndarray]:
    """Return the chunks of contiguous texts, each under two windows long, and their minimizers."""
    minimizers, text_indices, starts, run_lengths = anchor_runs(
        texts, window, kmer_size
    )
    runs, positions = expand_group_indices(-(-run_lengths // window))
    text_indices = text_indices[runs]
    starts = starts[runs] + positions * window
    records = texts.records.take(text_indices)
    records["offset"] += starts - texts.starts[text_indices]
    records["length"] = (
        np.minimum(run_lengths[runs] - positions * window, window) + window - 1
    )
    return Pieces(texts.data, starts, records), minimizers[runs]


def _window_anchors(data: np.ndarray, window: int, kmer_size: int) -> np.ndarray:
    words = uint64_windows(data)
    n_kmers = window - kmer_size + 1
    minimizers = np.empty(len(data) - window + 1, np.uint64)
    for start in range(0, len(minimizers), _WINDOWS_PER_BATCH):
        batch = minimizers[start : start + _WINDOWS_PER_BATCH]
        n_hashes = len(batch) + n_kmers - 1
        batch_words = words[start : start + n_hashes + kmer_size - 8].copy()
        hashes = np.zeros(n_hashes, np.uint64)
        for shift in (*range(0, kmer_size - 8, 8), kmer_size - 8):
            hashes ^= batch_words[shift : shift + n_hashes]
            hashes *= HASH_MULTIPLIER
        covered = 1
        while covered < n_kmers:
            step = min(covered, n_kmers - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered += step
        batch[:] = hashes
    return minimizers
