"""Block codec for token files: a range coder driven by an adaptive context-mixing model.

Each block starts with a fresh model, so it can be decoded independently. Its token ids are split
into equal-length lanes that advance in lockstep. Each lane has its own coder state and all update
a shared model, so each coding step takes a few vectorized operations. All arithmetic is exact.

Blocks are little-endian and contain "TID1", the vocabulary size, the number of ids and their CRC-32
(4 bytes each), the code word count per lane (2 bytes each), and the code words (4 bytes each).
"""

import struct
import zlib

import numpy as np

from labelloop.llm.arrays import lengths_to_offsets

MAX_VOCABULARY = 1 << 19

_MAGIC = b"TID1"
_HEADER = "<4sIII"
_HEADER_BYTES = struct.calcsize(_HEADER)
_IDS_PER_LANE = 512
_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_ORDER_2_BITS = 18
_CONFIDENCE_BITS = 3
_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_N_MIXER_CONTEXTS = 2 << 2 * _CONFIDENCE_BITS
_REFRESH_STEPS = 64
# A lane emits a word when its range falls below 2**30, so that its state stays below 2**63.
_FLOOR_BITS = 30
_FULL_RANGE = 1 << _FLOOR_BITS + 32


class CorruptBlockError(ValueError):
    """Raised when a block is truncated, has an invalid format, or fails checksum validation."""


def checksum(ids: np.ndarray) -> int:
    """Compute the CRC-32 of ``ids`` encoded as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def _lookup(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Look up ``indices`` in ``table``. Clipping is twice as fast as bounds checking."""
    return table.take(indices, mode="clip")


class _SuccessorPredictor:
    """Predicts the next token id for each context by majority vote, with a confidence counter."""

    def __init__(self, n_contexts: int):
        self._table = np.zeros(n_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts = contexts
        entries = _lookup(self._table, contexts)
        self.guess, self.confidence = entries >> _CONFIDENCE_BITS, entries & _CONFIDENCE

    def learn(self, ids: np.ndarray) -> np.ndarray:
        """Reinforce correct predictions, decay or replace wrong ones, and return the hit mask."""
        hits = (self.guess == ids).astype(np.int32)
        confidence = self.confidence + 3 * hits - 1
        prediction = self.guess + (ids - self.guess) * (confidence < 0)
        confidence = np.minimum(np.maximum(confidence, 0), _CONFIDENCE)
        # When several lanes share a context, the last write wins.
        self._table[self._contexts] = prediction << _CONFIDENCE_BITS | confidence
        return hits


class _ContextMixer:
    """Mixes order-0 frequencies with order-1 and order-2 predictions as a weighted sum.

    The weights track each order's hit rate per mixer context. A mixer context consists of both
    predictions' confidences and whether the predictions agree.
    """

    def __init__(self, vocab_size: int, n_lanes: int):
        self._order_1 = _SuccessorPredictor(vocab_size)
        self._order_2 = _SuccessorPredictor(1 << _ORDER_2_BITS)
        self._last = self._second_last = np.zeros(n_lanes, np.int64)
        self._id_counts = np.zeros(vocab_size, np.int64)
        # Per mixer context, count how often neither, only order 1, only order 2, or both hit.
        # For unseen contexts, the priors weight each prediction by its confidence.
        confidences = np.arange(_N_MIXER_CONTEXTS) >> 1
        priors = [
            8,
            8 * (confidences >> _CONFIDENCE_BITS),
            8 * (confidences & _CONFIDENCE),
            0,
        ]
        self._outcome_counts = np.stack(np.broadcast_arrays(*priors), axis=1).ravel()
        self._ids_seen = []
        self._outcomes_seen = []
        self._step = 0
        self._refresh()

    def predict(self) -> None:
        """Compute the next-token distribution for every lane."""
        order_1, order_2 = self._order_1, self._order_2
        order_1.predict(self._last)
        order_2.predict(
            (self._second_last * 40_503 + self._last) & (1 << _ORDER_2_BITS) - 1
        )
        confidences = order_1.confidence << _CONFIDENCE_BITS | order_2.confidence
        self._situation = (confidences << 1 | (order_1.guess == order_2.guess)).astype(
            np.int64
        )
        self._mass_1, self._mass_2 = (
            _lookup(masses, self._situation) for masses in self._masses
        )
        self._weight_0 = (
            (1 << _TOTAL_BITS) - self._mass_1 - self._mass_2
        ) >> _FREQUENCY_BITS

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the token id whose cumulative frequency interval contains each point."""
        if self._id_at is None:
            ids = np.arange(
                len(self._sizes), dtype=np.min_scalar_type(len(self._sizes))
            )
            self._id_at = np.repeat(ids, self._sizes)
        # Subtract the mass of both predictions to map each point onto the order-0 distribution.
        pred_1 = self._order_1.guess
        pred_2 = self._order_2.guess
        start_1 = self._start_0(pred_1) + self._mass_2 * (pred_2 < pred_1)
        start_2 = self._start_0(pred_2) + self._mass_1 * (pred_1 <= pred_2)
        mass_below = np.minimum(np.maximum(points - start_1, 0), self._mass_1)
        mass_below += np.minimum(np.maximum(points - start_2, 0), self._mass_2)
        # For 32-bit values, truncated float division equals integer division and is faster.
        order_0_points = ((points - mass_below) / self._weight_0).astype(np.int64)
        return _lookup(self._id_at, order_0_points).astype(np.int32)

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with ``ids`` and return their pre-update interval starts and sizes."""
        self._second_last, self._last = self._last, ids.astype(np.int64)
        starts = self._start_0(self._last)
        starts += self._mass_1 * (self._order_1.guess < ids)
        starts += self._mass_2 * (self._order_2.guess < ids)
        hits_1 = self._order_1.learn(ids)
        hits_2 = self._order_2.learn(ids)
        sizes = _lookup(self._sizes, self._last) * self._weight_0
        sizes += self._mass_1 * hits_1 + self._mass_2 * hits_2

        self._ids_seen.append(self._last)
        self._outcomes_seen.append(self._situation << 2 | hits_2 << 1 | hits_1)
        self._step += 1
        if self._step.bit_count() == 1 or self._step % _REFRESH_STEPS == 0:
            _flush_counts(self._id_counts, self._ids_seen)
            _flush_counts(self._outcome_counts, self._outcomes_seen)
            self._refresh()
        return starts, sizes

    def _start_0(self, ids: np.ndarray) -> np.ndarray:
        return _lookup(self._starts, ids) * self._weight_0

    def _refresh(self) -> None:
        """Recompute frequencies and weights from the counts, keeping every frequency nonzero."""
        smoothed = 16 * self._id_counts + 1
        remaining_mass = (1 << _FREQUENCY_BITS) - len(smoothed)
        self._sizes = (1 + smoothed * remaining_mass // smoothed.sum()).astype(np.int32)
        self._starts = lengths_to_offsets(self._sizes).astype(np.int32)
        self._id_at = None
        neither, only_1, only_2, both = self._outcome_counts.reshape(-1, 4).T
        hit_counts = np.stack([only_1, only_2 + both])
        weights = (hit_counts << _WEIGHT_BITS) // (neither + hit_counts.sum(axis=0))
        self._masses = (weights << _FREQUENCY_BITS).astype(np.int32)


def _flush_counts(counts: np.ndarray, pending: list[np.ndarray]) -> None:
    counts += np.bincount(np.concatenate(pending), minlength=len(counts))
    pending.clear()


def _block_shape(n_ids: int) -> tuple[int, int]:
    """Return ``(n_lanes, n_steps)`` for a block of ``n_ids`` tokens."""
    n_lanes = max(1, -(-n_ids // _IDS_PER_LANE))
    return n_lanes, -(-n_ids // n_lanes)


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress token ids in ``[0, vocab_size)`` into one self-contained block."""
    if not 0 < vocab_size <= MAX_VOCABULARY:
        raise ValueError(f"the vocabulary must hold 1 to {MAX_VOCABULARY} ids")
    if len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size:
        raise ValueError("an id lies outside the vocabulary")
    n_lanes, n_steps = _block_shape(len(ids))
    padded = np.pad(ids.astype(np.int32), (0, n_lanes * n_steps - len(ids)))
    model = _ContextMixer(vocab_size, n_lanes)
    low = np.zeros(n_lanes, np.int64)
    range_size = np.full(n_lanes, _FULL_RANGE)
    words = np.zeros((n_steps + 1) * n_lanes, np.int64)
    cursors = np.arange(n_lanes)
    for step_ids in np.ascontiguousarray(padded.reshape(n_lanes, n_steps).T):
        model.predict()
        starts, sizes = model.advance(step_ids)
        scale = range_size >> _TOTAL_BITS
        low += scale * starts
        range_size = scale * sizes
        renorm_lanes = (range_size < 1 << _FLOOR_BITS).nonzero()[0]
        renorm_low = low[renorm_lanes]
        positions = cursors[renorm_lanes]
        words[positions] = renorm_low >> _FLOOR_BITS
        cursors[renorm_lanes] = positions + n_lanes
        low[renorm_lanes] = (renorm_low & (1 << _FLOOR_BITS) - 1) << 32
        range_size[renorm_lanes] <<= 32
    # Flush one last word, rounded up so that its zero-padded value lies within the final range.
    words[cursors] = -(-low >> _FLOOR_BITS)
    words = words.reshape(-1, n_lanes)
    for row in range(n_steps, 0, -1):
        words[row - 1] += words[row] >> 32
    lengths = cursors // n_lanes + 1
    payload = words.astype("<u4").T[np.arange(n_steps + 1) < lengths[:, None]]
    header = struct.pack(_HEADER, _MAGIC, vocab_size, len(ids), checksum(ids))
    return header + lengths.astype("<u2").tobytes() + payload.tobytes()


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block's token ids. Raise ``CorruptBlockError`` on an invalid format or checksum."""
    vocab_size, n_ids, expected_crc, words = _parse(block)
    n_lanes, n_steps = _block_shape(n_ids)
    model = _ContextMixer(vocab_size, n_lanes)
    # The coder's state is 62 bits wide, so each refill straddles two stored words.
    refills = words[1:-1] << _FLOOR_BITS | words[2:] >> 32 - _FLOOR_BITS
    offset = words[0].astype(np.int64) << _FLOOR_BITS | words[1] >> 32 - _FLOOR_BITS
    range_size = np.full(n_lanes, _FULL_RANGE)
    cursors = np.arange(n_lanes)
    decoded = np.empty((n_steps, n_lanes), np.int32)
    for step in range(n_steps):
        model.predict()
        scale = range_size >> _TOTAL_BITS
        decoded[step] = model.locate((offset // scale).astype(np.int32))
        starts, sizes = model.advance(decoded[step])
        offset -= scale * starts
        range_size = scale * sizes
        renorm_lanes = (range_size < 1 << _FLOOR_BITS).nonzero()[0]
        positions = cursors[renorm_lanes]
        offset[renorm_lanes] = offset[renorm_lanes] << 32 | _lookup(refills, positions)
        cursors[renorm_lanes] = positions + n_lanes
        range_size[renorm_lanes] <<= 32
    ids = decoded.T.ravel()[:n_ids]
    if checksum(ids) != expected_crc:
        raise CorruptBlockError("the ids do not match the block's checksum")
    return ids


def _parse(block: bytes) -> tuple[int, int, int, np.ndarray]:
    """Parse a block into its header fields and code words, with one zero-padded column per lane."""
    if len(block) < _HEADER_BYTES or block[:4] != _MAGIC:
        raise CorruptBlockError("not a token block")
    _, vocab_size, n_ids, expected_crc = struct.unpack_from(_HEADER, block)
    n_lanes, n_steps = _block_shape(n_ids)
    payload_start = _HEADER_BYTES + 2 * n_lanes
    if len(block) < payload_start:
        raise CorruptBlockError("the block is cut short")
    lengths = np.frombuffer(block, "<u2", n_lanes, _HEADER_BYTES)
    if payload_start + 4 * lengths.sum() != len(block) or lengths.max() > n_steps + 1:
        raise CorruptBlockError("the block's size does not match its header")
    if not 0 < vocab_size <= MAX_VOCABULARY:
        raise CorruptBlockError("the block's vocabulary size is out of range")
    words = np.zeros((n_lanes, n_steps + 3), np.uint32)
    words[np.arange(n_steps + 3) < lengths[:, None]] = np.frombuffer(
        block[payload_start:], "<u4"
    )
    return vocab_size, n_ids, expected_crc, np.ascontiguousarray(words.T)
