"""Suffix array and permuted longest common prefix (PLCP) array construction for a single shard.

Suffixes are sorted with SA-IS (Nong, Zhang and Chan, 2009). PLCP uses the irreducible LCP method
(Kärkkäinen, Manzini and Puglisi, 2009).
"""

import numpy as np

from labelloop.llm.arrays import lengths_to_offsets, run_boundaries, uint64_windows


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start position of every suffix of a byte array, in lexicographic suffix order."""
    if not len(data):
        return np.empty(0, np.int64)
    text = np.zeros(len(data) + 1, np.uint16)
    np.add(data, np.uint16(1), out=text[:-1])
    return _sort_suffixes(text, 257)[1:]


def permuted_common_prefixes(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its suffix array predecessor, in text order."""
    size = len(data)
    if not size:
        return np.empty(0, np.int64)
    previous = np.empty(size, np.int64)
    previous[suffixes[1:]] = suffixes[:-1]
    previous[suffixes[0]] = size
    # If a suffix and its predecessor continue the match of the pair one position earlier, both
    # matches end at the same position. Only the remaining, irreducible pairs are compared.
    is_reducible = (np.diff(previous) == 1) & (
        data[:-1] == data.take(previous[:-1], mode="clip")
    )
    irreducible = np.append(True, ~is_reducible).nonzero()[0]
    predecessors = previous[irreducible]
    lcp = _match_lengths(
        data, irreducible, predecessors, size - np.maximum(irreducible, predecessors)
    )
    return np.repeat(irreducible + lcp, np.diff(irreducible, append=size)) - np.arange(
        size
    )


def _sort_suffixes(text: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Run SA-IS on two or more symbols below ``alphabet_size``, ending in a unique 0 sentinel."""
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = is_lms.nonzero()[0]
    buckets = _Buckets(text, is_s_type, alphabet_size)

    sorted_positions = buckets.induce(
        _sort_by_symbol(text[lms_positions], lms_positions)[1]
    )
    sorted_positions = sorted_positions.compress(is_lms.take(sorted_positions))
    reduced_text = _rank_lms_substrings(text, lms_positions, sorted_positions)
    n_distinct = int(reduced_text.max()) + 1
    if n_distinct < len(reduced_text):
        sorted_positions = lms_positions[_sort_suffixes(reduced_text, n_distinct)]
    return buckets.induce(sorted_positions)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (those smaller than the next suffix). The last is always S-type."""
    is_s_type = np.append(text[:-1] < text[1:], True)
    ties = (text[:-1] == text[1:]).nonzero()[0]
    boundaries = run_boundaries(ties - np.arange(len(ties)))
    is_s_type[ties] = np.repeat(
        is_s_type[ties[boundaries[1:] - 1] + 1], np.diff(boundaries)
    )
    return is_s_type


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each leftmost S-type (LMS) substring, in text order."""
    index_by_position = np.empty(len(text), np.int32)
    index_by_position[lms_positions] = np.arange(len(lms_positions), dtype=np.int32)
    lms_indices = index_by_position[sorted_lms].astype(np.int64)
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1).astype(np.int32)[
        lms_indices
    ]
    limits = lengths[1:] * (lengths[1:] == lengths[:-1])
    ranks = lengths_to_offsets(
        _match_lengths(text, sorted_lms[1:], sorted_lms[:-1], limits) < lengths[1:]
    )
    reduced_text = np.empty(len(lms_positions), np.min_scalar_type(ranks[-1] + 1))
    reduced_text[lms_indices] = ranks
    return reduced_text


class _Buckets:
    """Suffixes bucketed by first symbol, with L-type before S-type within each bucket."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray, alphabet_size: int):
        self._text = text
        # The symbol preceding each suffix if it starts an S-type (or L-type) suffix, otherwise 0.
        self._smaller_before = np.roll(text * is_s_type, 1)
        self._larger_before = np.roll(text * ~is_s_type, 1)
        self._borders = lengths_to_offsets(np.bincount(text, minlength=alphabet_size))
        self._splits = self._borders[:-1] + np.bincount(
            self._larger_before, minlength=alphabet_size
        )

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the given order of LMS suffixes."""
        suffixes = np.zeros(len(self._text), np.int64)
        starts = self._borders[:-1]
        ends = self._borders[1:]
        counts = np.bincount(self._text[lms_positions], minlength=len(ends))
        suffixes[
            np.repeat(ends - counts.cumsum(), counts) + np.arange(len(lms_positions))
        ] = lms_positions
        _induce_sort(
            suffixes, self._larger_before, starts.copy(), self._splits, bytearray.find
        )
        size = len(suffixes)
        _induce_sort(
            suffixes[::-1],
            self._smaller_before,
            size - ends,
            size - self._splits,
            bytearray.rfind,
        )
        return suffixes


def _induce_sort(
    suffixes: np.ndarray,
    preceding_symbols: np.ndarray,
    heads: np.ndarray,
    stops: np.ndarray,
    find_bucket,
) -> None:
    """Scan the suffixes in order, inserting each one's text predecessor at the head of its bucket.

    All entries before the first unfilled slot are final, so they are read in one vectorized step.
    ``find_bucket`` searches the buckets in the scan direction.
    """
    unfilled = bytearray((heads < stops).tobytes())
    is_unfilled = np.frombuffer(unfilled, bool)
    is_unfilled[0] = False
    cursor = 0
    while (bucket := find_bucket(unfilled, 1)) > 0:
        batch = suffixes[cursor : heads[bucket]]
        cursor = heads[bucket]
        symbols = preceding_symbols.take(batch)
        positions = symbols.astype(bool).nonzero()[0]
        symbols, positions = _sort_by_symbol(symbols.take(positions), positions)
        boundaries = run_boundaries(symbols)
        starts, ends = boundaries[:-1], boundaries[1:]
        target_buckets = symbols.take(starts)
        shifts = heads.take(target_buckets) - starts
        suffixes[shifts.repeat(ends - starts) + np.arange(len(symbols))] = (
            batch[positions] - 1
        )
        heads[target_buckets] = new_heads = shifts + ends
        is_unfilled[target_buckets] = new_heads < stops.take(target_buckets)


def _sort_by_symbol(
    symbols: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.left_shift(symbols, 32, dtype=np.int64)
    keys |= positions
    keys.sort()
    return keys >> 32, keys & 0xFFFFFFFF


def _match_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length at each pair of positions, capped at the pair's limit."""
    words = uint64_windows(text)
    symbols_per_word = 8 // text.itemsize

    def count_leading_matches(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        difference = words[first] ^ words[second]
        return np.bitwise_count((difference - np.uint64(1)) & ~difference) // (
            64 // symbols_per_word
        )

    lengths = count_leading_matches(left, right).astype(np.int64)
    depth = symbols_per_word
    active_pairs = ((lengths == depth) & (limits > depth)).nonzero()[0]
    while len(active_pairs):
        n_matched = count_leading_matches(
            left[active_pairs] + depth, right[active_pairs] + depth
        )
        lengths[active_pairs] = np.add(n_matched, depth, dtype=np.int64)
        depth += symbols_per_word
        active_pairs = active_pairs.compress(
            (n_matched == symbols_per_word) & (limits[active_pairs] > depth)
        )
    return np.minimum(lengths, limits)
