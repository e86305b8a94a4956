"""Look up a batch's keys in a large stored table without a full table scan."""

from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    count,
    floor,
    lit,
    log2,
    percentile_approx,
    pmod,
    signum,
    xxhash64,
)

from labelloop.runtime import MAX_BROADCAST_KEYS, broadcast_if_small

MAX_RANGES = 32
# Keys are binned on a log scale by distance from their median. This caps the result collected to
# the driver at about 8,000 rows, and an extreme outlier does not widen the other bins.
_BINS_PER_DOUBLING = 64
# Each key sets three bits of one 64-bit word. Eight keys per word give about 4% false positives.
_BITS_PER_KEY = 3
_KEYS_PER_WORD = 8


class KeySummary(NamedTuple):
    """The key count and approximate median, which is None if all keys are null."""

    n_keys: int
    median: int | None

    @staticmethod
    def aggregates(key: Column) -> list[Column]:
        """Return the aggregate expressions that compute these fields."""
        return [
            count("*").alias("n_keys"),
            percentile_approx(key, 0.5, 100).alias("median"),
        ]


def lookup_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the table rows that match a row of ``keys``, whose first column must be an integer.

    Range predicates on that column are pushed down to the scan. Parquet then skips the files, row
    groups and pages between the ranges, so a single old key doesn't force a full scan.
    """
    candidates, n_keys = _filter_by_key_ranges(table, keys)
    if not n_keys:
        return candidates
    matched = candidates.join(broadcast_if_small(keys, n_keys), keys.columns, "semi")
    return matched.select(table.columns)


def prefilter_by_keys(
    table: DataFrame, keys: DataFrame, summary: KeySummary | None = None
) -> DataFrame:
    """Return all rows matching the first column of ``keys``, an integer, plus some false positives.

    The keys are broadcast as a Bloom filter of about one byte per key, so the table is filtered
    without being shuffled. A subsequent exact join then shuffles little more than its matches.
    Passing a precomputed ``summary`` saves a pass over the keys.
    """
    candidates, n_keys = _filter_by_key_ranges(table, keys, summary)
    leading_key = col(keys.columns[0]).cast("bigint")
    word_index = pmod(
        F.hash(leading_key), min(n_keys // _KEYS_PER_WORD + 1, MAX_BROADCAST_KEYS)
    )
    one = lit(1).cast("bigint")
    bit_positions = [
        pmod(xxhash64(leading_key, lit(n)), 64).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    bits = [call_function("shiftleft", one, position) for position in bit_positions]
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    bloom_filter = keys.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    might_contain = (word_index == col("filter_word")) & (
        mask.bitwiseAND(bitwise_not("filter_bits")) == 0
    )
    return candidates.join(broadcast(bloom_filter), might_contain, "semi")


def _filter_by_key_ranges(
    table: DataFrame, keys: DataFrame, summary: KeySummary | None = None
) -> tuple[DataFrame, int]:
    """Return the rows in the ranges covering the keys, and the key count (0 if all are null)."""
    leading_key = col(keys.columns[0])
    n_keys, median = summary or keys.agg(*KeySummary.aggregates(leading_key)).first()
    if median is None:
        return table.limit(0), 0
    distance = leading_key - float(median)
    bin_index = floor(signum(distance) * log2(F.abs(distance) + 1) * _BINS_PER_DOUBLING)
    bins = keys.groupBy(bin_index).agg(F.min(leading_key), F.max(leading_key)).collect()
    candidates = table.filter(
        _build_range_predicate(
            leading_key, sorted(row[1:] for row in bins if row[0] is not None)
        )
    )
    return candidates, n_keys


def _build_range_predicate(key: Column, bins: list[tuple[int, int]]) -> Column:
    """Build a predicate that covers the sorted bins, excluding the widest gaps between them."""
    gaps = [
        (left[1], right[0]) for left, right in pairwise(bins) if right[0] > left[1] + 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    bounds = [bins[0][0], *(bound for gap in widest_gaps for bound in gap), bins[-1][1]]
    ranges = [key.between(low, high) for low, high in zip(bounds[::2], bounds[1::2])]
    return reduce(lambda a, b: a | b, ranges)
