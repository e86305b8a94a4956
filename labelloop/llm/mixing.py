"""Temperature sampling: weight each source in proportion to a power of its token share.

An exponent of 1 keeps the natural proportions and 0 weights all sources uniformly. Each source's
documents are hashed into blocks. Every epoch reads the blocks in a new permutation, until the
source's quota of the token budget is reached.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    shiftright,
    struct,
    xxhash64,
)

from labelloop.llm.documents import WORD, doc_id, doc_key, materialize, text
from labelloop.operators.ranking import with_global_row_number
from labelloop.runtime import broadcast_if_small

_BISECTION_STEPS = 40
# Split each source's cumulative sum into up to 2**16 stripes, so no task processes a whole source.
_STRIPE_BITS = 16


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for a data mixture. Tokens are whitespace-delimited words.

    ``budget`` is the mixture's token count as a multiple of the corpus's. ``target_entropy`` is the
    minimum entropy of the weights, as a fraction of the entropy of uniform weights. ``max_epochs``
    caps the number of passes over any source and takes precedence over ``target_entropy``.
    """

    budget: float = 1.0
    target_entropy: float = 0.98
    max_epochs: float = 4.0
    block_tokens: int = 16_384
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.budget <= self.max_epochs and 0 <= self.target_entropy <= 1):
            raise ValueError(
                "need 0 < budget <= max_epochs and a target entropy from 0 to 1"
            )


def solve_exponent(size_counts: Mapping[int, int], config: MixtureConfig) -> float:
    """Find the largest exponent meeting the target entropy, raised as needed for ``max_epochs``.

    ``size_counts`` maps each positive token count to the number of sources of that size.
    """
    if len(size_counts) < 2:
        return 1.0

    def is_below_target_entropy(exponent: float) -> bool:
        norm = _power_sum(size_counts, exponent)
        weights = [
            (size**exponent / norm, count) for size, count in size_counts.items()
        ]
        entropy = -sum(count * weight * math.log(weight) for weight, count in weights)
        return entropy < config.target_entropy * math.log(sum(size_counts.values()))

    def is_within_max_epochs(exponent: float) -> bool:
        budget = config.budget * _power_sum(size_counts, 1)
        epochs = (
            budget
            * min(size_counts) ** (exponent - 1)
            / _power_sum(size_counts, exponent)
        )
        return epochs <= config.max_epochs

    return max(
        _bisect_threshold(is_below_target_entropy),
        _bisect_threshold(is_within_max_epochs),
    )


def _power_sum(size_counts: Mapping[int, int], exponent: float) -> float:
    return math.fsum(count * size**exponent for size, count in size_counts.items())


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Bisect [0, 1] for the point where ``predicate`` becomes true; return 1 if it never does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


class Mixture:
    """A temperature-sampled mixture of a corpus with a ``source`` column.

    A source never exceeds its token quota, and falls short by less than the length of its next
    document. A null source is treated as its own source. Rows with null or blank text are never
    sampled. Null ids are preserved, and duplicate rows are sampled together. Sampling is
    deterministic given the seed and row values. Empty input produces an empty mixture. Other
    columns do not affect sampling.
    """

    def __init__(self, docs: DataFrame, config: MixtureConfig = MixtureConfig()):
        self._docs, self._recipe = docs, config
        n_tokens = regexp_count(text(), lit(WORD)).cast("long").alias("n_tokens")
        token_counts = docs.select(doc_id(), *self._keys(), n_tokens)
        with materialize(token_counts, "token-counts") as df:
            df = df.filter("n_tokens > 0")
            totals = df.groupBy("origin").agg(F.sum("n_tokens").alias("source_tokens"))
            totals = materialize(totals, "source-tokens").rows
            # Safe to collect: T total tokens allow fewer than sqrt(2T) distinct source sizes.
            size_counts = dict(totals.groupBy("source_tokens").count().collect())
            self._n_sources = sum(size_counts.values())
            self.exponent = solve_exponent(size_counts, config)
            self._sources = self._with_quotas(totals, size_counts)
            self._draws = materialize(self._draw(df), "draws").rows

    def weights(self) -> DataFrame:
        """Return ``source``, ``source_tokens``, ``weight`` and ``quota`` per non-empty source."""
        return self._sources.select("origin.source", "source_tokens", "weight", "quota")

    def schedule(self) -> DataFrame:
        """Return the read order: one row per sample, with a contiguous zero-based ``position``.

        Blocks are interleaved so that all sources progress through their quotas at the same rate.
        Other columns are ``doc_id``, ``source``, ``epoch``, ``block``, ``n_tokens`` and ``weight``.
        """
        order_cols = ["progress", "origin", "tokens_read"]
        position = (col("place") - 1).alias("position")
        return with_global_row_number(self._draws, order_cols, "place").select(
            "doc_id", "origin.source", "epoch", "block", position, "n_tokens", "weight"
        )

    def documents(self) -> DataFrame:
        """Return the input rows with all columns, repeated once per sample, in arbitrary order.

        Each row is compared with its source's last sample, which avoids shuffling the text.
        """
        cutoffs = self._draws.groupBy("origin", "n_blocks").agg(
            F.max(struct("epoch", "turn", "lot")).alias("last")
        )
        non_blank_docs = self._docs.filter(text().rlike(WORD))
        keyed = non_blank_docs.select(*self._keys(), struct("*").alias("row"))
        last_epoch = col("last.epoch")
        in_last_epoch = struct(last_epoch, self._turn(last_epoch), "lot") <= col("last")
        copies = array_repeat(lit(0), last_epoch + in_last_epoch.cast("int"))
        return (
            self._per_source(keyed, cutoffs)
            .select("row", explode(copies))
            .select("row.*")
        )

    def _keys(self) -> list[Column]:
        """Return the source, wrapped in a struct for null-safe joins, and a seeded row hash."""
        row_hash = xxhash64(lit(self._recipe.seed), doc_key())
        return [struct("source").alias("origin"), row_hash.alias("lot")]

    def _turn(self, epoch: Column) -> Column:
        """Return the sort key of a row's block in the given epoch's permutation."""
        block = pmod("lot", "n_blocks")
        return xxhash64(lit(self._recipe.seed), "origin", epoch, block).alias("turn")

    def _per_source(self, df: DataFrame, sources: DataFrame) -> DataFrame:
        return df.join(broadcast_if_small(sources, self._n_sources), "origin")

    def _with_quotas(
        self, totals: DataFrame, size_counts: Mapping[int, int]
    ) -> DataFrame:
        source_tokens = col("source_tokens")
        config = self._recipe
        weight = F.pow(source_tokens, self.exponent) / (
            _power_sum(size_counts, self.exponent) or 1.0
        )
        target_tokens = F.round(weight * (config.budget * _power_sum(size_counts, 1)))
        return totals.withColumns(
            {
                "weight": weight,
                "quota": floor(least(target_tokens, source_tokens * config.max_epochs)),
                "n_blocks": ceil(source_tokens / config.block_tokens),
            }
        )

    def _draw(self, df: DataFrame) -> DataFrame:
        """Sample rows epoch by epoch until each source's token quota is reached."""
        candidates = (
            self._per_source(df, self._sources.filter("quota > 0"))
            .withColumn(
                "epoch",
                expr("explode(sequence(0, int((quota - 1) div source_tokens)))"),
            )
            .withColumns(
                {"block": pmod("lot", "n_blocks"), "turn": self._turn(col("epoch"))}
            )
            .withColumn("stripe", shiftright("turn", 64 - _STRIPE_BITS))
        )
        stripe_keys = ["origin", "epoch", "stripe"]
        offset_sql = "sum(size) OVER (PARTITION BY origin, epoch ORDER BY stripe) - size AS earlier"
        stripe_sizes = candidates.groupBy(stripe_keys).agg(
            F.sum("n_tokens").alias("size")
        )

        def cumulative_tokens(*order_cols: str) -> Column:
            running_sum = F.sum("n_tokens").over(
                Window.partitionBy(stripe_keys).orderBy(*order_cols)
            )
            return col("epoch") * col("source_tokens") + col("earlier") + running_sum

        return (
            candidates.join(
                stripe_sizes.selectExpr(*stripe_keys, offset_sql), stripe_keys
            )
            .withColumn("tokens_read", cumulative_tokens("turn", "lot"))
            .withColumn("progress", cumulative_tokens("turn") / col("quota"))
            .filter("tokens_read <= quota")
            .drop("stripe", "earlier", "source_tokens", "quota")
        )
