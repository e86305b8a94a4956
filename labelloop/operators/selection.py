"""Select the next posts to label from scored posts with unique ids."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, percentile_approx, posexplode

from labelloop.operators.ranking import (
    Ordering,
    with_group_rank,
    with_global_row_number,
)
from labelloop.operators.sampling import DEFAULT_SEED, order_by_id_hash
from labelloop.runtime import fetch_distinct
from labelloop.scratch import materialize

DEFAULT_BATCH_SIZE = 5000
DEFAULT_BATCH_SHARE = Fraction(1, 20)
MOST_UNCERTAIN_FIRST = ("-uncertainty", "id")
CUTOFF_ACCURACY = 10_000


def most_uncertain_predicate(
    scored: DataFrame, budget: int | Fraction, overshoot: Fraction = Fraction(0)
) -> Column:
    """Return a predicate matching the most uncertain posts; ties go to the lower id.

    ``scored`` should be materialized. The budget is a post count or a ``Fraction`` of the posts,
    rounded up. It is met exactly, unless ``overshoot`` allows exceeding it by that fraction in
    exchange for fewer passes.
    """
    ordering = Ordering(scored, *MOST_UNCERTAIN_FIRST, bounds=(-0.5, 0.0))
    count = (
        math.ceil(budget * ordering.size) if isinstance(budget, Fraction) else budget
    )
    return ordering.first(count, math.floor(overshoot * count))


def flag_most_uncertain(
    scored: DataFrame, budget: int | Fraction, overshoot: Fraction = Fraction(0)
) -> DataFrame:
    """Materialize the scores and add ``most_uncertain_predicate`` as the ``selected`` column."""
    materialized = materialize(scored, "scores")
    return materialized.withColumn(
        "selected", most_uncertain_predicate(materialized, budget, overshoot)
    )


def build_label_request(pool: DataFrame, scored: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` most uncertain posts, deduplicated and with their ``uncertainty``.

    Selection uses only ids and scores; the full rows are then fetched from the pool.
    """
    flagged = flag_most_uncertain(scored.select("id", "uncertainty"), count)
    return fetch_distinct(
        pool, flagged.filter("selected").drop("selected"), count, ["id"]
    )


def select_by_quota(scored: DataFrame, group_col: str, budget: int) -> DataFrame:
    """Select each group's most uncertain posts, with proportional budget quotas rounded up."""
    materialized = materialize(scored, "scores")
    n_posts = max(materialized.count(), 1)
    quota = (
        f"(CAST(group_size AS decimal(38, 0)) * {budget} + {n_posts - 1}) div {n_posts}"
    )
    ranked = with_group_rank(materialized, n_posts, group_col, MOST_UNCERTAIN_FIRST)
    with_quota = ranked.selectExpr(
        "* EXCEPT (group_size)", f"least(group_size, {quota}) AS quota"
    )
    return with_quota.filter("group_rank <= quota")


def build_labelling_queue(scored: DataFrame, batch_size: int) -> DataFrame:
    """Add each post's ``queue_rank`` by descending uncertainty and its ``batch_no``."""
    ranked = with_global_row_number(scored, MOST_UNCERTAIN_FIRST, "queue_rank")
    return ranked.selectExpr("*", f"(queue_rank - 1) div {batch_size} + 1 AS batch_no")


def estimate_uncertainty_cutoffs(
    scored: DataFrame, budget_percents: Sequence[int]
) -> DataFrame:
    """For each budget, estimate the uncertainty cutoff exceeded by that percentage of posts."""
    quantiles = [1 - percent / 100 for percent in budget_percents]
    summary = scored.agg(
        F.count("*").alias("n_posts"),
        percentile_approx("uncertainty", quantiles, CUTOFF_ACCURACY).alias("cutoffs"),
    )
    budgets = posexplode(lit(list(budget_percents))).alias("position", "budget_percent")
    return summary.select("*", budgets).selectExpr(
        "budget_percent", "n_posts", "get(cutoffs, position) AS cutoff"
    )


class SamplingStrategy(ABC):
    """Strategy for selecting an active learning loop's next batch from the scored pool."""

    def prepare(self, scored: DataFrame) -> DataFrame:
        """Add any columns that ``choose`` needs. The loop materializes the result."""
        return scored

    @abstractmethod
    def choose(self, prepared: DataFrame, count: int, pool_size: int) -> Column:
        """Return a predicate matching the selected posts."""


@dataclass(frozen=True)
class UncertaintySampling(SamplingStrategy):
    """Select the exact top-k most uncertain posts across the whole pool."""

    def choose(self, prepared: DataFrame, count: int, pool_size: int) -> Column:
        return most_uncertain_predicate(prepared, count)


@dataclass(frozen=True)
class RandomSampling(SamplingStrategy):
    """Select a uniform random sample, as a baseline for uncertainty sampling."""

    seed: int = DEFAULT_SEED

    def choose(self, prepared: DataFrame, count: int, pool_size: int) -> Column:
        return order_by_id_hash(prepared, self.seed, "query").first(count)


@dataclass(frozen=True)
class PartitionedUncertaintySampling(SamplingStrategy):
    """Select each partition's most uncertain posts, with proportional quotas rounded up.

    Selection is local to each task, so it needs no shuffle or global cutoff search. The trade-off
    is that the batch depends on the partitioning and can exceed the budget by one post per
    partition.
    """

    def prepare(self, scored: DataFrame) -> DataFrame:
        # The low 33 bits of this id are the row index within the partition; indexing from both ends
        # gives the partition size. The reverse sort also undoes the uncertainty sort, which would
        # bias the partitions of a file that is read in multiple splits.
        row_index = "monotonically_increasing_id() % shiftleft(1L, 33)"
        return (
            scored.selectExpr("*", f"{row_index} AS seen")
            .sortWithinPartitions(*map(expr, MOST_UNCERTAIN_FIRST))
            .selectExpr("*", f"{row_index} AS ahead")
            .sortWithinPartitions(desc("seen"))
            .selectExpr(
                "* EXCEPT (seen, ahead)",
                f"ahead / (seen + 1 + {row_index}) AS share_ahead",
            )
        )

    def choose(self, prepared: DataFrame, count: int, pool_size: int) -> Column:
        return col("share_ahead") < count / pool_size
