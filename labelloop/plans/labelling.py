"""Standalone active learning steps for workflows where annotation happens between jobs."""

import logging
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from labelloop.operators.features import Featurizer
from labelloop.operators.labels import join_labels, lookup_labels
from labelloop.operators.scoring import LinearModel, score_distinct
from labelloop.operators.selection import build_label_request, most_uncertain_predicate
from labelloop.operators.training import DEFAULT_C, TrainingSet
from labelloop.plans.models import ModelLog, evaluate_fit, featurize_sets
from labelloop.runtime import broadcast_if_small, run_in_parallel
from labelloop.scratch import materialize
from labelloop.sources.journal import Journal
from labelloop.sources.tables import Table

logger = logging.getLogger(__name__)


class PoolCounts(NamedTuple):
    """Counts of queried and remaining pool posts after a label request."""

    n_queried: int
    n_remaining: int

    @property
    def queried_fraction(self) -> float:
        """The fraction of the pool that was queried."""
        return self.n_queried / max(1, self.n_queried + self.n_remaining)


class LabelledBatch(NamedTuple):
    """Requested posts and the result of joining them to their labels."""

    requested: DataFrame
    labelled: DataFrame
    n_requested: int
    n_answered: int


def move_to_request(
    pool: Journal, requests: Journal, name: str, budget: int | Fraction
) -> PoolCounts:
    """Move the most uncertain posts of a stored, scored pool into the label request ``name``.

    The pool is replaced only after the request is written, so retrying an interrupted job with the
    same name neither loses posts nor requests them twice. Older pool snapshots are deleted.
    """
    if not pool.has(name):
        current_pool = pool.latest()
        is_selected = most_uncertain_predicate(current_pool, budget)
        requests.add(name, current_pool.filter(is_selected))
        pool.replace(name, current_pool.filter(~is_selected))
    counts = PoolCounts(
        *run_in_parallel(pool.spark, requests.get(name).count, pool.latest().count)
    )
    logger.info(
        "%d posts queried, %d remain, fraction %.4f", *counts, counts.queried_fraction
    )
    return counts


def next_batch(
    pool: DataFrame,
    labels: DataFrame,
    featurizer: Featurizer,
    model: LinearModel,
    batch_size: int,
) -> LabelledBatch:
    """Select the ``batch_size`` most uncertain posts before looking up their labels."""
    scored = score_distinct(featurizer.featurize(pool, "id"), model)
    requested = materialize(
        build_label_request(pool, scored, batch_size).drop("uncertainty"), "request"
    )
    labelled = materialize(
        join_labels(requested, lookup_labels(requested, batch_size, labels)), "batch"
    )
    counts = run_in_parallel(
        pool.sparkSession, requested.count, labelled.select("id").distinct().count
    )
    logger.info("%d posts were requested and %d got a label", *counts)
    return LabelledBatch(requested, labelled, *counts)


def learn_from_batch(
    init: DataFrame,
    test: DataFrame,
    pool: DataFrame,
    batch: LabelledBatch,
    featurizer: Featurizer,
    folder: str,
    c: float = DEFAULT_C,
) -> ModelLog:
    """Train with and without a labelled batch to measure its effect on model quality.

    Writes the next step's inputs to a new folder: the remaining ``pool``, the extended
    ``training`` set, and the ``models`` with their ``metrics``.
    """
    spark = init.sparkSession
    queried_ids = broadcast_if_small(batch.requested.select("id"), batch.n_requested)

    def write_updated_datasets() -> int:
        init.unionByName(batch.labelled).write.parquet(f"{folder}/training")
        pool.dropDuplicates(["id"]).join(queried_ids, "id", "anti").write.parquet(
            f"{folder}/pool"
        )
        return Table(f"{folder}/pool").read(spark, pool.schema).count()

    init_features, batch_features, test_features = featurize_sets(
        featurizer, init, batch.labelled, test
    )
    result_before, result_after, n_remaining = run_in_parallel(
        spark,
        lambda: evaluate_fit(TrainingSet(init_features).fit(c), test_features),
        lambda: evaluate_fit(
            TrainingSet(init_features, batch_features.features()).fit(c), test_features
        ),
        write_updated_datasets,
    )
    log = ModelLog(spark, folder, details="n_queried bigint, n_remaining bigint")
    log.publish(
        "before",
        result_before,
        n_queried=0,
        n_remaining=n_remaining + batch.n_requested,
    )
    log.publish(
        "after", result_after, n_queried=batch.n_requested, n_remaining=n_remaining
    )
    return log


def initialize_training_set(training_table: Table, init: DataFrame) -> DataFrame:
    """Overwrite the training table with the initial training set."""
    return training_table.replace(_to_training_rows(init, "init"))


def extend_training_set(training_table: Table, labelled: DataFrame) -> DataFrame:
    """Append labelled pool posts to the training table without deduplicating."""
    return training_table.append(_to_training_rows(labelled, "pool"))


def _to_training_rows(posts: DataFrame, origin: str) -> DataFrame:
    return posts.select(
        "id", "target", "user_name", "text", lit(origin).alias("origin")
    )
