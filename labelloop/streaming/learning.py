"""Continuous active learning: one stream requests labels and another retrains as they arrive.

The two jobs communicate only through tables, so they can run in separate applications.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from labelloop.operators.features import (
    Featurized,
    Featurizer,
    TermWeights,
    with_vector_field,
)
from labelloop.operators.labels import (
    LABEL_KEY,
    distinct_labels,
    join_labels,
    lookup_labels,
)
from labelloop.operators.lookup import lookup_by_keys
from labelloop.operators.scoring import LinearModel, Scorer
from labelloop.operators.selection import DEFAULT_BATCH_SHARE, most_uncertain_predicate
from labelloop.operators.training import DEFAULT_C, ClassCounts, TrainingSet
from labelloop.operators.versions import latest_per_key
from labelloop.plans.models import ModelLog, evaluate_fit
from labelloop.runtime import broadcast_if_small
from labelloop.schemas import HAS_CLASS
from labelloop.scratch import ScratchTable
from labelloop.sources.journal import Journal, VectorJournal
from labelloop.streaming.runner import Progress, run_batches

_TRAINING_KEY = ["id", "target"]
_REQUESTS_SCHEMA = (
    "id bigint, user_name string, text string, model_id bigint, uncertainty double"
)


class Retrainer:
    """Refits and re-evaluates the classifier after every batch of labels.

    ``posts`` returns the distinct posts that labels may refer to, with their ``counts``. It is
    called for each batch, so that table may grow. All posts use the term weights of ``init``.
    """

    def __init__(
        self,
        init: Featurized,
        test: Featurized,
        posts: Callable[[], DataFrame],
        base_dir: str,
        c: float = DEFAULT_C,
    ):
        spark = init.rows.sparkSession
        self.log = ModelLog(spark, base_dir)
        self.training = VectorJournal(
            spark,
            f"{base_dir}/training",
            with_vector_field("id bigint, target double", "counts"),
        )
        self._init = init
        self._test = test.weighted_by(init.weights)
        self._posts = posts
        self._c = c

    def start(self) -> None:
        """Publish a model trained on the initial set only, unless it already exists."""
        self._refit("initial")

    def run(self, labels: DataFrame, config: Progress) -> None:
        """Retrain on a stream of labels, resuming from the checkpoint."""
        run_batches(labels, self.process, config)

    def process(self, batch_name: str, labels: DataFrame) -> None:
        """Append new labels to the training set and publish the refitted model."""
        with ScratchTable(
            distinct_labels(labels.filter(HAS_CLASS)), "labels"
        ) as valid_labels:
            # The batch size bounds one side of each join, avoiding a shuffle of posts or training data.
            n_labels = valid_labels.count()
            training_keys = self.training.read().select(*_TRAINING_KEY)
            existing_keys = lookup_by_keys(
                training_keys, valid_labels.select(*_TRAINING_KEY)
            )
            matched = join_labels(
                self._posts(), broadcast_if_small(valid_labels, n_labels)
            )
            new_rows = matched.join(
                broadcast_if_small(existing_keys, n_labels), _TRAINING_KEY, "anti"
            )
            self.training.add(batch_name, new_rows.sortWithinPartitions("id"))
        self._refit(batch_name)

    def _refit(self, batch_name: str) -> None:
        if not self.log.has(batch_name):
            class_counts = ClassCounts.of(self._init.rows, self.training.read())
            labelled = Featurized(
                self.training.read_spread(class_counts.total), self._init.weights
            )
            fit = TrainingSet(self._init, labelled.features(), counts=class_counts).fit(
                self._c
            )
            self.log.publish(batch_name, evaluate_fit(fit, self._test))


class LabelRequester:
    """Requests labels for the most uncertain ``share`` of each batch of incoming posts.

    Each batch is deduplicated to the latest version of each post and scored with the latest model
    that a ``Retrainer`` has published in the same directory. No post is requested twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        featurizer: Featurizer,
        weights: TermWeights,
        share: Fraction = DEFAULT_BATCH_SHARE,
    ):
        self.requests = Journal(
            spark, f"{base_dir}/requests", with_vector_field(_REQUESTS_SCHEMA, "counts")
        )
        self._log = ModelLog(spark, base_dir)
        self._featurizer = featurizer
        self._weights = weights
        self._share = share

    def run(self, posts: DataFrame, config: Progress) -> None:
        """Process a stream of posts, resuming from the checkpoint."""
        run_batches(posts, self.process, config)

    def process(self, batch_name: str, posts: DataFrame) -> DataFrame:
        """Store and return the label requests for one batch."""
        if self.requests.has(batch_name):
            return self.requests.get(batch_name)
        latest_model = self._log.latest().first()
        if latest_model is None:
            raise ValueError(
                "there is no model to score with; start the retrainer first"
            )
        scorer = Scorer(
            self._featurizer, self._weights, LinearModel.from_row(latest_model)
        )
        version_col = "message_id" if "message_id" in posts.columns else None
        latest_posts = latest_per_key(posts, ["id"], version_col).select(
            *LABEL_KEY, "text"
        )
        requested_ids = lookup_by_keys(
            self.requests.read().select("id"), posts.select("id")
        )
        scored = scorer.score(
            latest_posts.join(requested_ids, "id", "anti")
        ).withColumn("model_id", lit(latest_model.model_id).cast("bigint"))
        with ScratchTable(
            scored.select(*self.requests.schema.names), "arrivals"
        ) as candidates:
            selected = candidates.filter(
                most_uncertain_predicate(candidates, self._share)
            )
            return self.requests.add(batch_name, selected.sortWithinPartitions("id"))


def learn_from_stream(
    posts: DataFrame,
    labels: DataFrame,
    requester: LabelRequester,
    retrainer: Retrainer,
    config: Progress,
) -> DataFrame:
    """Run both jobs on one stream of posts, resolving requests immediately from a label table.

    Returns one row per model, with the count and minimum uncertainty of the posts it selected.
    """

    def request_and_retrain(batch_name: str, batch_df: DataFrame) -> None:
        requested = requester.process(batch_name, batch_df)
        retrainer.process(
            batch_name, lookup_labels(requested, requested.count(), labels)
        )

    retrainer.start()
    run_batches(posts, request_and_retrain, config)
    request_stats = (
        requester.requests.read()
        .groupBy("model_id")
        .agg(count("*").alias("n_requested"), F.min("uncertainty").alias("cutoff"))
    )
    return (
        retrainer.log.read()
        .join(request_stats, "model_id", "left")
        .fillna(0, ["n_requested"])
    )
