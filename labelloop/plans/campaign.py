"""Human-in-the-loop active learning, where annotators label each request between job runs.

All state shared between jobs is stored in the campaign folder:

    posts/          deduplicated pool posts
    run/            datasets, requests, training rows, models and metrics of the learning run
    request-<n>/    request n exported as CSV for the annotators
    rejects/        submitted labels that matched no post in their request
    status/         each post's state and score after the latest label submission
"""

import math
from fractions import Fraction
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from labelloop import folders, schemas
from labelloop.operators.features import Featurizer
from labelloop.operators.labels import LABEL_KEY
from labelloop.operators.scoring import LinearModel, score
from labelloop.operators.selection import DEFAULT_BATCH_SIZE
from labelloop.operators.training import DEFAULT_C, FitResult
from labelloop.plans.active_learning import (
    REQUESTED,
    ActiveLearner,
    LearningSets,
    Settings,
    Step,
)
from labelloop.plans.models import ModelLog, evaluate_fit
from labelloop.runtime import broadcast_if_small, create_small_dataframe
from labelloop.sources.csv_files import write_posts
from labelloop.sources.journal import Journal
from labelloop.sources.pinned import pin, pinned

_STATUS_SCHEMA = (
    "id bigint, state string, n_labels int, p_positive double, uncertainty double, "
    "requested_next boolean"
)


class Campaign:
    """An initialized labelling campaign. Requests are numbered from 1 and answered in order."""

    def __init__(
        self, spark: SparkSession, folder: str, datasets: LearningSets | None = None
    ):
        config = pinned(spark, folder)
        self.rejects = Journal(
            spark, f"{folder}/rejects", f"{schemas.LABELS}, request_no int"
        )
        self.log = ModelLog(spark, f"{folder}/run")
        self._spark, self._folder = spark, folder
        self._posts = Journal(spark, f"{folder}/posts", schemas.POSTS)
        self._status = Journal(spark, f"{folder}/status", _STATUS_SCHEMA)
        self._sets = datasets or LearningSets.load(
            spark, f"{folder}/run", config["buckets"]
        )
        self._settings = Settings(
            c=config["c"], batch_size=config["count"], batch_share=Fraction(0)
        )

    @classmethod
    def start(
        cls,
        init: DataFrame,
        test: DataFrame,
        pool: DataFrame,
        featurizer: Featurizer,
        folder: str,
        model: LinearModel | None = None,
        batch_size: int = DEFAULT_BATCH_SIZE,
        c: float = DEFAULT_C,
    ) -> Self:
        """Save the datasets and export request 1, using ``model`` or a model fitted on ``init``."""
        spark = init.sparkSession
        pin(spark, folder, {"buckets": featurizer.buckets, "c": c, "count": batch_size})
        datasets = LearningSets.prepare(init, test, pool, featurizer, f"{folder}/run")
        campaign = cls(spark, folder, datasets)
        campaign._posts.add("pool", pool.dropDuplicates(["id"]))
        learner = campaign._learner(create_small_dataframe(spark, [], schemas.LABELS))
        if not learner.n_requests():
            # A pretrained model was not fitted on any of this campaign's rows.
            pretrained_result = (
                evaluate_fit(FitResult(model, c, 0, math.nan), datasets.test)
                if model
                else None
            )
            learner.run(pretrained_result, until=Step(1, REQUESTED))
        campaign._export(learner, 1)
        return campaign

    def request_folder(self, request_no: int) -> str:
        """Return the path of a request's CSV, which is header-only once the pool is exhausted."""
        return f"{self._folder}/request-{request_no}"

    def take_answers(self, request_no: int, labels: DataFrame) -> DataFrame:
        """Retrain with a request's labels, export the next request and return the status.

        Idempotent: submitting labels for an already answered or empty request is a no-op.
        """
        part_name = f"answers-{request_no}"
        learner = self._learner(labels)
        if not 1 <= request_no <= len(self._status.parts()) + 1:
            raise ValueError(f"request {request_no} is not waiting for answers")
        if not self._status.has(part_name) and request_no <= learner.n_requests():
            unmatched_labels = labels.join(
                self._asked(learner, request_no), LABEL_KEY, "anti"
            )
            self.rejects.add(
                part_name, unmatched_labels.withColumn("request_no", lit(request_no))
            )
            learner.run(until=Step(request_no + 1, REQUESTED))
            self._export(learner, request_no + 1)
            self._status.replace(part_name, self._assess_pool(learner, request_no))
        return self.status()

    def status(self) -> DataFrame:
        """Return each post's ``state`` (waiting, labelled or unanswered) and latest score."""
        return self._status.latest()

    def remaining_pool(self) -> DataFrame:
        """Return the posts that are not part of any answered request."""
        return self._posts.read().join(
            self.status().filter("state != 'waiting'"), "id", "anti"
        )

    def _learner(self, labels: DataFrame) -> ActiveLearner:
        return ActiveLearner(self._sets, labels, f"{self._folder}/run", self._settings)

    def _asked(self, learner: ActiveLearner, request_no: int) -> DataFrame:
        keys = learner.request(request_no).select(*LABEL_KEY)
        return broadcast_if_small(keys, self._settings.batch_size)

    def _export(self, learner: ActiveLearner, request_no: int) -> None:
        path = self.request_folder(request_no)
        if not folders.finished_writes(self._spark, path):
            requested_keys = self._asked(learner, request_no)
            write_posts(self._posts.read().join(requested_keys, "id", "semi"), path)

    def _assess_pool(self, learner: ActiveLearner, request_no: int) -> DataFrame:
        model = LinearModel.from_row(learner.log.latest().first())
        scored = score(self._sets.pool, model).select("id", "p_positive", "uncertainty")
        return scored.join(
            learner.ledger().drop("uncertainty"), "id", "left"
        ).selectExpr(
            *scored.columns,
            f"CASE WHEN n_labels > 0 THEN 'labelled' WHEN round_no <= {request_no} "
            "THEN 'unanswered' ELSE 'waiting' END AS state",
            "coalesce(n_labels, 0) AS n_labels",
            f"round_no <=> {request_no + 1} AS requested_next",
        )
