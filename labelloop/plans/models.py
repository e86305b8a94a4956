"""Model training, test set evaluation, and logging of models and metrics."""

import zlib
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from labelloop import schemas
from labelloop.operators.evaluation import Metrics, evaluate
from labelloop.operators.features import Featurized, Featurizer
from labelloop.operators.sampling import DEFAULT_SEED
from labelloop.operators.training import FitResult
from labelloop.operators.tuning import Search
from labelloop.runtime import run_in_parallel, create_small_dataframe
from labelloop.sources.journal import Journal
from labelloop.sources.metric_table import MetricTable

RESULT_SCHEMA = f"n_new_samples bigint, c double, objective double, {schemas.METRICS}"


class EvaluationResult(NamedTuple):
    """A fitted model and its test set metrics."""

    fit: FitResult
    metrics: Metrics

    def to_row(self) -> dict[str, Any]:
        """Return the fit result and metrics as a dict keyed by column name."""
        return self.fit.to_row() | self.metrics._asdict()


def evaluate_fit(fit: FitResult, test: Featurized) -> EvaluationResult:
    """Evaluate a fitted model on the test set."""
    return EvaluationResult(fit, evaluate(test, fit.model))


def featurize_sets(featurizer: Featurizer, *datasets: DataFrame) -> list[Featurized]:
    """Featurize labelled datasets in parallel, fitting separate IDF weights for each."""
    jobs = [
        lambda posts=posts: featurizer.featurize(posts, "id", "target")
        for posts in datasets
    ]
    return run_in_parallel(datasets[0].sparkSession, *jobs)


def random_search(
    labelled: Featurized, n_trials: int = 1, seed: int = DEFAULT_SEED
) -> Search:
    """Evaluate ``n_trials`` random values of ``c`` in parallel."""
    search = Search(labelled, seed)
    search.try_random(n_trials)
    return search


def adaptive_search(
    labelled: Featurized, n_rounds: int, trials_per_round: int, seed: int = DEFAULT_SEED
) -> Search:
    """Tune ``c`` in rounds of parallel trials, each sampling near the lowest-loss value so far."""
    search = Search(labelled, seed)
    for _ in range(n_rounds):
        search.try_near_best(trials_per_round)
    return search


class ModelLog:
    """Log of a run's models, numbered from 0, with their results and any ``details`` columns.

    Publishing a model also upserts its metrics into a metric table, which runs may share.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        metrics: MetricTable | None = None,
        details: str = "",
    ):
        self.metrics = metrics or MetricTable(spark, f"{folder}/metrics")
        self._schema = ", ".join(filter(None, [schemas.MODELS, RESULT_SCHEMA, details]))
        self._models = Journal(spark, f"{folder}/models", self._schema)
        self._run_id = zlib.crc32(folder.encode())

    def has(self, name: str) -> bool:
        """Return whether a model has been published under ``name``."""
        return self._models.has(name)

    def publish(self, name: str, result: EvaluationResult, **details: Any) -> Row:
        """Save a model. Its metrics are written first, so a saved model always has metrics."""
        row = result.to_row() | details | {"model_id": len(self._models.parts())}
        self.metrics.record(self._run_id, row)
        self._models.add(
            name, create_small_dataframe(self._models.spark, [row], self._schema)
        )
        return Row(**row)

    def read(self) -> DataFrame:
        """Return one row per model."""
        return self._models.read()

    def latest(self) -> DataFrame:
        """Return the latest model's row, or an empty DataFrame if none has been published."""
        return self._models.latest()
