"""Run active learning directly on an ingested raw pool table, in any storage format."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from labelloop.operators.features import Featurizer
from labelloop.plans.active_learning import ActiveLearner, LearningSets, Settings
from labelloop.plans.ingest import validate_pool
from labelloop.sources.metric_table import MetricTable
from labelloop.sources.tables import Table


def learn_from_store(
    init: DataFrame,
    test: DataFrame,
    raw_pool: DataFrame,
    labels: DataFrame,
    featurizer: Featurizer,
    folder: str,
    settings: Settings = Settings(),
    *,
    shared_weights: bool = False,
    metrics: MetricTable | None = None,
    log: Table | None = None,
) -> DataFrame:
    """Validate a raw pool's ids, run the active learning loop and return its history.

    Rows with invalid ids are written to the ``quarantine`` table under ``folder`` and counted in
    ``n_rejected``. If ``log`` is provided, that table is overwritten with the run's metrics.
    """
    pool, rejected = validate_pool(raw_pool, Table(f"{folder}/quarantine"))
    datasets = LearningSets.prepare(
        init, test, pool, featurizer, folder, shared_weights
    )
    learner = ActiveLearner(datasets, labels, folder, settings, metrics)
    history = learner.run()
    if log:
        log.replace(learner.log.metrics.writes())
    return history.withColumn("n_rejected", lit(rejected.count()).cast("bigint"))
