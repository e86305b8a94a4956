"""Queries over the metrics logged by previous active learning runs."""

from pyspark.sql import DataFrame, SparkSession

from labelloop.operators import history
from labelloop.queries.inputs import new_stream_config
from labelloop.scratch import new_scratch_path
from labelloop.sources.metric_table import MetricTable
from labelloop.sources.replay import replay
from labelloop.sources.tables import read_table
from labelloop.streaming.runner import run_batches


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best accuracy and F1 scores for the 11 smallest training set sizes."""
    return history.learning_curve(read_table(spark, data_dir, "metric_writes"))


LEARNING_CURVE_SQL = """
SELECT n_new_samples, max(acc) AS max_acc, max(f1_neg) AS max_f1_neg, max(f1_pos) AS max_f1_pos
FROM metric_writes WHERE n_new_samples IS NOT NULL
GROUP BY n_new_samples ORDER BY n_new_samples LIMIT 11
"""


def record_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the metric log in micro-batches and return the table, keyed by training set size."""
    table = MetricTable(spark, new_scratch_path(spark, "metrics"))
    metric_log = replay(read_table(spark, data_dir, "metric_writes"), batches=2)
    run_batches(metric_log.stream, table.apply, new_stream_config(spark))
    return table.read()


LATEST_METRICS_SQL = """
SELECT n_new_samples, write_id, run_id, acc, f1_neg, f1_pos, loss
FROM metric_writes WHERE n_new_samples IS NOT NULL
QUALIFY write_id = max(write_id) OVER (PARTITION BY n_new_samples)
"""


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best accuracy and the number of extra labels it needed to reach 0.75."""
    return history.compare_runs(read_table(spark, data_dir, "metric_writes"))


COMPARE_RUNS_SQL = """
SELECT run_id, count(*) AS n_rounds, min(n_new_samples) AS first_size, max(acc) AS best_acc,
       first(n_new_samples ORDER BY acc DESC, n_new_samples) FILTER (acc IS NOT NULL)
           AS size_at_best,
       min(n_new_samples) FILTER (acc >= 0.75) - min(n_new_samples) AS labels_to_target
FROM (
    SELECT * FROM metric_writes WHERE n_new_samples IS NOT NULL
    QUALIFY write_id = max(write_id) OVER (PARTITION BY run_id, n_new_samples)
)
GROUP BY run_id
"""
