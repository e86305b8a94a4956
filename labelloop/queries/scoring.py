"""Batch and streaming queries that score posts and evaluate the saved models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from labelloop.operators import evaluation, scoring
from labelloop.operators.features import fit_term_weights
from labelloop.operators.scoring import Scorer
from labelloop.queries import sql_parts as sql
from labelloop.queries.inputs import (
    load_featurized,
    load_featurizer,
    new_stream_config,
    load_latest_model,
    load_scored_pool,
    stream_table,
)
from labelloop.queries.topic import DECODE_MESSAGES_SQL, LATEST_POSTS_SQL
from labelloop.runtime import run_in_parallel
from labelloop.scratch import new_scratch_path
from labelloop.sources.tables import read_table, read_texts
from labelloop.streaming.scoring import MessageScores, RunningMetrics, Shortlist

_POOL_CTES = sql.counted("pool", "pool_posts")
_TEST_CTES = sql.counted("test", "test_posts")
_INIT_CTES = sql.counted("init", "init_posts")
_LATEST_CTES = sql.counted("latest", f"({LATEST_POSTS_SQL})")


def score_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's probability, class and uncertainty per distinct pool post."""
    return load_scored_pool(spark, data_dir)


SCORE_POOL_SQL = f"""
WITH {_POOL_CTES}
SELECT DISTINCT id, p_positive, prediction, uncertainty FROM {sql.scored("pool", "pool")}
"""


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, F1 scores and log loss of each saved model."""
    test_features = load_featurized(spark, data_dir, "test_posts", "target")
    models = read_table(spark, data_dir, "saved_models")
    return scoring.report_on_models(
        models, partial(evaluation.evaluate_models, test_features)
    )


SAVED_MODEL_METRICS_SQL = f"""
WITH {_TEST_CTES}
SELECT model_id, {sql.CONFUSION_REPORT}
FROM saved_models LEFT JOIN (
    SELECT * FROM {sql.scored("test", "test", "saved_models")} WHERE target IN (0, 4)
) USING (model_id)
GROUP BY model_id
"""


def accuracy_by_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's test accuracy per uncertainty band.

    Uncertainty sampling assumes that accuracy drops as uncertainty increases.
    """
    test_features = load_featurized(spark, data_dir, "test_posts", "target")
    return evaluation.accuracy_by_uncertainty(
        scoring.score(test_features, load_latest_model(spark, data_dir))
    )


ACCURACY_BY_UNCERTAINTY_SQL = f"""
WITH {_TEST_CTES}
SELECT least(9, floor(20 * uncertainty))::INT AS band, count(*) AS n_posts,
       count(*) FILTER (prediction = target) AS n_correct, n_correct / n_posts AS acc,
       avg(1 - uncertainty) AS mean_confidence
FROM {sql.scored("test", "test")} WHERE target IN (0, 4) GROUP BY band
"""


def prediction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pool predictions between consecutive saved models to track convergence."""
    pool_features = load_featurized(spark, data_dir, "pool_posts", "id")
    models = read_table(spark, data_dir, "saved_models")
    return scoring.report_on_models(
        models, partial(scoring.prediction_changes, pool_features), overlap=1
    )


PREDICTION_CHANGES_SQL = f"""
WITH {_POOL_CTES},
moves AS (
    SELECT *, lag(prediction) OVER by_model AS old_prediction,
           abs(p_positive - lag(p_positive) OVER by_model) AS shift
    FROM (
        SELECT DISTINCT id, model_id, p_positive, prediction
        FROM {sql.scored("pool", "pool", "saved_models")}
    )
    WINDOW by_model AS (PARTITION BY id ORDER BY model_id)
)
SELECT model_id, previous_model_id, count(id) AS n_posts,
       count(*) FILTER (prediction > old_prediction) AS n_to_positive,
       count(*) FILTER (prediction < old_prediction) AS n_to_negative, avg(shift) AS mean_shift
FROM (
    SELECT model_id, lag(model_id) OVER (ORDER BY model_id) AS previous_model_id FROM saved_models
) LEFT JOIN moves USING (model_id)
WHERE previous_model_id IS NOT NULL GROUP BY model_id, previous_model_id
"""


def _score_topic(
    spark: SparkSession, data_dir: str, job_cls: type[MessageScores]
) -> DataFrame:
    """Run a scoring job on the topic with the current model and the initial set's term weights."""
    featurizer = load_featurizer(spark, data_dir)
    init_term_counts = featurizer.count_terms(read_texts(spark, data_dir, "init_posts"))
    weights, model, messages = run_in_parallel(
        spark,
        lambda: fit_term_weights(init_term_counts, featurizer.buckets).weights,
        lambda: load_latest_model(spark, data_dir),
        lambda: stream_table(spark, data_dir, "topic_messages"),
    )
    job = job_cls(
        spark, new_scratch_path(spark, "scores"), Scorer(featurizer, weights, model)
    )
    job.run(messages, new_stream_config(spark))
    return job.read()


def stream_score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid message as it arrives and return the stored scores."""
    scores = _score_topic(spark, data_dir, MessageScores)
    return scores.select("message_id", "id", *scoring.SCORE_COLUMNS)


MESSAGE_SCORES_SQL = f"""
WITH {_INIT_CTES}, {sql.counted("sent", f"(FROM ({DECODE_MESSAGES_SQL}) WHERE status = 'ok')")}
SELECT message_id, id, p_positive, prediction, uncertainty FROM {sql.scored("sent", "init")}
"""


def stream_most_uncertain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return the final top 5,000 posts by uncertainty."""
    return _score_topic(spark, data_dir, Shortlist)


SHORTLIST_SQL = f"""
WITH {_INIT_CTES}, {_LATEST_CTES}
SELECT (row_number() OVER (ORDER BY uncertainty DESC, id))::INT AS rank_no,
       id, message_id, uncertainty
FROM {sql.scored("latest", "init")} QUALIFY rank_no <= 5000
"""


def stream_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the current model incrementally on the topic and return the final metrics."""
    return _score_topic(spark, data_dir, RunningMetrics).select(
        *evaluation.REPORT_COLUMNS
    )


RUNNING_METRICS_SQL = f"""
WITH {_INIT_CTES}, {_LATEST_CTES}
SELECT {sql.CONFUSION_REPORT} FROM {sql.scored("latest", "init")} WHERE target IN (0, 4)
"""
