"""Shared helpers for loading query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from labelloop.operators.features import Featurized, Featurizer
from labelloop.operators.scoring import LinearModel, current_model, score_distinct
from labelloop.plans.models import featurize_sets
from labelloop.runtime import run_in_parallel
from labelloop.scratch import new_scratch_path
from labelloop.sources.lexicon import read_lexicon
from labelloop.sources.replay import replay
from labelloop.sources.tables import Table, read_table, read_texts
from labelloop.streaming.runner import Progress


def new_scratch_table(spark: SparkSession, label: str) -> Table:
    """Return a handle to a scratch table that has not been written yet."""
    return Table(new_scratch_path(spark, label))


def new_stream_config(spark: SparkSession) -> Progress:
    """Return a config for a stream that starts from the beginning and stops at end of input."""
    return Progress(new_scratch_path(spark, "progress"))


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Replay an entire table as a stream of micro-batches."""
    return replay(read_table(spark, data_dir, table_name)).stream


def load_featurizer(spark: SparkSession, data_dir: str) -> Featurizer:
    """Build the default featurizer from the lexicon in ``data_dir``."""
    return Featurizer(read_lexicon(spark, data_dir))


def load_featurized(
    spark: SparkSession, data_dir: str, table_name: str, *cols: str
) -> Featurized:
    """Featurize a table of posts, fitting the term weights on that table alone."""
    return load_featurizer(spark, data_dir).featurize(
        read_texts(spark, data_dir, table_name), *cols
    )


def read_init_and_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the initial training set and the test set."""
    return read_texts(spark, data_dir, "init_posts"), read_texts(
        spark, data_dir, "test_posts"
    )


def featurize_init_and_test(spark: SparkSession, data_dir: str) -> list[Featurized]:
    """Featurize the initial training set and the test set independently."""
    return featurize_sets(
        load_featurizer(spark, data_dir), *read_init_and_test(spark, data_dir)
    )


def load_latest_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Load the latest saved model."""
    return current_model(read_table(spark, data_dir, "saved_models"))


def load_scored_pool(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Score each distinct pool post with the current model, keeping ``id`` and ``cols``."""
    pool_features, model = run_in_parallel(
        spark,
        lambda: load_featurized(spark, data_dir, "pool_posts", "id", *cols),
        lambda: load_latest_model(spark, data_dir),
    )
    return score_distinct(pool_features, model)
