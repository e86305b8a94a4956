"""End-to-end pipeline from raw corpus to learning curve. Each stage reads the previous output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from labelloop import schemas
from labelloop.operators.features import Featurizer
from labelloop.operators.history import CURVE_POINTS, learning_curve
from labelloop.plans import ingest, splitting
from labelloop.plans.active_learning import ActiveLearner, LearningSets, Settings
from labelloop.runtime import run_in_parallel
from labelloop.sources.csv_files import read_lines, read_posts
from labelloop.sources.pinned import pin
from labelloop.sources.tables import Table
from labelloop.sources.topics import FolderTopic
from labelloop.streaming.consumer import PostConsumer
from labelloop.streaming.runner import Progress


def run_flow(
    lines: DataFrame,
    featurizer: Featurizer,
    folder: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Split, publish, consume, ingest and train under ``folder``, and return the learning curve.

    Rerunning resumes the pipeline. If the folder was initialized with a different corpus or
    settings, the run fails before modifying anything.
    """
    spark = lines.sparkSession
    fingerprints = {
        "corpus": _fingerprint_corpus(lines),
        "features": featurizer.fingerprint,
    }
    pin(spark, folder, fingerprints | settings.fixed())
    split_path = f"{folder}/split"

    def get_quarantine(stage: str) -> Table:
        return Table(f"{folder}/quarantine/{stage}")

    def index_test_set() -> DataFrame:
        topic = FolderTopic(f"{folder}/topic")
        ingest.publish(
            read_lines(spark, f"{split_path}/test"), topic, get_quarantine("test")
        )
        consumer = PostConsumer(spark, f"{folder}/test")
        consumer.run(topic.subscribe(spark), Progress(f"{folder}/progress"))
        return consumer.read()

    def ingest_pool() -> DataFrame:
        pool_lines = read_lines(spark, f"{split_path}/pool")
        raw_pool = ingest.load_pool(
            pool_lines, Table(f"{folder}/pool"), get_quarantine("pool")
        )
        return raw_pool.withColumn("id", col("id").cast("bigint"))

    posts = ingest.load_posts(lines, get_quarantine("corpus"), "line_id")
    splitting.write_sets(splitting.split_all_posts(posts, settings.seed), split_path)
    test, pool = run_in_parallel(spark, index_test_set, ingest_pool)

    run_path = f"{folder}/run"
    init = read_posts(spark, f"{split_path}/init", multi_line=False)
    datasets = LearningSets.prepare(init, test, pool, featurizer, run_path)
    labels = read_posts(spark, f"{split_path}/labels", schemas.LABELS, multi_line=False)
    learner = ActiveLearner(datasets, labels, run_path, settings)
    curve_rounds = learner.run().filter(col("round_no") < CURVE_POINTS)
    return curve_rounds.join(
        learning_curve(learner.log.metrics.read()), "n_new_samples"
    ).selectExpr(
        "round_no",
        f"{datasets.test.weights.n_rows}L AS n_indexed",
        "n_remaining",
        "n_new_samples",
        "max_acc AS acc",
        "max_f1_neg AS f1_neg",
        "max_f1_pos AS f1_pos",
    )


def _fingerprint_corpus(lines: DataFrame) -> str:
    """Return a corpus fingerprint that is independent of how the input is partitioned."""
    digest = lines.selectExpr(
        "count(*)", "sum(CAST(xxhash64(raw_line) AS decimal(38, 0)))"
    ).first()
    return "{} lines with checksum {}".format(*digest)
