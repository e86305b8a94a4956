"""Queries that build and validate the initial, test and pool sets and join labels to the pool."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from labelloop.operators import labels, sampling
from labelloop.plans import ingest, labelling, splitting
from labelloop.queries.deliveries import VALIDATED_LINES_SQL, read_posts_csv
from labelloop.queries.inputs import new_stream_config, new_scratch_table, stream_table
from labelloop.runtime import run_in_parallel
from labelloop.schemas import LABELS
from labelloop.scratch import new_scratch_path
from labelloop.sources.csv_files import read_posts
from labelloop.sources.tables import read_table, read_texts
from labelloop.streaming.pool import LabelMatcher

SAMPLE_SHARE = Fraction(1, 10)


def _sets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, data_dir, f"{name}_posts")
        for name in ("init", "test", "pool")
    }


def split_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write default-sized splits and their labels, and return each valid line's assignment."""
    assignments, sampled = splitting.sample_sets(read_posts_csv(spark, data_dir))
    splitting.write_sets(sampled, new_scratch_path(spark, "sets"))
    return assignments.selectExpr("id", "target", "split = 'init' AS is_init", "split")


def _split_and_write_sets(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    lines = read_texts(spark, data_dir, "corpus_lines")
    posts = ingest.load_posts(lines, new_scratch_table(spark, "quarantine"), "line_id")
    assignments = splitting.split_all_posts(posts)
    splitting.write_sets(assignments, output_dir)
    return assignments


def split_whole_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each distinct post to exactly one split and return the assignments."""
    assignments = _split_and_write_sets(
        spark, data_dir, new_scratch_path(spark, "sets")
    )
    return assignments.selectExpr(
        "id", "user_name", "target", "split = 'init' AS is_init", "split"
    )


def export_label_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the full corpus and read back the labels of all three sets as the learning loop does."""
    output_dir = new_scratch_path(spark, "sets")
    _split_and_write_sets(spark, data_dir, output_dir)
    return read_posts(spark, f"{output_dir}/labels", LABELS)


LABEL_FILE_SQL = f"""
SELECT try_cast(fields[2] AS BIGINT) AS id, nullif(fields[5], '') AS user_name,
       try_cast(fields[1] AS DOUBLE) AS target
FROM ({VALIDATED_LINES_SQL}) WHERE verdict = 'valid'
QUALIFY line_id = min(line_id) OVER (PARTITION BY id)
"""


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pool posts with an exact 10% sample flagged as ``drawn``."""
    pool = read_table(spark, data_dir, "pool_posts")
    return sampling.sample_exact(pool.select("id", "user_name"), SAMPLE_SHARE)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled initial rows with 10% held out for validation, stratified by class."""
    init_posts = read_table(spark, data_dir, "init_posts")
    return sampling.stratified_split(init_posts.select("id", "target"))


def exclude_held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out pool posts that also appear in the initial or test set."""
    datasets = _sets(spark, data_dir)
    return labels.exclude_held_out(datasets["pool"], datasets["init"], datasets["test"])


EXCLUDE_HELD_OUT_SQL = """
SELECT id, post_date, flag, user_name, text FROM pool_posts
WHERE id NOT IN (SELECT id FROM init_posts UNION SELECT id FROM test_posts)
"""


def set_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post ids that leak across datasets, or no rows if the datasets are disjoint."""
    return labels.dataset_overlap(_sets(spark, data_dir))


SET_OVERLAP_SQL = """
SELECT id, count(*) FILTER (set_name = 'init') AS n_init,
       count(*) FILTER (set_name = 'test') AS n_test, count(*) FILTER (set_name = 'pool') AS n_pool
FROM (
    SELECT id, 'init' AS set_name FROM init_posts
    UNION ALL SELECT id, 'test' FROM test_posts
    UNION ALL SELECT id, 'pool' FROM pool_posts
)
GROUP BY id HAVING count(DISTINCT set_name) > 1
"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution per dataset, counting each pool post's distinct labels."""
    datasets = _sets(spark, data_dir)
    datasets["pool"] = labels.attach_labels(
        datasets["pool"].select(*labels.LABEL_KEY),
        read_table(spark, data_dir, "post_labels"),
    )
    return labels.class_balance(datasets)


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join pool posts to their labels, returning one row per labelled post and distinct target."""
    return labels.attach_labels(
        read_table(spark, data_dir, "pool_posts"),
        read_table(spark, data_dir, "post_labels"),
    )


ATTACH_LABELS_SQL = """
SELECT DISTINCT id, target, post_date, flag, user_name, text
FROM pool_posts JOIN post_labels USING (id, user_name)
"""

CLASS_BALANCE_SQL = f"""
SELECT set_name, target, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY set_name) AS share
FROM (
    SELECT 'init' AS set_name, target FROM init_posts
    UNION ALL SELECT 'test', target FROM test_posts
    UNION ALL SELECT 'pool', target FROM ({ATTACH_LABELS_SQL})
)
WHERE target IS NOT NULL GROUP BY set_name, target
"""


def stream_attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join a stream of posts to a stream of labels and return the labelled posts."""
    post_stream, label_stream = run_in_parallel(
        spark,
        lambda: stream_table(spark, data_dir, "pool_posts"),
        lambda: stream_table(spark, data_dir, "post_labels"),
    )
    matcher = LabelMatcher(spark, new_scratch_path(spark, "matches"))
    matcher.run(post_stream, label_stream, new_stream_config(spark))
    return matcher.read()


MATCHED_LABELS_SQL = f"SELECT id, target, user_name, text FROM ({ATTACH_LABELS_SQL})"


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each author's pool posts with negative, positive, conflicting or missing labels."""
    return labels.label_coverage(
        read_table(spark, data_dir, "pool_posts"),
        read_table(spark, data_dir, "post_labels"),
    )


LABEL_COVERAGE_SQL = """
SELECT user_name, count(*) AS n_posts,
       count(*) FILTER (negative AND NOT positive) AS n_negative,
       count(*) FILTER (positive AND NOT negative) AS n_positive,
       count(*) FILTER (negative AND positive) AS n_conflicting,
       count(*) FILTER (NOT negative AND NOT positive) AS n_unlabelled
FROM (
    SELECT id, user_name, count(*) FILTER (target = 0) > 0 AS negative,
           count(*) FILTER (target = 4) > 0 AS positive
    FROM pool_posts LEFT JOIN post_labels USING (id, user_name) GROUP BY id, user_name
)
GROUP BY user_name
"""


def labelling_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog of unlabelled pool posts and the mean wait of labelled ones."""
    tables = ("pool_posts", "pool_arrivals", "label_arrivals")
    return labels.labelling_backlog(
        *(read_table(spark, data_dir, name) for name in tables)
    )


LABELLING_BACKLOG_SQL = """
WITH timed AS (
    SELECT min(a.arrived_at) AS arrived, min(l.arrived_at) AS labelled
    FROM (SELECT DISTINCT id, user_name FROM pool_posts) p
    JOIN pool_arrivals a ON a.id = p.id
    LEFT JOIN label_arrivals l ON l.id = p.id AND l.user_name = p.user_name AND l.target IN (0, 4)
    GROUP BY p.id
),
arrivals AS (SELECT arrived::DATE AS day, count(*) AS n_in FROM timed GROUP BY day),
answers AS (
    SELECT greatest(arrived, labelled)::DATE AS day, count(*) AS n_out,
           avg(greatest(epoch_us(labelled) - epoch_us(arrived), 0)) / 3.6e9 AS mean_wait_hours
    FROM timed WHERE labelled IS NOT NULL GROUP BY day
)
SELECT day, coalesce(n_in, 0) AS n_arrived, coalesce(n_out, 0) AS n_answered,
       (sum(n_arrived - n_answered) OVER (ORDER BY day))::BIGINT AS n_waiting, mean_wait_hours
FROM arrivals FULL JOIN answers USING (day)
"""


def grow_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a training table with the initial set, append the labelled pool and return all rows."""
    training_table = new_scratch_table(spark, "training")
    labelling.initialize_training_set(
        training_table, read_table(spark, data_dir, "init_posts")
    )
    return labelling.extend_training_set(training_table, attach_labels(spark, data_dir))


GROWN_TRAINING_SET_SQL = f"""
SELECT id, target, user_name, text, 'init' AS origin FROM init_posts
UNION ALL SELECT id, target, user_name, text, 'pool' FROM ({ATTACH_LABELS_SQL})
"""
