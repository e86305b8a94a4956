"""Queries that select pool posts for labelling by the current model's uncertainty."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from labelloop import schemas
from labelloop.operators import selection
from labelloop.operators.selection import DEFAULT_BATCH_SHARE, DEFAULT_BATCH_SIZE
from labelloop.plans import labelling
from labelloop.queries.inputs import (
    load_featurizer,
    load_latest_model,
    load_scored_pool,
)
from labelloop.queries.scoring import SCORE_POOL_SQL
from labelloop.scratch import new_scratch_path
from labelloop.sources.journal import Journal
from labelloop.sources.tables import read_table, read_texts

BUDGET_PERCENTS = (1, 5, 10, 25, 50)
ALLOWED_OVERSHOOT = Fraction(1, 20)


def rank_labelling_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the entire pool by uncertainty and split it into batches for annotators."""
    scored = load_scored_pool(spark, data_dir).select("id", "uncertainty")
    return selection.build_labelling_queue(scored, DEFAULT_BATCH_SIZE)


LABELLING_QUEUE_SQL = f"""
SELECT id, uncertainty, row_number() OVER (ORDER BY uncertainty DESC, id) AS queue_rank,
       (queue_rank + 4999) // 5000 AS batch_no
FROM ({SCORE_POOL_SQL})
"""


def select_most_uncertain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a label request for the 5,000 posts with the highest uncertainty."""
    pool = read_table(spark, data_dir, "pool_posts")
    return selection.build_label_request(
        pool, load_scored_pool(spark, data_dir), DEFAULT_BATCH_SIZE
    )


MOST_UNCERTAIN_SQL = f"""
SELECT DISTINCT id, post_date, flag, user_name, text, uncertainty
FROM pool_posts JOIN ({LABELLING_QUEUE_SQL}) USING (id) WHERE batch_no = 1
"""


def select_by_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each author's most uncertain posts, with quotas proportional to post count."""
    scored = load_scored_pool(spark, data_dir, "user_name").select(
        "id", "user_name", "uncertainty"
    )
    return selection.select_by_quota(
        scored, "user_name", DEFAULT_BATCH_SIZE
    ).selectExpr(
        *scored.columns, "int(group_rank) AS group_rank", "int(quota) AS quota"
    )


SELECT_BY_QUOTA_SQL = f"""
SELECT id, user_name, uncertainty, group_rank, least(m, (5000 * m + n - 1) // n)::INT AS quota
FROM (
    SELECT *, count(*) OVER () AS n, count(*) OVER (PARTITION BY user_name) AS m,
           (row_number() OVER (PARTITION BY user_name ORDER BY uncertainty DESC, id))::INT
               AS group_rank
    FROM ({SCORE_POOL_SQL}) JOIN (SELECT DISTINCT id, user_name FROM pool_posts) USING (id)
)
WHERE group_rank <= quota
"""


def partition_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the most uncertain 5% of a stored pool to a label request and return both parts."""
    pool_schema = f"{schemas.POSTS}, uncertainty double"
    pool = Journal(spark, new_scratch_path(spark, "pool"), pool_schema)
    requests = Journal(spark, new_scratch_path(spark, "requests"), schemas.POSTS)
    pool.add("scored", load_scored_pool(spark, data_dir, *schemas.CONTENT_COLUMNS))
    labelling.move_to_request(pool, requests, "first", DEFAULT_BATCH_SHARE)
    queried = requests.read().select("id", "user_name", lit(True).alias("queried"))
    return queried.union(pool.latest().select("id", "user_name", lit(False)))


PARTITION_POOL_SQL = f"""
SELECT id, user_name, queue_rank <= (count(*) OVER () + 19) // 20 AS queried
FROM ({LABELLING_QUEUE_SQL}) JOIN (SELECT DISTINCT id, user_name FROM pool_posts) USING (id)
"""


def next_batch(spark: SparkSession, data_dir: str) -> labelling.LabelledBatch:
    """Build the current model's next label request and join it to its labels."""
    return labelling.next_batch(
        read_texts(spark, data_dir, "pool_posts"),
        read_table(spark, data_dir, "post_labels"),
        load_featurizer(spark, data_dir),
        load_latest_model(spark, data_dir),
        DEFAULT_BATCH_SIZE,
    )


def label_next_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next training batch: the most uncertain posts joined to their labels."""
    return next_batch(spark, data_dir).labelled


NEXT_BATCH_SQL = f"""
SELECT DISTINCT id, target, post_date, flag, user_name, text
FROM ({MOST_UNCERTAIN_SQL}) JOIN post_labels USING (id, user_name)
"""


def approx_select_uncertain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the most uncertain 5% of the pool.

    The selection may exceed its target size by up to 5% to reduce passes over the data.
    """
    scored = load_scored_pool(spark, data_dir).select("id", "uncertainty")
    return selection.flag_most_uncertain(scored, DEFAULT_BATCH_SHARE, ALLOWED_OVERSHOOT)


def approx_uncertainty_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uncertainty threshold for each labelling budget (a percentage of the pool)."""
    return selection.estimate_uncertainty_cutoffs(
        load_scored_pool(spark, data_dir), BUDGET_PERCENTS
    )
