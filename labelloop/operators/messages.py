"""Decode topic messages, reconcile them with stored posts and measure delivery latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, percentile_approx

from labelloop.functions.messages import OK, decode_post
from labelloop.operators.versions import latest_per_key
from labelloop.schemas import CONTENT_COLUMNS

IS_VALID = f"(status = '{OK}')"
DELAY_MICROSECONDS = (
    "CAST(CAST(arrived_at - sent_at AS decimal(20, 6)) * 1000000 AS bigint)"
)
LATENCY_ACCURACY = 2_000


def decode(messages: DataFrame) -> DataFrame:
    """Parse each message's payload, adding ``status`` and the six post columns."""
    # Filters are not pushed through a generator, so each payload is parsed only once.
    return messages.select("*", inline(array(decode_post(col("payload")))))


def audit(stored_posts: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the ids that differ between a keyed posts table and the topic's latest versions.

    The status is ``missing`` (not in the table), ``unsent`` (not in the topic) or ``stale``, in
    which case ``differing`` lists the mismatched columns.
    """
    latest_sent = latest_per_key(
        decode(messages).filter(IS_VALID), ["id"], "message_id"
    )
    diff_exprs = ", ".join(
        f"IF(stored.{column} <=> sent.{column}, NULL, '{column}')"
        for column in ("target", *CONTENT_COLUMNS)
    )
    joined = stored_posts.alias("stored").join(
        latest_sent.alias("sent"), expr("stored.id = sent.id"), "full"
    )
    compared = joined.selectExpr(
        "coalesce(stored.id, sent.id) AS id",
        "CASE WHEN stored.id IS NULL THEN 'missing' WHEN sent.id IS NULL THEN 'unsent'"
        " ELSE 'stale' END AS status",
        f"IF(stored.id = sent.id, concat_ws(',', {diff_exprs}), NULL) AS differing",
        "sent.message_id",
    )
    return compared.filter("differing IS DISTINCT FROM ''")


def compute_delivery_latency(messages: DataFrame) -> DataFrame:
    """Return the message count, maximum latency and approximate p50 and p99 per arrival day."""
    latencies = messages.filter("sent_at IS NOT NULL").selectExpr(
        "message_id",
        "CAST(arrived_at AS date) AS arrival_day",
        f"{DELAY_MICROSECONDS} AS delay",
    )
    quantiles = percentile_approx("delay", [0.5, 0.99], LATENCY_ACCURACY)
    return (
        latencies.distinct()
        .groupBy("arrival_day")
        .agg(
            count("*").alias("n_messages"),
            F.max("delay").alias("max_us"),
            quantiles[0].alias("p50_us"),
            quantiles[1].alias("p99_us"),
        )
    )
