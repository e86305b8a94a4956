"""Queries that decode, consume and monitor the topic archived in ``topic_messages``."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from labelloop.operators import messages
from labelloop.queries.inputs import new_stream_config, stream_table
from labelloop.schemas import CONTENT_COLUMNS, LABELLED_COLUMNS
from labelloop.scratch import new_scratch_path
from labelloop.sources.replay import replay
from labelloop.sources.tables import read_table, read_texts
from labelloop.streaming.consumer import PostConsumer
from labelloop.streaming.traffic import TrafficMonitor


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct message into typed post columns, with an error status if invalid."""
    topic = read_table(spark, data_dir, "topic_messages")
    return messages.decode(topic.select("message_id", "payload").distinct()).drop(
        "payload"
    )


# DuckDB accepts NaN, Infinity and trailing commas in JSON, so reject them outside string literals.
DECODE_MESSAGES_SQL = r"""
WITH parsed AS MATERIALIZED (
    SELECT DISTINCT message_id, CASE
        WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[]}]'
        ) THEN payload
    END AS body
    FROM topic_messages
),
judged AS MATERIALIZED (
    SELECT message_id, CASE
        WHEN body IS NULL THEN 'malformed'
        WHEN regexp_full_match(body ->> '$.id', '[0-9]{1,18}') THEN 'ok'
        ELSE 'bad_id'
    END AS status, if(status = 'ok', body, NULL) AS post
    FROM parsed
)
SELECT message_id, status, (post ->> '$.id')::BIGINT AS id,
       if(json_type(post, '$.target') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
          try_cast(post ->> '$.target' AS DOUBLE), NULL) AS target,
       if(json_type(post, '$.date') = 'VARCHAR', post ->> '$.date', NULL) AS post_date,
       if(json_type(post, '$.flag') = 'VARCHAR', post ->> '$.flag', NULL) AS flag,
       if(json_type(post, '$.user') = 'VARCHAR', post ->> '$.user', NULL) AS user_name,
       if(json_type(post, '$.text') = 'VARCHAR', post ->> '$.text', NULL) AS text
FROM judged
"""


def consume_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the entire topic as a stream and return the latest record for each post."""
    consumer = PostConsumer(spark, new_scratch_path(spark, "consumer"))
    consumer.run(
        stream_table(spark, data_dir, "topic_messages"), new_stream_config(spark)
    )
    return consumer.read().select("id", "message_id", "target", *CONTENT_COLUMNS)


LATEST_POSTS_SQL = f"""
SELECT id, message_id, target, post_date, flag, user_name, text
FROM ({DECODE_MESSAGES_SQL}) WHERE status = 'ok'
QUALIFY message_id = max(message_id) OVER (PARTITION BY id)
"""


def consume_topic_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the consumer between a batch's writes and its checkpoint commit, then restart it.

    The returned delivery counts show that each delivery was applied exactly once.
    """
    output_dir = new_scratch_path(spark, "consumer")
    stream_config = new_stream_config(spark)
    topic = replay(read_table(spark, data_dir, "topic_messages"))
    early_stop_config = replace(stream_config, stop_after=topic.n_batches // 2)
    PostConsumer(spark, output_dir).run(topic.stream, early_stop_config)
    restarted_consumer = PostConsumer(spark, output_dir)
    restarted_consumer.run(topic.stream, stream_config)
    return restarted_consumer.read().select(
        "id", "message_id", "target", "text", "n_deliveries"
    )


POST_DELIVERIES_SQL = f"""
SELECT id, message_id, target, text, n_deliveries
FROM ({LATEST_POSTS_SQL}) JOIN (
    SELECT id, count(*) AS n_deliveries
    FROM topic_messages JOIN ({DECODE_MESSAGES_SQL}) USING (message_id) GROUP BY id
) USING (id)
"""


def upsert_test_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into the test table by post id and return each row with its ``origin``."""
    consumer = PostConsumer(spark, new_scratch_path(spark, "test-index"))
    consumer.preload(read_table(spark, data_dir, "test_posts"))
    consumer.process("topic", read_texts(spark, data_dir, "topic_messages"))
    return consumer.read().selectExpr(
        *LABELLED_COLUMNS,
        "IF(n_deliveries > 0, message_id, NULL) AS message_id",
        "CASE WHEN n_loads = 0 THEN 'inserted' WHEN n_deliveries > 0 THEN 'replaced'"
        " ELSE 'kept' END AS origin",
    )


MERGED_TEST_INDEX_SQL = f"""
WITH sent AS ({LATEST_POSTS_SQL})
SELECT id, target, post_date, flag, user_name, text, message_id,
       if(id IN (SELECT id FROM test_posts), 'replaced', 'inserted') AS origin
FROM sent
UNION ALL
SELECT id, target, post_date, flag, user_name, text, NULL, 'kept'
FROM test_posts ANTI JOIN sent USING (id)
"""


def audit_test_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the test table against the topic and return missing, unsent and stale posts."""
    return messages.audit(
        read_table(spark, data_dir, "test_posts"),
        read_texts(spark, data_dir, "topic_messages"),
    )


AUDIT_TEST_INDEX_SQL = f"""
SELECT * FROM (
    SELECT coalesce(kept.id, sent.id) AS id,
           CASE WHEN kept.id IS NULL THEN 'missing' WHEN sent.id IS NULL THEN 'unsent'
                ELSE 'stale' END AS status,
           CASE WHEN status = 'stale' THEN concat_ws(',',
               CASE WHEN kept.target IS DISTINCT FROM sent.target THEN 'target' END,
               CASE WHEN kept.post_date IS DISTINCT FROM sent.post_date THEN 'post_date' END,
               CASE WHEN kept.flag IS DISTINCT FROM sent.flag THEN 'flag' END,
               CASE WHEN kept.user_name IS DISTINCT FROM sent.user_name THEN 'user_name' END,
               CASE WHEN kept.text IS DISTINCT FROM sent.text THEN 'text' END
           ) END AS differing,
           message_id
    FROM test_posts AS kept FULL JOIN ({LATEST_POSTS_SQL}) AS sent ON kept.id = sent.id
)
WHERE status != 'stale' OR differing != ''
"""


def stream_topic_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and count deliveries and distinct, invalid and late messages per hour."""
    monitor = TrafficMonitor(spark, new_scratch_path(spark, "traffic"))
    monitor.run(
        stream_table(spark, data_dir, "topic_messages"), new_stream_config(spark)
    )
    return monitor.read()


HOURLY_TRAFFIC_SQL = f"""
SELECT date_trunc('hour', coalesce(sent_at, arrived_at)) AS hour_start,
       count(*) AS n_deliveries, count(DISTINCT message_id) AS n_messages,
       count(DISTINCT message_id) FILTER (status != 'ok') AS n_invalid,
       count(DISTINCT message_id) FILTER (arrived_at > sent_at + INTERVAL 600 SECOND) AS n_late
FROM topic_messages JOIN ({DECODE_MESSAGES_SQL}) USING (message_id)
GROUP BY hour_start
"""


def approx_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the topic's median and tail delivery latency per day."""
    return messages.compute_delivery_latency(
        read_table(spark, data_dir, "topic_messages")
    )
