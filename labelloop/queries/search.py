"""Queries for full-text indexing and search of posts."""

from pyspark.sql import DataFrame, SparkSession

from labelloop.operators import search
from labelloop.operators.search import Requests, SearchIndex
from labelloop.queries import sql_parts as sql
from labelloop.queries.inputs import new_stream_config, stream_table
from labelloop.queries.topic import LATEST_POSTS_SQL
from labelloop.scratch import new_scratch_path
from labelloop.sources.tables import read_table, read_texts
from labelloop.streaming.search import RunningIndex

DEFAULT_QUERY = "Good morning, coffee!"


def _build_stored_index(spark: SparkSession, data_dir: str) -> SearchIndex:
    index_dir = new_scratch_path(spark, "index")
    SearchIndex.build(read_texts(spark, data_dir, "pool_posts")).save(index_dir)
    return SearchIndex.load(spark, index_dir)


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the pool's inverted index, and return the stored postings."""
    return _build_stored_index(spark, data_dir).postings


SEARCH_INDEX_SQL = f"""
SELECT term, id, count(*)::INT AS tf, (sum(count(*)) OVER (PARTITION BY id))::INT AS doc_length,
       count(*) OVER (PARTITION BY term) AS df
FROM (
    SELECT id, unnest({sql.search_terms("text")}) AS term
    FROM (SELECT DISTINCT id, text FROM pool_posts)
)
GROUP BY term, id
"""


def _search_results_sql(requests: str) -> str:
    return f"""
    WITH postings AS MATERIALIZED ({SEARCH_INDEX_SQL}),
    corpus AS (SELECT count(DISTINCT id) AS n, sum(tf) / n AS mean_length FROM postings),
    asked AS (
        SELECT DISTINCT request_id, unnest({sql.search_terms("query_text")}) AS term FROM {requests}
    ),
    scores AS (
        SELECT request_id, id, sum(
            ln(1 + (n - df + 0.5) / (df + 0.5))
            * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * doc_length / mean_length))
        ) AS score
        FROM postings JOIN asked USING (term), corpus GROUP BY request_id, id
    )
    SELECT request_id,
           (row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, id))::INT
               AS rank_no,
           id, score, count(*) OVER (PARTITION BY request_id) AS n_matches
    FROM scores QUALIFY rank_no <= 10
    """


def search_posts(
    spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY
) -> DataFrame:
    """Return the top 10 pool posts for a text query, ranked by BM25."""
    return search.search_text(read_texts(spark, data_dir, "pool_posts"), query)


SEARCH_POSTS_SQL = f"""
SELECT rank_no, id, score
FROM ({_search_results_sql(f"(SELECT 1 AS request_id, '{DEFAULT_QUERY}' AS query_text)")})
"""


def search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pool posts and the match count for each stored search request."""
    return search.search_posts(
        read_texts(spark, data_dir, "pool_posts"),
        read_table(spark, data_dir, "search_requests"),
    )


SEARCH_BATCH_SQL = _search_results_sql("search_requests")


def search_stored_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``search_batch`` results from a saved index, reading only the requested terms."""
    requests = Requests(read_table(spark, data_dir, "search_requests"))
    return _build_stored_index(spark, data_dir).search(requests)


def stream_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally index new and updated posts from the topic, and return the postings."""
    index = RunningIndex(spark, new_scratch_path(spark, "index"))
    index.run(stream_table(spark, data_dir, "topic_messages"), new_stream_config(spark))
    return index.read()


CURRENT_POSTINGS_SQL = f"""
SELECT term, id, count(*)::INT AS tf, message_id
FROM (SELECT id, message_id, unnest({sql.search_terms("text")}) AS term FROM ({LATEST_POSTS_SQL}))
GROUP BY term, id, message_id
"""
