"""A full-text index updated incrementally from a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, inline

from labelloop.functions.expressions import value_counts
from labelloop.functions.text import search_terms
from labelloop.operators.messages import IS_VALID
from labelloop.sources.keyed_table import KeyedTable
from labelloop.streaming.consumer import TopicJob


class RunningIndex(TopicJob):
    """Maintains an inverted index with one posting per term in each post's latest text.

    Each batch upserts the postings of new versions and deletes those of removed terms.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self._postings = KeyedTable(
            spark,
            f"{base_dir}/postings",
            "term string, id bigint, tf int, message_id bigint",
            ["term", "id"],
            "message_id",
            deleted_when="tf = 0",
        )
        self._texts = KeyedTable(
            spark,
            f"{base_dir}/texts",
            "id bigint, text string, message_id bigint",
            ["id"],
            "message_id",
        )

    def read(self) -> DataFrame:
        return self._postings.read()

    def apply(self, batch_name: str, prepared: DataFrame) -> None:
        if self._postings.has(batch_name):
            return
        self._texts.upsert(batch_name, prepared.filter(IS_VALID))
        changed_posts = self._texts.changes(batch_name).select(
            "new.id",
            "new.message_id",
            search_terms(expr("coalesce(new.text, '')")).alias("terms"),
            search_terms(expr("coalesce(old.text, '')")).alias("old_terms"),
        )
        tombstones = expr(
            "transform(array_except(old_terms, terms), t -> struct(t AS value, 0 AS n))"
        )
        postings = inline(concat(value_counts(col("terms")), tombstones)).alias(
            "term", "tf"
        )
        self._postings.upsert(
            batch_name, changed_posts.select("id", "message_id", postings)
        )
