"""Streaming consumers for topics of JSON posts."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from labelloop import schemas
from labelloop.operators.messages import IS_VALID, decode
from labelloop.runtime import cached, run_in_parallel
from labelloop.sources.keyed_table import KeyedTable
from labelloop.streaming.runner import Progress, run_batches

# Version assigned to bulk-loaded rows so that any message supersedes them.
MIN_MESSAGE_ID = -(2**63)


class TopicJob(ABC):
    """Base class for jobs that keep the tables under a folder in sync with a topic.

    Invalid messages never fail the job; each is stored once in the ``rejects`` dead-letter table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.rejects = KeyedTable(
            spark,
            f"{folder}/rejects",
            "message_id bigint, status string, payload string",
            ["message_id"],
        )

    def run(self, messages: DataFrame, stream_config: Progress) -> None:
        """Process a stream of messages, resuming from the checkpoint."""
        run_batches(self.prepare(messages), self._store, stream_config)

    def process(self, batch_name: str, messages: DataFrame) -> None:
        """Process one batch of messages. Idempotent for a given ``batch_name``."""
        self._store(batch_name, self.prepare(messages))

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Apply per-message transformations, which must include decoding."""
        return decode(messages)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of its latest batch."""

    @abstractmethod
    def apply(self, batch_name: str, prepared: DataFrame) -> None:
        """Apply a prepared batch to the job's tables."""

    def _store(self, batch_name: str, batch: DataFrame) -> None:
        with cached(batch) as prepared:
            # Materialize the cache first so that the two writes do not each decode the batch.
            prepared.count()
            run_in_parallel(
                self.spark,
                lambda: self.apply(batch_name, prepared),
                lambda: self.rejects.upsert(
                    batch_name, prepared.filter(f"NOT {IS_VALID}")
                ),
            )


class PostConsumer(TopicJob):
    """A consumer that maintains the latest version and delivery count of each post."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._posts = KeyedTable(
            spark,
            f"{folder}/posts",
            f"{schemas.LABELLED_POSTS}, message_id bigint, n_deliveries bigint, n_loads bigint",
            ["id"],
            "message_id",
            totals=["n_deliveries", "n_loads"],
        )

    def read(self) -> DataFrame:
        return self._posts.read()

    def preload(self, posts: DataFrame) -> None:
        """Seed the table with existing posts, setting ``n_loads`` to 1. Messages supersede them."""
        version_expr = f"bigint({MIN_MESSAGE_ID}) AS message_id"
        seed_posts = posts.selectExpr(
            "*", version_expr, "0L AS n_deliveries", "1L AS n_loads"
        )
        self._posts.upsert("preload", seed_posts)

    def apply(self, batch_name: str, prepared: DataFrame) -> None:
        updates = prepared.filter(IS_VALID).selectExpr(
            "*", "1L AS n_deliveries", "0L AS n_loads"
        )
        self._posts.upsert(batch_name, updates)
