"""Streaming jobs for the pool: file ingestion, running term weights, and joining labels to posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from labelloop import schemas
from labelloop.operators import deliveries
from labelloop.operators.features import (
    TERM_WEIGHTS_SCHEMA,
    Featurizer,
    TermWeights,
    document_frequencies,
)
from labelloop.operators.labels import LABEL_KEY, join_labels
from labelloop.operators.lookup import prefilter_by_keys
from labelloop.runtime import cached, run_in_parallel
from labelloop.sources.journal import Journal
from labelloop.sources.keyed_table import KeyedTable, KeySummaryTable
from labelloop.streaming.runner import Progress, run_batches, state_partition_settings

_POLL_SECONDS = 5
# The state is one counter per bucket, and each task pre-aggregates its rows before the shuffle.
_WEIGHT_STATE_PARTITIONS = 4


def ingest_arriving_files(
    lines: DataFrame, pool_dir: str, quarantine_dir: str, config: Progress
) -> DataFrame:
    """Append a stream of CSV lines to the pool without their targets, and return the pool.

    Spark's file source and file sink together load each file exactly once across restarts.
    """
    posts = deliveries.parse_unlabelled_records(lines, "file_name")
    rejected = deliveries.rejected_lines(lines, typed=False)
    queries = []
    try:
        queries.append(config.writer(posts, "pool").start(pool_dir, "parquet"))
        queries.append(
            config.writer(rejected, "quarantine").start(quarantine_dir, "parquet")
        )
        # Poll both queries so that a failure in either is raised while the other is still running.
        while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
    return lines.sparkSession.read.schema(posts.schema).parquet(pool_dir)


class RunningWeights:
    """Updates document frequencies and term weights as posts arrive."""

    def __init__(self, spark: SparkSession, base_dir: str, featurizer: Featurizer):
        self._weights = Journal(spark, f"{base_dir}/weights", TERM_WEIGHTS_SCHEMA)
        self._featurizer = featurizer

    def read(self) -> DataFrame:
        """Return the term weights as of the latest batch."""
        return self._weights.latest()

    def run(self, posts: DataFrame, config: Progress) -> None:
        """Aggregate document frequencies over a stream of posts, resuming from the checkpoint."""
        doc_freqs = document_frequencies(self._featurizer.count_terms(posts))
        defaults = state_partition_settings(_WEIGHT_STATE_PARTITIONS)
        run_batches(doc_freqs, self._refresh, config, "complete", defaults)

    def _refresh(self, batch_name: str, doc_freqs: DataFrame) -> None:
        weights = TermWeights.from_usage(doc_freqs.collect(), self._featurizer.buckets)
        self._weights.replace(batch_name, weights.to_frame(self._weights.spark))


class LabelMatcher:
    """Incrementally joins each post to all of its labels, regardless of arrival order.

    Either side may be arbitrarily late, so the full history must be retained. It is stored in two
    keyed tables rather than in the state store, which would fix the number of partitions.
    New posts are joined to all labels, and new labels to earlier posts, so each pair is produced
    once. Stored rows that cannot match the batch are filtered out before any shuffle.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._posts = KeySummaryTable(
            spark,
            f"{base_dir}/seen-posts",
            "id bigint, user_name string, text string",
            LABEL_KEY,
        )
        self._labels = KeySummaryTable(
            spark, f"{base_dir}/seen-labels", schemas.LABELS, schemas.LABEL_COLUMNS
        )
        self._labelled = KeyedTable(
            spark,
            f"{base_dir}/labelled",
            "id bigint, target double, user_name string, text string",
            ["id", "target"],
            # Both sides are deduplicated before the join, so a pair repeats at most once per stored part.
            merge_batches=False,
        )

    def read(self) -> DataFrame:
        """Return the labelled posts as of the latest batch."""
        return self._labelled.read()

    def run(self, posts: DataFrame, labels: DataFrame, config: Progress) -> None:
        """Join the post and label streams, resuming from the checkpoint."""
        events = posts.select(
            *LABEL_KEY, "text", lit(True).alias("is_post")
        ).unionByName(
            labels.select(*schemas.LABEL_COLUMNS, lit(False).alias("is_post")),
            allowMissingColumns=True,
        )
        run_batches(events.filter("user_name IS NOT NULL"), self._match, config)

    def _match(self, batch_name: str, batch_df: DataFrame) -> None:
        with cached(batch_df) as events:
            posts = events.filter("is_post").select(*LABEL_KEY, "text")
            labels = events.filter("NOT is_post").select(*schemas.LABEL_COLUMNS)
            # Write sequentially: concurrent writes would both try to populate the empty cache.
            self._posts.upsert(batch_name, posts)
            self._labels.upsert(batch_name, labels)
        new_posts, old_posts = self._posts.batch_and_earlier(batch_name)
        new_labels, old_labels = self._labels.batch_and_earlier(batch_name)
        candidate_labels = all_labels = old_labels.union(new_labels)
        candidate_posts = old_posts
        # The first batch has no earlier rows to prefilter.
        if not self._posts.began_with(batch_name):
            post_summary = self._posts.key_summary(batch_name)
            label_summary = self._labels.key_summary(batch_name)
            candidate_labels, candidate_posts = run_in_parallel(
                batch_df.sparkSession,
                lambda: prefilter_by_keys(
                    all_labels, new_posts.select("id"), post_summary
                ),
                lambda: prefilter_by_keys(
                    old_posts, new_labels.select("id"), label_summary
                ),
            )
        # Both sides grow with the batch, so use sort-merge joins instead of broadcasting.
        new_post_matches = join_labels(new_posts, candidate_labels.hint("merge"))
        old_post_matches = join_labels(candidate_posts, new_labels.hint("merge"))
        self._labelled.upsert(
            batch_name, new_post_matches.unionByName(old_post_matches)
        )
