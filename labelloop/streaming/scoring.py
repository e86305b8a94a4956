"""Score a topic's posts with a frozen model and maintain incremental views of the scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, row_number

from labelloop import schemas
from labelloop.operators.evaluation import (
    METRIC_COUNTS_SCHEMA,
    aggregate_metrics,
    compute_metric_counts,
)
from labelloop.operators.messages import IS_VALID
from labelloop.operators.scoring import SCORE_COLUMNS, Scorer
from labelloop.operators.selection import (
    DEFAULT_BATCH_SIZE,
    MOST_UNCERTAIN_FIRST,
    most_uncertain_predicate,
)
from labelloop.operators.versions import latest_per_key
from labelloop.scratch import ScratchTable
from labelloop.sources.journal import Journal
from labelloop.sources.keyed_table import KeyedTable
from labelloop.streaming.consumer import TopicJob

_SCORES_SCHEMA = (
    "message_id bigint, id bigint, target double, "
    "p_positive double, prediction double, uncertainty double"
)
_CANDIDATE_COLUMNS = ("id", "message_id", "uncertainty")
_SHORTLIST_SCHEMA = "rank_no int, id bigint, message_id bigint, uncertainty double"


class MessageScores(TopicJob):
    """Stores the scores of every valid message, including older versions of a post."""

    key = "message_id"

    def __init__(self, spark: SparkSession, base_dir: str, scorer: Scorer):
        super().__init__(spark, base_dir)
        self._scores = KeyedTable(
            spark, f"{base_dir}/scores", _SCORES_SCHEMA, [self.key], "message_id"
        )
        self._scorer = scorer

    def read(self) -> DataFrame:
        return self._scores.read()

    def prepare(self, messages: DataFrame) -> DataFrame:
        scored = self._scorer.score(super().prepare(messages))
        return scored.select(
            "message_id", "status", "payload", "id", "target", *SCORE_COLUMNS
        )

    def apply(self, batch_name: str, prepared: DataFrame) -> None:
        self._scores.upsert(batch_name, prepared.filter(IS_VALID))


class RunningMetrics(MessageScores):
    """Maintains the model's metrics over the latest version of every test post.

    Each batch adds the metric counts of new versions and retracts those of superseded versions.
    """

    key = "id"

    def __init__(self, spark: SparkSession, base_dir: str, scorer: Scorer):
        super().__init__(spark, base_dir, scorer)
        schema = f"{METRIC_COUNTS_SCHEMA}, n_test bigint, {schemas.METRICS}"
        self._metrics = Journal(spark, f"{base_dir}/metrics", schema)

    def read(self) -> DataFrame:
        return self._metrics.latest()

    def apply(self, batch_name: str, prepared: DataFrame) -> None:
        if self._metrics.has(batch_name):
            return
        super().apply(batch_name, prepared)
        changes = self._scores.changes(batch_name)
        signed_changes = changes.selectExpr(
            "stack(2, 1, new, -1, old) AS (sign, version)"
        )
        deltas = compute_metric_counts(
            signed_changes.select("sign", "version.*"), sign="sign"
        )
        totals = aggregate_metrics(deltas.union(self.read().select(*deltas.columns)))
        self._metrics.replace(batch_name, totals)


class Shortlist(MessageScores):
    """Maintains the top ``size`` posts, ranked by the uncertainty of their latest versions.

    Up to twice as many are stored, always an exact prefix of the full ranking. Each batch is
    merged into that prefix, with the extra rows acting as a buffer to replace superseded versions.
    The ranking is recomputed from all scores only when the buffer is exhausted.
    """

    key = "id"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        scorer: Scorer,
        size: int = DEFAULT_BATCH_SIZE,
    ):
        super().__init__(spark, base_dir, scorer)
        self._heads = Journal(spark, f"{base_dir}/shortlist", _SHORTLIST_SCHEMA)
        self._size = size

    def read(self) -> DataFrame:
        return self._heads.latest().filter(col("rank_no") <= self._size)

    def apply(self, batch_name: str, prepared: DataFrame) -> None:
        super().apply(batch_name, prepared)
        if not self._heads.has(batch_name) and not self._merge_into_head(batch_name):
            with ScratchTable(
                self._scores.read().select(*_CANDIDATE_COLUMNS), "scores"
            ) as all_scores:
                self._store_head(batch_name, all_scores)

    def _merge_into_head(self, batch_name: str) -> bool:
        """Merge the batch into the stored top-k, or return False if too few posts would remain."""
        top_k = self._heads.latest()
        cutoff = top_k.orderBy(desc("rank_no")).first()
        if cutoff is None or cutoff.rank_no < self._size:
            return False
        new_scores = self._scores.changes(batch_name).select("new.*")
        versions = top_k.select(*_CANDIDATE_COLUMNS).union(
            new_scores.select(*_CANDIDATE_COLUMNS)
        )
        # Rows below the previous cutoff may be outranked by posts outside the stored top-k.
        uncertainty = col("uncertainty")
        meets_cutoff = (uncertainty > cutoff.uncertainty) | (
            (uncertainty == cutoff.uncertainty) & (col("id") <= cutoff.id)
        )
        candidates = latest_per_key(versions, ["id"], "message_id").filter(meets_cutoff)
        with ScratchTable(candidates, "head") as merged:
            has_enough_rows = merged.count() >= self._size
            if has_enough_rows:
                self._store_head(batch_name, merged)
        return has_enough_rows

    def _store_head(self, batch_name: str, candidates: DataFrame) -> None:
        sort_cols = [expr(key) for key in MOST_UNCERTAIN_FIRST]
        top_k = candidates.filter(most_uncertain_predicate(candidates, 2 * self._size))
        # The limit drops no rows; it tells the planner that the unpartitioned window is small.
        bounded = top_k.orderBy(*sort_cols).limit(2 * self._size)
        rank_no = row_number().over(Window.orderBy(*sort_cols))
        self._heads.replace(batch_name, bounded.withColumn("rank_no", rank_no))
