"""Full-text search with BM25 ranking (Robertson and Zaragoza, 2009)."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    row_number,
    sort_array,
    spark_partition_id,
)

from labelloop.functions.expressions import value_counts
from labelloop.functions.text import search_terms
from labelloop.operators.posting_lists import posting_lists, explode_postings
from labelloop.operators.ranking import ShuffleLayout, with_group_size
from labelloop.runtime import run_in_parallel, create_small_dataframe
from labelloop.scratch import materialize
from labelloop.sources.tables import Table

# BM25's term saturation and length normalisation.
K1 = 1.2
B = 0.75
DEFAULT_HITS = 10
SCORE_DECIMALS = 9
MAX_LISTED_TERMS = 10_000
POSTINGS_PER_FILE = 4_000_000

_GROUP_LIMIT_THRESHOLD = "spark.sql.optimizer.windowGroupLimitThreshold"
_POSTINGS_SCHEMA = "term string, id bigint, tf int, doc_length int, df bigint"
_STATISTICS_SCHEMA = "n_posts bigint, total_length bigint"


class Requests:
    """The distinct terms of each ``query_text``, keyed by ``request_id``.

    ``listed_terms`` holds all query terms, or None if there are too many to use as a scan filter.
    """

    def __init__(self, requests: DataFrame):
        terms = explode(array_distinct(search_terms(col("query_text"))))
        self._terms = requests.select("request_id", terms.alias("term"))
        term_rows = self._terms.take(MAX_LISTED_TERMS + 1)
        is_complete = len(term_rows) <= MAX_LISTED_TERMS
        self.listed_terms = (
            sorted({row.term for row in term_rows}) if is_complete else None
        )

    def match(self, postings: DataFrame) -> DataFrame:
        """Join the postings to each request's terms."""
        if self.listed_terms is None:
            return postings.join(self._terms, "term")
        matching_postings = postings.filter(col("term").isin(self.listed_terms))
        return matching_postings.join(broadcast(self._terms), "term")


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index with one posting per term and post.

    ``n_posts`` and ``total_length`` cover only posts that have terms. An index built for saving
    explodes its postings from ``lists``, which is already range-partitioned by term.
    """

    postings: DataFrame
    n_posts: int
    total_length: int
    lists: DataFrame | None = None

    @classmethod
    def build(cls, posts: DataFrame, *, for_saving: bool = True) -> Self:
        """Index all terms of the distinct posts, sorting by term only if ``for_saving`` is set."""
        bag_of_words = array_join(sort_array("terms"), " ").alias("bag")
        documents, statistics = _analyse_posts(posts, bag_of_words)
        materialized = materialize(posting_lists(documents), "posting-lists")
        n_posts = statistics.get["n_posts"]
        total_length = statistics.get["total_length"]
        layout = _posting_list_layout(total_length) if for_saving else None
        lists = with_group_size(
            materialized, total_length, "term", "df", weight="size", layout=layout
        )
        return cls(
            explode_postings(lists),
            n_posts,
            total_length,
            lists if for_saving else None,
        )

    @classmethod
    def build_for(cls, posts: DataFrame, requests: Requests) -> Self:
        """Index only the query terms, falling back to a full index if there are too many."""
        query_terms = requests.listed_terms
        if query_terms is None:
            return cls.build(posts, for_saving=False)
        term_counts = value_counts(
            F.filter("terms", lambda term: term.isin(query_terms))
        ).alias("counted")
        documents, statistics = _analyse_posts(posts, term_counts)
        materialized = materialize(documents, "documents")
        exploded = materialized.selectExpr(
            "inline(counted) AS (term, tf)", "id", "doc_length"
        )
        postings = exploded.select("term", "id", "tf", "doc_length")
        doc_frequencies = postings.groupBy("term").agg(count("*").alias("df"))
        return cls(postings.join(broadcast(doc_frequencies), "term"), **statistics.get)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load an index written by ``save``."""
        statistics = (
            Table(f"{folder}/statistics").read(spark, _STATISTICS_SCHEMA).first()
        )
        return cls(
            Table(f"{folder}/postings").read(spark, _POSTINGS_SCHEMA), *statistics
        )

    def save(self, folder: str) -> None:
        """Write the index to ``folder``, overwriting any existing index.

        Each file holds its own sorted range of terms, so a search reads few files. The postings of
        a very common term span several files.
        """
        spark = self.postings.sparkSession
        statistics = create_small_dataframe(spark, [vars(self)], _STATISTICS_SCHEMA)
        partitioned = self.postings
        if self.lists is None:
            partitioned = _range_partition_by_term(
                self.postings, col("id"), self.total_length
            )
        run_in_parallel(
            spark,
            lambda: Table(f"{folder}/postings").replace(partitioned),
            lambda: Table(f"{folder}/statistics").replace(statistics),
        )

    def search(self, requests: Requests, hits: int = DEFAULT_HITS) -> DataFrame:
        """Return the top hits per request, with ``n_matches`` counting posts that match any term.

        Only each partition's top hits enter the final ranking, so a very common term does not
        overload a single task.
        """
        scores = candidates = materialize(self._scores(requests), "matches")
        # Up to this threshold, Spark applies the per-partition limit itself.
        if hits > int(scores.sparkSession.conf.get(_GROUP_LIMIT_THRESHOLD)):
            tagged = scores.withColumn("task", spark_partition_id())
            candidates = _top_hits_per_group(tagged, hits, "request_id", "task")
        match_counts = scores.groupBy("request_id").agg(count("*").alias("n_matches"))
        results = _top_hits_per_group(candidates, hits, "request_id").join(
            match_counts, "request_id", "left"
        )
        return results.select("request_id", "rank_no", "id", "score", "n_matches")

    def best_hits(self, request: Requests, hits: int = DEFAULT_HITS) -> DataFrame:
        """Return a single request's top hits using a per-partition top-k, without materializing."""
        top_hits = self._scores(request).orderBy(*_relevance_order()).limit(hits)
        return _top_hits_per_group(top_hits, hits, "request_id").select(
            "rank_no", "id", "score"
        )

    def _scores(self, requests: Requests) -> DataFrame:
        mean_length = self.total_length / self.n_posts if self.n_posts else 1.0
        idf = f"ln(1 + ({self.n_posts} - df + 0.5D) / (df + 0.5D))"
        length_norm = f"{K1}D * ({1 - B}D + {B}D * doc_length / {mean_length}D)"
        return (
            requests.match(self.postings)
            .groupBy("request_id", "id")
            .agg(expr(f"sum({idf} * {K1 + 1}D * tf / (tf + {length_norm})) AS score"))
        )


def _posting_list_layout(n_postings: int) -> ShuffleLayout:
    """Return a layout that range-partitions and sorts posting lists by term, then by first id."""
    first_id = get("ids", 0)
    return ShuffleLayout(
        lambda lists, key: _range_partition_by_term(lists, key, n_postings, first_id),
        first_id,
    )


def _range_partition_by_term(
    rows: DataFrame, secondary_key: Column, n_postings: int, *extra_sort_keys: Column
) -> DataFrame:
    """Range-partition and sort by term, raising the default partition count for a large index."""
    n_files = math.ceil(n_postings / POSTINGS_PER_FILE)
    if n_files > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        partitioned = rows.repartitionByRange(n_files, "term", secondary_key)
    else:
        partitioned = rows.repartitionByRange("term", secondary_key)
    return partitioned.sortWithinPartitions("term", secondary_key, *extra_sort_keys)


def _relevance_order() -> list[Column]:
    return [F.round("score", SCORE_DECIMALS).desc(), col("id")]


def _top_hits_per_group(scores: DataFrame, hits: int, *group_cols: str) -> DataFrame:
    rank_no = row_number().over(
        Window.partitionBy(*group_cols).orderBy(*_relevance_order())
    )
    return scores.withColumn("rank_no", rank_no).filter(col("rank_no") <= hits)


def search_posts(
    posts: DataFrame, requests: DataFrame, hits: int = DEFAULT_HITS
) -> DataFrame:
    """Run search requests without a saved index, in one pass over the texts."""
    parsed = Requests(requests)
    return SearchIndex.build_for(posts, parsed).search(parsed, hits)


def search_text(posts: DataFrame, text: str, hits: int = DEFAULT_HITS) -> DataFrame:
    """Run a single query without a saved index and without counting its matches."""
    request = Requests(build_search_requests(posts.sparkSession, text))
    return SearchIndex.build_for(posts, request).best_hits(request, hits)


def build_search_requests(spark: SparkSession, *texts: str) -> DataFrame:
    """Build a DataFrame of requests from query texts, with ids starting at 1."""
    rows = [{"request_id": i, "query_text": text} for i, text in enumerate(texts, 1)]
    return create_small_dataframe(spark, rows, "request_id bigint, query_text string")


def _analyse_posts(posts: DataFrame, content: Column) -> tuple[DataFrame, Observation]:
    """Tokenize and deduplicate posts, returning the documents and their corpus statistics.

    Each document has an id, a length and ``content``, an expression over its ``terms``. The
    statistics are observed metrics, so materialize the documents before reading them.
    """
    analysed = posts.select("id", search_terms(col("text")).alias("terms")).select(
        "id", array_size("terms").alias("doc_length"), content
    )
    statistics = Observation()
    documents = analysed.distinct().observe(
        statistics,
        expr("count_if(doc_length > 0) AS n_posts"),
        expr("coalesce(sum(doc_length), 0) AS total_length"),
    )
    return documents, statistics
