"""Split a labelled corpus into an initial training set, a test set and a pool.

The initial set contains the lowest ids (the oldest posts). The other two are sampled at random.
"""

import sys
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnull, min_by, when, xxhash64

from labelloop.operators.ranking import Ordering
from labelloop.operators.sampling import (
    DEFAULT_SEED,
    RANDOM_KEY_COLUMNS,
    order_by_random_keys,
    order_by_id_hash,
    with_random_keys,
)
from labelloop.runtime import fetch_distinct, run_in_parallel
from labelloop.schemas import LABEL_COLUMNS, LABELLED_COLUMNS
from labelloop.scratch import materialize
from labelloop.sources.csv_files import write_posts
from labelloop.sources.tables import Table

# Null targets sort last because least() ignores nulls.
_OLDEST_FIRST = ("id", f"least(target, {sys.float_info.max}D)")


class SetSizes(NamedTuple):
    """The requested row count for each split."""

    init: int
    test: int
    pool: int

    @classmethod
    def default_for(cls, n_rows: int) -> Self:
        """Return sizes in a 1:1:10 ratio, capped at 75% of the corpus and 120,000 rows in total."""
        base_size = min(10_000, n_rows // 16)
        return cls(base_size, base_size, 10 * base_size)


def split_by_sizes(
    posts: DataFrame, sizes: SetSizes | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``split`` column (init, test, pool or unused), treating duplicates as separate rows."""
    corpus = materialize(with_random_keys(posts, seed), "corpus")
    age_order = Ordering(corpus, *_OLDEST_FIRST, *reversed(RANDOM_KEY_COLUMNS))
    sizes = sizes or SetSizes.default_for(age_order.size)
    if min(sizes) < 0 or sum(sizes) > age_order.size:
        raise ValueError(f"cannot draw {sizes} from a corpus of {age_order.size} rows")
    is_init = age_order.first(sizes.init)
    random_order = order_by_random_keys(corpus.filter(~is_init))
    is_test, is_sampled = run_in_parallel(
        posts.sparkSession,
        lambda: random_order.first(sizes.test),
        lambda: random_order.first(sizes.test + sizes.pool),
    )
    split = (
        when(is_init, "init")
        .when(is_test, "test")
        .when(is_sampled, "pool")
        .otherwise("unused")
    )
    return corpus.select(*posts.columns, split.alias("split"))


def sample_sets(
    posts: DataFrame, sizes: SetSizes | None = None, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Return every row's id, target and ``split``, and the full rows of the three splits.

    Sampling runs on row hashes, so only the selected rows' text is shuffled or materialized.
    """
    row_hash = xxhash64(*posts.columns, *map(isnull, posts.columns))
    hashed_posts = posts.withColumn("digest", row_hash)
    join_keys = ["id", "digest"]
    assignments = split_by_sizes(hashed_posts.select(*join_keys, "target"), sizes, seed)
    selected = assignments.filter("split != 'unused'").select(*join_keys, "split")
    matched_posts = fetch_distinct(
        hashed_posts, selected.select(join_keys).distinct(), selected.count(), join_keys
    )
    sampled_posts = materialize(
        selected.join(matched_posts, join_keys).select(*posts.columns, "split"), "drawn"
    )
    return assignments.drop("digest"), sampled_posts


def split_all_posts(posts: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Deduplicate posts by id, keeping the lowest ``line_id``, and split them all 1:1:10."""
    first_values = [
        min_by(name, "line_id").alias(name) for name in LABELLED_COLUMNS if name != "id"
    ]
    corpus = materialize(posts.groupBy("id").agg(*first_values), "corpus")
    age_order = Ordering(corpus, "id")
    base_size = age_order.size // 12
    is_init = age_order.first(base_size)
    is_test = order_by_id_hash(corpus.filter(~is_init), seed, "test").first(base_size)
    return corpus.withColumn(
        "split", when(is_init, "init").when(is_test, "test").otherwise("pool")
    )


def write_sets(split_posts: DataFrame, folder: str) -> DataFrame:
    """Overwrite the ``init``, ``test``, ``pool`` and ``labels`` CSV outputs under ``folder``.

    Returns row counts by split and target, which are also saved there as the ``balance`` table.
    """
    selected = split_posts.filter("split != 'unused'")
    counts = selected.groupBy("split", "target").agg(count("*").alias("n_rows"))
    class_balance, *_ = run_in_parallel(
        split_posts.sparkSession,
        lambda: Table(f"{folder}/balance").replace(counts),
        lambda: write_posts(selected.filter("split = 'init'"), f"{folder}/init"),
        lambda: write_posts(selected.filter("split = 'test'"), f"{folder}/test"),
        lambda: write_posts(selected.filter("split = 'pool'"), f"{folder}/pool"),
        lambda: write_posts(selected.select(*LABEL_COLUMNS), f"{folder}/labels"),
    )
    return class_balance
