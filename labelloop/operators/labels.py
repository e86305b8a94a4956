"""Joins between posts and labels, and data quality checks on the initial, test and pool sets.

Pool rows with the same id are duplicates. Both sides of every join are deduplicated first, so a
heavily duplicated post or label is shuffled only once per task.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline_outer,
    lit,
    struct,
    to_date,
)

from labelloop.runtime import broadcast_if_small, fetch_distinct
from labelloop.schemas import HAS_CLASS, LABEL_COLUMNS, NEGATIVE, POSITIVE
from labelloop.scratch import materialize

LABEL_KEY = ["id", "user_name"]


def distinct_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate labels and drop those with a null author, which cannot match a post."""
    return labels.select(*LABEL_COLUMNS).filter("user_name IS NOT NULL").distinct()


def label_sets(labels: DataFrame) -> DataFrame:
    """Collect the distinct ``targets`` per id and author in one shuffle that the join can reuse."""
    # Wrap the target in a struct so that collect_set keeps nulls.
    targets = collect_set(struct("target")).alias("targets")
    return labels.filter("user_name IS NOT NULL").groupBy(*LABEL_KEY).agg(targets)


def join_label_sets(posts: DataFrame, grouped_labels: DataFrame) -> DataFrame:
    """Join deduplicated posts to the result of ``label_sets``; see ``attach_labels``."""
    other_columns = [column for column in posts.columns if column != "id"]
    return posts.join(grouped_labels, LABEL_KEY).select(
        "id", inline_outer("targets"), *other_columns
    )


def lookup_labels(
    requested: DataFrame, n_requested: int, labels: DataFrame
) -> DataFrame:
    """Fetch distinct labels for at most ``n_requested`` posts; small requests need only a scan."""
    keys = requested.select(*LABEL_KEY)
    return fetch_distinct(labels.select(*LABEL_COLUMNS), keys, n_requested, LABEL_KEY)


def join_labels(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Join posts and labels that are already deduplicated; see ``attach_labels``."""
    other_columns = [column for column in posts.columns if column != "id"]
    return posts.join(labels, LABEL_KEY).select("id", "target", *other_columns)


def attach_labels(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a row per post and distinct target, joined on id and author; drop unlabelled posts."""
    return join_label_sets(posts.dropDuplicates(LABEL_KEY), label_sets(labels))


def label_coverage(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Count each author's posts with negative, positive, conflicting or missing labels."""
    target_ranges = (
        labels.filter(HAS_CLASS)
        .groupBy(*LABEL_KEY)
        .agg(F.min("target").alias("lowest"), F.max("target").alias("highest"))
    )
    joined = posts.select(*LABEL_KEY).distinct().join(target_ranges, LABEL_KEY, "left")
    return joined.groupBy("user_name").agg(
        count("*").alias("n_posts"),
        expr(f"count_if(highest = {NEGATIVE}) AS n_negative"),
        expr(f"count_if(lowest = {POSITIVE}) AS n_positive"),
        expr("count_if(lowest < highest) AS n_conflicting"),
        expr("count_if(lowest IS NULL) AS n_unlabelled"),
    )


def labelling_backlog(
    posts: DataFrame, deliveries: DataFrame, label_feed: DataFrame
) -> DataFrame:
    """Report daily counts of new posts, newly labelled posts and the end-of-day backlog.

    A post's arrival time is its earliest in ``deliveries``. It counts as labelled at its first
    label of either class in ``label_feed``, or on arrival if that label came earlier.
    """
    first_arrivals = deliveries.groupBy("id").agg(F.min("arrived_at").alias("arrived"))
    first_labels = (
        label_feed.filter(HAS_CLASS)
        .groupBy(*LABEL_KEY)
        .agg(F.min("arrived_at").alias("labelled"))
    )
    post_timestamps = (
        posts.select(*LABEL_KEY)
        .distinct()
        .join(first_labels, LABEL_KEY, "left")
        .join(first_arrivals, "id")
    )
    labelled_at = "IF(labelled < arrived, arrived, labelled)"
    events = post_timestamps.selectExpr(
        "arrived", f"stack(2, arrived, false, {labelled_at}, true) AS (at, done)"
    )
    daily_stats = (
        events.filter("at IS NOT NULL")
        .groupBy(to_date("at").alias("day"))
        .agg(
            expr("count_if(NOT done) AS n_arrived"),
            expr("count_if(done) AS n_answered"),
            expr(
                "avg(timestampdiff(MICROSECOND, arrived, at)) FILTER (WHERE done) AS wait"
            ),
        )
    )
    # There is only one row per day, so the unpartitioned window stays small.
    backlog = "sum(n_arrived - n_answered) OVER (ORDER BY day) AS n_waiting"
    return daily_stats.selectExpr(
        "* EXCEPT (wait)", backlog, "wait / 3.6e9 AS mean_wait_hours"
    )


def union_datasets(datasets: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union the given columns of several datasets, tagging each row with its ``set_name``."""
    tagged = [
        df.select(lit(name).alias("set_name"), *columns)
        for name, df in datasets.items()
    ]
    return reduce(DataFrame.unionByName, tagged)


def class_balance(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count and fraction of rows with each non-null target in each dataset."""
    targets = union_datasets(datasets, "target").filter("target IS NOT NULL")
    counts = targets.groupBy("set_name", "target").agg(count("*").alias("n_rows"))
    return counts.selectExpr(
        "*", "n_rows / sum(n_rows) OVER (PARTITION BY set_name) AS share"
    )


def dataset_overlap(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ids found in more than one dataset, with their row count ``n_<name>`` in each."""
    counts = [count_if(col("set_name") == name).alias(f"n_{name}") for name in datasets]
    n_datasets = " + ".join(f"least(n_{name}, 1)" for name in datasets)
    return (
        union_datasets(datasets, "id")
        .groupBy("id")
        .agg(*counts)
        .filter(f"{n_datasets} > 1")
    )


def exclude_held_out(pool: DataFrame, *held_out: DataFrame) -> DataFrame:
    """Remove the pool rows whose id occurs in any held-out set.

    The leaked ids are found from the id columns alone. They are normally few enough to broadcast,
    so the pool's text is not shuffled. Otherwise, adaptive execution splits any skewed partition.
    """
    held_out_ids = reduce(DataFrame.union, [df.select("id") for df in held_out])
    leaked_ids = materialize(
        dataset_overlap({"pool": pool, "held": held_out_ids}).select("id"), "leaked-ids"
    )
    return pool.join(broadcast_if_small(leaked_ids, leaked_ids.count()), "id", "anti")
