"""Deterministic, exact-size sampling that is independent of row order and partitioning.

Each row gets a seeded hash as its random key, and a sample takes the rows with the lowest keys.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit, when, xxhash64

from labelloop.operators.ranking import Ordering
from labelloop.runtime import run_in_parallel
from labelloop.schemas import HAS_CLASS, NEGATIVE, POSITIVE
from labelloop.scratch import materialize

DEFAULT_SEED = 7
VALIDATION_SHARE = Fraction(1, 10)
RANDOM_KEY_COLUMNS = ("lot", "spare_lot")
COPIES_PER_TASK = 50_000

_HASH_RANGE = (-(2**63), 2**63 - 1)


def order_by_id_hash(posts: DataFrame, seed: int, salt: str) -> Ordering:
    """Order posts by a seeded hash of their unique ids. Different salts give independent orders."""
    return Ordering(posts, f"xxhash64('{salt}', {seed}L, id)", "id", bounds=_HASH_RANGE)


def order_by_random_keys(rows: DataFrame) -> Ordering:
    """Order rows by their existing ``RANDOM_KEY_COLUMNS``."""
    return Ordering(rows, *RANDOM_KEY_COLUMNS, bounds=_HASH_RANGE)


def sample_exact(
    posts: DataFrame, size: int | Fraction, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Deduplicate posts and add a ``drawn`` flag that is true for exactly ``size`` of them.

    A ``Fraction`` samples that proportion of the posts, rounded down.
    """
    deduplicated = materialize(posts.distinct(), "distinct-posts")
    ordering = order_by_id_hash(deduplicated, seed, "sample")
    sample_size = (
        math.floor(size * ordering.size) if isinstance(size, Fraction) else size
    )
    if not 0 <= sample_size <= ordering.size:
        raise ValueError(f"cannot draw {sample_size} of {ordering.size} posts")
    return deduplicated.withColumn("drawn", ordering.first(sample_size))


def with_random_keys(rows: DataFrame, seed: int) -> DataFrame:
    """Add ``RANDOM_KEY_COLUMNS``, 128 random bits that differ even between duplicate rows."""
    # The hash skips nulls, so their positions have to be hashed as well.
    hash_inputs = [*rows.columns, *map(isnull, rows.columns), "copy_no"]
    random_keys = [
        xxhash64(lit(f"{name}/{seed}"), *hash_inputs).alias(name)
        for name in RANDOM_KEY_COLUMNS
    ]
    return _number_duplicates(rows).select(*rows.columns, *random_keys)


def _number_duplicates(rows: DataFrame) -> DataFrame:
    """Add ``copy_no`` by counting and exploding duplicates, splitting large counts across tasks."""
    counts = rows.groupBy(*rows.columns).agg(count("*").alias("copies"))
    small_groups = counts.filter(f"copies <= {COPIES_PER_TASK}").selectExpr(
        "*", "1L AS start"
    )
    large_groups = (
        counts.filter(f"copies > {COPIES_PER_TASK}")
        .selectExpr("*", f"explode(sequence(1L, copies, {COPIES_PER_TASK}L)) AS start")
        .repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *rows.columns, "start"
        )
    )
    copy_numbers = f"sequence(start, least(copies, start + {COPIES_PER_TASK - 1}))"
    return small_groups.unionByName(large_groups).selectExpr(
        *rows.columns, f"explode({copy_numbers}) AS copy_no"
    )


def allocate_class_quotas(
    class_sizes: Mapping[float, int], share: Fraction
) -> dict[float, int]:
    """Allocate ``ceil(share * total)`` rows by largest remainder; ties go to the lower class."""
    total = sum(class_sizes.values())
    sample_size = math.ceil(share * total)
    exact_quotas = {
        target: Fraction(sample_size * size, total or 1)
        for target, size in class_sizes.items()
    }
    quotas = {target: math.floor(quota) for target, quota in exact_quotas.items()}
    by_remainder = sorted(
        exact_quotas, key=lambda target: (quotas[target] - exact_quotas[target], target)
    )
    for target in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[target] += 1
    return quotas


def stratified_split(
    rows: DataFrame, share: Fraction = VALIDATION_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the rows of both classes, flagging ``class_quota`` of each as ``is_validation``."""
    if not 0 <= share <= 1:
        raise ValueError(
            f"the validation share must lie between 0 and 1, not at {share}"
        )
    spark = rows.sparkSession
    keyed_rows = materialize(with_random_keys(rows.filter(HAS_CLASS), seed), "lots")
    is_positive = col("target") == POSITIVE
    negatives, positives = run_in_parallel(
        spark,
        lambda: order_by_random_keys(keyed_rows.filter(~is_positive)),
        lambda: order_by_random_keys(keyed_rows.filter(is_positive)),
    )
    quotas = allocate_class_quotas(
        {NEGATIVE: negatives.size, POSITIVE: positives.size}, share
    )
    in_negative_holdout, in_positive_holdout = run_in_parallel(
        spark,
        lambda: negatives.first(quotas[NEGATIVE]),
        lambda: positives.first(quotas[POSITIVE]),
    )
    quota = when(is_positive, quotas[POSITIVE]).otherwise(quotas[NEGATIVE])
    return keyed_rows.select(
        *rows.columns,
        quota.cast("bigint").alias("class_quota"),
        when(is_positive, in_positive_holdout)
        .otherwise(in_negative_holdout)
        .alias("is_validation"),
    )
