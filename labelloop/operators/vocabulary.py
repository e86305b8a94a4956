"""Vocabulary size and hash bucket collision statistics."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    count,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
)

from labelloop.functions.expressions import collection_literal
from labelloop.operators.features import Featurizer, vector_indices
from labelloop.operators.scoring import LinearModel

# 2^14 sketch registers give a standard error below 1%.
SKETCH_BITS = 14


def compute_bucket_collisions(
    posts: DataFrame, featurizer: Featurizer, model: LinearModel
) -> DataFrame:
    """Return the token counts, most frequent token and model weight for each hash bucket."""
    frequencies = (
        _explode_tokens(posts, featurizer)
        .groupBy("token")
        .agg(count("token").alias("n"))
    )
    hashed = featurizer.hash_tokens(
        frequencies.filter("n > 0").withColumn("tokens", array("token"))
    )
    bucket_stats = hashed.groupBy(vector_indices("counts")[0].alias("bucket")).agg(
        F.sum("n").alias("n_tokens"),
        count("*").alias("n_distinct"),
        expr("min_by(token, struct(-n, token)) AS top_token"),
        F.max("n").alias("top_count"),
    )
    weights = posts.sparkSession.range(1, numPartitions=1).select(
        posexplode(collection_literal(model.weights.tolist(), "array<double>")).alias(
            "bucket", "weight"
        )
    )
    return (
        weights.join(bucket_stats, "bucket", "left")
        .fillna(0)
        .select(*bucket_stats.columns, "weight")
    )


def estimate_vocabulary_sizes(
    datasets: Mapping[str, DataFrame], featurizer: Featurizer
) -> DataFrame:
    """Return total and approximate distinct token counts per dataset, plus an ``all`` row.

    Only fixed-size HyperLogLog sketches are shuffled. The ``all`` row is computed from their union.
    """
    sketches = [
        _explode_tokens(posts, featurizer).agg(
            lit(name).alias("own_name"),
            count("token").alias("n_tokens"),
            # The sketch skips empty strings, so add a prefix to count the empty token.
            hll_sketch_agg(concat(lit("."), "token"), SKETCH_BITS).alias("sketch"),
        )
        for name, posts in datasets.items()
    ]
    return (
        reduce(DataFrame.unionByName, sketches)
        .withColumn("set_name", expr("explode(array(own_name, 'all'))"))
        .groupBy("set_name")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_distinct"),
        )
    )


def _explode_tokens(posts: DataFrame, featurizer: Featurizer) -> DataFrame:
    """Return one row per token occurrence, and a null row for each post without tokens."""
    # A plain explode would add an empty-array filter that re-evaluates the text cleaning.
    return featurizer.tokenize(posts).select(explode_outer("tokens").alias("token"))
