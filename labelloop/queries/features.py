"""Queries for term counts, IDF weights and TF-IDF features."""

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from labelloop.operators import vocabulary
from labelloop.operators.features import (
    vectors_to_arrays,
    vector_indices,
    explode_features,
    feature_table,
    vector_values,
    fit_term_weights,
)
from labelloop.queries import sql_parts as sql
from labelloop.queries.inputs import (
    load_featurized,
    load_featurizer,
    new_stream_config,
    load_latest_model,
    new_scratch_table,
)
from labelloop.scratch import new_scratch_path
from labelloop.sources.lexicon import read_stop_words
from labelloop.sources.replay import replay
from labelloop.sources.tables import Table, read_table, read_texts
from labelloop.streaming.pool import RunningWeights

_POOL_CTES = sql.counted("pool", "pool_posts")
_TEST_CTES = sql.counted("test", "test_posts")


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty hash buckets and their term counts for each pool row."""
    term_counts = load_featurizer(spark, data_dir).count_terms(
        read_texts(spark, data_dir, "pool_posts")
    )
    return term_counts.select(
        "id",
        vector_indices("counts").alias("buckets"),
        vector_values("counts").cast("array<int>").alias("counts"),
    )


HASHED_TERM_COUNTS_SQL = f"""
WITH {_POOL_CTES}
SELECT id, coalesce(buckets, []) AS buckets, coalesce(counts, []) AS counts
FROM pool_rows LEFT JOIN (
    SELECT row_no, list(bucket ORDER BY bucket) AS buckets, list(tf ORDER BY bucket) AS counts
    FROM pool_cells GROUP BY row_no
) USING (row_no)
"""


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bucket's document frequency and IDF weight over the pool."""
    featurizer = load_featurizer(spark, data_dir)
    term_counts = featurizer.count_terms(read_texts(spark, data_dir, "pool_posts"))
    return (
        fit_term_weights(term_counts, featurizer.buckets)
        .weights.to_frame(spark)
        .drop("n_rows")
    )


IDF_WEIGHTS_SQL = f"WITH {_POOL_CTES} SELECT bucket, df, idf FROM pool_weights"


def stream_idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IDF weights incrementally over the streamed pool, restarting the query midway."""
    running_weights = RunningWeights(
        spark, new_scratch_path(spark, "idf"), load_featurizer(spark, data_dir)
    )
    pool_replay = replay(read_table(spark, data_dir, "pool_posts").select("text"))
    stream_config = new_stream_config(spark)
    running_weights.run(
        pool_replay.stream,
        replace(stream_config, stop_after=pool_replay.n_batches // 2),
    )
    running_weights.run(pool_replay.stream, stream_config)
    return running_weights.read()


RUNNING_WEIGHTS_SQL = (
    f"WITH {_POOL_CTES} SELECT bucket, n_rows, df, idf FROM pool_weights"
)


def build_feature_table(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Overwrite a table with each featurization stage's output per pool row and read it back."""
    features = feature_table(
        read_texts(spark, data_dir, "pool_posts"),
        load_featurizer(spark, data_dir),
        read_stop_words(spark, data_dir),
    )
    return Table(destination or new_scratch_path(spark, "features")).replace(features)


def featurize_posts(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Return the term count and TF-IDF value per distinct pool post and non-empty bucket.

    Values are read from the table that ``build_feature_table`` writes to ``destination``.
    """
    features = build_feature_table(spark, data_dir, destination)
    return explode_features(features.dropDuplicates(["id"]))


FEATURIZE_POSTS_SQL = f"""
WITH {_POOL_CTES}
SELECT DISTINCT id, bucket, tf, tf * idf AS feature
FROM pool_rows JOIN pool_cells USING (row_no) JOIN pool_weights USING (bucket)
"""


def featurize_with_shared_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featurize test posts with a saved pipeline whose IDF uses only training and pool text."""
    featurizer = load_featurizer(spark, data_dir)
    init, pool = (
        read_texts(spark, data_dir, name).select("text")
        for name in ("init_posts", "pool_posts")
    )
    weights = fit_term_weights(
        featurizer.count_terms(init.union(pool)), featurizer.buckets
    ).weights
    pipeline_path = new_scratch_path(spark, "featurizer")
    featurizer.freeze(weights).save(pipeline_path)
    test = read_texts(spark, data_dir, "test_posts")
    return explode_features(
        vectors_to_arrays(PipelineModel.load(pipeline_path).transform(test))
    )


SHARED_WEIGHT_FEATURES_SQL = f"""
WITH {_TEST_CTES},
{sql.counted("known", "(SELECT text FROM init_posts UNION ALL SELECT text FROM pool_posts)")}
SELECT id, bucket, tf, tf * idf AS feature
FROM test_rows JOIN test_cells USING (row_no) JOIN known_weights USING (bucket)
"""


def export_dense_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the test features to a table as float32 arrays, for tools that need dense input."""
    test = load_featurized(spark, data_dir, "test_posts", "id", "target").features()
    dense = test.select(
        "id", "target", vector_to_array("features", "float32").alias("features")
    )
    return new_scratch_table(spark, "dense-features").replace(dense)


DENSE_FEATURES_SQL = f"""
WITH {_TEST_CTES}
SELECT id, target, [coalesce(used[i::INT], 0)::FLOAT FOR i IN range(1000)] AS features
FROM test_rows LEFT JOIN (
    SELECT row_no, map(list(bucket), list(tf * idf)) AS used
    FROM test_cells JOIN test_weights USING (bucket) GROUP BY row_no
) USING (row_no)
"""


def bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hash bucket's token counts, most frequent token and latest model weight."""
    return vocabulary.compute_bucket_collisions(
        read_texts(spark, data_dir, "pool_posts"),
        load_featurizer(spark, data_dir),
        load_latest_model(spark, data_dir),
    )


BUCKET_COLLISIONS_SQL = f"""
WITH {_POOL_CTES},
frequencies AS (
    SELECT bucket, token, count(*) AS n FROM {sql.hashed_tokens("pool_rows")} GROUP BY ALL
)
SELECT bucket, coalesce(sum(n), 0)::BIGINT AS n_tokens, count(token) AS n_distinct,
       first(token ORDER BY n DESC, token) AS top_token, coalesce(max(n), 0) AS top_count, weight
FROM (SELECT unnest(range(1000))::INT AS bucket, unnest(weights) AS weight FROM {sql.CURRENT_MODEL})
LEFT JOIN frequencies USING (bucket)
GROUP BY bucket, weight
"""


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dataset's distinct token count to help choose the number of hash buckets."""
    datasets = {
        name: read_texts(spark, data_dir, f"{name}_posts")
        for name in ("init", "test", "pool")
    }
    return vocabulary.estimate_vocabulary_sizes(
        datasets, load_featurizer(spark, data_dir)
    )
