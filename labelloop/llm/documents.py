"""Shared helpers for corpus operators: loading, text columns, join keys and sampling."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from labelloop import folders
from labelloop.scratch import ScratchTable

WORD = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<rank: long, tag: int>"

_MAX_ID = 2**63 - 1
# Parquet row groups are not splittable, so scanning fewer bytes per core leaves cores idle.
_EVEN_SCAN_BYTES = 4 * 1024 * 1024
_TEXT_TASK_BYTES = 512 * 1024
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if the scan would leave cores idle."""
    path = f"{data_dir}/documents.parquet"
    docs = spark.read.parquet(path)
    size_bytes = folders.size_in_bytes(spark, path)
    n_cores = spark.sparkContext.defaultParallelism
    if _TEXT_TASK_BYTES < size_bytes < n_cores * _EVEN_SCAN_BYTES:
        return docs.repartition(min(n_cores, math.ceil(size_bytes / _TEXT_TASK_BYTES)))
    return docs


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text().cast("binary")


def words(text_col: Column) -> Column:
    """Split a string column into words on ASCII whitespace."""
    return regexp_extract_all(text_col, lit(WORD), 0)


def doc_key() -> Column:
    """Build ``doc``, a non-null key that sorts by id, for joining results back to input rows.

    Duplicate rows share a key; different texts with the same id do not. Documents with a null id
    sort last, ordered by a hash of their text.
    """
    fallback_id = _MAX_ID - shiftrightunsigned(xxhash64(text()), 24)
    rank = coalesce(col("doc_id").cast("long"), fallback_id)
    # Match the stored key's exact type, since an implicit cast in a join would add a shuffle.
    return struct(rank, F.hash(text())).cast(KEY_TYPE).alias("doc")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def lean(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Arrow batch size and enable shuffle file cleanup."""
    original_conf = {key: spark.conf.get(key) for key in _LOW_FOOTPRINT_CONF}
    for key, value in _LOW_FOOTPRINT_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def materialize(df: DataFrame, label: str) -> ScratchTable:
    """Write a DataFrame to a scratch table in shared storage, using the ``lean`` settings."""
    with lean(df.sparkSession):
        return ScratchTable(df, label)


def get_consistent_labels(
    docs: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return ``doc_id`` and a boolean ``label`` for each document whose 0/1 labels all agree."""
    return (
        labels.select("doc_id", col(label_col).cast("boolean").alias("label"))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", "label")
    )


def sample_by_hash(df: DataFrame, max_rows: int, *columns: str) -> DataFrame:
    """Sample up to ``max_rows`` rows for model fitting, taking the lowest hashes of ``columns``.

    A pre-filter limits total task output to about twice ``max_rows``, regardless of task count.
    """
    row_hash = xxhash64(*columns)
    max_hash = (
        min(2**64 * (2 * max_rows + 100) // max(1, df.count()), 2**64 - 1) - 2**63
    )
    return df.filter(row_hash <= max_hash).orderBy(row_hash, *columns).limit(max_rows)
