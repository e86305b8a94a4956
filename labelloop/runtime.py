"""Spark helpers for sessions, partition sizing, broadcasting, caching and concurrent jobs."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

MAX_BROADCAST_KEYS = 2_000_000
MIN_TASK_ROWS = 15_000
# About 75 MB of cached term vectors.
MAX_TASK_ROWS = 300_000
MAX_CONCURRENT_JOBS = 8


def build_session(master: str | None = None, **settings: str) -> SparkSession:
    """Get or create a session, leaving resources and the shared folder to the cluster config."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("labelloop").config(map=defaults | settings)
    return (builder.master(master) if master else builder).getOrCreate()


def choose_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Choose a partition count that uses all cores for large inputs and avoids tiny tasks.

    Inputs too large for one task per core get additional full waves of tasks.
    """
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(n_rows / (cores * MAX_TASK_ROWS))
    return max(1, min(math.ceil(n_rows / MIN_TASK_ROWS), waves * cores))


def broadcast_if_small(keys: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row bound ``n_rows`` is small enough."""
    return broadcast(keys) if n_rows <= MAX_BROADCAST_KEYS else keys


def fetch_distinct(
    rows: DataFrame, keys: DataFrame, n_keys: int, on: list[str]
) -> DataFrame:
    """Return distinct rows joined to ``keys``, a narrow table of at most ``n_keys`` unique keys.

    A small key set is broadcast to filter the scan. Otherwise, rows are deduplicated before the
    join to avoid skew from heavily duplicated rows.
    """
    if n_keys <= MAX_BROADCAST_KEYS:
        return rows.join(broadcast(keys), on).distinct()
    return rows.distinct().join(keys, on)


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a configuration table, raising if it is too large to embed in a query plan."""
    rows = frame.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {name: [row[name] for row in rows] for name in struct_type.names}
    return spark.createDataFrame(pa.table(columns), struct_type).coalesce(1)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as thread_pool:
        futures = [
            thread_pool.submit(inheritable_thread_target(spark)(job)) for job in jobs
        ]
        return [future.result() for future in futures]
