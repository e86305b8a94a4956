"""Replay a stored table as a stream for backfills and recovery testing."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from labelloop.folders import count_files, size_in_bytes
from labelloop.scratch import new_scratch_path

BATCH_BYTES_PER_CORE = 64 * 1024 * 1024

_MIN_FILE_ROWS = 2_000


@dataclass(frozen=True)
class Replay:
    """A stream that emits each row of a table once, in at least ``n_batches`` micro-batches."""

    stream: DataFrame
    n_batches: int


def replay(df: DataFrame, batches: int = 3, batch_bytes: int | None = None) -> Replay:
    """Stage a table as files and stream it in at least ``batches`` batches, given enough rows.

    Each micro-batch holds at most ``batch_bytes`` or a single file. The default limit is sized to
    fit the cluster's cache. Rows are copied without a shuffle, and their assignment to batches is
    unspecified.
    """
    spark = df.sparkSession
    rows_per_batch = max(1, math.ceil(df.count() / batches))
    n_tasks = min(
        math.ceil(rows_per_batch / _MIN_FILE_ROWS),
        spark.sparkContext.defaultParallelism,
    )
    rows_per_file = (
        math.ceil(rows_per_batch / n_tasks) if rows_per_batch >= batches else 1
    )
    folder = new_scratch_path(spark, "replay")
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)

    n_files = max(1, count_files(spark, f"{folder}/part-*"))
    reader = spark.readStream.schema(df.schema)
    batch_bytes = (
        batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    n_batches_by_size = math.ceil(size_in_bytes(spark, folder) / batch_bytes)
    if n_batches_by_size > batches:
        rate_limited_stream = reader.option("maxBytesPerTrigger", batch_bytes).parquet(
            folder
        )
        return Replay(rate_limited_stream, min(n_files, n_batches_by_size))
    files_per_batch = math.ceil(n_files / batches)
    if math.ceil(n_files / files_per_batch) < batches:
        files_per_batch = max(1, files_per_batch - 1)
    stream = reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)
    return Replay(stream, math.ceil(n_files / files_per_batch))
