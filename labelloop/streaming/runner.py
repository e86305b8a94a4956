"""Checkpointed micro-batch execution of streaming queries."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger settings for a stream.

    With an ``interval`` such as "30 seconds" the stream runs indefinitely; otherwise it stops once
    the available input is processed. ``stop_after`` stops it after that batch's writes but before
    the checkpoint commit, which simulates the worst-case crash for recovery testing.
    """

    location: str
    interval: str | None = None
    stop_after: int | None = None

    def writer(self, stream: DataFrame, subdir: str = "") -> DataStreamWriter:
        """Return a writer for the stream with this checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = f"{self.location}/{subdir}"
        return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
            **trigger
        )


class _StopRequested(Exception):
    """Raised to stop a stream without committing the current batch to the checkpoint."""


def run_batches(
    stream: DataFrame,
    handler: Callable[[str, DataFrame], None],
    config: Progress,
    output_mode: str = "append",
    defaults: Mapping[str, str] | None = None,
) -> None:
    """Call ``handler(batch_name, batch_df)`` for each micro-batch and await termination.

    A batch replayed after a restart keeps its name, and no other batch ever reuses that name,
    even if the checkpoint is lost. Handlers use it as an idempotency key for exactly-once writes.
    ``defaults`` are session settings for this stream, applied only where not already set.
    """
    query_id: Future[str] = Future()
    stop_requested = False

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal stop_requested
        handler(f"{query_id.result()}-{batch_id}", batch_df)
        if batch_id == config.stop_after:
            stop_requested = True
            raise _StopRequested(
                f"stopping as asked after the writes of batch {batch_id}"
            )

    with _session_defaults(stream.sparkSession, defaults or {}):
        query = (
            config.writer(stream)
            .outputMode(output_mode)
            .foreachBatch(process_batch)
            .start()
        )
    query_id.set_result(query.id)
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not stop_requested:
            raise
    finally:
        query.stop()


def state_partition_settings(n_partitions: int) -> dict[str, str]:
    """Return the setting for the state partition count, which is fixed at a stream's first start."""
    return {"spark.sql.shuffle.partitions": str(n_partitions)}


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset settings. A stream keeps the values it started with."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
