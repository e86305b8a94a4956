"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A result that several passes need is written as Parquet rather than cached: it outlives any
executor, it cuts the lineage, and each later pass reads only the columns that it uses.
"""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from labelloop import folders

_PROCESS_FOLDER = f"labelloop-{uuid.uuid4().hex}"
_FALLBACK_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    with _FALLBACK_LOCK:
        if sc.getCheckpointDir() is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="labelloop-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this process's scratch folder, which is deleted on exit."""
    process_folder = f"{get_shared_folder(spark)}/{_PROCESS_FOLDER}"
    file_system, path = folders.locate(spark, process_folder)
    if not file_system.exists(path):
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
    return f"{process_folder}/{prefix}-{uuid.uuid4().hex[:12]}"


class ScratchTable:
    """A DataFrame written to a new scratch path; ``rows`` reads it back.

    As a context manager, it returns the DataFrame and deletes its files on exit.
    """

    def __init__(self, df: DataFrame, prefix: str):
        self._spark = df.sparkSession
        self._path = new_scratch_path(self._spark, prefix)
        df.write.parquet(self._path)
        self.rows = self._spark.read.schema(df.schema).parquet(self._path)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete the table's files early so that loops do not accumulate scratch tables."""
        file_system, path = folders.locate(self._spark, self._path)
        file_system.delete(path, True)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once."""
    return ScratchTable(df, prefix).rows
