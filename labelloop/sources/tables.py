"""Plain tables: named inputs with explicit schemas, and bulk-loaded outputs."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from labelloop import folders, schemas

# Parquet row groups are not splittable, so scans below this many bytes per core leave cores idle.
_EVEN_SCAN_BYTES = 16 * 1024 * 1024
# Text processing is expensive enough to justify the task overhead on much smaller partitions.
_TEXT_TASK_BYTES = 128 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` using its schema from ``schemas.TABLES``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for heavy text processing, repartitioning if the scan would leave cores idle."""
    df = read_table(spark, data_dir, name)
    size_bytes = folders.size_in_bytes(spark, f"{data_dir}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    if _TEXT_TASK_BYTES < size_bytes < cores * _EVEN_SCAN_BYTES:
        return df.repartition(min(cores, math.ceil(size_bytes / _TEXT_TASK_BYTES)))
    return df


@dataclass(frozen=True)
class Table:
    """An unkeyed table backed by Parquet or any connector on Spark's classpath."""

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read all rows of the table."""
        return spark.read.options(**self.options).load(
            self.location, self.format, schema
        )

    def create(self, rows: DataFrame) -> DataFrame:
        """Create the table and read it back, failing if it already exists."""
        return self._write(rows, "errorifexists")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        folders.require_overwritable_path(rows.sparkSession, self.location)
        return self._write(rows, "overwrite")

    def append(self, rows: DataFrame) -> DataFrame:
        """Append rows to the table and read it back."""
        return self._write(rows, "append")

    def _write(self, rows: DataFrame, mode: str) -> DataFrame:
        rows.write.options(**self.options).save(self.location, self.format, mode)
        return self.read(rows.sparkSession, rows.schema)
