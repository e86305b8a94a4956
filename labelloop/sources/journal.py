"""A Parquet-backed log of named writes, each committed exactly once."""

import math
import re
import threading
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from labelloop import folders, runtime

_NAME_PATTERN = re.compile(r"[\w.@-]+")


class Part(NamedTuple):
    """A committed write."""

    number: int
    name: str
    location: str


class Journal:
    """An ordered log of Parquet parts. Supports one writer at a time.

    Each write goes to a new subfolder and is committed by Spark's success marker. Interrupted
    writes are therefore invisible, repeated writes are skipped, and nothing is overwritten,
    which makes jobs safe to restart.
    """

    def __init__(self, spark: SparkSession, location: str, schema: StructType | str):
        self.spark = spark
        self.location = location
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._known: dict[str, Part] = {}
        self._next_number = 0
        self._written_here: set[Part] = set()
        self._lock = threading.Lock()

    def parts(self) -> list[Part]:
        """Return the committed parts, oldest first."""
        return list(self._by_name().values())

    def has(self, name: str) -> bool:
        """Return whether a write was committed under ``name``."""
        return name in self._by_name()

    def get(self, name: str) -> DataFrame:
        """Read the rows written under ``name``."""
        part = self._by_name().get(name)
        return self.read([part] if part else [])

    def add(self, name: str, rows: DataFrame) -> DataFrame:
        """Write rows under ``name`` unless it is already committed, and return the stored rows."""
        if not _NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} cannot be part of a folder name")
        if self.has(name):
            return self.get(name)
        number = self._next_number
        part = Part(
            number, name, f"{self.location}/{number:09d}-{uuid.uuid4().hex[:8]}-{name}"
        )
        base_writer = self._writer(rows.select(*self.schema.names))
        writer = base_writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(part.location)
        self._written_here.add(part)
        return self.read([part])

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Add a snapshot that supersedes all others, retaining the previous one for its readers."""
        stored = self.add(name, rows)
        self.free_all_but(self.parts()[-2:])
        return stored

    def free_all_but(self, retained_parts: Sequence[Part]) -> None:
        """Delete the data files of parts written by this instance, except ``retained_parts``.

        Their names remain committed, so repeated writes are still skipped.
        """
        for part in self._written_here - set(retained_parts):
            file_system, data_files = folders.locate(
                self.spark, f"{part.location}/part-*"
            )
            for file in file_system.globStatus(data_files) or []:
                file_system.delete(file.getPath(), False)
            self._written_here.remove(part)

    def read(self, parts: Sequence[Part] | None = None) -> DataFrame:
        """Read the given parts, or all by default. Return an empty DataFrame if there are none."""
        selected = self.parts() if parts is None else parts
        if not selected:
            null_struct = lit(None).cast(self.schema).alias("row")
            return self.spark.range(1).select(null_struct).select("row.*").limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *(part.location for part in selected)
        )

    def latest(self) -> DataFrame:
        """Read the latest part, for tables where each write is a full snapshot."""
        return self.read(self.parts()[-1:])

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write

    def _by_name(self) -> dict[str, Part]:
        """Return committed parts by name, oldest first, refreshing the cache incrementally."""
        with self._lock:
            while new_parts := self._find(
                f"{self._next_number:09d}" if self._known else "*"
            ):
                self._known.update({part.name: part for part in new_parts})
                self._next_number = new_parts[-1].number + 1
        return self._known

    def _find(self, number_pattern: str) -> list[Part]:
        parts = []
        for folder in folders.finished_writes(
            self.spark, f"{self.location}/{number_pattern}-*-*"
        ):
            number, _, name = folder.split("-", 2)
            parts.append(Part(int(number), name, f"{self.location}/{folder}"))
        return sorted(parts)


class VectorJournal(Journal):
    """A journal for rows that are much larger in memory than on disk.

    Spark sizes input partitions by file size, which would put millions of such rows in each task.
    """

    def read_spread(self, n_rows: int) -> DataFrame:
        """Read all rows (about ``n_rows``) into partitions of bounded size without a shuffle.

        Each scan is split across all cores, so files are assigned round-robin to one scan per
        wave of tasks.
        """
        rows = self.read()
        cores = self.spark.sparkContext.defaultParallelism
        waves = math.ceil(runtime.choose_partition_count(self.spark, n_rows) / cores)
        if waves == 1 or not self.parts():
            return rows
        files = sorted(map(unquote, rows.inputFiles()))
        file_groups = filter(None, (files[wave::waves] for wave in range(waves)))
        scans = [
            self.spark.read.schema(self.schema).parquet(*group) for group in file_groups
        ]
        return reduce(DataFrame.union, scans)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.option("maxRecordsPerFile", runtime.MAX_TASK_ROWS)
