"""Merge-on-read Parquet upserts: batches are appended, and readers see the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, struct

from labelloop.operators.lookup import KeySummary, lookup_by_keys
from labelloop.operators.versions import latest_per_key
from labelloop.sources.journal import Journal, Part

_MERGED_PREFIX = "merged@"


class KeyedTable:
    """A table with one row per key, created by its first upsert.

    The entire row with the highest ``version`` is kept, regardless of batch order, and ``totals``
    columns are summed over all writes. Without a version, rows with the same key must match on all
    columns except the totals. A latest row matching the SQL condition ``deleted_when`` is a
    tombstone for its key.

    An upsert writes only its batch. Compaction is tiered: every ``merge_every`` batches are merged
    into one part, every ``merge_every`` of those into another, and so on. Read and write
    amplification therefore grow logarithmically with the number of batches. Unless
    ``keep_history`` is set, parts superseded by a compaction are deleted at the next one.

    Disable ``merge_batches`` to save a shuffle per batch when duplicate keys are rare. Batches are
    then stored as is, and ``read`` and ``look_up`` still return one row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        version: str | None = None,
        *,
        totals: Sequence[str] = (),
        deleted_when: str | None = None,
        merge_every: int = 16,
        keep_history: bool = False,
        merge_batches: bool = True,
    ):
        self._journal = Journal(spark, location, schema)
        self._keys = list(keys)
        self._version = version
        self._totals = totals
        self._deleted_when = deleted_when
        self._merge_every = merge_every
        self._keep_history = keep_history
        self._merge_batches = merge_batches

    def has(self, batch_name: str) -> bool:
        """Return whether the batch has been committed."""
        return self._journal.has(batch_name)

    def began_with(self, batch_name: str) -> bool:
        """Return whether a committed batch was the table's first."""
        return self._journal.parts()[0].name == batch_name

    def upsert(self, batch_name: str, rows: DataFrame) -> None:
        """Upsert rows into the table. This is a no-op if ``batch_name`` is already committed."""
        if not self.has(batch_name):
            self._compact()
            if self._merge_batches:
                self._write(batch_name, self._merge(rows))
            else:
                self._journal.add(batch_name, rows)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current(
            self._journal.read(list(_get_active_parts(self._journal.parts())))
        )

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Look up current rows by leading key columns, the first of which must be an integer."""
        stored = self._journal.read(list(_get_active_parts(self._journal.parts())))
        return self._current(lookup_by_keys(stored, keys))

    def writes(self) -> DataFrame:
        """Return the rows of all batches, including superseded rows."""
        self._require_history()
        parts = self._journal.parts()
        return self._journal.read(
            [part for part in parts if not part.name.startswith(_MERGED_PREFIX)]
        )

    def batch_and_earlier(self, batch_name: str) -> tuple[DataFrame, DataFrame]:
        """Return plain scans of a committed batch (one row per key) and of the preceding parts.

        The earlier rows are not deduplicated across parts, so a key may occur once in each.
        """
        if not self._merge_batches:
            raise ValueError(f"{self._journal.location} does not merge its batches")
        parts = self._journal.parts()
        position = [part.name for part in parts].index(batch_name)
        if any(part.name.startswith(_MERGED_PREFIX) for part in parts[position:]):
            self._require_history()
        batch = self._journal.read([parts[position]])
        return batch, self._journal.read(list(_get_active_parts(parts[:position])))

    def changes(self, batch_name: str) -> DataFrame:
        """Return a committed batch's changes as ``new`` and ``old`` (null for inserts) structs.

        A restarted job can query its last batch again. Compacted batches require ``keep_history``.
        """
        batch, previous = self.batch_and_earlier(batch_name)
        if not self.began_with(batch_name):
            previous = self._merge(lookup_by_keys(previous, batch.select(*self._keys)))
        joined = batch.select(*self._keys, struct("*").alias("new")).join(
            previous.select(*self._keys, struct("*").alias("old")), self._keys, "left"
        )
        is_newer = (
            f"new.{self._version} > old.{self._version}" if self._version else "false"
        )
        return joined.filter(f"old IS NULL OR {is_newer}").select("new", "old")

    def _require_history(self) -> None:
        if not self._keep_history:
            raise ValueError(f"{self._journal.location} does not keep its history")

    def _compact(self) -> None:
        active_parts = previously_active = _get_active_parts(self._journal.parts())
        while len(active_parts) >= self._merge_every:
            to_merge = list(active_parts)[-self._merge_every :]
            if active_parts[to_merge[0]] != active_parts[to_merge[-1]]:
                return
            # Range-partition by key so that lookups can skip most files in the compacted part.
            merged = self._merge(self._journal.read(to_merge)).repartitionByRange(
                *self._keys
            )
            self._write(
                f"{_MERGED_PREFIX}{to_merge[0].number}-{to_merge[-1].number}", merged
            )
            active_parts = _get_active_parts(self._journal.parts())
            if not self._keep_history:
                self._journal.free_all_but([*previously_active, *active_parts])

    def _merge(self, rows: DataFrame) -> DataFrame:
        projected = rows.select(*self._journal.schema.names)
        return latest_per_key(projected, self._keys, self._version, self._totals)

    def _current(self, rows: DataFrame) -> DataFrame:
        merged = self._merge(rows)
        return (
            merged.filter(f"NOT ({self._deleted_when})")
            if self._deleted_when
            else merged
        )

    def _write(self, name: str, rows: DataFrame) -> None:
        self._journal.add(name, rows.sortWithinPartitions(*self._keys))


class KeySummaryTable(KeyedTable):
    """A keyed table that collects statistics on its leading integer key while writing a batch."""

    _last_write: tuple[str, KeySummary | None] = ("", None)

    def key_summary(self, batch_name: str) -> KeySummary | None:
        """Return the batch's key summary if it was just written, else None (e.g. after restart)."""
        name, summary = self._last_write
        return summary if name == batch_name else None

    def _write(self, name: str, rows: DataFrame) -> None:
        if name.startswith(_MERGED_PREFIX):
            super()._write(name, rows)
            return
        observation = Observation()
        super()._write(
            name, rows.observe(observation, *KeySummary.aggregates(col(self._keys[0])))
        )
        self._last_write = name, KeySummary(**observation.get)


def _get_active_parts(parts: Sequence[Part]) -> dict[Part, int]:
    """Map each part not superseded by compaction to its batch count, oldest first."""
    active: dict[Part, int] = {}
    for part in parts:
        if part.name.startswith(_MERGED_PREFIX):
            range_start = int(part.name.removeprefix(_MERGED_PREFIX).split("-")[0])
            active[part] = sum(
                active.pop(old) for old in list(active) if old.number >= range_start
            )
        else:
            active[part] = 1
    return active
