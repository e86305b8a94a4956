"""Pack each term's postings into short lists to reduce the rows to count, shuffle and sort."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Spark balances range partitions by row count, so longer lists would cause task skew.
MAX_LIST_LENGTH = 16

_CHUNK_BYTES = 8 * 1024 * 1024
_POSTING_LISTS_SCHEMA = "term string, size bigint, ids array<bigint>, tfs array<int>, doc_lengths array<int>"


def posting_lists(documents: DataFrame) -> DataFrame:
    """Build posting lists from ``id``, ``doc_length`` and ``bag`` (terms joined by single spaces).

    Each task inverts one bounded chunk at a time. A term's postings may span multiple lists.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def invert_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        chunk = pa.Table.from_batches(batches).sort_by("id")
        tokens = pc.split_pattern(chunk["bag"].combine_chunks(), " ")
        terms = tokens.flatten().dictionary_encode()
        pair_keys = terms.indices.to_numpy().astype(np.int64) * len(chunk)
        pair_keys, tfs = np.unique(
            pair_keys + tokens.value_parent_indices().to_numpy(), return_counts=True
        )
        term_ids, doc_indices = np.divmod(pair_keys, len(chunk))
        index_in_term = np.arange(len(term_ids)) - np.searchsorted(term_ids, term_ids)
        list_starts = np.flatnonzero(index_in_term % MAX_LIST_LENGTH == 0)
        offsets = np.append(list_starts, len(term_ids))
        ids, lengths = (
            chunk[name].combine_chunks().take(doc_indices)
            for name in ("id", "doc_length")
        )
        columns = {"ids": ids, "tfs": pa.array(tfs, pa.int32()), "doc_lengths": lengths}
        return pa.record_batch(
            {
                "term": terms.dictionary.take(term_ids[list_starts]),
                "size": np.diff(offsets),
            }
            | {
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in columns.items()
            }
        )

    def invert_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(buffered.nbytes for buffered in buffer) >= _CHUNK_BYTES:
                yield invert_chunk(buffer)
                buffer = []
        if buffer:
            yield invert_chunk(buffer)

    non_empty = documents.filter("doc_length > 0").selectExpr(
        "bigint(id) AS id", "doc_length", "bag"
    )
    return non_empty.mapInArrow(invert_partition, _POSTING_LISTS_SCHEMA)


def explode_postings(lists: DataFrame) -> DataFrame:
    """Explode posting lists to one row per posting. Requires the document frequency, ``df``."""
    exploded = lists.selectExpr(
        "term", "posexplode(ids) AS (place, id)", "tfs", "doc_lengths", "df"
    )
    return exploded.selectExpr(
        "term", "id", "tfs[place] AS tf", "doc_lengths[place] AS doc_length", "df"
    )
