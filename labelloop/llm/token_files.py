"""Read and write token files, which store a corpus as range-coded token ids sorted by ``doc_id``.

A token file directory is a Parquet table with one row per block, so Spark commits it atomically on
any file system and splits it for reading. ``code`` holds a ``range_coder`` block; the other columns
index it. Partitions (``part``) are ordered by document id, and ``offset`` is the block's token
offset within its partition.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, substring

from labelloop.llm.arrays import lengths_to_offsets, slice_batches_by_size
from labelloop.llm.documents import doc_id, lean, text
from labelloop.llm.range_coder import (
    CorruptBlockError,
    checksum,
    decode_block,
    encode_block,
)
from labelloop.llm.tokenizing import TextEncoder

BLOCK_SCHEMA = "part int, offset long, n_ids long, doc_ids array<long>, lengths array<int>, code binary"

_SLICE_BYTES = 4 * 1024 * 1024
# A text prefix in the partition key reduces skew when many rows share an id, such as null.
_TIEBREAK_CHARACTERS = 32


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = 1 << 21,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new directory.

    A block holds whole documents and is flushed once it reaches ``block_ids`` tokens, so a very
    long text produces a larger block. Null or empty text encodes to just ``end_id``. Every row is
    written, including duplicates; rows with the same id are ordered by text, and null ids sort
    last. Empty input produces a directory with no blocks. The tokenizer file is read on the driver.
    Other columns are ignored.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    id_order = asc_nulls_last("doc_id")
    sorted_docs = (
        docs.select(doc_id(), text().alias("text"))
        .repartitionByRange(id_order, substring("text", 1, _TIEBREAK_CHARACTERS))
        .sortWithinPartitions(id_order, "text")
    )
    blocks = sorted_docs.mapInArrow(
        partial(_encode_part, tokenizer, end_id, block_ids), BLOCK_SCHEMA
    )
    # Blocks are large and already compressed, so check the row group size after every row.
    write_options = {
        "parquet.enable.dictionary": "false",
        "parquet.page.size.row.check.min": "1",
    }
    with lean(docs.sparkSession):
        blocks.write.options(**write_options).parquet(path, compression="none")


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode each document to ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` is the document's global token offset. A corrupt block fails the job. If ``with_ids``
    is false, every block is still decoded and validated, but the ``ids`` column is omitted.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per write task, so the window and the broadcast are bounded by the task count.
    partition_offsets = (
        blocks.groupBy("part")
        .agg(F.sum("n_ids").alias("size"))
        .selectExpr("part", "sum(size) OVER (ORDER BY part) - size AS part_start")
    )
    blocks_with_offsets = blocks.join(broadcast(partition_offsets), "part").selectExpr(
        "part_start + offset AS start", "doc_ids", "lengths", "code"
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return blocks_with_offsets.mapInArrow(
        partial(_decode_blocks, with_ids),
        f"{schema}, ids array<int>" if with_ids else schema,
    )


def _worker_encoder(tokenizer: Broadcast) -> TextEncoder:
    """Return this worker's encoder, cached in the broadcast value so tasks reuse its word cache."""
    if "encoder" not in tokenizer.value:
        # Use the same allocator as NumPy so Arrow does not retain freed memory in its own pool.
        pa.set_memory_pool(pa.system_memory_pool())
        tokenizer.value["encoder"] = TextEncoder(tokenizer.value["definition"])
    return tokenizer.value["encoder"]


def _encode_part(
    tokenizer: Broadcast, end_id: int, block_ids: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = _worker_encoder(tokenizer)
    encoded_tables = (
        pa.table(
            {
                "doc_id": batch["doc_id"],
                "ids": _append_end_id(encoder.encode(batch["text"]), end_id),
            }
        )
        for batch in slice_batches_by_size(batches, "text", _SLICE_BYTES)
    )
    offset = 0
    for block in _fill_blocks(encoded_tables, block_ids):
        documents = block["ids"].combine_chunks()
        ids = documents.flatten().to_numpy()
        yield pa.record_batch(
            {
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "offset": [offset],
                "n_ids": [len(ids)],
                "doc_ids": _singleton_list_array(block["doc_id"].combine_chunks()),
                "lengths": _singleton_list_array(documents.value_lengths()),
                "code": [encode_block(ids, max(encoder.vocabulary, end_id + 1))],
            }
        )
        offset += len(ids)


def _append_end_id(documents: pa.ListArray, end_id: int) -> pa.ListArray:
    offsets = documents.offsets.to_numpy()
    ids = np.insert(documents.values.to_numpy(), offsets[1:], end_id)
    return pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), ids)


def _fill_blocks(
    encoded_tables: Iterable[pa.Table], block_ids: int
) -> Iterator[pa.Table]:
    """Buffer documents and flush on reaching ``block_ids`` tokens. The last table may be smaller."""
    buffered_tables, n_buffered_tokens = [], 0
    for documents in encoded_tables:
        start_row = 0
        for row, length in enumerate(
            documents["ids"].chunk(0).value_lengths().to_pylist()
        ):
            n_buffered_tokens += length
            if n_buffered_tokens >= block_ids:
                yield pa.concat_tables(
                    [*buffered_tables, documents[start_row : row + 1]]
                )
                buffered_tables = []
                n_buffered_tokens = 0
                start_row = row + 1
        buffered_tables.append(documents[start_row:])
    if n_buffered_tokens:
        yield pa.concat_tables(buffered_tables)


def _singleton_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _decode_blocks(
    with_ids: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, code in zip(*batch.columns):
            ids, offsets = decode_block(code.as_py()), lengths_to_offsets(
                lengths.values.to_numpy()
            )
            if offsets[-1] != len(ids):
                raise CorruptBlockError(
                    "the document lengths do not add up to the block's ids"
                )
            documents = {
                "doc_id": doc_ids.values,
                "start": start.as_py() + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [checksum(ids[a:b]) for a, b in zip(offsets, offsets[1:])],
            }
            if with_ids:
                documents["ids"] = pa.ListArray.from_arrays(offsets, ids)
            yield pa.record_batch(documents)
