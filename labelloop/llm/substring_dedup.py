"""Exact substring deduplication across documents using suffix arrays.

Texts are split into chunks and partitioned by content, so all occurrences of a window land in the
same shard. Each shard's suffix array is built by induced sorting. Longest common prefix (LCP)
lengths group identical windows, and occurrences outside a group's earliest document are removed.

Shards stay small on any corpus. Identical chunks are merged before the shuffle, and chunks that
would still skew a shard are re-chunked with longer anchors to redistribute them.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    get,
    length,
    size,
    sort_array,
    struct,
    substring,
    zip_with,
)

from labelloop.functions.expressions import let
from labelloop.llm.arrays import expand_group_indices, lengths_to_offsets, run_starts
from labelloop.llm.documents import (
    doc_id,
    doc_key,
    materialize,
    shuffle_partitions,
    text_bytes,
)
from labelloop.llm.pieces import RECORD, Pieces, anchor_runs, split_into_chunks
from labelloop.llm.suffix_array import permuted_common_prefixes, suffix_array

# Shards are shuffled in bundles, one per task, so shuffle blocks are large enough to compress.
MAX_BUNDLE_SHARDS = 8

_BATCH_BYTES = 4 * 1024 * 1024
_RECHUNK_BATCH_SIZE = 8192
_BLOCK_SCHEMA = "bundle int, is_settled boolean, records binary, data binary"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_bytes: int = 4 * 1024 * 1024
) -> DataFrame:
    """Remove every substring of ``window`` bytes that also occurs in a document with a smaller id.

    For each row, return ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``,
    exclusive ``end``) and the ``kept`` bytes. A span boundary may split a UTF-8 character. Matches
    are computed on the original input and never cross document boundaries. ``shard_bytes`` affects
    only the size of the suffix arrays.

    Null text is treated as empty, and texts are never truncated. Repeats within a document are
    kept. Rows with the same id are not deduplicated against each other, so duplicate rows get
    identical results. Rows with null ids sort last, ordered by a hash. Empty input returns no rows.
    Other columns are ignored.
    """
    if window < 8:
        raise ValueError("the window must have at least 8 bytes")
    texts = docs.select(doc_id(), doc_key(), text_bytes().alias("data"))
    eligible_texts = texts.filter(length("data") >= window).select("doc.*", "data")
    layout = _plan_layout(eligible_texts, window, shard_bytes)
    # Sort so retries are deterministic: which duplicates a task merges depends on its input order.
    duplicate_spans = (
        eligible_texts.sortWithinPartitions("rank", "tag")
        .mapInArrow(partial(_emit_shuffle_blocks, layout), _BLOCK_SCHEMA)
        .repartitionById(layout.n_bundles, "bundle")
        .mapInArrow(
            partial(_search_bundle, layout), "rank long, tag int, start int, end int"
        )
    )
    bound_aggs = [
        sort_array(collect_list(bound)).alias(f"{bound}s") for bound in ("start", "end")
    ]
    merged_spans = (
        duplicate_spans.repartition("rank", "tag")
        .groupBy("rank", "tag")
        .agg(*bound_aggs)
        .select(
            struct("rank", "tag").alias("doc"), _merge_spans(col("starts"), col("ends"))
        )
    )
    empty_spans = array().cast("array<struct<start: int, end: int>>")
    return (
        texts.join(materialize(merged_spans, "repeated-spans").rows, "doc", "left")
        .withColumn("spans", coalesce("spans", empty_spans))
        .select(
            "doc_id",
            length("data").cast("long").alias("n_bytes"),
            "spans",
            let(col("data"), lambda data: _remove_spans(data, col("spans"))).alias(
                "kept"
            ),
        )
    )


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given their independently sorted starts and ends."""
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i == size(ends) - 1) | (get(starts, i + 1) > end)
    )
    spans = zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return spans.alias("spans")


def _remove_spans(data: Column, spans: Column) -> Column:
    gap_starts = array_prepend(spans["end"], 0)
    gap_ends = array_append(spans["start"], length(data))
    parts = zip_with(
        gap_starts, gap_ends, lambda a, b: substring(data, a + 1, b - a).cast("string")
    )
    return concat_ws("", parts).cast("binary")


@dataclass(frozen=True)
class _ShardLayout:
    """Partitioning scheme that maps each window to a shard.

    ``crowded`` holds one bitmap of skewed shards per anchor length tried. Chunks assigned to a
    flagged shard are re-chunked with the next anchor length.
    """

    window: int
    shard_bytes: int
    n_bundles: int
    n_shards: int
    crowded: tuple[np.ndarray, ...] = ()

    def deal(self, texts: Pieces, level: int = 0) -> Iterator[tuple[int, Pieces]]:
        """Chunk texts and assign shards, yielding each batch of chunks with its anchor level."""
        chunks, anchors = split_into_chunks(
            texts, self.window, _anchor_lengths(self.window)[level]
        )
        shards = (anchors >> np.uint64(16)).astype(np.int64) % self.n_shards
        chunks.records["shard"] = shards
        if level < len(self.crowded):
            is_skewed = self.crowded[level][shards >> 6] >> (shards & 63) & 1 == 1
            skewed_chunks = chunks.where(is_skewed)
            chunks = chunks.where(~is_skewed)
            for _, batch in skewed_chunks.split(
                np.arange(len(skewed_chunks)) // _RECHUNK_BATCH_SIZE
            ):
                yield from self.deal(batch.compact(), level + 1)
        if len(chunks):
            yield level, chunks


def _anchor_lengths(window: int) -> tuple[int, int, int]:
    return max(8, window // 4), max(8, 2 * window // 3), window


def _plan_layout(texts: DataFrame, window: int, shard_bytes: int) -> _ShardLayout:
    """Choose shard and bundle counts from the corpus size, and detect skewed shards."""
    n_bytes = texts.agg(F.sum(length("data"))).first()[0] or 0
    # On average the anchor changes after half its candidate positions, and adjacent chunks overlap.
    mean_run_length = (window - _anchor_lengths(window)[0] + 2) / 2
    n_shards = max(
        1, math.ceil(n_bytes * (1 + (window - 1) / mean_run_length) / shard_bytes)
    )
    n_tasks = min(shuffle_partitions(texts.sparkSession), 4 * n_shards)
    n_bundles = max(n_tasks, math.ceil(n_shards / MAX_BUNDLE_SHARDS))
    layout = _ShardLayout(
        window, shard_bytes, n_bundles, n_bundles * math.ceil(n_shards / n_bundles)
    )
    for _ in _anchor_lengths(window)[1:]:
        # Merging duplicates is expensive, so try it only if a shard is skewed without it.
        for merged in (False, True):
            skew_bitmap = _find_skewed_shards(texts, layout, merged)
            if not skew_bitmap.any():
                return layout
        layout = replace(layout, crowded=(*layout.crowded, skew_bitmap))
    return layout


def _find_skewed_shards(
    texts: DataFrame, layout: _ShardLayout, merged: bool
) -> np.ndarray:
    """Return a bitmap of shards that exceed twice the target size at the layout's last level."""
    bitmap_words = (
        texts.mapInArrow(
            partial(_measure_shards, layout, merged), "shard int, size long"
        )
        .groupBy("shard")
        .agg(F.sum("size").alias("size"))
        .filter(col("size") > 2 * layout.shard_bytes)
        .groupBy(expr("shard div 64").alias("word"))
        .agg(expr("bit_or(shiftleft(1L, shard % 64))").alias("bits"))
    )
    with materialize(bitmap_words, "crowded-shards") as materialized:
        bitmap_table = materialized.toArrow()
    skew_bitmap = np.zeros(layout.n_shards // 64 + 1, np.int64)
    skew_bitmap[bitmap_table["word"].to_numpy()] = bitmap_table["bits"].to_numpy()
    return skew_bitmap


def _read_texts(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[Pieces]:
    """Yield size-bounded batches of texts, splitting long texts with ``window - 1`` bytes of overlap.

    Consecutive duplicate rows are read once; their spans are joined back on the shared key.
    """
    rows = (
        row
        for batch in batches
        for row in zip(
            batch["rank"].to_pylist(), batch["tag"].to_pylist(), batch["data"]
        )
    )
    data, records = bytearray(), []
    for (rank, tag, value), _ in groupby(rows):
        text = memoryview(value.as_buffer())
        for offset in range(0, len(text) - window + 1, _BATCH_BYTES // 4):
            part = text[offset : offset + _BATCH_BYTES // 4 + window - 1]
            data += part
            records.append((rank, tag, offset, len(part), 0))
            if len(data) >= _BATCH_BYTES:
                yield _as_chunks(data, records)
                data, records = bytearray(), []
    if records:
        yield _as_chunks(data, records)


def _as_chunks(data: bytearray, records: list[tuple]) -> Pieces:
    return Pieces.end_to_end(np.frombuffer(data, np.uint8), np.array(records, RECORD))


def _measure_shards(
    layout: _ShardLayout, merged: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in _read_texts(batches, layout.window):
        for level, chunks in layout.deal(texts):
            if level < len(layout.crowded):
                continue
            if merged:
                chunks, _ = chunks.merge_copies()
                chunks = chunks.take(np.unique(chunks.starts, return_index=True)[1])
            sizes = pa.table(
                {name: chunks.records[name] for name in ("shard", "length")}
            )
            totals = sizes.group_by("shard", use_threads=False).aggregate(
                [("length", "sum")]
            )
            yield from totals.rename_columns({"length_sum": "size"}).to_batches()


def _emit_shuffle_blocks(
    layout: _ShardLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of chunks keyed by bundle. Known duplicates are shuffled as metadata only."""
    for texts in _read_texts(batches, layout.window):
        for _, chunks in layout.deal(texts):
            unresolved, duplicates = chunks.merge_copies()
            bundles = unresolved.records["shard"] % layout.n_bundles
            unresolved.records["shard"] //= layout.n_bundles
            blocks = [
                (bundle, False, *group.to_block())
                for bundle, group in unresolved.split(bundles)
            ]
            if len(duplicates):
                arbitrary_bundle = int(duplicates["rank"][0]) % layout.n_bundles
                blocks.append((arbitrary_bundle, True, duplicates.tobytes(), b""))
            bundles, *contents = zip(*blocks)
            columns = [pa.array(bundles, pa.int32()), *map(pa.array, contents)]
            yield pa.record_batch(columns, ["bundle", "is_settled", "records", "data"])


def _search_bundle(
    layout: _ShardLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find the duplicate spans in each shard of a bundle.

    A very common passage arrives once from every batch of texts. These duplicates are merged again
    whenever the bundle, or a single shard, exceeds twice its target size.
    """
    buffered_blocks = []
    buffered_bytes = 0
    limit = MAX_BUNDLE_SHARDS * layout.shard_bytes
    for batch in batches:
        for block in batch.to_pylist():
            if block["is_settled"]:
                yield _full_chunk_spans(np.frombuffer(block["records"], RECORD))
                continue
            buffered_blocks.append((block["records"], block["data"]))
            buffered_bytes += len(block["records"]) + zstandard.frame_content_size(
                block["data"]
            )
            if buffered_bytes > 2 * limit:
                chunks, duplicates = Pieces.from_blocks(buffered_blocks).merge_copies()
                yield _full_chunk_spans(duplicates)
                buffered_blocks = [
                    group.to_block()
                    for _, group in chunks.split(chunks.records["shard"])
                ]
                buffered_bytes = int(chunks.records["length"].sum())
                limit = max(limit, buffered_bytes)
    chunks = Pieces.from_blocks(buffered_blocks)
    buffered_blocks.clear()
    for _, shard in chunks.split(chunks.records["shard"]):
        if shard.records["length"].sum() > 2 * layout.shard_bytes:
            shard, duplicates = shard.merge_copies()
            shard = shard.take(shard.starts.argsort())
            yield _full_chunk_spans(duplicates)
        yield _search_shard(shard, layout.window)


def _search_shard(shard: Pieces, window: int) -> pa.RecordBatch:
    """Find the duplicate spans in a shard. Chunks that share a byte range must be adjacent."""
    group_starts = run_starts(shard.starts)
    n_copies = np.diff(group_starts, append=len(shard))
    distinct = shard.take(group_starts).compact()
    candidates = _may_repeat(distinct, window).nonzero()[0]
    chunk_indices, starts, ends = _repeated_runs(
        distinct.take(candidates).compact(), window
    )
    run_indices, copy_indices = expand_group_indices(
        n_copies[candidates[chunk_indices]]
    )
    records = shard.records.take(
        group_starts[candidates[chunk_indices]][run_indices] + copy_indices
    )
    return _spans(records, starts[run_indices], ends[run_indices])


def _may_repeat(chunks: Pieces, window: int) -> np.ndarray:
    """Flag chunks that share a long anchor with another document, a prerequisite for any match."""
    anchors, chunk_indices, _, _ = anchor_runs(
        chunks, window, _anchor_lengths(window)[1]
    )
    order = anchors.argsort()
    anchors = anchors[order]
    chunk_indices = chunk_indices[order]
    ranks = chunks.records["rank"][chunk_indices]
    group_starts = run_starts(anchors)
    is_shared = np.minimum.reduceat(ranks, group_starts) < np.maximum.reduceat(
        ranks, group_starts
    )
    is_candidate = np.zeros(len(chunks), bool)
    is_candidate[
        chunk_indices.compress(
            np.repeat(is_shared, np.diff(group_starts, append=len(ranks)))
        )
    ] = True
    return is_candidate


def _repeated_runs(
    chunks: Pieces, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk index, start and end of each run of windows seen in an earlier document."""
    lengths = chunks.records["length"]
    # An arbitrary separator byte after each chunk stops matches from extending across many chunks.
    separators = np.random.default_rng(0).integers(
        256, size=len(chunks), dtype=np.uint8
    )
    data = np.insert(chunks.data, chunks.starts + lengths, separators)
    starts = lengths_to_offsets(lengths + 1)[:-1]
    suffixes = suffix_array(data)
    matches_previous = (permuted_common_prefixes(data, suffixes) >= window)[suffixes]

    match_indices = (matches_previous | np.roll(matches_previous, -1)).nonzero()[0]
    positions = suffixes[match_indices]
    groups = (~matches_previous[match_indices]).cumsum()
    chunk_indices = np.repeat(np.arange(len(chunks), dtype=np.int32), lengths + 1)[
        positions
    ]
    valid = (positions + window <= (starts + lengths).take(chunk_indices)).nonzero()[0]
    positions = positions[valid]
    groups = groups[valid]
    ranks = chunks.records["rank"].take(chunk_indices[valid])
    min_ranks = np.full(len(match_indices) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, groups, ranks)

    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[positions.compress(ranks > min_ranks[groups])] = True
    dup_starts, dup_ends = (
        np.diff(is_duplicate, prepend=False).nonzero()[0].reshape(-1, 2).T
    )
    chunk_indices = starts.searchsorted(dup_starts, "right") - 1
    return (
        chunk_indices,
        dup_starts - starts[chunk_indices],
        dup_ends - starts[chunk_indices] + window - 1,
    )


def _full_chunk_spans(records: np.ndarray) -> pa.RecordBatch:
    return _spans(records, 0, records["length"])


def _spans(
    records: np.ndarray, starts: np.ndarray | int, ends: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "rank": records["rank"],
            "tag": records["tag"],
            "start": (records["offset"] + starts).astype(np.int32),
            "end": (records["offset"] + ends).astype(np.int32),
        }
    )
