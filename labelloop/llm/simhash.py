"""SimHash near-duplicate detection using a segment-popcount embedding.

Each fingerprint maps to a grid point whose coordinates are its per-segment popcounts. Flipping a
bit moves the point one step, so Manhattan distance is a lower bound on Hamming distance. A range
join on the grid finds all candidate pairs, which are then filtered by exact Hamming distance.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, struct
from xxhash import xxh64_intdigest

from labelloop.functions.expressions import collection_literal
from labelloop.llm.components import connected_components
from labelloop.llm.documents import KEY_TYPE, doc_id, doc_key, materialize, text_bytes

HASH_SEED = 42

_SHINGLES_AT_ONCE = 65_535


@dataclass(frozen=True)
class SimHashConfig:
    """Words per shingle, maximum Hamming distance for a match, and bits per segment.

    ``segment_bits`` affects only performance. Two bits give about 49 cells per fingerprint and make
    one in 10^10 unrelated pairs a candidate; four give 31 cells and one in 10^6 to 10^7.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segment_bits: int = 2

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or self.segment_bits not in (2, 4, 8)
        ):
            raise ValueError(f"unusable settings: {self}")


def fingerprint(data: bytes, shingle_words: int) -> int:
    """Return the bitwise majority of the XXH64 hashes of a text's shingles, as a signed long.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single
    shingle; a text with no words returns 0.
    """
    words = data.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    votes = np.zeros(64, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), "<u8")):
        bit_counts = (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(hash_batch)
    return int.from_bytes(np.packbits(votes > 0), "little", signed=True)


def find_near_duplicate_pairs(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return all fingerprint pairs ``(node, root)`` within ``max_distance``, with ``node > root``.

    Two points are within a given Manhattan distance if and only if some cell is within half that
    distance of both. Each side is expanded by its half of the distance, with the cell as join key.
    """
    bits = config.segment_bits
    # Encode each cell as a base (bits + 1) integer whose digits are the segment popcounts.
    place_values = [(bits + 1) ** segment for segment in range(64 // bits)]
    cell_expr = " + ".join(
        f"bit_count(shiftrightunsigned(fingerprint, {segment * bits}) & {2**bits - 1}) * {place_value}L"
        for segment, place_value in enumerate(place_values)
    )
    steps = [
        {"place": place_value, "step": step}
        for place_value in place_values
        for step in (-1, 1)
    ]
    neighbor_offsets = collection_literal(
        [{"place": 1, "step": 0}, *steps], "array<struct<place: long, step: long>>"
    )

    def expand_cells(radius: int, column_name: str) -> DataFrame:
        cells = fingerprints.selectExpr(
            f"fingerprint AS {column_name}", f"{cell_expr} AS cell"
        )
        for n_steps in range(radius):
            cells = (
                cells.select(column_name, "cell", inline(neighbor_offsets))
                .filter(f"cell div place % {bits + 1} + step BETWEEN 0 AND {bits}")
                .selectExpr(column_name, "cell + place * step AS cell")
            )
            cells = cells.distinct() if n_steps else cells
        return cells

    half_distance = config.max_distance // 2
    return (
        expand_cells(config.max_distance - half_distance, "node")
        .join(expand_cells(half_distance, "root").hint("merge"), "cell")
        .filter(f"node > root AND bit_count(node ^ root) <= {config.max_distance}")
        .select("node", "root")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    For each row, return ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in its
    component), its key ``doc`` and the key of its component's ``first`` document. Fingerprints are
    deduplicated before the join, so groups are never expanded into document pairs.

    Null texts and texts with no words have fingerprint 0 and are matched like any other. Texts are
    never truncated. Duplicate rows get identical results. Null ids are preserved, but
    ``component_id`` is null only if every id in the component is null. Empty input returns no rows.
    A bit set in exactly half of the hashes resolves to 0. Other columns are ignored.
    """
    fingerprints = docs.select(
        doc_id(), doc_key(), text_bytes().alias("data")
    ).mapInArrow(
        partial(_add_fingerprints, config.shingle_words),
        f"doc_id long, doc {KEY_TYPE}, fingerprint long",
    )
    rows = materialize(fingerprints, "fingerprints").rows
    min_aggs = [F.min("doc_id").alias("doc_id"), F.min("doc").alias("doc")]
    with (
        materialize(
            rows.groupBy("fingerprint").agg(*min_aggs), "distinct-fingerprints"
        ) as distinct,
        connected_components(find_near_duplicate_pairs(distinct, config)) as components,
    ):
        members = distinct.join(
            components, col("fingerprint") == col("node"), "left"
        ).selectExpr(
            "fingerprint", "doc_id", "doc", "coalesce(root, fingerprint) AS root"
        )
        with materialize(
            members.groupBy("root").agg(*min_aggs), "group-firsts"
        ) as representatives:
            labeled = members.select("fingerprint", "root").join(
                representatives, "root"
            )
            component_lookup = labeled.selectExpr(
                "fingerprint", "doc_id AS component_id", "doc AS first"
            )
            component_lookup = materialize(component_lookup, "classes").rows
    return rows.join(component_lookup, "fingerprint").select(
        "doc_id", "fingerprint", "component_id", "doc", "first"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_groups`` group, with all columns."""
    representative_keys = (
        near_duplicate_groups(docs, config)
        .filter("doc = first")
        .select("doc")
        .distinct()
    )
    keyed_docs = docs.select(doc_key(), struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["doc"])
        .join(representative_keys, "doc")
        .select("row.*")
    )


def _add_fingerprints(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = [
            fingerprint(data.as_py(), shingle_words) for data in batch["data"]
        ]
        yield batch.drop_columns("data").append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )
