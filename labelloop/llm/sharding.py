"""Sharding by best-fit-decreasing bin packing, with identical texts kept in the same shard.

Spark aggregates the group sizes and sorts the groups by size. Bin packing needs only the histogram
of group sizes, and a corpus of B bytes has fewer than sqrt(2B) distinct sizes at any row count.
"""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, octet_length, sha2, struct, unhex

from labelloop.llm.bin_packing import (
    Placement,
    best_fit_decreasing,
    find_balanced_capacity,
)
from labelloop.llm.documents import doc_id, doc_key, materialize, text_bytes
from labelloop.operators.ranking import with_global_row_number
from labelloop.runtime import broadcast_if_small, create_small_dataframe

# Bytes each row takes in a shard in addition to its text, such as a length prefix.
ROW_OVERHEAD = 8
_GROUPS_PER_BUCKET = 1_000_000


def assign_shards(
    docs: DataFrame, *, capacity: int | None = None, n_shards: int | None = None
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both numbered consecutively from 0.

    With ``capacity`` (bytes), use as few shards as the packing allows. With ``n_shards``, search
    for the smallest capacity that needs at most that many shards, which balances them by size.
    The result also includes ``doc_id``, ``size``, ``text_crc32`` and the key ``doc``.

    Null text is treated as empty. Every row gets its own slot, including duplicate rows and rows
    with null ids. A group that exceeds the capacity gets its own shard. Groups of equal size are
    ordered by the SHA-256 of their text, and rows within a group by id. Empty input returns no
    rows. Other columns are ignored.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    size = (octet_length(text_bytes()).cast("long") + ROW_OVERHEAD).alias("size")
    digest = unhex(sha2(text_bytes(), 256)).alias("digest")
    doc_sizes = docs.select(
        doc_id(), size, crc32(text_bytes()).alias("text_crc32"), doc_key(), digest
    )
    with (
        materialize(doc_sizes, "sizes") as rows,
        materialize(
            rows.groupBy("digest").agg(F.sum("size").alias("group_size")), "groups"
        ) as groups,
    ):
        size_counts = groups.groupBy("group_size").count().toArrow()
        histogram = list(zip(*size_counts.to_pydict().values()))
        placements = best_fit_decreasing(
            histogram, capacity or find_balanced_capacity(histogram, n_shards)
        )
        with materialize(
            _assign_groups_to_shards(groups, placements), "placed-groups"
        ) as group_shards:
            sort_keys = ["shard", "place", "doc"]
            numbered = with_global_row_number(
                rows.join(group_shards, "digest").drop("digest"), sort_keys, "position"
            )

    shard_starts = numbered.groupBy("shard").agg(F.min("position").alias("first"))
    n_used_shards = len({placement.bin for placement in placements})
    return numbered.join(
        broadcast_if_small(shard_starts, n_used_shards), "shard"
    ).selectExpr(
        "doc_id", "size", "text_crc32", "shard", "position - first AS slot", "doc"
    )


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new path, with columns ``slot`` and ``row``."""
    rows = docs.select(doc_key(), struct("*").alias("row")).dropDuplicates(["doc"])
    assigned_rows = assignments.join(rows, "doc").select("shard", "slot", "row")
    sorted_rows = assigned_rows.repartitionByRange(
        "shard", "slot"
    ).sortWithinPartitions("shard", "slot")
    sorted_rows.write.partitionBy("shard").parquet(path)


def _assign_groups_to_shards(
    groups: DataFrame, placements: list[Placement]
) -> DataFrame:
    """Rank groups by descending size and look up the shard for each rank (``place``)."""
    ranked = with_global_row_number(
        groups, ["-group_size", "digest"], "place"
    ).selectExpr("*", f"place div {_GROUPS_PER_BUCKET} AS stretch")
    return (
        ranked.join(
            _placement_ranges(groups.sparkSession, placements),
            ["group_size", "stretch"],
        )
        .filter("place BETWEEN first AND last")
        .select("digest", "place", "shard")
    )


def _placement_ranges(spark: SparkSession, placements: list[Placement]) -> DataFrame:
    """Return each placement's rank range, bucketed to avoid join skew on common group sizes."""
    ranges = []
    for placement, last in zip(
        placements, accumulate(placement.count for placement in placements)
    ):
        first = last - placement.count + 1
        base_row = {
            "group_size": placement.size,
            "first": first,
            "last": last,
            "shard": placement.bin,
        }
        buckets = range(first // _GROUPS_PER_BUCKET, last // _GROUPS_PER_BUCKET + 1)
        ranges += [base_row | {"stretch": bucket} for bucket in buckets]
    schema = "group_size long, stretch long, first long, last long, shard int"
    return broadcast_if_small(
        create_small_dataframe(spark, ranges, schema), len(ranges)
    )
