"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Before each iteration, every task contracts the edges in its partition. This collapses dense
clusters of near-duplicates locally, so the shuffles only need to resolve cross-partition edges.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from labelloop.llm.documents import materialize
from labelloop.scratch import ScratchTable


def connected_components(links: DataFrame, task_links: int = 1_000_000) -> ScratchTable:
    """Map each node to the root (smallest node) of its connected component.

    ``links`` contains edges ``(node, root)`` with ``node > root``. Component roots have no output
    row of their own. Each task buffers about ``task_links`` edges at a time.
    """
    table = materialize(links, "links")
    while True:
        with table as edges:
            coalesced = edges.coalesce(max(1, math.ceil(edges.count() / task_links)))
            contracted = coalesced.mapInArrow(
                partial(_contract_partition, task_links), "node long, root long"
            )
            table = materialize(contracted, "stars")
        if _has_converged(table.rows):
            return table
        table = _step(_step(table, _large_star), _small_star)


def _step(table: ScratchTable, star_op) -> ScratchTable:
    min_neighbors = table.rows.groupBy("node").agg(F.min("root").alias("lowest"))
    # Materialize the aggregate so Spark can split join partitions skewed by high-degree nodes.
    with table as links, materialize(min_neighbors, "lowest") as materialized:
        return materialize(star_op(links, materialized).distinct(), "links")


def _large_star(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of its neighborhood."""
    joined = links.join(lowest.withColumnRenamed("node", "root"), "root", "left")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum of its neighborhood."""
    joined = links.join(lowest, "node")
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")


def _has_converged(links: DataFrame) -> bool:
    endpoints = links.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    flags = endpoints.groupBy("node").agg(
        expr("any(has_root) AND count(*) > 1").alias("tangled")
    )
    return flags.filter("tangled").count() == 0


def _contract_partition(
    task_links: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= task_links:
            yield _local_components(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _local_components(pa.Table.from_batches(buffer))


def _local_components(links: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        [links["node"].to_numpy(), links["root"].to_numpy()], return_inverse=True
    )
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_root = parents != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[has_root], "root": nodes[parents[has_root]]})
