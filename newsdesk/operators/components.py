"""Connected components for graphs of any size and shape.

Edges point from a node to a smaller parent. Each iteration preserves the components and contracts
them towards stars rooted at their smallest node, following Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Path lengths halve each iteration, so even long chains converge fast.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least, lit

from newsdesk.operators.groups import with_group_stats
from newsdesk.scratch import discard, materialize

EDGES_PER_CHUNK = 500_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each connected `node` with its component's `group_id` (smallest node) and `group_size`.

    `edges` must have two non-null columns of the same type. Edge direction, duplicate edges and
    self-loops are ignored.
    """
    endpoints = edges.columns
    parent_edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    )
    parent_edges = materialize(
        _contract_edge_chunks(parent_edges.filter("node != parent"), edges_per_chunk)
    )
    while not _is_star_forest(parent_edges):
        # Materialize both sides of the join so that AQE can split a hub node's skewed partition.
        min_parents = materialize(
            parent_edges.groupBy("node").agg(F.min("parent").alias("best"))
        )
        contracted = materialize(
            _contract_edge_chunks(
                _hook_and_jump(parent_edges, min_parents), edges_per_chunk
            )
        )
        discard(parent_edges, min_parents)
        parent_edges = contracted

    stars = with_group_stats(
        parent_edges,
        "parent",
        spread_by="node",
        members=(F.sum, lit(1)),
        first=(F.min, "node"),
    )
    # A root has no outgoing edge, so emit it alongside the smallest member of its star.
    return stars.selectExpr(
        "explode(if(node = first, array(parent, node), array(node))) AS node",
        "parent AS group_id",
        "members + 1 AS group_size",
    )


def with_components(nodes: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add `group_id` and `group_size` to a table of unique nodes; isolated nodes are singletons."""
    components = connected_components(edges).withColumnRenamed("node", key)
    return nodes.join(components, key, "left").withColumns(
        {
            "group_id": coalesce("group_id", key),
            "group_size": coalesce("group_size", lit(1)),
        }
    )


def _hook_and_jump(edges: DataFrame, min_parents: DataFrame) -> DataFrame:
    """Hook each node's other parents to its smallest parent, then do one pointer-jumping step."""
    other_parents = (
        edges.join(min_parents, "node")
        .filter("parent != best")
        .select("parent", "best")
    )
    hooked = min_parents.union(other_parents).toDF("node", "parent")
    with_grandparents = hooked.join(
        min_parents.toDF("parent", "above"), "parent", "left"
    )
    return with_grandparents.selectExpr("node", "coalesce(above, parent) AS parent")


def _contract_edge_chunks(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Contract each chunk of edges into stars over the same nodes to save global iterations.

    The result is correct for any chunking of the edges, so a task holds only one bounded chunk
    at a time and Spark can safely split a hub node's skewed partition.
    """

    def contract_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        chunk = pa.Table.from_batches(batches)
        node_ids = (
            pa.chunked_array(chunk["node"].chunks + chunk["parent"].chunks)
            .unique()
            .sort()
        )
        node, parent = (
            pc.index_in(column, node_ids).to_numpy() for column in chunk.columns
        )
        roots = np.arange(len(node_ids))
        while (roots[node] != roots[parent]).any():
            endpoint_roots = roots[node], roots[parent]
            np.minimum.at(
                roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
        leaves = np.flatnonzero(roots != np.arange(len(node_ids)))
        return pa.record_batch(
            {"node": node_ids.take(leaves), "parent": node_ids.take(roots[leaves])}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield contract_chunk(chunk)
                chunk = []
        if chunk:
            yield contract_chunk(chunk)

    return edges.hint("rebalance", "node").mapInArrow(contract_partition, edges.schema)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.selectExpr("node", "1 AS up").union(
        edges.selectExpr("parent", "0")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("up").alias("up"), count("*").alias("links")
    )
    return degrees.filter("up > 0 AND links > 1").isEmpty()
