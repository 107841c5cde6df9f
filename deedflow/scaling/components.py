"""Connected components of a graph represented as an edge list.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), so the number of iterations grows with the logarithm of a component's size rather than with its
diameter. Between iterations, each task contracts its local edges, which often eliminates most iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from deedflow.scaling.joins import with_group_aggregates
from deedflow.sources.storage import ScratchFolder

EDGES_PER_CONTRACTION = 1_000_000


def find_component_roots(
    edges: DataFrame, edges_per_contraction: int = EDGES_PER_CONTRACTION
) -> DataFrame:
    """Given edges ``(node, other)``, return ``(node, root)``, where ``root`` is the component's minimum node.

    Roots have no row of their own. Each task buffers about ``edges_per_contraction`` edges in memory, and scratch
    storage holds the tables of at most two iterations.
    """
    previous_scratch = None
    while True:
        scratch = ScratchFolder(edges.sparkSession, "components")
        # Sorting groups adjacent edges together and keeps the contraction deterministic across task retries.
        sorted_edges = edges.sortWithinPartitions("other", "node")
        contracted = sorted_edges.mapInArrow(
            lambda batches: _contract_edges(batches, edges_per_contraction),
            edges.schema,
        )
        edges = scratch.table(contracted.distinct(), "contracted")
        if previous_scratch:
            previous_scratch.release()
        if _is_star_forest(edges):
            return edges.withColumnRenamed("other", "root")
        edges = _small_star(scratch.table(_large_star(edges), "large-star"))
        previous_scratch = scratch


def find_min_connected_nodes(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each node's component, given zero-based edge endpoints ``src`` and ``dst``."""
    roots = np.arange(node_count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def _contract_edges(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges in chunks of ``max_edges``."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else ()), batch]
        )
        while len(buffer) >= max_edges:
            yield _to_star_edges(buffer[:max_edges])
            buffer = buffer[max_edges:]
    if buffer:
        yield _to_star_edges(buffer)


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Replace ``edges`` with one edge from each non-root node to the minimum node of its local component."""
    nodes = (
        pa.chunked_array(edges["node"].chunks + edges["other"].chunks).unique().sort()
    )
    roots = find_min_connected_nodes(
        len(nodes),
        *(
            pc.index_in(endpoints, nodes).to_numpy().astype(int)
            for endpoints in edges.columns
        ),
    )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(non_roots), nodes.take(roots[non_roots])], schema=edges.schema
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("degree"))
    )
    return node_stats.filter("least < node AND degree > 1").isEmpty()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], {"least": F.min("other")}, spread_by=["other"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    return larger_neighbours.selectExpr("other AS node", "least(least, node) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum. Edges must point from larger to smaller."""
    return _with_min_neighbour(edges).selectExpr(
        "IF(other = least, node, other) AS node", "least AS other"
    )
