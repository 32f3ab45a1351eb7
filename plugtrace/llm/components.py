"""Distributed and task-local connected components."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from plugtrace.llm.batches import configure_workers
from plugtrace.llm.tables import Workspace
from plugtrace.runtime import broadcast_if_small, settle

EDGES_PER_TASK = 1_000_000


def connected_components(
    input_edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in a materialized edge list to ``root``, the minimum ID in its component.

    Root nodes have no output row. In each iteration, every task first contracts its partition of
    the edges into stars. Large-star and small-star steps (Kiveris et al., 2014) then merge stars
    across partitions. They never increase the edge count, and flatten a chain in O(log n)
    iterations. Neighbours are only aggregated and joined, so a high-degree node does not need a
    dedicated task.
    """
    edges = input_edges
    while True:
        workspace = Workspace(max(1, math.ceil(edges.count() / edges_per_task)))
        edges = settle(_contract_edges(edges.coalesce(workspace.tasks), edges_per_task))
        if workspace.tasks == 1 or _is_star_forest(edges):
            return broadcast_if_small(edges)
        for step in (_large_star, _small_star):
            min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
            edges = workspace.keep(step(edges, workspace.lookup(min_neighbours)))


def with_root(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the component root of ``node_col`` as ``output_col``. An isolated node is its own root."""
    joined = df.join(components.toDF(node_col, output_col), node_col, "left")
    return joined.withColumn(output_col, coalesce(output_col, node_col))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").isEmpty()


def _contract_edges(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Contract each partition into equivalent stars, about ``chunk_size`` edges at a time."""

    def build_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        ]
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        roots = nodes[find_local_roots(len(nodes), *np.split(node_indices, 2))]
        return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield build_stars(buffer)
                buffer = []
        if buffer:
            yield build_stars(buffer)

    configure_workers()
    return edges.mapInArrow(contract_partition, "node long, root long")


def _large_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined = with_root(edges, smallest, "root", "smallest")
    return joined.select("node", col("smallest").alias("root"))


def _small_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    joined = edges.join(smallest, "node")
    return joined.select(
        source_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum index in each node's component, given edges ``(left[i], right[i])``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
