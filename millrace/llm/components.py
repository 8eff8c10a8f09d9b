"""Distributed connected components for graphs that do not fit on one machine."""

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from millrace.llm.tables import store

EDGE_SCHEMA = "node bigint, other bigint"


def connected_components(
    edges: DataFrame, max_edges: int, edges_per_task: int = 2**20
) -> DataFrame:
    """Map each ``node`` to its root (``other``), the smallest node in its component. Roots have no row.

    ``max_edges`` is an upper bound on the edge count. Each iteration repartitions the edges and
    contracts them locally, ``edges_per_task`` at a time. If the graph is not yet a star forest, a
    large-star and a small-star step follow (Kiveris et al., 2014). These use joins and aggregations, so
    the edges of a high-degree node never have to fit in one task.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, edge_count = [], 0
        for batch in chain(batches, [None]):
            if edge_count and (batch is None or edge_count >= edges_per_task):
                combined = pa.concat_batches(buffer)
                yield compute_star_edges(
                    combined["node"].to_numpy(), combined["other"].to_numpy()
                )
                buffer, edge_count = [], 0
            if batch is not None:
                buffer.append(batch)
                edge_count += len(batch)

    n_partitions = max(1, math.ceil(max_edges / edges_per_task))
    while True:
        edges = store(
            edges.select("node", "other")
            .repartition(n_partitions)
            .mapInArrow(contract_partition, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(store(_large_star(edges)))


def compute_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return a spanning forest with one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether the graph is a star forest.

    Edges point to smaller nodes, so it is enough to check that every source node has degree one.
    """
    endpoints = edges.select("node", lit(True).alias("points")).union(
        edges.select("other", lit(False))
    )
    return (
        endpoints.groupBy("node")
        .agg((bool_or("points") & (count("*") > 1)).alias("inner"))
        .filter("inner")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest neighbour, if that is smaller than the target."""
    min_neighbours = store(
        edges.groupBy(col("node").alias("other")).agg(F.min("other").alias("smallest"))
    )
    target = coalesce("smallest", "other").alias("other")
    return edges.join(min_neighbours, "other", "left").select("node", target).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = store(edges.groupBy("node").agg(F.min("other").alias("smallest")))
    source = when(col("other") == col("smallest"), col("node")).otherwise(col("other"))
    return (
        edges.join(min_neighbours, "node")
        .select(source.alias("node"), col("smallest").alias("other"))
        .distinct()
    )
