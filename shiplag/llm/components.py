"""Distributed connected components, computed without collecting the graph to the driver.

Alternating large-star and small-star steps (Kiveris et al., 2014) link every node to the minimum node
in its component. Between iterations, each task contracts its partition's edges in bounded chunks,
which eliminates most iterations.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplag.llm.joins import join_skew_aware
from shiplag.llm.workers import Columns, map_partitions
from shiplag.runtime import checkpoint

EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(
    pairs_df: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Given pairs of 64-bit node ids, map each `node` to `root`, its component's minimum id. Roots have no row."""
    contract = partial(_contract_partition, edges_per_task)
    edges_df = checkpoint(pairs_df.toDF("node", "root"))
    while True:
        num_partitions = max(1, math.ceil(edges_df.count() / edges_per_task))
        edges_df = checkpoint(
            map_partitions(edges_df.coalesce(num_partitions), contract, EDGE_SCHEMA)
        )
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = checkpoint(_small_star(checkpoint(_large_star(edges_df))))


def contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star, with one edge from every non-root node to the component's minimum node."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def _contract_partition(
    max_edges: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    buffer = []
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()]))
        if sum(chunk.shape[1] for chunk in buffer) >= max_edges:
            yield contract_to_stars(*np.hstack(buffer))
            buffer = []
    if buffer:
        yield contract_to_stars(*np.hstack(buffer))


def _symmetrise_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, node, root, root, node) AS (node, root)")


def _smallest_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(
        F.min("root").alias("smallest"), F.count("*").alias("degree")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        _smallest_neighbours(_symmetrise_edges(edges_df))
        .filter("smallest < node AND degree > 1")
        .count()
        == 0
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    neighbours_df = _symmetrise_edges(edges_df)
    min_neighbour_df = _smallest_neighbours(neighbours_df)
    larger_df = join_skew_aware(
        neighbours_df.filter("root > node"),
        min_neighbour_df,
        "node",
        "degree",
        F.col("root"),
    )
    return larger_df.select(
        F.col("root").alias("node"), F.least("node", "smallest").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    smaller_df = join_skew_aware(
        edges_df, _smallest_neighbours(edges_df), "node", "degree", F.col("root")
    )
    return smaller_df.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()
