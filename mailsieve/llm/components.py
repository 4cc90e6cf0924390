"""Connected components of an edge list, using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from mailsieve.llm.joins import join_salted
from mailsieve.storage import materialize


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Map each node to the smallest node in its component, omitting the smallest nodes themselves.

    Both the input and the result have the 64-bit columns ``node`` and ``root``. Before each iteration, tasks contract
    up to ``links_per_task`` edges at a time into stars, so most components converge early.
    """
    while True:
        edges = _contract_partitions(materialize(edges), links_per_task)
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbours = edges.select(col("node").alias("hub"), "root").union(
        edges.select("root", "root")
    )
    min_roots = materialize(
        neighbours.groupBy("hub").agg(
            F.min("root").alias("root"), count("*").alias("n_rows")
        )
    )
    new_edges = join_salted(
        edges.withColumnRenamed("root", "hub"), min_roots, "hub", "node"
    )
    return new_edges.select("node", "root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_roots = materialize(
        edges.groupBy("node").agg(
            F.min("root").alias("smallest"), count("*").alias("n_rows")
        )
    )
    root_edges = (
        join_salted(edges, min_roots, "node", "root")
        .filter("root != smallest")
        .select("root", "smallest")
    )
    return (
        min_roots.select("node", "smallest")
        .union(root_edges)
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select("node", lit(1).alias("is_leaf")).union(
        edges.select("root", lit(0))
    )
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("degree")
    )
    return node_stats.filter("is_leaf = 1 AND degree > 1").count() == 0


def _contract_partitions(edges: DataFrame, links_per_task: int) -> DataFrame:
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            buffer = np.append(
                buffer, [column.to_numpy() for column in batch.columns], axis=1
            )
            while buffer.shape[1] > links_per_task:
                yield _to_star_edges(buffer[:, :links_per_task])
                buffer = buffer[:, links_per_task:]
        yield _to_star_edges(buffer)

    n_partitions = max(1, -(-edges.count() // links_per_task))
    return materialize(
        edges.select("node", "root")
        .coalesce(n_partitions)
        .mapInArrow(contract, "node long, root long")
    )


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})
