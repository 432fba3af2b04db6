"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from feedops.sources.folders import ensure_checkpoint_dir

# Maximum number of edges a task contracts at a time.
EDGES_PER_TASK = 200_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given `(node, root)` edges, map each node to the smallest node in its component. That node itself has no row.

    Alternates large-star and small-star steps, as in Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The number of iterations grows with the logarithm of a component's size, not with
    its diameter, and no iteration increases the edge count.
    """
    ensure_checkpoint_dir(edges_df.sparkSession)
    node = col("node")
    root = col("root")
    smallest = col("smallest")
    edges_df = edges_df.select("node", "root")
    while True:
        # The graph shrinks with each iteration, and fewer partitions let each task contract more of it locally.
        edges_df = edges_df.checkpoint()
        num_partitions = edges_df.count() // EDGES_PER_TASK + 1
        # A retried task may contract its edges differently, so checkpoint them before the next shuffle.
        edges_df = (
            edges_df.coalesce(num_partitions)
            .mapInArrow(_contract_local_components, edges_df.schema)
            .checkpoint()
        )
        if num_partitions == 1:
            return edges_df
        edges_df = edges_df.distinct()
        # The algorithm has converged when no node that points to a smaller node has any other edge.
        endpoints_df = edges_df.select(node, lit(True).alias("points")).union(
            edges_df.select(root, lit(False))
        )
        convergence_df = endpoints_df.groupBy("node").agg(
            ((count("*") > 1) & bool_or("points")).alias("unsettled")
        )
        if convergence_df.filter(col("unsettled")).isEmpty():
            return edges_df

        # Large-star: connect each node's larger neighbours to the smallest node in its neighbourhood.
        min_neighbour_df = (
            edges_df.groupBy("node")
            .agg(F.min("root"))
            .toDF("root", "smallest")
            .hint("rebalance")
        )
        edges_df = edges_df.join(min_neighbour_df, "root", "left").select(
            "node", coalesce(smallest, root).alias("root")
        )
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        min_neighbour_df = (
            edges_df.groupBy("node")
            .agg(F.min("root").alias("smallest"))
            .hint("rebalance")
        )
        relinked_node = when(root == smallest, node).otherwise(root)
        edges_df = edges_df.join(min_neighbour_df, "node").select(
            relinked_node.alias("node"), smallest.alias("root")
        )


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract the components within each chunk of edges using union-find, reducing the number of global iterations."""
    first_batch = next(batches, None)
    batches = chain([first_batch], batches) if first_batch is not None else []
    edges = (
        edge
        for batch in batches
        for edge in zip(batch["node"].to_pylist(), batch["root"].to_pylist())
    )
    for chunk in batched(edges, EDGES_PER_TASK):
        parents: dict = {}
        for edge in chunk:
            smaller_root, larger_root = sorted(
                _find_root(parents, node) for node in edge
            )
            if smaller_root != larger_root:
                parents[larger_root] = smaller_root
        nodes = list(parents)
        yield pa.record_batch(
            [nodes, [_find_root(parents, node) for node in nodes]],
            schema=first_batch.schema,
        )


def _find_root(parents: dict, node: object) -> object:
    path = []
    while node in parents:
        path.append(node)
        node = parents[node]
    parents.update(dict.fromkeys(path, node))
    return node
