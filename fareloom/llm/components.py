"""Distributed connected components for graphs too large for a single machine.

Two steps alternate until every component is a star centred on its smallest node (Kiveris et al., 2014). Small-star
connects each node's smaller neighbours, and here also contracts any components found locally within a task.
Large-star reattaches each node's larger neighbours to its smallest one. Long chains shrink geometrically, and no task
has to hold a whole component.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from fareloom.llm.shuffling import checkpoint, salted_join

EDGE_SCHEMA = "node bigint, parent bigint"

_BATCHES_PER_CONTRACTION = 50


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a minimal set with the same connectivity, linking each node to the smallest in its component."""
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst, root = (
        endpoint_indices[: len(src)],
        endpoint_indices[len(src) :],
        np.arange(len(nodes)),
    )
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    is_leaf = nodes != nodes[root]
    return pa.record_batch({"node": nodes[is_leaf], "parent": nodes[root[is_leaf]]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges sorted by node. The last node is carried over, since its edges may continue in later batches."""
    carryover = []
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        nodes, parents = (
            np.concatenate([batch[col_index].to_numpy() for batch in carryover + chunk])
            for col_index in (0, 1)
        )
        star_edges = build_star_edges(nodes, parents)
        carryover = [star_edges[-1:]]
        yield star_edges[:-1]
    yield from carryover


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that are neither a star's centre nor a leaf as ``parent``, with their smallest parent and degree."""
    parent_edges = edges.select(
        col("node").alias("parent"), col("parent").alias("grandparent")
    )
    return (
        parent_edges.unionByName(edges.select("parent"), allowMissingColumns=True)
        .groupBy("parent")
        .agg(F.min("grandparent").alias("grandparent"), count("*").alias("degree"))
        .filter(col("grandparent").isNotNull() & (col("degree") > 1))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given integer ``node``-``parent`` edges, map each ``node`` to its ``root``, the smallest node in its component.

    Roots have no row of their own. Edges are undirected and may contain duplicates.
    """
    edges = edges.filter(col("node") != col("parent"))
    edges = edges.select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    while True:
        contracted = (
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        edges = checkpoint(contracted, "links")
        unconverged_nodes = checkpoint(
            _find_unconverged_nodes(edges), "unsettled-nodes"
        )
        if unconverged_nodes.isEmpty():
            return edges.withColumnRenamed("parent", "root")
        with_grandparents = salted_join(
            edges, unconverged_nodes, "parent", "degree", "left"
        )
        edges = with_grandparents.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )
