"""Distributed connected components for graphs of any size.

Each task first contracts a bounded partition of the edges into stars. If stars from different
tasks still overlap, a large-star and a small-star step (Kiveris et al., "Connected Components in
MapReduce and Beyond") merge them, and the process repeats. Both steps need only each node's
minimum neighbour, so the edges of a high-degree node are never collected in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.llm.frames import reliable_checkpoint, reliable_checkpoint_with_metric
from tapelake.llm.tasks import ship_package
from tapelake.operators.hot_keys import with_group_totals


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node id reachable from it.

    ``edges`` must have two long columns. The smallest node of each component is omitted, so the
    result is itself an edge list.
    """
    ship_package(edges.sparkSession)
    edges = edges.toDF("node", "component").filter("node != component")
    while True:
        edges, num_edges = reliable_checkpoint_with_metric(edges, F.count("*"))
        if not num_edges:
            return edges
        num_partitions = -(-num_edges // edges_per_task)
        stars = reliable_checkpoint(
            edges.repartition(num_partitions).mapInArrow(
                _contract_to_stars, "node long, component long"
            )
        )
        if num_partitions == 1 or _are_stars_disjoint(stars):
            return stars
        edges = _small_stars(reliable_checkpoint(_large_stars(stars)))


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each ``left``/``right`` pair and label each node with its component's smallest node."""
    while True:
        left, right = labels[left], labels[right]
        labels_differ = left != right
        if not labels_differ.any():
            return labels
        left = left[labels_differ]
        right = right[labels_differ]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    ]
    if edges:
        nodes, indices = np.unique(np.concatenate(edges).ravel(), return_inverse=True)
        roots = nodes[merge_labels(np.arange(len(nodes)), indices[0::2], indices[1::2])]
        is_leaf = roots != nodes
        yield pa.record_batch({"node": nodes[is_leaf], "component": roots[is_leaf]})


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Check that every node has exactly one root, counting each root as its own root."""
    labels = stars.union(stars.select("component", "component"))
    conflicts = labels.groupBy("node").agg(
        (F.min("component") != F.max("component")).alias("torn")
    )
    return conflicts.filter("torn").isEmpty()


def _large_stars(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    bidirectional = edges.union(edges.select("component", "node"))
    larger = _with_min_neighbour(bidirectional).filter("component > node")
    return larger.select("component", F.least("node", "smallest")).toDF(
        "node", "component"
    )


def _small_stars(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    endpoints = F.explode(F.array("node", "component"))
    new_edges = (
        _with_min_neighbour(edges)
        .select(endpoints, "smallest")
        .toDF("node", "component")
    )
    return new_edges.filter("node != component").distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(
        edges, ["node"], {"smallest": F.min("component")}, ["component"]
    )
