"""Find edges that can merge document groups sharing a bucket, without comparing all pairs.

A positional prefix filter (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection") prunes nearly all pairs. With shingles ordered from rare to common, the overlap of two
sets is bounded by the shingles remaining in either from their first shared one onwards. Documents
that only share a passage, or diverge too far from a common source, therefore yield no candidates.

Documents that still share a shingle are paired directly if there are few of them. Large clusters,
such as variants of a missing original, are compared in bounded-size tiles, each of which emits
only a spanning forest.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapelake.llm import tasks
from tapelake.llm.components import connected_components
from tapelake.llm.frames import reliable_checkpoint, reliable_checkpoint_with_metric
from tapelake.llm.shingles import hash_shingles
from tapelake.operators.hot_keys import join_lookup, with_group_totals

# Prevents floating-point error in a bound from pruning a pair that is exactly at the threshold.
_TOLERANCE = 1e-6
_MAX_PAIRWISE_MEMBERS = 8
# Approximate number of shingles per tile side; each document counts as at least 100.
_TILE_SHINGLES, _LEAST_WEIGHT = 150_000, 100
_SHINGLE_BATCH_SIZE = 2048


def find_cross_group_candidates(
    members: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Return candidate (``node``, ``partner``) pairs that give the same components as all pairs.

    ``members`` has a ``node``, its current ``component``, its ``text`` and its shingle set ``size``.
    """
    candidates, hot_row_count = reliable_checkpoint_with_metric(
        _find_candidate_shingles(members, threshold, width),
        F.count_if(F.col("holders") > _MAX_PAIRWISE_MEMBERS),
    )
    doc_columns = ("node", "component", "size", "reach")
    rare_shingles = candidates.filter(F.col("holders") <= _MAX_PAIRWISE_MEMBERS).select(
        "shingle", F.struct(*doc_columns)
    )
    pairs = (
        rare_shingles.toDF("shingle", "a")
        .join(rare_shingles.toDF("shingle", "b"), "shingle")
        .filter("a.component < b.component AND a.size <= b.reach AND b.size <= a.reach")
        .selectExpr("a.node AS node", "b.node AS partner")
    )
    if hot_row_count:
        hot_edges = candidates.filter(F.col("holders") > _MAX_PAIRWISE_MEMBERS).select(
            "node", "first"
        )
        clusters = connected_components(hot_edges.distinct()).toDF("node", "crowd")
        cluster_members = members.join(
            clusters.union(clusters.select("crowd", "crowd").distinct()), "node"
        )
        tiles = _build_tiles(reliable_checkpoint(cluster_members)).groupBy(
            "crowd", "row", "column"
        )
        forest_edges = tiles.applyInArrow(
            lambda tile: _spanning_links(threshold, width, tile),
            "node long, partner long",
        )
        pairs = pairs.union(forest_edges.filter("node != partner"))
    return pairs.distinct()


def _find_candidate_shingles(
    members: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Return each document's shingles that could be the first shared with a match in another group.

    ``reach`` is the largest set size that the document can match starting at that shingle.
    """
    shingle_udf = tasks.make_arrow_udf(
        members.sparkSession, partial(_hash_shingle_sets, width), "array<long>"
    )
    doc_shingles = members.withColumns(
        {"version": F.xxhash64("text"), "shingle": shingle_udf("text")}
    ).select(
        "node", "component", "size", "version", F.explode("shingle").alias("shingle")
    )
    frequency_window = Window.partitionBy("node", "version").orderBy(
        F.desc("holders"), "shingle"
    )
    max_partner_size = (
        F.row_number().over(frequency_window) * (1 + 1 / threshold)
        - F.col("size")
        + _TOLERANCE
    )
    prefixes = (
        _filter_cross_group_shingles(doc_shingles)
        .select("shingle", "node", "component", "size", max_partner_size.alias("reach"))
        .filter(F.col("reach") >= threshold * F.col("size"))
    )
    # In a matching pair, both documents' ``reach`` must be at least the smaller document's size.
    min_size_agg = {
        "smallest": F.min(F.when(F.col("reach") >= F.col("size"), F.col("size")))
    }
    with_min_size = with_group_totals(
        reliable_checkpoint(prefixes), ["shingle"], min_size_agg, ["node"]
    )
    return _filter_cross_group_shingles(with_min_size.filter("reach >= smallest"))


def _filter_cross_group_shingles(doc_shingles: DataFrame) -> DataFrame:
    is_cross_group = F.min("component") != F.max("component")
    aggregates = {
        "holders": F.count("*"),
        "first": F.min("node"),
        "mixed": is_cross_group,
    }
    return with_group_totals(
        doc_shingles, ["shingle"], aggregates, ["node"], having=F.col("mixed")
    )


def _build_tiles(cluster_members: DataFrame) -> DataFrame:
    """Tile each cluster, with all members as columns and those outside its largest group as rows."""
    weight = F.sum(F.greatest("size", F.lit(_LEAST_WEIGHT))).alias("weight")
    layouts = (
        cluster_members.groupBy("crowd", "component")
        .agg(weight)
        .groupBy("crowd")
        .agg(
            F.max_by("component", F.struct("weight", "component")).alias("largest"),
            F.ceil((F.sum("weight") - F.max("weight")) / _TILE_SHINGLES).alias("rows"),
            F.ceil(F.sum("weight") / _TILE_SHINGLES).alias("columns"),
        )
    )
    with_layout = join_lookup(cluster_members, layouts, ["crowd"], ["node"])

    def hash_to_block(count_column: str) -> Column:
        return F.pmod(F.xxhash64("node"), count_column)

    def explode_blocks(count_column: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))

    row_members = with_layout.filter("component != largest")
    rows = row_members.select(
        "crowd",
        hash_to_block("rows"),
        explode_blocks("columns"),
        F.lit(True),
        "node",
        "text",
    )
    columns = with_layout.select(
        "crowd",
        explode_blocks("rows"),
        hash_to_block("columns"),
        F.lit(False),
        "node",
        "text",
    )
    return rows.union(columns).toDF("crowd", "row", "column", "is_row", "node", "text")


def _hash_shingle_sets(width: int, texts: pa.Array) -> pa.Array:
    hashes, offsets = hash_shingles(texts, width)
    return tasks.list_array(hashes.view(np.int64), offsets)


def _spanning_links(threshold: float, width: int, tile: pa.Table) -> pa.Table:
    hashes, offsets = hash_shingles(tile["text"].combine_chunks(), width)
    sizes = np.diff(offsets)
    is_row = tile["is_row"].to_numpy()
    nodes = tile["node"].to_numpy()
    overlaps = _intersection_sizes(hashes, sizes, is_row)
    is_similar = (
        overlaps / (sizes[is_row, None] + sizes[~is_row] - overlaps) >= threshold
    )
    rows, columns = _spanning_forest(is_similar)
    return pa.table({"node": nodes[is_row][rows], "partner": nodes[~is_row][columns]})


def _intersection_sizes(
    hashes: np.ndarray, sizes: np.ndarray, is_row: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each row set and column set by matrix multiplication."""
    sides = [
        (hashes[np.repeat(mask, sizes)], sizes[mask]) for mask in (is_row, ~is_row)
    ]
    shared_hashes = np.intersect1d(sides[0][0], sides[1][0])
    sparse_matrices = []
    for side_hashes, side_sizes in sides:
        is_shared = np.isin(side_hashes, shared_hashes)
        doc_indices = np.repeat(np.arange(len(side_sizes)), side_sizes)
        sparse_matrices.append(
            (
                len(side_sizes),
                doc_indices[is_shared],
                shared_hashes.searchsorted(side_hashes[is_shared]),
            )
        )
    overlaps = np.zeros([num_docs for num_docs, _, _ in sparse_matrices])
    for start in range(0, len(shared_hashes), _SHINGLE_BATCH_SIZE):
        stop = min(start + _SHINGLE_BATCH_SIZE, len(shared_hashes))
        indicators = []
        for num_docs, doc_indices, hash_indices in sparse_matrices:
            in_batch = (start <= hash_indices) & (hash_indices < stop)
            indicators.append(np.zeros((num_docs, stop - start), np.float32))
            indicators[-1][doc_indices[in_batch], hash_indices[in_batch] - start] = 1
        overlaps += indicators[0] @ indicators[1].T
    return overlaps


def _spanning_forest(adjacency: np.ndarray) -> np.ndarray:
    """Return the row and column indices of the edges in a bipartite graph's spanning forest."""
    edges = []
    unvisited_rows = adjacency.any(axis=1)
    unvisited_columns = adjacency.any(axis=0)
    while unvisited_rows.any():
        queue = [unvisited_rows.argmax()]
        unvisited_rows[queue] = False
        for row in queue:
            for column in np.flatnonzero(adjacency[row] & unvisited_columns):
                neighbours = np.flatnonzero(adjacency[:, column] & unvisited_rows)
                unvisited_columns[column], unvisited_rows[neighbours] = False, False
                edges += [(edge_row, column) for edge_row in (row, *neighbours)]
                queue.extend(neighbours)
    return np.array(edges, np.int64).reshape(-1, 2).T
