"""Exact near-duplicate detection for vectors, using a pigeonhole join over subspaces.

Each low-dimensional block of the rotated vectors is range-joined within its share of the distance
budget (see ``subspaces``). The join is partitioned by cell: a vector is compared with those in its
own cell and in nearby cells. Each candidate pair is verified in double precision in the first
block that matches it. Only the original vectors are shuffled; each task rotates them locally.
Tasks emit only edge counts and a spanning forest, never the full edge list.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tapelake.llm import tasks
from tapelake.llm.components import connected_components, merge_labels
from tapelake.llm.frames import (
    bounded_sample,
    alias_columns,
    reliable_checkpoint,
    reliable_checkpoint_with_metric,
)
from tapelake.llm.subspaces import Subspaces, rescale_vectors
from tapelake.operators.hot_keys import join_lookup, with_group_totals
from tapelake.sources.inputs import empty_dataframe

_LINK_RESULT_SCHEMA = "node long, version long, links long, root long"
_SAMPLE_PER_CELL = 64
_PROBE_TO_BUILD_RATIO = 4
_PAIRS_PER_STEP = 2**19


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    block_dimensions: int = 8,
    cell_rows: int = 8192,
    sample_rows: int = 2**16,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicates and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors match if and only if their cosine similarity is at least ``threshold``. ``n_links``
    counts a row's matches, ``component_id`` is the smallest id in its connected component, and
    ``kept`` is true if that is the row's own id. Cells are fitted on at most ``sample_rows``
    vectors, and a task holds about five times ``cell_rows`` rows. Neither these settings nor
    ``block_dimensions`` affect the result.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, match nothing.
    Rows with a null id also match nothing; they have a null component and are kept. Vectors of
    different dimensions are joined separately and never match. Duplicate rows match each other,
    and rows with the same id share a component. Other columns are ignored, and empty input yields
    empty output.
    """
    if not -1 <= threshold <= 1 or min(block_dimensions, cell_rows, sample_rows) < 1:
        raise ValueError(
            "The threshold must be a cosine, and sizes must be at least 1."
        )
    vector = F.col(vector_column)
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col(id_column).isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    cleaned = reliable_checkpoint(
        vectors.select(
            F.col(id_column).cast("long").alias("id"),
            F.when(is_valid, vector).alias("vector"),
        )
    )
    # Deduplicate identical vectors before the join, keeping their minimum id and row count.
    aggs = {
        "node": F.min("id"),
        "copies": F.count("*"),
        "version": F.xxhash64("vector"),
    }
    members = reliable_checkpoint(
        with_group_totals(cleaned, ["vector"], aggs, ["id"]).drop("vector")
    )
    deduplicated = reliable_checkpoint(
        cleaned.dropna().groupBy("vector").agg(*alias_columns(aggs))
    )
    matches = empty_dataframe(vectors.sparkSession, _LINK_RESULT_SCHEMA)
    for dimensions, num_vectors in _count_by_dimension(deduplicated):
        same_dim = deduplicated.filter(F.size("vector") == dimensions)
        subspaces = Subspaces.of(dimensions, threshold, block_dimensions)
        subspaces = _fit_subspaces(
            subspaces, same_dim, num_vectors / cell_rows, sample_rows
        )
        grouped = _range_join(same_dim, subspaces, cell_rows).groupBy(
            "node", "version", "root"
        )
        matches = matches.unionByName(
            reliable_checkpoint(grouped.agg(F.sum("links").alias("links")))
        )

    components = connected_components(
        matches.select("node", "root").union(members.select("id", "node"))
    )
    degrees = matches.groupBy("node", "version").agg(F.sum("links").alias("links"))
    match_counts = (
        join_lookup(members, degrees, ["node", "version"], ["id"], "left")
        .selectExpr("id AS node", "copies - 1 + coalesce(links, 0) AS n_links")
        .union(cleaned.filter("vector IS NULL").selectExpr("id", "0L"))
    )
    component_id = F.coalesce("component", "node")
    return match_counts.join(components, "node", "left").select(
        F.col("node").alias(id_column),
        "n_links",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("node")).alias("kept"),
    )


def _count_by_dimension(vectors: DataFrame) -> list[Row]:
    """Collect the vector count for each dimension that has more than one vector.

    The number of collected rows is bounded by the largest dimension.
    """
    return vectors.groupBy(F.size("vector")).count().filter("count > 1").collect()


def _fit_subspaces(
    subspaces: Subspaces, vectors: DataFrame, target_cells: float, sample_rows: int
) -> Subspaces:
    depth = math.ceil(math.log2(max(min(target_cells, sample_rows / 4), 1)))
    if not depth:
        return subspaces
    sample = bounded_sample(
        vectors.select("vector"), min(sample_rows, _SAMPLE_PER_CELL * 2**depth)
    )
    return subspaces.with_cells(
        _to_matrix(sample.toArrow()["vector"].combine_chunks()), depth
    )


def _range_join(vectors: DataFrame, subspaces: Subspaces, cell_rows: int) -> DataFrame:
    """Return the match count and local component root of each matched vector, per join task."""
    spark = vectors.sparkSession
    subspaces_bc = spark.sparkContext.broadcast(subspaces)
    return_type = "array<struct<cell: long, lives: boolean>>"
    assign_cells_udf = tasks.make_arrow_udf(
        spark, lambda batch: _assign_cells(subspaces_bc.value, batch), return_type
    )
    assigned = reliable_checkpoint(
        vectors.withColumn("places", assign_cells_udf("vector"))
    )
    exploded = assigned.select("*", F.inline("places")).drop("places")
    # Split skewed cells into build-side buckets ("parts") and probe-side buckets ("shifts"). Safe
    # to broadcast: there is one row per cell, and a block has fewer cells than the sample has rows.
    cell_splits = exploded.groupBy("cell").agg(
        F.ceil(F.count_if("lives") / (1.25 * cell_rows)).alias("parts"),
        F.ceil(F.count("*") / ((1 + _PROBE_TO_BUILD_RATIO) * cell_rows)).alias(
            "shifts"
        ),
    )
    cell_splits, num_tasks = reliable_checkpoint_with_metric(
        cell_splits.filter("parts > 0"), F.sum(F.expr("parts * shifts"))
    )
    return (
        exploded.join(F.broadcast(cell_splits), "cell")
        .select(
            "cell",
            "node",
            "version",
            "copies",
            "vector",
            F.inline(_join_task_assignments()),
        )
        .repartition(2 * num_tasks, "cell", "part", "shift")
        .groupBy("cell", "part", "shift")
        .applyInArrow(
            lambda table: _join_partition(subspaces_bc.value, table),
            _LINK_RESULT_SCHEMA,
        )
    )


def _join_task_assignments() -> Column:
    """Assign a vector to join tasks, keyed by build bucket (``part``) and probe bucket (``shift``).

    In its own cell, a vector is replicated to the build side of every task for its build bucket,
    and probes the lower-numbered build buckets. In any other cell, it probes every build bucket.
    It always probes from its own probe bucket only.
    """

    def index_range(count: Column) -> Column:
        return F.slice(F.sequence(F.lit(0), count), 1, count.cast("int"))

    def assign(part: Column, shift: Column, is_build: bool) -> Column:
        return F.struct(
            part.alias("part"), shift.alias("shift"), F.lit(is_build).alias("resident")
        )

    build_bucket = F.pmod(F.xxhash64("node", "version"), "parts")
    probe_bucket = F.pmod(F.xxhash64("version", "node"), "shifts")
    num_build_tasks = F.when(F.col("lives"), F.col("shifts")).otherwise(0)
    num_probe_tasks = F.when(F.col("lives"), build_bucket).otherwise(F.col("parts"))
    return F.concat(
        F.transform(
            index_range(num_build_tasks),
            lambda shift: assign(build_bucket, shift, True),
        ),
        F.transform(
            index_range(num_probe_tasks), lambda part: assign(part, probe_bucket, False)
        ),
    )


def _assign_cells(subspaces: Subspaces, vectors: pa.Array) -> pa.Array:
    points = subspaces.points(_to_matrix(vectors))
    chunk_size = max(_PAIRS_PER_STEP // (subspaces.blocks * subspaces.cells), 1)
    assignments = []
    for chunk in np.split(points, range(chunk_size, len(points), chunk_size)):
        row_indices, cells, is_own_cell = subspaces.places(chunk)
        offsets = np.searchsorted(row_indices, np.arange(len(chunk) + 1))
        assignments.append(
            tasks.list_array(tasks.struct_array(cell=cells, lives=is_own_cell), offsets)
        )
    return pa.concat_arrays(assignments)


def _join_partition(subspaces: Subspaces, table: pa.Table) -> pa.Table:
    """Join probe rows to build rows. In the first probe bucket, also self-join the build rows."""
    batch = table.sort_by([("resident", "descending")]).combine_chunks().to_batches()[0]
    block = batch["cell"][0].as_py() // subspaces.cells
    build_size = batch["resident"].true_count
    vectors = rescale_vectors(_to_matrix(batch["vector"]))
    copies = batch["copies"].to_numpy()
    points = subspaces.points(vectors, block + 1)
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    degrees = np.zeros(len(batch), np.int64)
    labels = np.arange(len(batch))
    chunk_size = max(_PAIRS_PER_STEP // max(build_size, 1), 1)
    for start in range(
        build_size if batch["shift"][0].as_py() else 0, len(batch), chunk_size
    ):
        probe = slice(start, start + chunk_size)
        build = slice(0, min(start + chunk_size, build_size))
        is_candidate = subspaces.within_budget(
            points[probe, block], points[build, block]
        )
        left, right, dot_products = _deduplicate_candidate_pairs(
            subspaces, is_candidate, probe, build, points[:, :block], vectors
        )
        is_match = (
            dot_products / np.sqrt(sq_norms[left] * sq_norms[right])
            >= subspaces.threshold
        )
        left, right = left[is_match & (right < left)], right[is_match & (right < left)]
        np.add.at(degrees, left, copies[right])
        np.add.at(degrees, right, copies[left])
        labels = merge_labels(labels, left, right)
    columns = {"node": batch["node"], "version": batch["version"], "links": degrees}
    return pa.table(columns | {"root": batch["node"].take(labels)}).filter(degrees > 0)


def _deduplicate_candidate_pairs(
    subspaces: Subspaces,
    is_candidate: np.ndarray,
    probe: slice,
    build: slice,
    earlier_blocks: np.ndarray,
    vectors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidate pairs not already found in ``earlier_blocks``, and their dot products.

    When the candidate mask is dense, full matrix operations are cheaper than indexing each pair.
    """
    if 32 * np.count_nonzero(is_candidate) > is_candidate.size:
        for points in earlier_blocks.transpose(1, 0, 2):
            if is_candidate.any():
                is_candidate &= ~subspaces.within_budget(points[probe], points[build])
        left, right = np.nonzero(is_candidate)
        dot_products = (
            (vectors[probe] @ vectors[build].T)[is_candidate]
            if len(left)
            else np.zeros(0)
        )
        return left + probe.start, right, dot_products
    left, right = np.unravel_index(np.flatnonzero(is_candidate), is_candidate.shape)
    left = left + probe.start
    diffs = (earlier_blocks[left] - earlier_blocks[right]).astype(np.int32)
    is_new = (np.einsum("ijk,ijk->ij", diffs, diffs) > subspaces.budget).all(axis=1)
    left, right = left[is_new], right[is_new]
    return left, right, np.einsum("ij,ij->i", vectors[left], vectors[right])


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
