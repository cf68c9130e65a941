"""Tests for near-duplicate vector detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapelake.llm.embedding_dedup import find_near_duplicate_vectors
from tapelake.llm.subspaces import Subspaces, rescale_vectors
from tests.llm.support import connected_component_labels

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(dimensions):
    """Generate loose clusters near the threshold, a tight cluster (a third of the rows) and duplicates."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.standard_normal((40, dimensions))
    loose_clusters = centroids[rng.integers(0, 40, 700)] + 0.33 * rng.standard_normal(
        (700, dimensions)
    )
    tight_cluster = centroids[0] + 1e-5 * rng.standard_normal((400, dimensions))
    return rng.permutation(
        np.vstack(
            (
                loose_clusters,
                tight_cluster,
                loose_clusters[:30],
                loose_clusters[[0] * 70],
            )
        )
    )


@pytest.mark.parametrize(
    "dimensions, cell_rows", [(64, 8192), (64, 100), (21, 40), (3, 60)]
)
def test_degrees_and_components_match_brute_force(spark, dimensions, cell_rows):
    matrix = make_clustered_vectors(dimensions)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = connected_component_labels(
        len(matrix), np.argwhere(np.triu(adjacency)).tolist()
    )
    vectors_df = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    assert sorted(
        find_near_duplicate_vectors(vectors_df, cell_rows=cell_rows).collect()
    ) == [
        (vec_id, adjacency[vec_id].sum() - 1, component, vec_id == component)
        for vec_id, component in enumerate(components)
    ]


def test_handles_edge_case_vectors_ids_and_column_names(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (vec_id, vector, 0, vec_id) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    rows += [(20, [3.0, 1.0, 0.0], 1, 20), (21, [3.0, 0.0, 1.0], 1, 20)]
    rows += [(22, [-3.0, -1.0, 0.0], 0, 22), (30, [3e300, 1e300], 2, 30)]
    rows += [(31, [3e-300, 1e-300], 2, 30)] * 2
    rows += [(40, [1.0], 0, 40), (None, [3.0, 1.0], 0, None)]
    vectors_df = spark.createDataFrame(
        [row[:2] for row in rows], VECTOR_SCHEMA
    ).withColumn("node", F.lit(1))
    actual = (
        find_near_duplicate_vectors(vectors_df)
        .orderBy(F.asc_nulls_last("vec_id"))
        .collect()
    )
    assert actual == [
        (vec_id, degree, component, vec_id == component)
        for vec_id, _, degree, component in rows
    ]


def test_compares_only_vectors_of_same_dimension(spark):
    vectors = [
        [scale] * dimensions for dimensions in (1, 2, 9, 17) for scale in (1.0, 2.0)
    ]
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame(list(enumerate(vectors)), VECTOR_SCHEMA)
    )
    assert sorted(result_df.collect()) == [
        (vec_id, 1, vec_id - vec_id % 2, vec_id % 2 == 0) for vec_id in range(8)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], VECTOR_SCHEMA)).collect()
        == []
    )


def test_vector_is_assigned_one_cell_per_block_and_probes_few_others():
    sample = np.random.default_rng(0).standard_normal((16384, 64))
    subspaces = Subspaces.of(64, 0.9, 8).with_cells(sample, 10)
    row_indices, cell_ids, is_primary = subspaces.places(subspaces.points(sample[:200]))
    assert (np.bincount(row_indices[is_primary]) == 8).all()
    assert len(cell_ids) < 0.1 * 200 * subspaces.blocks * subspaces.cells


@pytest.mark.parametrize("dimensions", [2, 21, 64, 768])
def test_projection_is_independent_of_batching(dimensions):
    vectors = np.random.default_rng(1).standard_normal((300, dimensions))
    subspaces = Subspaces.of(dimensions, 0.9, 8)
    batch_points = subspaces.points(vectors)
    assert (
        np.vstack([subspaces.points(vector[None]) for vector in vectors])
        == batch_points
    ).all()
    assert (subspaces.points(rescale_vectors(vectors), 1) == batch_points[:, :1]).all()


@pytest.mark.parametrize("dimensions", [8, 64, 768])
def test_rounding_preserves_pairs_at_distance_limit_in_every_block(dimensions):
    subspaces = Subspaces.of(dimensions, 0.9, 8)
    random_matrices = np.random.default_rng(2).standard_normal(
        (500, subspaces.blocks, subspaces.width, 2)
    )
    base_vectors, orthogonal_vectors = np.moveaxis(
        np.linalg.qr(random_matrices).Q, -1, 0
    ).reshape(2, 500, dimensions)
    inverse_rotation = np.linalg.inv(subspaces.rotation)
    left = subspaces.points(base_vectors @ inverse_rotation)
    right = subspaces.points(
        (0.9 * base_vectors + math.sqrt(1 - 0.9**2) * orthogonal_vectors)
        @ inverse_rotation
    )
    for block in range(subspaces.blocks):
        assert subspaces.within_budget(left[:, block], right[:, block]).diagonal().all()
