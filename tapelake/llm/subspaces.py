"""Space partitioning for the pigeonhole join: rotated blocks, distance budgets and k-d tree cells.

Unit vectors with a cosine similarity of at least t lie within a squared distance of 2 - 2t. If the
coordinates are split into blocks and each block gets a proportional share of that budget, the two
vectors must be within budget in at least one block. Vectors, rotation and coordinates are quantized
to integers so that all tasks compute identical distances; the budget allows for the rounding error.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

# At this scale, all squared distances are integers that float32 represents exactly.
_SCALE = 2048
# At this scale, a rotation's sums are exact integers in float64, regardless of summation order.
_FINE_SCALE = 2**20


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast non-zero vectors to float64 and scale by powers of two so squares cannot overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class Subspaces:
    """A rotation into equal-width blocks, with each block's k-d tree medians in heap order."""

    threshold: float
    rotation: np.ndarray
    blocks: int
    width: int
    budget: int
    medians: np.ndarray

    @classmethod
    def of(
        cls, dimensions: int, threshold: float, block_dimensions: int
    ) -> "Subspaces":
        """Create single-cell blocks, with a random rotation to spread distance evenly over them."""
        n_blocks = math.ceil(dimensions / block_dimensions)
        width = math.ceil(dimensions / n_blocks)
        gaussian = np.random.default_rng(0).standard_normal(
            (n_blocks * width, dimensions)
        )
        rounding_margin = math.sqrt(width) * (
            1 + 8 * math.sqrt(dimensions) * _SCALE / _FINE_SCALE
        )
        radius = _SCALE * math.sqrt((2 - 2 * threshold) / n_blocks) + rounding_margin
        rotation = np.rint(np.linalg.qr(gaussian).Q.T * _FINE_SCALE)
        budget = math.ceil(radius**2) + 1
        return cls(
            threshold, rotation, n_blocks, width, budget, np.zeros((n_blocks, 1), int)
        )

    def with_cells(self, sample: np.ndarray, depth: int) -> "Subspaces":
        """Return a copy with each block split into ``2 ** depth`` cells balanced on ``sample``."""
        points = self.points(sample)
        medians = np.zeros((self.blocks, 2**depth), int)
        for block in range(self.blocks):
            nodes = np.ones(len(points), int)
            for level in range(depth):
                values = points[:, block, level % self.width]
                order = np.lexsort((values, nodes))
                occupied = np.unique_all(nodes[order])
                medians[block, occupied.values] = values[
                    order[occupied.indices + occupied.counts // 2]
                ]
                nodes = 2 * nodes + (values >= medians[block, nodes])
        return replace(self, medians=medians)

    @property
    def cells(self) -> int:
        """The number of cells in a block."""
        return self.medians.shape[1]

    def points(self, vectors: np.ndarray, n_blocks: int | None = None) -> np.ndarray:
        """Return integer coordinates by (vector, block, axis), for all or the first ``n_blocks``."""
        quantized = np.rint(rescale_vectors(vectors) * _FINE_SCALE)
        n_blocks = n_blocks or self.blocks
        norms = np.sqrt(
            np.square(quantized.astype(np.int64)).sum(axis=1, keepdims=True)
        )
        rotated = (
            quantized
            @ self.rotation[:, : n_blocks * self.width]
            / (norms * _FINE_SCALE)
        )
        return (
            np.rint(rotated * _SCALE).astype(np.int16).reshape(-1, n_blocks, self.width)
        )

    def places(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign points to cells, returning point indices, global cell ids and primary-cell flags.

        A point is replicated to each cell before its primary cell that is within the distance
        budget. Any two nearby points in different cells are thus compared exactly once per block.
        """
        points = points.reshape(-1, self.width)
        rows = np.arange(len(points))
        sq_distances = np.zeros(points.shape, np.int32)
        nodes = np.ones(len(points), int)
        is_primary = np.ones(len(points), bool)
        for level in range(self.cells.bit_length() - 1):
            axis = level % self.width
            offsets = points[rows, axis] - self.medians[rows % self.blocks, nodes]
            nodes = 2 * nodes + (offsets >= 0)
            far_sq_distances = sq_distances.copy()
            far_sq_distances[:, axis] = np.maximum(sq_distances[:, axis], offsets**2)
            crosses_split = (far_sq_distances.sum(axis=1) <= self.budget) & ~(
                is_primary & (offsets < 0)
            )
            rows = np.append(rows, rows[crosses_split])
            nodes = np.append(nodes, nodes[crosses_split] ^ 1)
            sq_distances = np.vstack((sq_distances, far_sq_distances[crosses_split]))
            is_primary = np.append(is_primary, np.zeros(crosses_split.sum(), bool))
        order = np.argsort(rows, kind="stable")
        cell_ids = rows % self.blocks * self.cells + nodes - self.cells
        return rows[order] // self.blocks, cell_ids[order], is_primary[order]

    def within_budget(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a ``left`` by ``right`` mask of one block's pairs within the distance budget."""
        left = left.astype(np.float32)
        right = right.astype(np.float32)
        scores = np.column_stack((2 * left, -np.ones_like(left[:, 0]))) @ np.vstack(
            (right.T, np.einsum("ij,ij->i", right, right))
        )
        return scores >= (np.einsum("ij,ij->i", left, left) - self.budget)[:, None]
