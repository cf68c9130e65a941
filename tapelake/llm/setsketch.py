"""SetSketch registers (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog").

Each set element generates an ascending sequence of exponentially spaced points and assigns each
point to a random register. A register stores the truncated logarithm of its smallest point. The
sketch of a union is therefore the element-wise maximum of the sketches, and the probability that
two sketches match in a register is at least the Jaccard similarity of their sets.
"""

import math
from dataclasses import dataclass

import numpy as np

from tapelake.llm.words import GOLDEN_GAMMA, mix64

# The paper's base and rate for two-byte registers.
_BASE, _RATE = 1.001, 20.0
_GRID_POINTS = 201


@dataclass(frozen=True)
class SetSketch:
    """A sketch configuration for detecting similarities of at least ``threshold``.

    For a pair exactly at the threshold, banding and the likelihood filter each have a false
    negative rate of at most ``miss_rate``. The rate is far lower for more similar pairs.
    """

    threshold: float
    miss_rate: float = 1e-6

    @property
    def band_width(self) -> int:
        """The largest band size, up to 12 registers, that matches 25% of pairs at the threshold."""
        return max(
            width
            for width in range(1, 13)
            if width == 1 or self.threshold**width >= 0.25
        )

    @property
    def bands(self) -> int:
        """The number of bands."""
        band_miss_rate = max(1 - self.threshold**self.band_width, self.miss_rate)
        return math.ceil(math.log(self.miss_rate) / math.log(band_miss_rate))

    @property
    def size(self) -> int:
        """The number of registers."""
        return self.bands * self.band_width

    def registers(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute a row of registers for each set of 64-bit ``elements`` delimited by ``offsets``."""
        minima = np.full((len(offsets) - 1, self.size), np.inf)
        set_ids = np.repeat(np.arange(len(minima)), np.diff(offsets))
        seeds = mix64(elements)
        last_points = np.zeros(len(elements))
        n_drawn = 0
        while len(seeds):
            steps = np.arange(n_drawn, n_drawn + 1 + n_drawn // 4, dtype=np.uint64)
            bits = mix64(seeds + GOLDEN_GAMMA * steps[:, None])
            uniform = ((bits >> np.uint64(24)).view(np.int64) + 0.5) / 2**40
            points = last_points - np.cumsum(np.log(uniform), axis=0)
            register_ids = (bits.view(np.int64) & 0xFFFFFF) * self.size >> 24
            np.minimum.at(
                minima.ravel(),
                (set_ids * self.size + register_ids).ravel(),
                points.ravel(),
            )
            # Stop drawing for an element once its points exceed every register minimum of its set.
            active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
            seeds = seeds[active]
            set_ids = set_ids[active]
            last_points = points[-1][active]
            n_drawn += len(steps)
        levels = np.floor(1 - np.log(minima / (_RATE * self.size)) / math.log(_BASE))
        return np.clip(levels, 0, 2**16 - 1).astype(np.uint16)

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        """Hash each band in each row of ``registers`` to an LSH bucket key."""
        banded = registers.reshape(len(registers), self.bands, self.band_width)
        keys = GOLDEN_GAMMA * np.arange(self.bands, dtype=np.uint64)
        for index in range(self.band_width):
            keys = mix64(keys + banded[:, :, index])
        return keys.view(np.int64)

    def compare(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's maximum likelihood similarity and whether it could meet the threshold.

        Uses the joint likelihood of the counts of greater, smaller and equal registers, given the
        sizes of the two sets.
        """
        counts = [mask.sum(axis=1)[:, None] for mask in (left > right, left < right)]
        counts.append(self.size - counts[0] - counts[1])
        left_fraction = (left_sizes / (left_sizes + right_sizes))[:, None]
        max_similarity = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )
        grid = max_similarity[:, None] * np.linspace(0, 1, _GRID_POINTS)
        log_likelihoods = _log_likelihood(grid, left_fraction, counts)
        estimates = grid[np.arange(len(grid)), log_likelihoods.argmax(axis=1)]
        log_ratio = (
            log_likelihoods.max(axis=1)
            - _log_likelihood(self.threshold, left_fraction, counts)[:, 0]
        )
        is_candidate = (estimates >= self.threshold) | (
            log_ratio <= -math.log(self.miss_rate)
        )
        return estimates, is_candidate & (max_similarity >= self.threshold)


def _log_likelihood(
    similarity: np.ndarray | float, left_fraction: np.ndarray, counts: list[np.ndarray]
) -> np.ndarray:
    p_greater, p_smaller = (
        -np.log1p(-(fraction - (1 - fraction) * similarity) * (_BASE - 1) / _BASE)
        / math.log(_BASE)
        for fraction in (left_fraction, 1 - left_fraction)
    )
    probabilities = (p_greater, p_smaller, 1 - p_greater - p_smaller)
    return sum(n * np.log(np.maximum(p, 1e-12)) for n, p in zip(counts, probabilities))
