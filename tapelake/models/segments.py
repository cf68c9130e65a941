"""Segment traders by trade frequency and size.

Uses k-means with deterministic initialization, since random seeding would depend on partitioning.
Users are binned into a fixed-size grid, weighted k-means on the grid gives the initial centroids,
and Lloyd iterations over all users refine them.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.execution import checkpointed
from tapelake.functions.numbers import is_positive
from tapelake.operators.traders import drop_null_users

log = logging.getLogger(__name__)

FEATURES = ("tx_count", "active_days", "avg_notional")

_SCALED_FEATURES = tuple(f"z_{name}" for name in FEATURES)
# The grid has at most 33 ** 3 cells, regardless of the number of users.
_GRID_STEP, _GRID_REACH = 0.25, 16
_GRID_STARTS = 12
_MAX_ITERATIONS = 50
_CONVERGENCE_THRESHOLD = 0.005


def build_trader_profiles(trades: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each user from trades with a finite, positive notional."""
    daily_totals = (
        drop_null_users(trades)
        .filter(is_positive("notional"))
        .groupBy("user_id", F.col("event_ts").cast("date"))
        .agg(F.count("*").alias("trades"), F.sum("notional").alias("notional"))
    )
    return daily_totals.groupBy("user_id").agg(
        F.sum("trades").alias("tx_count"),
        F.count("*").alias("active_days"),
        (F.sum("notional") / F.sum("trades")).alias("avg_notional"),
    )


def segment_traders(trades: DataFrame, k: int = 4) -> DataFrame:
    """Return each user's profile and ``segment``, numbered from least to most active."""
    points = _standardize_features(checkpointed(build_trader_profiles(trades)))
    centroids = _refine_centroids(points, _init_centroids_from_grid(points, k), k)
    segment = _nearest_centroid(sorted(centroids))["segment"]
    return points.select("user_id", *FEATURES, segment.alias("segment"))


def _standardize_features(profiles: DataFrame) -> DataFrame:
    log_features = [F.log1p(name) for name in FEATURES]
    moments = profiles.agg(
        *(
            F.array(F.round(F.avg(col), 12), F.round(F.stddev_pop(col), 12))
            for col in log_features
        )
    ).first()
    scaled = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_features, moments)
    ]
    return profiles.withColumns(dict(zip(_SCALED_FEATURES, scaled)))


def _centroid_aggregate() -> Column:
    return F.array(*(F.round(F.avg(name), 9) for name in _SCALED_FEATURES))


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``segment``)."""
    candidates = []
    for index, centroid in enumerate(centroids):
        offsets = [
            F.col(name) - coord for name, coord in zip(_SCALED_FEATURES, centroid)
        ]
        distance = sum(offset * offset for offset in offsets)
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(index).alias("segment"))
        )
    return F.array_min(F.array(*candidates))


def _init_centroids_from_grid(points: DataFrame, k: int) -> list[list[float]]:
    bound = F.lit(_GRID_REACH)
    bins = [
        F.greatest(-bound, F.least(F.floor(F.col(name) / _GRID_STEP), bound))
        for name in _SCALED_FEATURES
    ]
    grid = points.groupBy(*bins).agg(
        _centroid_aggregate().alias("point"), F.count("*").alias("users")
    )
    cells = sorted(grid.select("point", "users").collect())
    if not cells:
        return [[0.0] * len(_SCALED_FEATURES)]
    cell_means, counts = (np.array(column, dtype=float) for column in zip(*cells))
    rng = np.random.default_rng(0)
    size = min(k, len(cells))
    probs = counts / counts.sum()
    inits = (
        rng.choice(cell_means, size, replace=False, p=probs)
        for _ in range(_GRID_STARTS)
    )
    return min(_run_weighted_kmeans(cell_means, counts, init) for init in inits)[1]


def _run_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, list[list[float]]]:
    for _ in range(_MAX_ITERATIONS):
        distances = np.square(points[:, None] - centroids).sum(axis=2)
        labels = distances.argmin(axis=1)
        prev_centroids = centroids.copy()
        for index in np.unique(labels):
            in_cluster = labels == index
            centroids[index] = np.average(
                points[in_cluster], axis=0, weights=weights[in_cluster]
            )
        if np.array_equal(centroids, prev_centroids):
            break
    return float(weights @ distances.min(axis=1)), centroids.tolist()


def _refine_centroids(
    points: DataFrame, centroids: list[list[float]], k: int
) -> list[list[float]]:
    """Run Lloyd iterations until the share of reassigned users meets the convergence threshold.

    While there are fewer than ``k`` segments, the user farthest from any centroid seeds a new one.
    """
    prev_centroids = None
    for _ in range(_MAX_ITERATIONS):
        prev_segment = (
            _nearest_centroid(prev_centroids)["segment"]
            if prev_centroids
            else F.lit(-1)
        )
        segments = sorted(
            points.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.segment")
            .agg(
                _centroid_aggregate().alias("mean"),
                F.count("*").alias("users"),
                F.count_if(F.col("nearest.segment") != prev_segment).alias("moved"),
                F.max(F.array("nearest.distance", *_SCALED_FEATURES)).alias("furthest"),
            )
            .collect()
        )
        new_centroids = [segment.mean for segment in segments]
        distance, *farthest_point = max(
            (segment.furthest for segment in segments), default=[0.0]
        )
        if len(segments) < k and distance > 1e-16:
            new_centroids.append(farthest_point)
        elif sum(s.moved for s in segments) <= _CONVERGENCE_THRESHOLD * sum(
            s.users for s in segments
        ):
            break
        prev_centroids = centroids
        centroids = new_centroids
    else:
        log.warning("The segments had not settled after %d passes.", _MAX_ITERATIONS)
    return centroids
