"""K-means clustering of recipes by their shares of protein, carbs and fat.

The shares lie on a 2-simplex, so a grid of a few thousand cells summarizes any number of recipes.
Multiple initializations run on that grid at the cost of a single pass over the data. The best
result is then refined on the full dataset until the centroids converge, usually in one more pass.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.parsing import filter_without_pushdown
from larder.schema import MACROS, get_nutrient_name
from larder.workspace import checkpoint

SHARE_COLUMNS = tuple(f"{get_nutrient_name(macro)}_share" for macro in MACROS)

_GRID_STEPS = 64
_NUM_INITIALIZATIONS = 8
_CONVERGENCE_TOLERANCE = 1e-3


def cluster_by_macros(
    trimmed_df: DataFrame, count: int = 6, seed: int = 42
) -> DataFrame:
    """Return each recipe's macro shares, ``cluster_no`` and cluster centroid.

    Recipes with a negative macro or no positive macro have undefined shares and are excluded. Fewer
    than ``count`` clusters are returned only if there are fewer than ``count`` distinct points.
    """
    total_g = F.col("protein_g") + F.col("carbs_g") + F.col("fat_g")
    shares = (
        F.try_divide(macro, total_g).alias(share)
        for macro, share in zip(MACROS, SHARE_COLUMNS)
    )
    valid_df = filter_without_pushdown(
        trimmed_df, (F.least(*MACROS) >= 0) & (total_g > 0)
    )
    points = checkpoint(valid_df.select("record_id", "diet_type", *shares))

    cells = points.groupBy(
        *(F.floor(F.col(share) * _GRID_STEPS) for share in SHARE_COLUMNS[:2])
    )
    grid = np.array(
        sorted(cells.agg(F.count("*"), *map(F.avg, SHARE_COLUMNS)).collect()),
        dtype=float,
    )
    centroids = np.zeros((1, len(SHARE_COLUMNS)))
    if len(grid):
        rng = np.random.default_rng(seed)
        runs = (
            _cluster_grid(grid[:, 3:], grid[:, 2], count, rng)
            for _ in range(_NUM_INITIALIZATIONS)
        )
        centroids = _refine_centroids(
            points, min(runs, key=lambda run: run[0])[1], count
        )

    centroid_cols = {
        f"centre_{get_nutrient_name(macro)}": F.lit(values)[F.col("cluster_no")]
        for macro, values in zip(MACROS, centroids.T.tolist())
    }
    return _assign_clusters(points, centroids).withColumns(centroid_cols).drop("gap")


def _cluster_grid(
    cells: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means with k-means++ initialization and return the inertia and centroids."""

    def sq_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    centroids = np.empty((0, cells.shape[1]))
    init_weights = weights
    while len(centroids) < count and init_weights.sum() > 0:
        centroids = np.vstack(
            [centroids, rng.choice(cells, p=init_weights / init_weights.sum())]
        )
        init_weights = weights * sq_distances(centroids).min(axis=1)
    while True:
        membership = (
            sq_distances(centroids).argmin(axis=1) == np.arange(len(centroids))[:, None]
        ) * weights
        sizes = membership.sum(axis=1, keepdims=True)
        new_centroids = np.divide(
            membership @ cells, sizes, out=centroids.copy(), where=sizes > 0
        )
        if np.abs(new_centroids - centroids).max() < _CONVERGENCE_TOLERANCE / 10:
            return (
                float(weights @ sq_distances(new_centroids).min(axis=1)),
                new_centroids,
            )
        centroids = new_centroids


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the nearest centroid's index (``cluster_no``) and the squared distance to it (``gap``)."""

    def sq_distance(centroid: list[float]) -> Column:
        offsets = (
            f"({share} - {value!r}D)" for share, value in zip(SHARE_COLUMNS, centroid)
        )
        return F.expr(" + ".join(f"{offset} * {offset}" for offset in offsets))

    distances_df = points.withColumn(
        "gaps", F.array(*map(sq_distance, centroids.tolist()))
    )
    cluster_id = F.array_position("gaps", F.array_min("gaps")).cast("int") - 1
    return distances_df.withColumns(
        {"cluster_no": cluster_id, "gap": F.array_min("gaps")}
    ).drop("gaps")


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray, count: int
) -> np.ndarray:
    """Run Lloyd's algorithm on all points, seeding each missing cluster at the farthest point."""
    while True:
        centroids = np.unique(centroids, axis=0)
        assigned_df = _assign_clusters(points, centroids)
        is_splittable = (
            F.greatest(*(F.max(share) - F.min(share) for share in SHARE_COLUMNS)) > 0
        )
        clusters = assigned_df.groupBy("cluster_no").agg(
            F.array(*map(F.avg, SHARE_COLUMNS)), is_splittable
        )
        cluster_ids, means, splittable = map(np.array, zip(*sorted(clusters.collect())))
        centroids = centroids[cluster_ids]
        if len(centroids) < count and splittable.any():
            candidates_df = assigned_df.filter(
                F.col("cluster_no").isin(cluster_ids[splittable].tolist())
            )
            _, *farthest_point = candidates_df.agg(
                F.max(F.struct("gap", *SHARE_COLUMNS))
            ).first()[0]
            centroids = np.vstack([centroids, farthest_point])
        elif np.abs(means - centroids).max() < _CONVERGENCE_TOLERANCE:
            return centroids
        else:
            centroids = means
