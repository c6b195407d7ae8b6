"""K-means with restarts, implemented as Spark aggregates over all rows. All restarts share one scan per iteration."""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallwatch.operators.sampling import SEED, lottery
from hallwatch.runtime import (
    ConvergenceError,
    materialize_with_count,
    materialize_with_metrics,
)

MAX_ITERATIONS = 300

_ROWS_PER_TASK = 50_000
# A restart has converged once its squared centroid shift is below this fraction of the mean squared distance.
# Restarts are compared at the first tolerance, and the best one is refined to the second.
_TOLERANCES = (1e-4, 1e-6)


def kmeans_segments(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    k: int = 4,
    num_restarts: int = 10,
    seed: int = SEED,
    most_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each row's ``segment`` in the lowest-cost restart and its ``squared_distance`` to the segment mean.

    Segments are numbered from 0 in order of their smallest key. There are fewer than ``k`` only if there are fewer
    distinct rows. Duplicate points are fitted as one weighted point. Raises ``ConvergenceError`` if a restart has
    not converged after ``most_passes`` iterations.
    """
    coord_cols = [f"x{axis}" for axis in range(len(columns))]
    df = df.select(key, *(F.col(column).cast("double") for column in columns)).toDF(
        "id", *coord_cols
    )
    points_df, count = materialize_with_count(
        df.groupBy(*coord_cols).agg(
            F.min("id").alias("id"), F.count("*").alias("weight")
        )
    )
    if not count:
        return df.selectExpr(f"id AS `{key}`", "0 AS segment", "0D AS squared_distance")
    k = min(k, count)

    points_df = points_df.coalesce(-(-count // _ROWS_PER_TASK)).persist()
    try:
        initial_centroids = _init_centroids(
            points_df, coord_cols, k, num_restarts, seed
        )
        for tolerance in _TOLERANCES:
            centroids, means = _run_lloyd_iterations(
                points_df, initial_centroids, tolerance, most_passes
            )
            initial_centroids = means[None]
    finally:
        points_df.unpersist()

    cluster_mean_sql = f"from_json('{json.dumps(means.tolist())}', 'array<array<double>>')[nearest] AS mean"
    assigned_df, min_ids = materialize_with_metrics(
        _with_nearest_centroid(df, centroids[None])
        .selectExpr("*", cluster_mean_sql)
        .selectExpr(
            "id",
            "nearest",
            f"{_squared_distance_sql('mean', 0, len(coord_cols))} AS squared_distance",
        ),
        **{
            str(cluster): F.min(F.when(F.col("nearest") == cluster, F.col("id")))
            for cluster in range(k)
        },
    )
    nonempty_clusters = sorted(
        (min_id, int(cluster))
        for cluster, min_id in min_ids.items()
        if min_id is not None
    )
    segment = (
        F.array_position(
            F.lit([cluster for _, cluster in nonempty_clusters]), F.col("nearest")
        )
        - 1
    )
    return assigned_df.select(
        F.col("id").alias(key), segment.cast("int").alias("segment"), "squared_distance"
    )


def _squared_distance_sql(array_col: str, offset: int, num_dims: int) -> str:
    return " + ".join(
        f"pow(x{axis} - get({array_col}, {offset + axis}), 2)"
        for axis in range(num_dims)
    )


def _with_nearest_centroid(points_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return one row per point and ``restart``, with the ``nearest`` centroid index and the squared ``distance``."""
    num_restarts, k, num_dims = centroids.shape
    # A single constant keeps the centroids out of the generated code, so every iteration can reuse that code.
    centroids_sql = f"from_json('{json.dumps(centroids.reshape(num_restarts, -1).tolist())}', 'array<array<double>>')"
    distances_sql = ", ".join(
        _squared_distance_sql("centroids", cluster * num_dims, num_dims)
        for cluster in range(k)
    )
    return (
        points_df.selectExpr(
            "*", f"posexplode({centroids_sql}) AS (restart, centroids)"
        )
        .selectExpr("*", f"array({distances_sql}) AS distances")
        .selectExpr(
            "*",
            "array_min(distances) AS distance",
            "int(array_position(distances, distance)) - 1 AS nearest",
        )
    )


def _init_centroids(
    points_df: DataFrame, coord_cols: list[str], k: int, num_restarts: int, seed: int
) -> np.ndarray:
    """Initialize each restart's centroids from all points using k-means++ (Arthur and Vassilvitskii, 2007).

    Weighted sampling divides each point's sampling weight by an exponential random variate and takes the maximum.
    """
    centroids = np.zeros((num_restarts, 0, len(coord_cols)))
    for cluster in range(k):
        if cluster:
            candidates_df = _with_nearest_centroid(points_df, centroids)
        else:
            candidates_df = points_df.selectExpr(
                "*",
                f"explode(sequence(0, {num_restarts - 1})) AS restart",
                "1D AS distance",
            )
        exp_variate = -F.log1p(
            -lottery("id", "restart", seed=seed, purpose=f"centroid {cluster}")
        )
        sampled_point = F.max_by(
            F.array(*coord_cols),
            F.try_divide(F.col("weight") * F.col("distance"), exp_variate),
        )
        new_centroids = sorted(
            candidates_df.groupBy("restart").agg(sampled_point).collect()
        )
        centroids = np.concatenate(
            [centroids, [[point] for _, point in new_centroids]], axis=1
        )
    return centroids


def _run_lloyd_iterations(
    points_df: DataFrame,
    initial_centroids: np.ndarray,
    tolerance: float,
    most_passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm for all restarts and return the best restart's final centroids and cluster means."""
    centroids = initial_centroids.copy()
    means = initial_centroids.copy()
    costs = np.zeros(len(initial_centroids))
    empty_counts = np.zeros(len(initial_centroids), dtype=int)
    active = np.arange(len(initial_centroids))
    for _ in range(most_passes):
        centroids[active] = means[active]
        sums = _compute_cluster_sums(points_df, centroids[active])
        weight = sums[:, :, :1]
        cost = sums[:, :, 1]
        coord_sums = sums[:, :, 2:]
        means[active] = np.divide(
            coord_sums, weight, out=centroids[active], where=weight > 0
        )
        squared_shift = ((means[active] - centroids[active]) ** 2).sum(axis=2)
        costs[active] = (cost - weight[:, :, 0] * squared_shift).sum(axis=1)
        empty_counts[active] = (weight == 0).sum(axis=(1, 2))
        active = active[
            squared_shift.sum(axis=1)
            > tolerance * np.abs(costs[active]) / weight[0].sum()
        ]
        if not len(active):
            best = np.lexsort((costs.astype(np.float32), empty_counts))[0]
            return centroids[best], means[best]
    raise ConvergenceError(
        f"{len(active)} restarts of k-means were still moving after {most_passes} passes."
    )


def _compute_cluster_sums(points_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the total weight and the weighted sums of squared distances and coordinates per restart and cluster."""
    measures = ["1D", "distance", *(f"x{axis}" for axis in range(centroids.shape[2]))]
    totals = F.expr(
        f"array({', '.join(f'sum(weight * {measure})' for measure in measures)})"
    )
    sums = np.zeros((*centroids.shape[:2], len(measures)))
    for restart, nearest, values in (
        _with_nearest_centroid(points_df, centroids)
        .groupBy("restart", "nearest")
        .agg(totals)
        .collect()
    ):
        sums[restart, nearest] = values
    return sums
