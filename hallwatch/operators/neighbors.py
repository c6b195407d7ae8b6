"""K-nearest neighbor search and the local outlier factor (Breunig, Kriegel, Ng and Sander, 2000)."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hallwatch.operators.cells import (
    CELL_ROWS,
    Cells,
    Points,
    coordinates,
    exact_distances,
    root_cell,
    map_cells,
    squared_distances,
)
from hallwatch.operators.joins import attach
from hallwatch.runtime import materialize

_NEIGHBOR_SCHEMA = "id bigint, neighbor bigint, distance double"
# Cells within this fraction of a point's initial distance bound are searched first.
_NEAREST_FRACTION = 0.4


def nearest_neighbors(cells: Cells, k: int, reach: float = 1.0) -> DataFrame:
    """Return each point's ``k`` nearest other points as ``id, neighbor, distance``, breaking ties by lowest id.

    Neighbors in a point's own cell give an upper bound on the search radius. The nearest other cells tighten that
    bound, and the rest are searched within it. A ``reach`` below 1 skips cells beyond that fraction of the bound,
    giving a faster, approximate search in which no neighbor is more than ``1 / reach`` times as far as the true one.
    If all points fit in one cell there is nothing to skip, so the result is exact for any ``reach``.
    """
    # The tag column holds an upper bound on the distance to a point's neighbors.
    points_df = cells.points.withColumn("tag", F.lit(float("inf")))
    search = partial(_find_nearest_in_cell, k)
    knn_df = map_cells(points_df, search, _NEIGHBOR_SCHEMA, cells.tasks)
    if not cells.depth:
        return knn_df

    def tighten_bounds(queries_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
        bounds_df = pairs_df.groupBy("id").agg(
            F.when(F.count("*") == k, F.max("distance")).alias("bound")
        )
        return (
            queries_df.join(bounds_df, "id", "left")
            .withColumn("tag", F.coalesce("bound", "tag"))
            .drop("bound")
        )

    def refine_neighbors(pairs_df: DataFrame, probes_df: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("id").orderBy("distance", "neighbor")
        )
        candidates_df = pairs_df.union(
            map_cells(points_df, search, _NEIGHBOR_SCHEMA, cells.tasks, probes_df)
        )
        return (
            candidates_df.withColumn("place", rank)
            .filter(F.col("place") <= k)
            .drop("place")
        )

    knn_df = materialize(knn_df)
    queries_df = tighten_bounds(points_df, knn_df).withColumn(
        "near", min(reach, _NEAREST_FRACTION) * F.col("tag")
    )
    knn_df = materialize(
        refine_neighbors(
            knn_df,
            cells.visits(queries_df.withColumn("radius", F.col("near")), "gap <= near"),
        )
    )
    queries_df = tighten_bounds(queries_df, knn_df).withColumn(
        "radius", reach * F.col("tag")
    )
    return refine_neighbors(knn_df, cells.visits(queries_df, "gap > near"))


def _find_nearest_in_cell(
    k: int, residents: Points, visitors: Points
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield up to ``k`` nearest ``residents`` for each query point in ``visitors``, within its ``tag`` distance."""
    for batch, squared_dists, error_bound in squared_distances(visitors, residents):
        squared_radius = batch.tag**2
        if len(residents) > k and np.isinf(squared_radius).any():
            squared_radius = np.minimum(
                squared_radius, np.partition(squared_dists, k, axis=1)[:, k]
            )
        rows, columns = np.divmod(
            np.flatnonzero(squared_dists <= squared_radius[:, None] + error_bound),
            len(residents),
        )
        not_self = batch.id[rows] != residents.id[columns]
        rows, columns = rows[not_self], columns[not_self]
        distances = exact_distances(batch.x[rows], residents.x[columns])
        # The sort is stable and the cell's points are ordered by id, so the lowest id breaks ties.
        order = np.lexsort((distances, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        yield batch.id[rows[top_k]], residents.id[columns[top_k]], distances[top_k]


def limit_duplicate_points(points_df: DataFrame, limit: int) -> DataFrame:
    """Keep the ``limit`` lowest ids per distinct point, numbered by ``copy``. Spark limits before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("x").orderBy("id"))
    return points_df.withColumn("copy", row_number).filter(F.col("copy") <= limit)


def compute_local_outlier_factors(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    k: int = 15,
    reach: float = 1.0,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return each row's ``k_distance`` and ``lof_score``, the ratio of its neighbors' mean density to its own.

    Both are null for a row with no neighbors. Duplicate points have identical results, and only their ``k + 1``
    lowest ids can be neighbors of any point, so the remaining duplicates are excluded from the search.
    """
    points_df = df.select(F.col(key).cast("bigint").alias("id"), coordinates(columns))
    candidates_df = limit_duplicate_points(points_df, k + 1).withColumn(
        "cell", root_cell()
    )
    cells = Cells.split(candidates_df, len(columns), max(cell_rows, 2 * (k + 1)))
    knn_df = materialize(nearest_neighbors(cells, k, reach))

    k_distances_df = knn_df.groupBy(F.col("id").alias("neighbor")).agg(
        F.max("distance").alias("theirs")
    )
    densities_df = materialize(
        knn_df.join(k_distances_df, "neighbor")
        .groupBy("id")
        .agg(
            F.max("distance").alias("k_distance"),
            F.expr(
                f"1 / ({_ordered_mean_sql('greatest(distance, theirs)')} + 1e-10) AS density"
            ),
        )
    )
    neighbor_densities_df = (
        knn_df.join(densities_df.selectExpr("id AS neighbor", "density"), "neighbor")
        .groupBy("id")
        .agg(F.expr(f"{_ordered_mean_sql('density')} AS density_around"))
    )
    lof_df = (
        cells.points.filter("copy = 1")
        .join(densities_df, "id")
        .join(neighbor_densities_df, "id")
        .selectExpr("x", "k_distance", "density_around / density AS lof_score")
    )
    return attach(points_df, lof_df, "x").select(
        F.col("id").alias(key), "k_distance", "lof_score"
    )


def _ordered_mean_sql(expr: str) -> str:
    """Build SQL for the mean over a point's ``k`` neighbors, summed in sorted order for bitwise reproducibility."""
    return f"aggregate(sort_array(collect_list({expr})), 0D, (total, next) -> total + next) / count(*)"
