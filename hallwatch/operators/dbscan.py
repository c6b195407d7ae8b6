"""Exact DBSCAN clustering (Ester, Kriegel, Sander and Xu, 1996) without materializing neighbor pairs."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallwatch.operators.cells import (
    CELL_ROWS,
    Cells,
    Points,
    ancestor_cell,
    coordinates,
    exact_distances,
    root_cell,
    map_cells,
    squared_distances,
)
from hallwatch.operators.components import connected_components, map_ids_to_components
from hallwatch.operators.joins import attach, union_all, with_totals
from hallwatch.operators.sampling import lottery
from hallwatch.runtime import materialize, task_count

_MEMBER_SCHEMA = "id bigint, is_core boolean, cluster_id bigint"
_EDGE_SCHEMA = "a bigint, b bigint"


def run_dbscan(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    eps: float,
    min_samples: int,
    by: Sequence[str] = (),
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Cluster each ``by`` group independently and return ``key, is_core, cluster_id`` for the clustered rows.

    A core point has at least ``min_samples`` rows within ``eps``, including itself. Connected core points form a
    cluster, identified by its smallest core key. Any other row takes the lowest cluster id among its neighboring
    core points, or is dropped as noise if it has none.

    Groups of up to ``cell_rows`` rows are each clustered in a single task. Larger groups are partitioned into cells.
    ``df`` is read more than once.
    """
    points = df.select(
        root_cell(by), F.col(key).cast("bigint").alias("id"), coordinates(columns)
    )
    group_sizes = points.groupBy("cell").count()
    row_count, max_group_size = group_sizes.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    results = []
    if max_group_size > cell_rows:
        oversized = materialize(
            group_sizes.filter(f"count > {cell_rows}").select("cell")
        )
        results.append(
            _cluster_large_groups(
                points.join(oversized, "cell"),
                len(columns),
                eps,
                min_samples,
                cell_rows,
            )
        )
        points = points.join(oversized, "cell", "left_anti")
    num_tasks = task_count(df.sparkSession, row_count, cell_rows)
    cluster_fn = partial(_cluster_group, eps, min_samples)
    results.append(
        map_cells(
            points.withColumn("tag", F.lit(1)), cluster_fn, _MEMBER_SCHEMA, num_tasks
        )
    )
    return union_all(results).withColumnRenamed("id", key)


def _cluster_large_groups(
    points: DataFrame, dimensions: int, eps: float, min_samples: int, cell_rows: int
) -> DataFrame:
    """Deduplicate rows into weighted points, cluster those, and join the results back to the original rows.

    ``tag`` holds a point's weight until the core points are identified, and its cluster id afterwards.
    """
    points = points.withColumnRenamed("cell", "origin")
    weighted = points.groupBy("origin", "x").agg(
        F.min("id").alias("id"), F.count("*").alias("tag")
    )
    cells = Cells.split(
        weighted.withColumn("cell", F.col("origin")), dimensions, cell_rows
    )
    marked = materialize(_mark_core_points(cells, eps, min_samples))
    cores = materialize(
        _link_core_points(cells, marked.filter("is_core"), eps, cell_rows)
    )

    non_cores = marked.filter("NOT is_core").withColumn("radius", F.lit(eps))
    queries = non_cores.unionByName(cells.visits(non_cores))
    candidates = map_cells(
        cores,
        partial(_find_min_neighbor_tag, eps),
        "id bigint, tag bigint",
        cells.tasks,
        queries,
    )
    border_points = non_cores.drop("tag", "radius").join(
        candidates.groupBy("id").agg(F.min("tag").alias("tag")), "id"
    )
    clustered = cores.unionByName(border_points).selectExpr(
        "origin", "x", "is_core", "tag AS cluster_id"
    )
    return attach(points, clustered, ["origin", "x"], "inner").select(
        "id", "is_core", "cluster_id"
    )


def _mark_core_points(cells: Cells, eps: float, min_samples: int) -> DataFrame:
    """Add ``is_core``. Most points have enough neighbors in their own cell, so only the rest query other cells."""
    count_fn = partial(_count_neighbors, eps)
    local_counts = materialize(
        cells.points.join(
            map_cells(cells.points, count_fn, "id bigint, at_home bigint", cells.tasks),
            "id",
        )
    )
    unresolved = local_counts.filter(F.col("at_home") < min_samples).withColumn(
        "radius", F.lit(eps)
    )
    remote_counts = map_cells(
        local_counts,
        count_fn,
        "id bigint, away bigint",
        cells.tasks,
        cells.visits(unresolved),
    )
    return (
        local_counts.join(
            remote_counts.groupBy("id").agg(F.sum("away").alias("away")), "id", "left"
        )
        .withColumn("is_core", F.expr(f"at_home + coalesce(away, 0) >= {min_samples}"))
        .drop("at_home", "away")
    )


def _link_core_points(
    cells: Cells, cores: DataFrame, eps: float, cell_rows: int
) -> DataFrame:
    """Set each core point's ``tag`` to its cluster id.

    Core points are first linked within each cell. Each ancestor cell then links a sample of about ``cell_rows`` core
    points, which merges dense clusters cheaply. A final exact search finds the remaining edges. An edge only needs
    to be found from one endpoint, so points query only cells containing a larger cluster, and the largest cluster
    issues no queries.
    """
    local_clusters = map_cells(
        cores, partial(_cluster_group, eps, 1), _MEMBER_SCHEMA, cells.tasks
    )
    cores = materialize(
        cores.drop("tag").join(
            local_clusters.selectExpr("id", "cluster_id AS tag"), "id"
        )
    )

    levels = F.explode(F.lit(list(range(cells.depth))))
    regions = cores.withColumn("level", levels).withColumn(
        "cell", ancestor_cell("level")
    )
    sample = with_totals(regions, ["cell"], size=F.count("*")).filter(
        lottery("cell", "id") * F.col("size") < cell_rows
    )
    sampled_edges = map_cells(
        sample, partial(_build_local_tag_edges, eps), _EDGE_SCHEMA, cells.tasks
    )
    cores = materialize(
        map_ids_to_components(cores, "tag", connected_components(sampled_edges))
    )

    ranked = with_totals(cores, ["tag"], size=F.count("*")).withColumns(
        {"precedence": F.struct("size", "tag"), "radius": F.lit(eps)}
    )
    queries = cells.upward_visits(ranked, "precedence")
    remaining_edges = map_cells(
        cores,
        partial(_build_neighbor_tag_edges, eps),
        _EDGE_SCHEMA,
        cells.tasks,
        queries,
    )
    return map_ids_to_components(cores, "tag", connected_components(remaining_edges))


def _iter_neighbor_masks(
    eps: float, residents: Points, visitors: Points
) -> Iterator[tuple[Points, np.ndarray]]:
    """Yield batches of query points (``visitors``), each with a mask of the ``residents`` within ``eps``."""
    for batch, squared_dists, error_bound in squared_distances(visitors, residents):
        is_neighbor = squared_dists <= eps**2 - error_bound
        borderline = np.flatnonzero(
            (squared_dists <= eps**2 + error_bound) != is_neighbor
        )
        if len(borderline):
            rows, columns = np.divmod(borderline, len(residents))
            is_neighbor[rows, columns] = (
                exact_distances(batch.x[rows], residents.x[columns]) <= eps
            )
        yield batch, is_neighbor


def _expand_clusters(
    eps: float, min_samples: int, points: Points
) -> tuple[np.ndarray, np.ndarray]:
    """Return the core point mask and each point's label: the index of its cluster's first core, or -1 for noise."""
    is_neighbor = np.concatenate(
        [mask for _, mask in _iter_neighbor_masks(eps, points, points)]
    )
    is_core = is_neighbor.sum(axis=1) >= min_samples
    labels = np.full(len(points), -1)
    for start in np.flatnonzero(is_core):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            reached = is_neighbor[frontier].any(axis=0) & (labels < 0)
            labels[reached] = start
            frontier = np.flatnonzero(reached & is_core)
    return is_core, labels


def _cluster_group(
    eps: float, min_samples: int, points: Points, _: Points
) -> Iterator[tuple[np.ndarray, ...]]:
    if len(points) >= min_samples:
        is_core, labels = _expand_clusters(eps, min_samples, points)
        is_clustered = labels >= 0
        yield points.id[is_clustered], is_core[is_clustered], points.id[
            labels[is_clustered]
        ]


def _build_local_tag_edges(
    eps: float, points: Points, _: Points
) -> Iterator[tuple[np.ndarray, ...]]:
    _, labels = _expand_clusters(eps, 1, points)
    yield points.tag, points.tag[labels]


def _count_neighbors(
    eps: float, residents: Points, visitors: Points
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch, is_neighbor in _iter_neighbor_masks(eps, residents, visitors):
        yield batch.id, is_neighbor @ residents.tag


def _find_min_neighbor_tag(
    eps: float, residents: Points, visitors: Points
) -> Iterator[tuple[np.ndarray, ...]]:
    sorted_points = residents[np.argsort(residents.tag)]
    for batch, is_neighbor in _iter_neighbor_masks(eps, sorted_points, visitors):
        has_neighbor = is_neighbor.any(axis=1)
        yield batch.id[has_neighbor], sorted_points.tag[
            is_neighbor.argmax(axis=1)[has_neighbor]
        ]


def _build_neighbor_tag_edges(
    eps: float, residents: Points, visitors: Points
) -> Iterator[tuple[np.ndarray, ...]]:
    for tag in np.unique(visitors.tag):
        candidates = residents[residents.tag != tag]
        has_neighbor = np.zeros(len(candidates), dtype=bool)
        for _, is_neighbor in _iter_neighbor_masks(
            eps, candidates, visitors[visitors.tag == tag]
        ):
            has_neighbor |= is_neighbor.any(axis=0)
        neighbor_tags = np.unique(candidates.tag[has_neighbor])
        yield np.full(len(neighbor_tags), tag), neighbor_tags
