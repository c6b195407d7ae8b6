"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallwatch.operators.joins import attach
from hallwatch.runtime import materialize, materialize_with_count

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``id`` connected by an edge (``a``, ``b``) with the smallest id in its ``component``.

    Each iteration merges every vertex into the neighbor with the lowest hash. This shrinks both chains and hubs by
    a constant factor, so the number of iterations is logarithmic. Once at most ``edges_per_task`` edges remain,
    they are processed in a single task.
    """
    edges, edge_count = materialize_with_count(_distinct_edges(edges))
    contractions = []
    while edge_count > edges_per_task:
        mapping = materialize(
            edges.selectExpr("explode(array(a, b)) AS id", "a", "b")
            .selectExpr("id", "explode(array(a, b)) AS choice")
            .groupBy("id")
            .agg(
                F.min_by(
                    "choice", F.xxhash64(F.lit(len(contractions)), "choice")
                ).alias("component")
            )
        )
        contractions.append(mapping)
        edges, edge_count = materialize_with_count(
            _distinct_edges(
                map_ids_to_components(
                    map_ids_to_components(edges, "a", mapping), "b", mapping
                )
            )
        )

    components = edges.coalesce(1).mapInPandas(
        _compute_local_components, "id bigint, component bigint"
    )
    if not contractions:
        return components
    for mapping in reversed(contractions):
        components = materialize(
            map_ids_to_components(mapping, "component", components)
        )
    min_ids = components.groupBy("component").agg(F.min("id")).toDF("id", "component")
    return map_ids_to_components(components, "component", min_ids)


def map_ids_to_components(
    df: DataFrame, column: str, components: DataFrame
) -> DataFrame:
    """Replace each id in ``column`` with its component id, leaving unmatched ids unchanged."""
    joined = attach(
        df,
        components.selectExpr(f"id AS `{column}`", "component AS _component"),
        column,
    )
    return joined.withColumn(column, F.coalesce("_component", column)).drop(
        "_component"
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def compute_component_labels(edges: np.ndarray, num_vertices: int) -> np.ndarray:
    """Return the smallest vertex index in each vertex's component. ``edges`` holds one vertex pair per row."""
    root = np.arange(num_vertices)
    while len(edges):
        np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return root


def _compute_local_components(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    edge_arrays = [batch.to_numpy() for batch in batches]
    if edge_arrays:
        ids, endpoints = np.unique(np.concatenate(edge_arrays), return_inverse=True)
        yield pd.DataFrame(
            {
                "id": ids,
                "component": ids[
                    compute_component_labels(endpoints.reshape(-1, 2), len(ids))
                ],
            }
        )
