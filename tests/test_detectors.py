"""Test the anomaly detectors against brute force, using cells small enough that most neighbors are in another cell."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hallwatch.operators.cells import Cells, coordinates, root_cell
from hallwatch.operators.components import connected_components
from hallwatch.operators.dbscan import run_dbscan
from hallwatch.operators.isolation_forest import isolation_scores
from hallwatch.operators.neighbors import compute_local_outlier_factors
from hallwatch.plans.detection import APPROXIMATE_REACH
from tests import brute_force
from tests.support import to_indexed_pandas, points, table, collect_sorted_tuples


def make_skewed_points(size=900):
    """Generate two blobs, a lattice with tied distances, distant outliers, and one point repeated in a third of the rows."""
    rng = np.random.default_rng(2)
    parts = [
        rng.normal(0, 1, (size // 4, 3)),
        rng.normal(6, 0.5, (size // 5, 3)),
        rng.integers(10, 16, (size // 5, 3)) * 0.7,
        rng.uniform(-300, 300, (size // 60, 3)),
        np.full((size // 3, 3), 2.5),
    ]
    return rng.permutation(np.concatenate(parts))


def test_split_limits_cell_size_and_preserves_all_points(spark):
    df, columns = points(spark, np.random.default_rng(3).lognormal(0, 3, (5000, 2)))
    cells = Cells.split(
        df.select("id", coordinates(columns), root_cell()), 2, cell_rows=20
    )
    cell_sizes = to_indexed_pandas(cells.points.groupBy("cell").count())["count"]
    assert cells.depth > 1
    assert (cell_sizes.sum(), cell_sizes.max() <= 20) == (5000, True)


def test_radius_search_probes_few_cells_per_point(spark):
    df, columns = points(spark, np.random.default_rng(4).random((4000, 2)))
    cells = Cells.split(
        df.select("id", coordinates(columns), root_cell()), 2, cell_rows=100
    )
    assert cells.visits(cells.points.withColumn("radius", F.lit(0.02))).count() < 4000


@pytest.mark.parametrize("cell_rows", [12, 4096])
def test_lof_matches_brute_force(spark, cell_rows):
    x = make_skewed_points(1500)
    df, columns = points(spark, x)
    actual = to_indexed_pandas(
        compute_local_outlier_factors(df, "id", columns, k=5, cell_rows=cell_rows), "id"
    )
    expected_k_distance, expected_lof = brute_force.local_outlier_factors(x, 5)
    assert actual["k_distance"].to_numpy() == pytest.approx(
        expected_k_distance, rel=1e-9
    )
    assert actual["lof_score"].to_numpy() == pytest.approx(expected_lof, rel=1e-9)


def test_approximate_lof_is_close_to_exact(spark):
    x = np.random.default_rng(5).normal(size=(3000, 10))
    df, columns = points(spark, x)
    approximate = to_indexed_pandas(
        compute_local_outlier_factors(
            df, "id", columns, reach=APPROXIMATE_REACH, cell_rows=600
        ),
        "id",
    )["lof_score"]
    _, exact = brute_force.local_outlier_factors(x, 15)
    assert (np.abs(approximate / exact - 1) < 0.05).mean() >= 0.95
    assert (
        approximate[exact > np.quantile(exact, 0.95)] > approximate.quantile(0.95)
    ).mean() >= 0.8


@pytest.mark.parametrize(
    ("x", "k", "expected"),
    [([0, 1, 3, 10], 1, [1, 1, 2, 3.5]), ([0, 5], 15, [1, 1]), ([7], 15, [np.nan])],
)
def test_lof_handles_small_inputs(spark, x, k, expected):
    df, columns = points(spark, x)
    actual = to_indexed_pandas(
        compute_local_outlier_factors(df, "id", columns, k), "id"
    )["lof_score"]
    assert actual.tolist() == pytest.approx(expected, nan_ok=True)


@pytest.mark.parametrize("cell_rows", [8, 4096])
def test_dbscan_matches_brute_force(spark, cell_rows):
    x = make_skewed_points()
    df, columns = points(spark, x)
    clusters_df = run_dbscan(
        df, "id", columns, eps=0.7, min_samples=5, cell_rows=cell_rows
    )
    assert collect_sorted_tuples(clusters_df) == brute_force.dbscan_clusters(
        np.arange(len(x)), x, 0.7, 5
    )


def test_dbscan_clusters_small_and_large_groups_independently(spark):
    rng = np.random.default_rng(6)
    chain = np.column_stack([rng.permutation(300) * 0.3, np.zeros(300)])
    x = np.concatenate([chain, np.zeros((100, 2)), rng.normal(0, 0.8, (400, 2))])
    group_keys = np.concatenate(
        [np.zeros(300, dtype=int), np.ones(100, dtype=int), rng.integers(2, 22, 400)]
    )
    df, columns = points(spark, x, team=group_keys)
    clusters_df = run_dbscan(
        df, "id", columns, eps=0.5, min_samples=3, by=["team"], cell_rows=40
    )
    ids_per_group = (np.flatnonzero(group_keys == key) for key in np.unique(group_keys))
    assert collect_sorted_tuples(clusters_df) == sorted(
        row
        for ids in ids_per_group
        for row in brute_force.dbscan_clusters(ids, x[ids], 0.5, 3)
    )


@pytest.mark.parametrize("cell_rows", [7, 4096])
def test_border_point_gets_lowest_cluster_id_without_merging_clusters(spark, cell_rows):
    df, columns = points(spark, [4, 4, 3, 2, 1, 0, 0, 50])
    clusters_df = run_dbscan(
        df, "id", columns, eps=1, min_samples=4, cell_rows=cell_rows
    )
    assert collect_sorted_tuples(clusters_df) == [
        (point_id, point_id in (2, 4), 2 if point_id < 4 else 4)
        for point_id in range(7)
    ]


@pytest.mark.parametrize("edges_per_task", [30, 1_000_000])
def test_connected_components_handles_long_chain_and_hub(spark, edges_per_task):
    rng = np.random.default_rng(7)
    chain = rng.permutation(600).tolist()
    hub_edges = [(2000, leaf) for leaf in range(1000, 1400)]
    edges = [
        *zip(chain, chain[1:]),
        *hub_edges,
        *hub_edges,
        (9, 9),
        *map(tuple, rng.integers(-300, 0, (120, 2)).tolist()),
    ]
    components_df = connected_components(
        table(spark, "a bigint, b bigint", edges), edges_per_task
    )
    assert collect_sorted_tuples(components_df) == sorted(
        brute_force.components(edges).items()
    )


def test_isolation_scores_agree_with_reference_and_are_partition_invariant(spark):
    x = np.column_stack([make_skewed_points(), np.ones(900)])
    df, columns = points(spark, x)
    scores = to_indexed_pandas(isolation_scores(df, "id", columns), "id")["raw_score"]
    reference_scores = brute_force.isolation_forest_scores(x, np.random.default_rng(8))
    assert np.corrcoef(scores, reference_scores)[0, 1] > 0.97
    assert np.abs(scores - reference_scores).mean() < 0.02
    assert scores[x[:, 0] == 2.5].nunique() == 1
    assert to_indexed_pandas(isolation_scores(df.repartition(7), "id", columns), "id")[
        "raw_score"
    ].equals(scores)


@pytest.mark.parametrize("x", [[1], [1, 2], [3, 3, 3]])
def test_isolation_score_is_one_half_for_degenerate_inputs(spark, x):
    df, columns = points(spark, x)
    assert to_indexed_pandas(isolation_scores(df, "id", columns))[
        "raw_score"
    ].tolist() == pytest.approx([0.5] * len(x))
