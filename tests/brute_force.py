"""Brute-force reference implementations that follow each algorithm's definition directly."""

import math
from itertools import combinations

import numpy as np


def pairwise_distances(x):
    x = np.asarray(x, dtype=float).reshape(len(x), -1)
    return np.array([np.sqrt(((x - point) ** 2).sum(axis=1)) for point in x]).round(12)


def local_outlier_factors(x, k):
    """Return the k-distance and local outlier factor (LOF) of each point."""
    distances = pairwise_distances(x)
    np.fill_diagonal(distances, np.inf)
    neighbors = np.argsort(distances, axis=1, kind="stable")[:, : min(k, len(x) - 1)]
    neighbor_distances = np.take_along_axis(distances, neighbors, axis=1)
    k_distance = neighbor_distances[:, -1]
    density = 1 / (
        np.maximum(neighbor_distances, k_distance[neighbors]).mean(axis=1) + 1e-10
    )
    return k_distance, density[neighbors].mean(axis=1) / density


def components(edges):
    """Map each vertex to the smallest vertex in its connected component."""
    groups = {}
    for a, b in edges:
        merged = groups.get(a, {a})
        if b not in merged:
            merged = merged | groups.get(b, {b})
            groups.update(dict.fromkeys(merged, merged))
    return {vertex: min(group) for vertex, group in groups.items()}


def dbscan_clusters(ids, x, eps, min_samples):
    """Return ``(id, is_core, cluster_id)`` for every non-noise point."""
    is_neighbor = pairwise_distances(x) <= eps
    is_core = is_neighbor.sum(axis=1) >= min_samples
    roots = components(
        (ids[a], ids[b])
        for a, b in np.argwhere(is_neighbor & is_core & is_core[:, None])
    )
    candidates = (
        [roots.get(ids[core], ids[core]) for core in np.flatnonzero(row & is_core)]
        for row in is_neighbor
    )
    return [
        (int(id_), bool(core), int(min(labels)))
        for id_, core, labels in zip(ids, is_core, candidates)
        if labels
    ]


def isolation_forest_scores(x, rng, num_trees=100):
    """Return anomaly scores from an independently trained isolation forest."""
    sample_size = min(256, len(x))

    def average_path_length(size):
        return (
            size - 1
            if size <= 2
            else 2 * (math.log(size - 1) + 0.5772) - 2 * (size - 1) / size
        )

    def grow_tree(sample, rows, depth):
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth >= math.log2(sample_size) or not len(splittable_features):
            path_length_sums[rows] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        split = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for side in (False, True):
            grow_tree(
                sample[(sample[:, feature] > split) == side],
                rows[(x[rows, feature] > split) == side],
                depth + 1,
            )

    path_length_sums = np.zeros(len(x))
    for _ in range(num_trees):
        grow_tree(
            x[rng.choice(len(x), sample_size, replace=False)], np.arange(len(x)), 0
        )
    return 2 ** (-path_length_sums / num_trees / average_path_length(sample_size))


def shapley_values(trees, row):
    """Return exact Shapley values: each feature's mean marginal contribution over all feature orderings."""

    def expected_value(tree, subset, node=0, leaves=None):
        leaves = np.arange(len(tree.value)) if leaves is None else leaves
        if len(leaves) == 1:
            return tree.value[leaves[0]]
        halves = np.split(leaves, 2)
        if tree.feature[node] in subset:
            weights = (
                [0, 1] if row[tree.feature[node]] > tree.threshold[node] else [1, 0]
            )
        else:
            weights = [
                tree.cover[half].sum() / tree.cover[leaves].sum() for half in halves
            ]
        sides = np.flatnonzero(weights)
        return sum(
            weights[side]
            * expected_value(tree, subset, 2 * node + 1 + side, halves[side])
            for side in sides
        )

    n_features = len(row)
    subsets = [
        frozenset(subset)
        for size in range(n_features + 1)
        for subset in combinations(range(n_features), size)
    ]
    values = {
        subset: sum(expected_value(tree, subset) for tree in trees)
        for subset in subsets
    }
    return [
        sum(
            (values[subset | {feature}] - values[subset])
            / (n_features * math.comb(n_features - 1, len(subset)))
            for subset in subsets
            if feature not in subset
        )
        for feature in range(n_features)
    ]


def kmeans_cost(x, k, rng):
    """Return the k-means cost after running Lloyd's algorithm from a random initialization."""
    centroids = x[rng.choice(len(x), k, replace=False)]
    for _ in range(100):
        squared_distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
        assignments = squared_distances.argmin(axis=1)
        centroids = np.array(
            [
                x[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return squared_distances.min(axis=1).sum()


def roc_area(scores, labels):
    """Return ROC AUC: the fraction of positive-negative pairs ranked correctly, with ties counting as half."""
    scores = np.asarray(scores, dtype=float)
    labels = np.asarray(labels, dtype=bool)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2
