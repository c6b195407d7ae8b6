"""Class-weighted gradient-boosted trees with second-order steps on log loss (Chen and Guestrin, 2016).

MLlib's boosting uses first-order steps without leaf regularization, which gives quite different probabilities.
Labels come from audits and are scarce, so the trees are trained on the driver, using at most ``rows_per_class``
labelled rows per class. Spark samples the training rows and scores the full dataset.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallwatch.operators.sampling import SEED, sample_rows
from hallwatch.operators.trees import Tree, feature_matrix, sum_of_trees

_MAX_BINS = 256
_MIN_SPLIT_GAIN = 1e-6


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters.

    ``l2`` regularizes leaf values, and ``min_child_weight`` is the minimum Hessian sum in each child of a split.

    A class with more than ``rows_per_class`` training rows is downsampled to that size using ``seed``. There is no
    further subsampling: every sampled row is used for the bin edges and for all trees.
    """

    trees: int = 150
    depth: int = 3
    learning_rate: float = 0.1
    l2: float = 1.0
    min_child_weight: float = 1.0
    rows_per_class: int = 250_000
    seed: int = SEED


@dataclass(frozen=True)
class Classifier:
    """A tree ensemble whose outputs sum to the log-odds.

    If the training data was missing a class, there are no trees and the predicted probability is ``prior``.
    """

    features: tuple[str, ...]
    trees: tuple[Tree, ...]
    prior: float

    def log_odds(self) -> Column:
        return (
            sum_of_trees(self.trees, self.features)
            if self.trees
            else F.lit(None).cast("double")
        )

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.log_odds())) if self.trees else F.lit(self.prior)


def fit_classifier(
    df: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    label: str,
    settings: BoostingSettings = BoostingSettings(),
) -> Classifier:
    """Fit a classifier for a boolean label on non-null features, weighting positives to balance the classes."""
    df = df.select(key, label, *feature_cols)
    num_positives, num_negatives = df.selectExpr(
        f"count_if(`{label}`)", f"count_if(NOT `{label}`)"
    ).first()
    prior = num_positives / max(num_positives + num_negatives, 1)
    if not num_positives or not num_negatives:
        return Classifier(tuple(feature_cols), (), prior)

    def sample_class(label_value: bool, count: int) -> DataFrame:
        return sample_rows(
            df.where(F.col(label) == label_value),
            key,
            settings.rows_per_class,
            count,
            settings.seed,
        )

    train_pdf = (
        sample_class(True, num_positives)
        .union(sample_class(False, num_negatives))
        .toArrow()
        .to_pandas()
    )
    x = feature_matrix(train_pdf[list(feature_cols)])
    bin_edges = [compute_bin_edges(values) for values in x.T]
    bins = np.column_stack(
        [edges.searchsorted(values) for edges, values in zip(bin_edges, x.T)]
    ).astype(np.uint8)
    trees = _grow_trees(bins, train_pdf[label].to_numpy(dtype=bool), settings)
    return Classifier(
        tuple(feature_cols),
        tuple(_to_feature_thresholds(tree, bin_edges) for tree in trees),
        prior,
    )


def compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return candidate split thresholds: midpoints between adjacent values at evenly spaced quantiles."""
    sorted_values = np.sort(values)
    ranks = np.arange(_MAX_BINS - 1) * (len(sorted_values) - 2) // (_MAX_BINS - 2)
    return np.unique((sorted_values[ranks] + sorted_values[ranks + 1]) / 2)


def _grow_trees(
    bins: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> Iterator[Tree]:
    """Grow the trees level by level, with thresholds expressed as bin indices."""
    # Multiples of this step sum without rounding error, so mathematically equivalent splits tie exactly.
    step = 2.0 ** (math.ceil(math.log2(2 * len(labels))) - 51)

    def quantize(values: np.ndarray) -> np.ndarray:
        return np.rint(values / step) * step

    weight = quantize(np.where(labels, (~labels).sum() / labels.sum(), 1.0))
    log_odds = np.zeros(len(labels))
    for _ in range(settings.trees):
        probability = 1 / (1 + np.exp(-log_odds))
        stats = (
            quantize(weight * (probability - labels)),
            quantize(weight * probability * (1 - probability)),
            weight,
        )
        tree = Tree.blank(settings.depth)
        for level in range(settings.depth):
            histograms = _build_histograms(
                bins, tree.descend(bins, level), 2**level, stats
            )
            gradient, hessian, cover = _split_level(tree, level, histograms, settings)
        np.divide(
            -settings.learning_rate * gradient,
            hessian + settings.l2,
            out=tree.value,
            where=hessian > 0,
        )
        tree.cover[:] = cover
        log_odds += tree.value.take(tree.descend(bins))
        yield tree


def _build_histograms(
    bins: np.ndarray, node_ids: np.ndarray, num_nodes: int, stats: Sequence[np.ndarray]
) -> np.ndarray:
    """Sum each statistic per node, feature and bin."""
    histograms = np.zeros((len(stats), bins.shape[1], num_nodes * _MAX_BINS))
    for feature in range(bins.shape[1]):
        flat_indices = node_ids * _MAX_BINS + bins[:, feature]
        for sums, stat in zip(histograms, stats):
            sums[feature] = np.bincount(flat_indices, stat, histograms.shape[2])
    return histograms.reshape(len(stats), -1, num_nodes, _MAX_BINS).swapaxes(1, 2)


def _split_level(
    tree: Tree, level: int, histograms: np.ndarray, settings: BoostingSettings
) -> np.ndarray:
    """Apply the best split to each node in a level, if it exceeds the minimum gain.

    Returns the gradient, Hessian and weight sums for each node in the next level.
    """
    nodes = np.arange(2**level)
    left = histograms.cumsum(axis=3).reshape(3, len(nodes), -1)
    parent = left[:, :, -1:]
    right = parent - left

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / np.maximum(sums[1] + settings.l2, np.finfo(float).eps)

    is_valid = np.minimum(left[1], right[1]) >= settings.min_child_weight
    gain = np.where(is_valid, score(left) + score(right) - score(parent), 0.0)
    best_split = gain.argmax(axis=1)
    should_split = gain[nodes, best_split] > _MIN_SPLIT_GAIN
    tree.feature[nodes + len(nodes) - 1] = np.where(
        should_split, best_split // _MAX_BINS, 0
    )
    tree.threshold[nodes + len(nodes) - 1] = np.where(
        should_split, best_split % _MAX_BINS, np.inf
    )
    split_index = np.where(should_split, best_split, -1)
    return np.stack(
        [left[:, nodes, split_index], right[:, nodes, split_index]], axis=2
    ).reshape(3, -1)


def _to_feature_thresholds(tree: Tree, edges: list[np.ndarray]) -> Tree:
    splits = zip(tree.feature, tree.threshold)
    thresholds = [
        edges[feature][int(last_bin)] if np.isfinite(last_bin) else np.inf
        for feature, last_bin in splits
    ]
    return replace(tree, threshold=np.array(thresholds))
