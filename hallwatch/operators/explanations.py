"""Exact Shapley values for tree ensembles (Lundberg, Erion and Lee, 2018) and feature attribution summaries."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallwatch.operators.boosting import Classifier
from hallwatch.operators.trees import Tree, feature_matrix


@dataclass(frozen=True)
class _Leaf:
    """A leaf's feature bounds and its Shapley contribution (``credit``) to each feature on its decision path.

    Contributions depend only on which bounds a row satisfies, so they are precomputed for every combination.
    """

    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    credit: np.ndarray


def base_value(model: Classifier) -> float | None:
    """Return the expected log-odds over the weighted training data, or None if the model has no trees."""
    return (
        float(sum(np.average(tree.value, weights=tree.cover) for tree in model.trees))
        if model.trees
        else None
    )


def shapley_values(model: Classifier) -> Column:
    """Return an array column of per-feature contributions. Their sum plus ``base_value`` is the row's log-odds."""
    leaves = [leaf for tree in model.trees for leaf in _iter_leaves(tree)]

    @F.pandas_udf("array<double>")
    def explain(features: pd.DataFrame) -> pd.Series:
        feature_values = feature_matrix(features).T.copy()
        attributions = np.zeros(feature_values.shape)
        for leaf in leaves:
            path_values = feature_values[leaf.features]
            in_bounds = (path_values > leaf.low[:, None]) & (
                path_values <= leaf.high[:, None]
            )
            attributions[leaf.features] += leaf.credit[
                :, 2 ** np.arange(len(in_bounds)) @ in_bounds
            ]
        return pd.Series(list(attributions.T))

    return explain(F.struct(*model.features))


def _iter_leaves(tree: Tree) -> Iterator[_Leaf]:
    cover = np.concatenate(
        [
            tree.cover.reshape(2**level, -1).sum(axis=1)
            for level in range(tree.depth + 1)
        ]
    )
    for leaf in np.flatnonzero(tree.cover):
        bounds: dict[int, tuple[float, float, float]] = {}
        node = leaf + len(tree.feature)
        while node:
            parent, is_right = divmod(node - 1, 2)
            feature = tree.feature[parent]
            threshold = tree.threshold[parent]
            if np.isfinite(threshold):
                low, high, cover_ratio = bounds.get(feature, (-np.inf, np.inf, 1.0))
                low, high = (
                    (max(low, threshold), high)
                    if is_right
                    else (low, min(high, threshold))
                )
                bounds[feature] = (low, high, cover_ratio * cover[node] / cover[parent])
            node = parent
        if bounds:
            low, high, cover_ratio = np.array(list(bounds.values())).T
            yield _Leaf(
                np.array(list(bounds)),
                low,
                high,
                tree.value[leaf] * _compute_leaf_shapley_values(cover_ratio),
            )


@cache
def _quadrature(points: int) -> tuple[np.ndarray, np.ndarray]:
    nodes, weights = np.polynomial.legendre.leggauss(points)
    return (nodes + 1) / 2, weights / 2


def _compute_leaf_shapley_values(cover_ratio: np.ndarray) -> np.ndarray:
    """Compute Shapley values of the probability of reaching a leaf, per feature and combination of satisfied bounds.

    The probability is a product with one factor per feature: 0 or 1 if the feature is known, otherwise the fraction
    of training weight within its bounds (``cover_ratio``). A Shapley value of a product is the integral of a
    low-degree polynomial over the probability that each other feature is known, which Gauss-Legendre quadrature
    evaluates exactly.
    """
    in_bounds = (
        np.arange(2 ** len(cover_ratio)) >> np.arange(len(cover_ratio))[:, None] & 1
    )
    delta = in_bounds - cover_ratio[:, None]
    nodes, weights = _quadrature(len(cover_ratio))
    factors = cover_ratio[:, None, None] + delta[:, :, None] * nodes
    return delta * ((factors.prod(axis=0) / factors) @ weights)


def _sort_by_magnitude_sql(array_col: str) -> str:
    """Build SQL that sorts an array by descending absolute value, breaking ties by highest index."""
    element_sql = "named_struct('size', abs(value), 'place', place, 'value', value)"
    return (
        f"sort_array(transform(`{array_col}`, (value, place) -> {element_sql}), false)"
    )


def with_top_factors(
    df: DataFrame, shap_col: str, features: Sequence[str], k: int = 3
) -> DataFrame:
    """Replace the attribution array with ``top_factor_1`` to ``top_factor_k``, formatted like ``name (+0.412)``."""
    feature_names = F.lit(list(features))
    factors = {
        f"top_factor_{rank + 1}": F.format_string(
            "%s (%+.3f)",
            feature_names[F.expr(f"_ranked[{rank}].place")],
            F.expr(f"_ranked[{rank}].value + 0D"),
        )
        for rank in range(k)
    }
    return (
        df.withColumn("_ranked", F.expr(_sort_by_magnitude_sql(shap_col)))
        .withColumns(factors)
        .drop("_ranked", shap_col)
    )


def feature_importance(
    df: DataFrame, shap_col: str, features: Sequence[str]
) -> DataFrame:
    """Rank features by mean absolute attribution over the ``explained`` rows, breaking ties by highest index."""
    means_sql = ", ".join(
        f"avg(abs(`{shap_col}`[{index}]))" for index in range(len(features))
    )
    return (
        df.selectExpr("count(*) AS explained", f"array({means_sql}) AS means")
        .where("explained > 0")
        .selectExpr(
            "explained",
            f"posexplode({_sort_by_magnitude_sql('means')}) AS (rank, mean)",
        )
        .select(
            F.lit(list(features))[F.col("mean.place")].alias("feature"),
            F.col("mean.place").alias("feature_index"),
            "explained",
            F.col("mean.value").alias("mean_abs_attribution"),
            (F.col("rank") + 1).alias("importance_rank"),
        )
    )
