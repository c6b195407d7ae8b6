"""Array-backed binary trees and ensemble scoring on DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

TREE_SCHEMA = "tree int, feature array<int>, threshold array<double>, value array<double>, cover array<double>"


@dataclass(frozen=True)
class Tree:
    """A complete binary tree: node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A row goes right if its ``feature`` is above the node's ``threshold``, so an infinite threshold means no split.
    Each leaf has a ``value`` and a ``cover``, the training weight that reached it.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @classmethod
    def blank(cls, depth: int) -> "Tree":
        """Create a tree of the given depth with no splits."""
        leaves = 2**depth
        return cls(
            np.zeros(leaves - 1, dtype=int),
            np.full(leaves - 1, np.inf),
            np.zeros(leaves),
            np.zeros(leaves),
        )

    @classmethod
    def from_record(cls, record) -> "Tree":
        """Deserialize a tree from a ``TREE_SCHEMA`` record."""
        arrays = (
            np.array(record[name], dtype=float)
            for name in ("threshold", "value", "cover")
        )
        return cls(np.array(record["feature"], dtype=int), *arrays)

    def to_record(self, tree_id: int) -> dict:
        """Serialize this tree to a ``TREE_SCHEMA`` record."""
        return {
            "tree": tree_id,
            **{name: array.tolist() for name, array in vars(self).items()},
        }

    @property
    def depth(self) -> int:
        return len(self.feature).bit_length()

    def descend(self, x: np.ndarray, levels: int | None = None) -> np.ndarray:
        """Return each row's node index within its level after ``levels`` splits, or its leaf index by default."""
        levels = self.depth if levels is None else levels
        flat_x = x.ravel()
        row_offsets = np.arange(len(x)) * x.shape[1]
        node = np.zeros(len(x), dtype=int)
        for _ in range(levels):
            goes_right = flat_x.take(
                row_offsets + self.feature.take(node)
            ) > self.threshold.take(node)
            node = 2 * node + 1 + goes_right
        return node - (2**levels - 1)


def feature_matrix(features: pd.DataFrame) -> np.ndarray:
    """Convert feature columns to a contiguous, row-major matrix of doubles."""
    return np.ascontiguousarray(features.to_numpy(dtype=float))


def sum_of_trees(trees: Sequence[Tree], columns: Sequence[str]) -> Column:
    """Sum each row's leaf values across all trees. The ensemble size is independent of the table size."""

    @F.pandas_udf("double")
    def evaluate(features: pd.DataFrame) -> pd.Series:
        x = feature_matrix(features)
        return pd.Series(
            sum((tree.value.take(tree.descend(x)) for tree in trees), np.zeros(len(x)))
        )

    return evaluate(F.struct(*columns))
