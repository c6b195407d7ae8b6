"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate than other rows."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallwatch.operators.sampling import SEED, oversampling_fraction, lottery
from hallwatch.operators.trees import TREE_SCHEMA, Tree, feature_matrix, sum_of_trees
from hallwatch.runtime import parallelism, task_count

_TREES_PER_TASK = 50
_ROWS_PER_TASK = 10_000


def expected_depth(size: int) -> float:
    """Return the average path length needed to isolate one of ``size`` rows."""
    if size <= 2:
        return max(size - 1.0, 0.0)
    return 2 * (math.log(size - 1) + 0.5772) - 2 * (size - 1) / size


def isolation_scores(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    num_trees: int = 200,
    sample_size: int = 256,
    seed: int = SEED,
    count: int | None = None,
) -> DataFrame:
    """Add ``raw_score``, from 0 to 1, where higher is more anomalous. ``count`` is the row count, if known.

    ``df`` is scanned once to fit the forest and once for scoring. Features must not be null.
    """
    spark = df.sparkSession
    count = df.count() if count is None else count
    sample_size = min(sample_size, count)
    if sample_size < 2:
        return df.withColumn("raw_score", F.lit(0.5))
    forest = _fit_forest(df, key, list(columns), num_trees, sample_size, seed, count)
    num_tasks = task_count(spark, count, _ROWS_PER_TASK)
    if num_tasks > 1 and count < 100 * _ROWS_PER_TASK * parallelism(spark):
        # Scoring costs far more than reading, so repartition a table with few files to increase parallelism.
        df = df.repartition(num_tasks, key)
    mean_depth = sum_of_trees(forest, columns) / num_trees
    return df.withColumn(
        "raw_score", F.pow(2.0, -mean_depth / expected_depth(sample_size))
    )


def _fit_forest(
    df: DataFrame,
    key: str,
    columns: list[str],
    num_trees: int,
    sample_size: int,
    seed: int,
    count: int,
) -> list[Tree]:
    """Sample the training rows for all trees in one pass, then fit the trees in parallel.

    Trees in a batch share one random value per row, and each tree samples a disjoint interval of those values. Each
    row is therefore processed once per batch rather than once per tree, and a large table needs only one batch.
    """
    sample_fraction = oversampling_fraction(sample_size, count)
    batch_size = min(max(int(1 / sample_fraction), 1), num_trees)
    sampled_df = (
        df.select(
            key,
            *columns,
            F.expr(
                f"explode(sequence(0, {num_trees - 1}, {batch_size})) AS _first_tree"
            ),
        )
        .withColumn("_lot", lottery("_first_tree", key, seed=seed, purpose="forest"))
        .withColumn(
            "_tree", F.expr(f"_first_tree + floor(_lot / {sample_fraction!r}D)")
        )
        .where(f"_tree < least(_first_tree + {batch_size}, {num_trees})")
    )

    def fit_group(candidates_pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(candidates_pdf["_tree"].iloc[0])
        sample_idx = np.argsort(candidates_pdf["_lot"].to_numpy())[:sample_size]
        tree = _fit_tree(
            feature_matrix(candidates_pdf[columns])[sample_idx],
            np.random.default_rng([seed, tree_id]),
        )
        return pd.DataFrame([tree.to_record(tree_id)])

    num_tasks = task_count(df.sparkSession, num_trees, _TREES_PER_TASK)
    fitted = (
        sampled_df.repartition(num_tasks, "_tree")
        .groupBy("_tree")
        .applyInPandas(fit_group, TREE_SCHEMA)
        .toArrow()
    )
    return [
        Tree.from_record(record)
        for record in fitted.sort_by("tree").to_pandas().to_dict("records")
    ]


def _fit_tree(sample: np.ndarray, rng: np.random.Generator) -> Tree:
    """Fit an isolation tree level by level. A leaf's value is its split count plus the expected remaining depth."""
    tree = Tree.blank(math.ceil(math.log2(len(sample))))
    node = np.zeros(len(sample), dtype=int)
    splits = np.zeros(len(sample))
    for _ in range(tree.depth):
        nodes, offsets, node_idx = np.unique(
            node, return_index=True, return_inverse=True
        )
        low, high = np.minimum.reduceat(sample, offsets), np.maximum.reduceat(
            sample, offsets
        )
        feature = np.where(low < high, rng.random(low.shape), -1).argmax(axis=1)
        low, high = (bound[np.arange(len(nodes)), feature] for bound in (low, high))
        tree.feature[nodes] = feature
        tree.threshold[nodes] = np.where(low < high, rng.uniform(low, high), np.inf)
        splits += (low < high)[node_idx]
        node = (
            2 * node
            + 1
            + (
                sample[np.arange(len(sample)), tree.feature[node]]
                > tree.threshold[node]
            )
        )
        order = np.argsort(node, kind="stable")
        sample = sample[order]
        node = node[order]
        splits = splits[order]
    leaves, offsets, sizes = np.unique(
        node - len(tree.feature), return_index=True, return_counts=True
    )
    tree.value[leaves] = splits[offsets] + [expected_depth(size) for size in sizes]
    tree.cover[leaves] = sizes
    return tree
