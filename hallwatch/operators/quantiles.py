"""Exact, linearly interpolated quantiles. Spark's built-in ``percentile`` collects all distinct values in one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SORT_VALUES = 100_000
_SKETCH_ERROR = 1e-3


def quantile_from_rank_counts(column: str, probability: float) -> Column:
    """Return an aggregate expression that computes an exact quantile from the output of ``compute_rank_counts``."""
    position = probability * (F.col("below") + F.col("equal") + F.col("above") - 1)
    cumulative_count = F.col("below") + F.col("equal")
    lower = F.min(F.when(cumulative_count > F.floor(position), F.col(column)))
    upper = F.min(F.when(cumulative_count > F.ceil(position), F.col(column)))
    return lower + F.max(position - F.floor(position)) * (upper - lower)


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    count: int | None = None,
    sortable: int = MAX_SORT_VALUES,
) -> list[float | None]:
    """Return exact quantiles of a column's non-null values, or None for each quantile if there are no values.

    ``count`` is the number of non-null values, if known. A quantile sketch brackets the target rank and an exact
    count locates the bracket, narrowing the search about 250-fold without a shuffle. At most ``sortable`` values are
    sorted at a time. ``df`` is scanned several times.
    """
    values_df = df.select(F.col(column).cast("double").alias("value")).filter(
        "value IS NOT NULL"
    )
    count = values_df.count() if count is None else count
    if not count:
        return [None] * len(probabilities)
    positions = [probability * (count - 1) for probability in probabilities]
    rank_bounds = [sorted({math.floor(pos), math.ceil(pos)}) for pos in positions]
    value_at = {}
    for ranks in [sum(rank_bounds, [])] if count <= sortable else rank_bounds:
        value_at.update(
            zip(ranks, _get_values_at_ranks(values_df, count, ranks, sortable))
        )
    return [
        value_at[ranks[0]] + pos % 1 * (value_at[ranks[-1]] - value_at[ranks[0]])
        for pos, ranks in zip(positions, rank_bounds)
    ]


def _get_values_at_ranks(
    values_df: DataFrame, count: int, ranks: list[int], sortable: int
) -> list[float]:
    """Return the values at the given zero-based ranks, which must be adjacent unless ``count <= sortable``."""
    if count <= sortable:
        sorted_df = values_df.agg(
            F.sort_array(F.collect_list("value")).alias("ordered")
        )
        return list(
            sorted_df.select(*(F.col("ordered")[rank] for rank in ranks)).first()
        )
    margin = 2 * _SKETCH_ERROR
    bracket = [
        max(ranks[0] / count - margin, 0.0),
        min((ranks[-1] + 1) / count + margin, 1.0),
    ]
    low, high = values_df.approxQuantile("value", bracket, _SKETCH_ERROR)
    # The bracket splits the values into five buckets. Each predicate is paired with the bucket's value, if constant.
    value = F.col("value")
    buckets = [
        (value < low, None),
        (value == low, low),
        ((value > low) & (value < high), None),
        ((value > low) & (value == high), high),
        (value > high, None),
    ]
    sizes = values_df.agg(*(F.count_if(predicate) for predicate, _ in buckets)).first()
    results, offset = [], 0
    for (predicate, constant), size in zip(buckets, sizes):
        local_ranks = [
            rank - offset for rank in ranks if offset <= rank < offset + size
        ]
        if local_ranks:
            results += (
                _get_values_at_ranks(
                    values_df.filter(predicate), size, local_ranks, sortable
                )
                if constant is None
                else [constant] * len(local_ranks)
            )
        offset += size
    return results
