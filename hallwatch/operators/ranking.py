"""Ranking and row numbering without sorting an entire table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallwatch.operators.joins import join_groups
from hallwatch.runtime import materialize

_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def _window_spec_sql(by: Sequence[str], order_col: str) -> str:
    partition_cols = ", ".join(f"`{key}`" for key in by)
    return (
        f"PARTITION BY {partition_cols} ORDER BY `{order_col}`"
        if by
        else f"ORDER BY `{order_col}`"
    )


def count_frequencies(
    df: DataFrame, column: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return one row per group and observed non-null value, with its frequency in ``equal``."""
    weight_sql = f"`{weight}`" if weight else "1"
    observed_df = df.filter(f"`{column}` IS NOT NULL AND {weight_sql} > 0")
    return observed_df.groupBy(*by, column).agg(F.expr(f"sum({weight_sql}) AS equal"))


def compute_rank_counts(
    df: DataFrame, column: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return a column's value frequencies, with the number of observations ``below`` and ``above`` each value.

    Each group's distinct values are processed in a single task, so use this only for low-cardinality columns:
    fixed-precision marks, rounded scores, or counts (which have at most ``sqrt(2 * total) + 1`` distinct values).
    Use ``with_row_position`` for anything else.
    """
    window = _window_spec_sql(by, column)
    return count_frequencies(df, column, by, weight).selectExpr(
        "*",
        f"sum(equal) OVER ({window} {_CUMULATIVE_FRAME}) - equal AS below",
        f"sum(equal) OVER ({window} {_UNBOUNDED_FRAME}) - sum(equal) OVER ({window} {_CUMULATIVE_FRAME}) AS above",
    )


def with_rank_counts(
    df: DataFrame,
    by: Sequence[str] = (),
    among: DataFrame | None = None,
    **columns: str,
) -> DataFrame:
    """Add a struct of ``below``, ``equal`` and ``above`` row counts for each ``name=column`` argument.

    The struct is null where the column is null. See ``compute_rank_counts`` for cardinality limits. ``among`` is an
    optional DataFrame with the same values that is cheaper to rescan than ``df``.
    """
    ranked_df = df
    reference_df = df if among is None else among
    for name, column in columns.items():
        counts_df = compute_rank_counts(reference_df, column, by).select(
            *by, column, F.struct("below", "equal", "above").alias(name)
        )
        ranked_df = join_groups(ranked_df, counts_df, [*by, column])
    return ranked_df


def percent_rank(
    rank_counts_col: str, descending: bool = False, scale: int = 1
) -> Column:
    """Return the fraction of other rows ranked before each row, from 0 to ``scale``; 0 for a single-row group."""
    preceding_field = "above" if descending else "below"
    other_count_sql = f"{rank_counts_col}.below + {rank_counts_col}.equal + {rank_counts_col}.above - 1"
    return F.expr(
        f"{scale} * {rank_counts_col}.{preceding_field} / greatest({other_count_sql}, 1)"
    )


def with_row_position(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``. Tie order is arbitrary.

    The table is range-partitioned and sorted, so a skewed group is spread evenly across tasks. Rows are numbered
    within each partition, and one offset per group and partition converts those numbers to positions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    window = _window_spec_sql(by, "_range")
    offsets_df = (
        partitioned_df.groupBy(*by, "_range")
        .agg(F.expr("count(*) AS size"), F.expr("min(_serial) AS first_serial"))
        .selectExpr(
            *by,
            "_range",
            f"sum(size) OVER ({window} {_CUMULATIVE_FRAME}) - size - first_serial AS _shift",
            f"sum(size) OVER ({window} {_UNBOUNDED_FRAME}) AS group_size",
        )
    )
    numbered_df = join_groups(partitioned_df, offsets_df, [*by, "_range"]).withColumn(
        "position", F.expr("_serial + _shift")
    )
    return numbered_df.drop("_range", "_serial", "_shift")


def get_top_rows(df: DataFrame, score_col: str, key: str, limit: int) -> DataFrame:
    """Return the top ``limit`` rows by descending non-null score, breaking ties by lowest key."""
    return (
        df.filter(F.col(score_col).isNotNull())
        .orderBy(F.desc(score_col), key)
        .limit(limit)
    )
