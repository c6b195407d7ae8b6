"""Univariate outlier detection rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallwatch.functions.numbers import round_float_noise
from hallwatch.functions.statistics import has_variation
from hallwatch.operators.joins import with_totals
from hallwatch.operators.quantiles import exact_quantiles
from hallwatch.runtime import materialize_with_count

CONTAMINATION = 0.05


def zscore_outliers(df: DataFrame, column: str, threshold: float = 2.0) -> DataFrame:
    """Add ``z_score`` (population stddev) and ``z_outlier``. A constant column has null scores and no outliers."""
    stats_df = with_totals(
        df,
        _mean=F.avg(column),
        _deviation=F.when(has_variation(column), F.stddev_pop(column)),
    )
    return (
        stats_df.withColumn(
            "z_score", F.try_divide(F.col(column) - F.col("_mean"), "_deviation")
        )
        .withColumn(
            "z_outlier",
            F.coalesce(round_float_noise(F.abs("z_score")) > threshold, F.lit(False)),
        )
        .drop("_mean", "_deviation")
    )


def iqr_outliers(
    df: DataFrame, column: str, multiplier: float = 1.5, count: int | None = None
) -> DataFrame:
    """Add Tukey fences ``multiplier`` IQRs beyond the quartiles, and ``iqr_outlier`` for values outside them."""
    q1, q3 = (
        F.lit(value).cast("double")
        for value in exact_quantiles(df, column, [0.25, 0.75], count)
    )
    fences_df = df.withColumns(
        {
            "lower_fence": q1 - multiplier * (q3 - q1),
            "upper_fence": q3 + multiplier * (q3 - q1),
        }
    )
    excess = F.greatest(
        F.col("lower_fence") - F.col(column), F.col(column) - F.col("upper_fence")
    )
    return fences_df.withColumn(
        "iqr_outlier", F.coalesce(round_float_noise(excess) > 0, F.lit(False))
    )


def flag_top_fraction(
    df: DataFrame, score_col: str, fraction: float = CONTAMINATION
) -> DataFrame:
    """Add each score's ``excess`` over the exact ``1 - fraction`` quantile, and ``flagged`` for scores above it."""
    scored_df, count = materialize_with_count(df, score_col)
    [cutoff] = exact_quantiles(scored_df, score_col, [1 - fraction], count)
    excess = F.col(score_col) - F.lit(cutoff).cast("double")
    return scored_df.withColumns(
        {"excess": excess, "flagged": F.coalesce(excess > 0, F.lit(False))}
    )
