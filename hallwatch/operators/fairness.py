"""Fairness checks for whether a score or flag is associated with group membership or a poverty proxy."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallwatch.functions.numbers import clamp, round_float_noise
from hallwatch.functions.statistics import correlation, has_variation
from hallwatch.operators.hypothesis_tests import ALPHA, chi_square_test, cross_tabulate
from hallwatch.operators.joins import with_totals

CORRELATION_THRESHOLD = 0.3
MIN_STDDEV = 1e-6


def group_correlations(
    df: DataFrame,
    attributes: Sequence[str],
    score_col: str,
    threshold: float = CORRELATION_THRESHOLD,
) -> DataFrame:
    """Compute the point-biserial correlation between a score and membership in each attribute's groups.

    Returns ``attribute, group_value, members, mean_score, correlation, flagged``. The correlation is derived from
    each group's mean and proportion of rows, so no one-hot encoding is needed. Rows with a null attribute count as
    non-members of all its groups. ``df`` is read twice.
    """
    overall_stats = F.struct(
        F.count("*").alias("n"),
        F.avg(score_col).alias("mean"),
        F.when(has_variation(score_col), F.stddev_pop(score_col)).alias("spread"),
    )
    group_stats = (
        with_totals(df.filter(F.col(score_col).isNotNull()), overall=overall_stats)
        .unpivot([score_col, "overall"], list(attributes), "attribute", "group_value")
        .filter("group_value IS NOT NULL")
        .groupBy("attribute", "group_value", "overall")
        .agg(F.count("*").alias("members"), F.avg(score_col).alias("mean_score"))
    )
    r = F.expr(
        "try_divide(mean_score - overall.mean, overall.spread) * sqrt(try_divide(members, overall.n - members))"
    )
    return (
        group_stats.withColumn("correlation", clamp(r, -1.0, 1.0))
        .withColumn(
            "flagged",
            F.coalesce(
                round_float_noise(F.abs("correlation")) > threshold, F.lit(False)
            ),
        )
        .drop("overall")
    )


def partial_correlations(
    df: DataFrame,
    key: str,
    control_cols: Sequence[str],
    score_cols: Sequence[str],
    exposures: DataFrame,
) -> DataFrame:
    """Compute the partial correlation of each score with each group's exposure, controlling for ``control_cols``.

    ``exposures`` holds the join ``key``, an ``exposure`` and the grouping columns. Rows missing from it count as 0,
    so no per-group columns are built. Controls should be z-scores, and may be constant or collinear. Returns one row
    per group with ``members`` and a correlation column per score, null if either residual has near-zero variance.
    """
    columns = [*control_cols, *score_cols]
    cov_sql = ", ".join(
        f"covar_pop(`{a}`, `{b}`)" for a, b in combinations_with_replacement(columns, 2)
    )
    count, means, upper_tri = df.agg(
        F.count("*"), F.array(*map(F.avg, columns)), F.expr(f"array({cov_sql})")
    ).first()
    covariance = np.zeros((len(columns), len(columns)))
    covariance[np.triu_indices(len(columns))] = upper_tri if count else 0
    covariance += np.triu(covariance, 1).T

    # Whiten the controls into uncorrelated, unit-variance axes, so the regression is the sum of the per-axis fits.
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance[: len(control_cols), : len(control_cols)]
    )
    is_nonzero = eigenvalues > 1e-12 * max(eigenvalues.max(), 1)
    axes = np.pad(
        eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero]),
        ((0, len(score_cols)), (0, 0)),
    )
    residual_weights = (np.eye(len(columns)) - axes @ axes.T @ covariance)[
        :, len(control_cols) :
    ]

    def build_covariance_sql(weights: np.ndarray) -> str:
        centered = (
            f"(`{name}` - {mean or 0:.17e}D)" for name, mean in zip(columns, means)
        )
        terms = (
            f"{weight:.17e}D * {value}" for weight, value in zip(weights, centered)
        )
        return f"sum(exposure * ({' + '.join(terms)})) / {count}"

    explained_sql = "".join(
        f" - pow({build_covariance_sql(axis)}, 2)" for axis in axes.T
    )
    exposure_std = F.expr(
        f"sqrt(greatest(sum(pow(exposure, 2)) / {count} - pow(sum(exposure) / {count}, 2){explained_sql}, 0))"
    )

    def correlate_residual(weights: np.ndarray) -> Column:
        score_std = float(np.sqrt(max(weights @ covariance @ weights, 0)))
        r = clamp(
            F.try_divide(
                F.expr(build_covariance_sql(weights)), exposure_std * score_std
            ),
            -1.0,
            1.0,
        )
        return F.when(F.least(exposure_std, F.lit(score_std)) >= MIN_STDDEV, r)

    grouped = exposures.join(df.select(key, *columns), key).groupBy(
        *exposures.drop(key, "exposure").columns
    )
    correlations = (
        correlate_residual(weights).alias(name)
        for name, weights in zip(score_cols, residual_weights.T)
    )
    return grouped.agg(F.count("*").alias("members"), *correlations)


def check_flag_independence(
    df: DataFrame, group_col: str, flag_col: str, alpha: float = ALPHA
) -> DataFrame:
    """Return ``members`` and ``flagged`` counts per group, with a chi-square test of flag and group independence."""
    crosstab = cross_tabulate(df, group_col, flag_col)
    test_result = chi_square_test(crosstab, group_col, flag_col, alpha).select(
        F.struct(
            "statistic", "dof", "p_value", F.col("significant").alias("concentrated")
        )
    )
    group_counts = crosstab.groupBy(group_col).agg(
        F.sum("observed").alias("members"),
        F.sum(F.col("observed") * F.col(flag_col).cast("int")).alias("flagged"),
    )
    return group_counts.withColumn("test", test_result.scalar()).select(
        group_col, "members", "flagged", "test.*"
    )


def check_proxy_confounding(
    df: DataFrame,
    proxy_col: str,
    score_col: str,
    threshold: float = CORRELATION_THRESHOLD,
) -> DataFrame:
    """Check whether a score is negatively correlated with a proxy variable.

    Returns one row of ``members, pairs, score_stddev, correlation, verdict``. The verdict is ``undefined`` if the
    score has near-zero variance, since any correlation would then be noise.
    """
    score_std = F.stddev_samp(score_col)
    stats = df.agg(
        F.count("*").alias("members"),
        F.regr_count(proxy_col, score_col).alias("pairs"),
        score_std.alias("score_stddev"),
        F.when(score_std >= MIN_STDDEV, correlation(proxy_col, score_col)).alias(
            "correlation"
        ),
    )
    r = F.col("correlation")
    verdict = (
        F.when(r.isNull(), "undefined")
        .when(r < -threshold, "concerning")
        .otherwise("acceptable")
    )
    return stats.withColumn("verdict", verdict)
