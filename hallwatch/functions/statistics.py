"""Tail probabilities, null-safe correlation and confidence intervals for proportions.

Tail probabilities use the special functions in Apache Commons Math, which ships with Spark. They are computed
directly because ``1 - CDF`` cannot resolve values below about 1e-16.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hallwatch.functions.numbers import clamp

MIN_P_VALUE = 1e-300


def _tail_probability(
    is_defined: Column, class_name: str, method_name: str, *args: Column
) -> Column:
    java_class = F.lit(f"org.apache.commons.math3.special.{class_name}")
    p_value = F.java_method(
        java_class, F.lit(method_name), *(arg.cast("double") for arg in args)
    ).cast("double")
    return F.when(is_defined, F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value))


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value of a chi-square statistic."""
    return _tail_probability(
        (statistic >= 0) & (dof > 0),
        "Gamma",
        "regularizedGammaQ",
        dof / 2,
        statistic / 2,
    )


def f_tail(statistic: Column, dof_between: Column, dof_within: Column) -> Column:
    """Return the upper-tail p-value of an F statistic."""
    is_defined = (statistic >= 0) & (dof_between > 0) & (dof_within > 0)
    x = F.try_divide(dof_within, dof_within + dof_between * statistic)
    return _tail_probability(
        is_defined, "Beta", "regularizedBeta", x, dof_within / 2, dof_between / 2
    )


def has_variation(value: Column | str) -> Column:
    """Check whether a group's values vary. Uses min and max because a constant's stddev can evaluate to 1e-17."""
    return F.min(value) < F.max(value)


def correlation(x_col: str, y_col: str) -> Column:
    """Aggregate rows where both columns are non-null into Pearson's r. Null if either is constant over those rows."""
    both_vary = " AND ".join(
        f"min(if(`{other_col}` IS NULL, NULL, `{col}`)) < max(if(`{other_col}` IS NULL, NULL, `{col}`))"
        for col, other_col in ((x_col, y_col), (y_col, x_col))
    )
    col_pair = f"`{x_col}`, `{y_col}`"
    r = f"try_divide(regr_sxy({col_pair}), sqrt(regr_sxx({col_pair}) * regr_syy({col_pair})))"
    return F.when(F.expr(both_vary), clamp(F.expr(r), -1.0, 1.0))


def wald_margin(rate: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the half-width of the Wald confidence interval for a proportion (95 percent by default)."""
    return z * F.sqrt(rate * (1 - rate) / trials)
