"""Rounding that is robust to floating-point error at ties, and safe division."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores of up to a few hundred have floating-point error starting around the 13th decimal place.
_ROUNDING_DECIMALS = 10


def round_float_noise(value: Column) -> Column:
    """Round off floating-point error so that, for example, 60.00000000000001 compares equal to 60."""
    return F.round(value, _ROUNDING_DECIMALS)


def round_half_away(value: Column, decimals: int = 1) -> Column:
    """Round half away from zero. Used for the published risk index."""
    return F.round(round_float_noise(value), decimals)


def round_half_even(value: Column, decimals: int = 1) -> Column:
    """Round half to even (banker's rounding). Used for published model results."""
    return F.bround(round_float_noise(value), decimals)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
