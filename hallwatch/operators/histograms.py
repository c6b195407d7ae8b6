"""Equal-width histograms."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from hallwatch.functions.statistics import has_variation
from hallwatch.operators.joins import with_totals
from hallwatch.operators.ranking import count_frequencies
from hallwatch.runtime import materialize


def histogram(
    df: DataFrame,
    column: str,
    bins: int,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count a column's values in ``bins`` equal-width bins spanning each group's range.

    Returns ``bin`` (1-based), ``bin_low``, ``bin_high``, the count ``n`` and ``density``, including empty bins.
    Bins include their lower edge, and the last also includes its upper edge. A zero-width range is padded by 0.5 on
    each side. Decimal and integer values are binned without rounding error.
    """
    frequencies = materialize(count_frequencies(df, column, by, weight))
    padding = F.when(has_variation(column), F.lit(Decimal("0.0"))).otherwise(
        F.lit(Decimal("0.5"))
    )
    with_bounds = with_totals(
        frequencies, by, low=F.min(column) - padding, high=F.max(column) + padding
    )
    division_op = (
        "/"
        if isinstance(frequencies.schema[column].dataType, (DoubleType, FloatType))
        else "div"
    )
    bin_number = F.expr(
        f"least(int((`{column}` - low) * {bins} {division_op} (high - low)) + 1, {bins})"
    )
    return (
        with_bounds.groupBy(*by, "low", "high", bin_number.alias("bin"))
        .agg(F.sum("equal").alias("n"))
        .groupBy(*by, "low", "high")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("filled"),
            F.sum("n").alias("total"),
        )
        .withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
        .selectExpr(
            *by,
            "bin",
            f"double(low * {bins} + (high - low) * (bin - 1)) / {bins} AS bin_low",
            f"double(low * {bins} + (high - low) * bin) / {bins} AS bin_high",
            "coalesce(filled[bin], 0L) AS n",
            f"coalesce(filled[bin], 0L) * {bins} / (total * double(high - low)) AS density",
        )
    )
