"""Aggregation helpers for additive measures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_up(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per group, preserving names and types so the result can be re-aggregated."""
    sums = [
        F.expr(f"CAST(sum(`{name}`) AS {dtype}) AS `{name}`")
        for name, dtype in totals.dtypes
        if name not in by
    ]
    return totals.groupBy(*by).agg(*sums)
