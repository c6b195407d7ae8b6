"""Feature scaling: min-max normalization and standardization."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def min_max_bounds(column: str) -> Column:
    """Return an aggregate expression for a column's ``[min, max]``, for use with ``min_max_scaled``."""
    return F.array(F.min(column), F.max(column))


def min_max_scaled(column: str, bounds_col: str) -> Column:
    """Scale a column to [0, 1] using its ``min_max_bounds``. The result is null if the column is constant."""
    low = f"`{bounds_col}`[0]"
    high = f"`{bounds_col}`[1]"
    return F.expr(f"try_divide(`{column}` - {low}, {high} - {low})")


@dataclass(frozen=True)
class Scaler:
    """Standard scaler holding each column's mean and population stddev. Constant columns (stddev 0) scale to 0."""

    statistics: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Compute the mean and standard deviation of all columns in one pass."""
        doubles_df = df.selectExpr(
            *(f"double(`{name}`) AS `{name}`" for name in columns)
        )
        stats_template = (
            "array(avg(`{0}`), if(min(`{0}`) < max(`{0}`), stddev_pop(`{0}`), 0D))"
        )
        stats_row = doubles_df.selectExpr(*map(stats_template.format, columns)).first()
        return cls(
            {
                name: (mean or 0.0, stddev)
                for name, (mean, stddev) in zip(columns, stats_row)
            }
        )

    def scaled(self, column: str) -> Column:
        """Return the z-score of one column."""
        mean, stddev = self.statistics[column]
        return F.expr(
            f"(double(`{column}`) - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its z-score."""
        return df.withColumns(
            {column: self.scaled(column) for column in self.statistics}
        )
