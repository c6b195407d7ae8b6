"""Exact means and standard deviations of exam scores over frequency-weighted rows.

Values have at most three decimal places and are summed as integer thousandths. Results are therefore independent of
partitioning, and groups with mathematically equal means get identical doubles and tie in rankings. A 64-bit sum
can hold more than ten trillion scores of 540 without overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(scaled_sum_sql: str, count_sql: str) -> Column:
    """Compute the mean from SQL expressions for a sum in thousandths and a count. Return null if the count is 0."""
    return F.expr(f"try_divide({scaled_sum_sql}, 1000 * {count_sql})")


class Moments:
    """Aggregate expressions over the non-null values of ``measure``, with ``weight`` as the frequency weight."""

    def __init__(self, measure: str, weight: str | None = None):
        scaled_value = f"bigint(rint(double(`{measure}`) * 1000))"
        frequency = f"`{weight}`" if weight else "1L"
        self._count = f"coalesce(sum(if(`{measure}` IS NULL, 0L, {frequency})), 0L)"
        self._sum = f"sum({scaled_value} * {frequency})"
        sum_of_squares = (
            f"sum(CAST({scaled_value} * {scaled_value} AS decimal(18,0)) * {frequency})"
        )
        numerator = f"{self._count} * {sum_of_squares} - CAST({self._sum} AS decimal(19,0)) * {self._sum}"
        self._squared_deviations = (
            f"try_divide(double({numerator}), 1e6 * {self._count})"
        )

    @property
    def count(self) -> Column:
        return F.expr(self._count)

    @property
    def thousandths(self) -> Column:
        """The sum of the values, in thousandths."""
        return F.expr(self._sum)

    @property
    def mean(self) -> Column:
        return exact_mean(self._sum, self._count)

    @property
    def squared_deviations(self) -> Column:
        """The sum of squared deviations from the mean."""
        return F.expr(self._squared_deviations)

    @property
    def stddev(self) -> Column:
        """The sample standard deviation, or null if there are fewer than two values."""
        return F.expr(
            f"sqrt(try_divide({self._squared_deviations}, {self._count} - 1))"
        )
