"""Date keys and run timestamps, independent of any time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_date_key(date_col: str) -> Column:
    """Convert the date in ``date_col`` to a ``yyyyMMdd`` integer."""
    return F.expr(
        f"year(`{date_col}`) * 10000 + month(`{date_col}`) * 100 + day(`{date_col}`)"
    )


def from_date_key(key: str) -> Column:
    """Convert the ``yyyyMMdd`` integer in column ``key`` to a date."""
    return F.expr(f"make_date(`{key}` div 10000, `{key}` div 100 % 100, `{key}` % 100)")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, whose value does not depend on the cluster's time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
