"""Parquet tables sorted by key, so lookups can use data skipping instead of a full scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PAGE_ROWS = 1000
_MAX_RANGES = 128


def write_sorted_by_key(df: DataFrame, key: str, path: str) -> None:
    """Write ``df`` range-partitioned and sorted by ``key``, with small pages, so scans can skip files and pages."""
    sorted_df = df.repartitionByRange(key).sortWithinPartitions(key)
    sorted_df.write.mode("append").option(
        "parquet.page.row.count.limit", _PAGE_ROWS
    ).parquet(path)


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a pushdown predicate from a bounded number of ranges that cover every integer ``key`` in ``df``."""
    keys_df = df.select(F.col(key).cast("bigint").alias("key")).dropna()

    def collect_ranges(bits: int) -> list:
        bounds_df = keys_df.groupBy(F.shiftright("key", bits)).agg(
            F.min("key").alias("low"), F.max("key").alias("high")
        )
        return bounds_df.take(_MAX_RANGES + 1)

    ranges = collect_ranges(_PAGE_ROWS.bit_length())
    if len(ranges) > _MAX_RANGES:
        min_key, max_key = keys_df.agg(F.min("key"), F.max("key")).first()
        ranges = collect_ranges(((max_key - min_key) // _MAX_RANGES).bit_length())
    return F.expr(
        " OR ".join(
            f"`{key}` >= {row.low}L AND `{key}` <= {row.high}L" for row in ranges
        )
        or "false"
    )
