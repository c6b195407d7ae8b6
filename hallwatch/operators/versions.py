"""Deduplication and selection of the latest version of each record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallwatch.runtime import materialize

_MOST_BROADCAST_KEYS = 1_000_000


def latest_per_key(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version`` for each key. Nulls are not filled from older versions.

    Rows with the same key and version must be exact duplicates. This uses an aggregate rather than a window, so a
    key with millions of versions is partially aggregated before the shuffle and unused columns are pruned.
    """
    # A parenthesized column list forms a struct, which is compared field by field.
    version_sql = ", ".join(f"`{column}`" for column in version)
    latest_exprs = [
        F.expr(f"max_by(`{column}`, ({version_sql})) AS `{column}`")
        for column in rows.columns
        if column not in key
    ]
    return rows.groupBy(*key).agg(*latest_exprs)


def deduplicate_rows(rows: DataFrame, key: str) -> DataFrame:
    """Remove exact duplicates from a DataFrame that is cheap to rescan, such as a stored table.

    A row with a unique ``key`` has no duplicates, so only the key column and rows with duplicate keys are shuffled.
    Falls back to a full shuffle if there are too many duplicate keys to broadcast. Keys may be null, and rows with
    the same key may differ.
    """
    # A hash is never null, and a collision only sends one more row through the shuffle.
    key_hash = F.xxhash64(key)
    dup_keys_df = materialize(
        rows.groupBy(key)
        .count()
        .filter("count > 1")
        .select(key_hash.alias("_repeated"))
    )
    if dup_keys_df.count() > _MOST_BROADCAST_KEYS:
        return rows.distinct()
    unique_df, candidates_df = (
        rows.join(F.broadcast(dup_keys_df), key_hash == F.col("_repeated"), how)
        for how in ("anti", "semi")
    )
    return unique_df.unionByName(candidates_df.distinct())
