"""Enrichment joins that add columns without duplicating rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def attach(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df``, which has one row per key, to ``rows``, which may be skewed. Null keys never match.

    Adaptive query execution splits a skewed partition only if both sides are shuffled for the join itself, which
    is not the case when the lookup was just grouped by the join key. A null-safe comparison against the lookup's
    non-null keys gives the same result as plain equality but always forces its own shuffles. Small lookups are
    still broadcast based on their runtime size.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    aliased_df = lookup_df.filter(
        " AND ".join(f"`{key}` IS NOT NULL" for key in join_keys)
    ).withColumnsRenamed(aliases)
    return rows.join(aliased_df, join_condition, how).drop(*aliases.values())


def with_event_counts(
    rows: DataFrame, on: str | Sequence[str], **events: DataFrame
) -> DataFrame:
    """Add a row count per key for each named event table, defaulting to 0. Events are aggregated before the join."""
    join_keys = [on] if isinstance(on, str) else list(on)
    for name, event_df in events.items():
        rows = rows.join(
            event_df.groupBy(*join_keys).agg(F.count("*").alias(name)),
            join_keys,
            "left",
        )
    return rows.fillna(0, list(events))


def with_totals(
    rows: DataFrame, by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Add aggregates over the whole table, or over each group of ``by``, to every row.

    A window would move each group into a single partition. This scans ``rows`` twice instead, so materialize the
    input first if it is expensive to compute.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    if by:
        return join_groups(rows, rows.groupBy(*by).agg(*agg_exprs), by)
    return (
        rows.withColumn("_totals", rows.agg(F.struct(*agg_exprs)).scalar())
        .select("*", "_totals.*")
        .drop("_totals")
    )


def join_groups(rows: DataFrame, groups_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left-join one row per group back to ``rows``. The join is null-safe to match ``groupBy`` semantics."""
    aliases = {key: f"_group_{key}" for key in by}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(
        groups_df.withColumnsRenamed(aliases), join_condition, "left"
    ).drop(*aliases.values())


def find_hot_keys(dfs: Iterable[DataFrame], key: str, rows: int) -> DataFrame:
    """Return the values of ``key``, including null, estimated from a sample to have at least ``rows`` rows.

    Use this only to choose an execution plan. Query results must not depend on it.
    """
    fraction = min(1.0, 100 / rows)
    sampled_df = union_all(df.select(key) for df in dfs).sample(fraction, seed=0)
    return (
        sampled_df.groupBy(key)
        .count()
        .filter(F.col("count") >= fraction * rows)
        .drop("count")
    )


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Return one row with no columns, used to generate the groups that a report must show even when empty."""
    return spark.range(0, 1, numPartitions=1).select()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
