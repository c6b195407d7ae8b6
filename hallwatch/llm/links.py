"""Verification of similarity links within candidate buckets, without materializing a row per pair.

Each bucket is compared as a single similarity matrix. Oversized buckets are split into chunks, and each pair of
chunks is compared as a separate tile. A tile returns one row per linked member, with its link count and one edge of
a spanning forest.

Bucket skew mostly comes from near-duplicates of a single item. By the triangle inequality, items within half the
link distance of a pivot form a clique. Its links are counted without pairwise comparison, so the cost is linear.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallwatch.llm.arrays import flatten_lists, lengths_to_segment_ids, find_runs
from hallwatch.operators.components import compute_component_labels
from hallwatch.operators.joins import attach, with_totals
from hallwatch.runtime import materialize, materialize_with_count, parallelism

CHUNK_ROWS = 128

_CHUNK_BYTES = 1 << 20
_MAX_CHUNK_SCALE = 4
_BATCH_COLUMNS = 4096
_TILE_POSITION_COLUMNS = ("chunk", "low", "high")


class SimilarityMeasure(NamedTuple):
    """A pairwise similarity function and its thresholds.

    ``similarities`` returns a symmetric matrix, in which pairs scoring at least ``linked`` are linked. ``close`` must
    guarantee that two items are linked whenever both have a similarity above ``close`` to the same third item.
    """

    similarities: Callable[[pa.ChunkedArray], np.ndarray]
    linked: float
    close: float


def count_pairwise_overlaps(
    values: np.ndarray, set_ids: np.ndarray, num_sets: int
) -> np.ndarray:
    """Count the distinct values shared by each pair of sets. ``set_ids`` must be sorted in ascending order."""
    order = values.argsort(kind="stable")
    order = order[find_runs(values[order], set_ids[order])[0]]
    set_ids = set_ids[order]
    set_counts = find_runs(values[order])[1]
    rows = set_ids[(set_counts > 1).repeat(set_counts)]
    columns = lengths_to_segment_ids(set_counts[set_counts > 1])
    overlaps = np.zeros((num_sets, num_sets))
    for start, length in zip(*find_runs(columns // _BATCH_COLUMNS)):
        batch_columns = columns[start : start + length] % _BATCH_COLUMNS
        incidence = np.zeros((num_sets, batch_columns[-1] + 1), np.float32)
        incidence[rows[start : start + length], batch_columns] = 1
        overlaps += incidence @ incidence.T
    np.fill_diagonal(overlaps, np.bincount(set_ids, minlength=num_sets))
    return overlaps


def verify_buckets(
    items: DataFrame, measure: SimilarityMeasure, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Compare the ``items`` (id, copies, buckets, size, content) that share a bucket.

    Each pair is counted once: in its clique if it has one, otherwise in its lowest shared bucket. Each output row
    has an ``id``, a partial count of its ``links``, and a ``root`` in the same connected component.
    """
    items = items.withColumn(
        "load", F.expr(f"least(greatest(1 / {chunk_rows}, size / {_CHUNK_BYTES}), 1)")
    )
    oversized_buckets, num_oversized = materialize_with_count(
        _explode_buckets(items)
        .groupBy("bucket")
        .agg(_chunk_count(items, F.sum("load")).alias("chunks"))
        .filter("chunks > 1")
    )
    if not num_oversized:
        unchunked = _explode_buckets(items).withColumns(
            {"clique": F.col("id"), **dict.fromkeys(_TILE_POSITION_COLUMNS, F.lit(0))}
        )
        return _verify_tiles(unchunked, measure)
    cliques = materialize(_find_cliques(items, oversized_buckets, measure))
    items = items.join(cliques.select("id", "root"), "id", "left").withColumn(
        "clique", F.coalesce("root", "id")
    )
    return _verify_tiles(
        _replicate_to_tiles(_explode_buckets(items), oversized_buckets), measure
    ).unionByName(cliques)


def _explode_buckets(items: DataFrame) -> DataFrame:
    return items.withColumn("bucket", F.explode("buckets"))


def _chunk_count(df: DataFrame, load: Column) -> Column:
    """Return the number of chunks for ``load``.

    Chunks stay small until there are enough chunk pairs to saturate the available parallelism, then grow up to a cap.
    """
    base_chunks = F.round(load, 6)
    target_chunks = math.isqrt(2 * parallelism(df.sparkSession))
    return F.greatest(
        F.least(F.ceil(base_chunks), F.lit(target_chunks + 1)),
        F.ceil(base_chunks / _MAX_CHUNK_SCALE),
    )


def _find_cliques(
    items: DataFrame, oversized_buckets: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Find the items close to the pivot of their largest bucket, and count their links within that clique."""
    oversized_members = attach(
        _explode_buckets(items), oversized_buckets, "bucket", "inner"
    )
    largest_buckets = oversized_members.groupBy("id").agg(
        F.expr("max((chunks, bucket)) AS home")
    )
    members = items.join(largest_buckets, "id").select(
        "id", "copies", "content", "home.*"
    )
    pivots = members.groupBy("bucket", "chunks").agg(
        F.expr("max_by(content, (copies, xxhash64(id))) AS content")
    )

    def filter_close_to_pivot(rows):
        is_pivot = rows["id"].is_null().to_numpy()
        is_close = (
            measure.similarities(rows["content"])[is_pivot.argmax()]
            > measure.close + 1e-9
        )
        return rows.select(["id", "copies", "bucket"]).filter(is_close & ~is_pivot)

    clique_members = (
        members.withColumn("chunk", F.expr("pmod(xxhash64(id), chunks)"))
        .unionByName(
            pivots.withColumn("chunk", F.expr("explode(sequence(0, chunks - 1))")),
            allowMissingColumns=True,
        )
        .groupBy("bucket", "chunk")
        .applyInArrow(filter_close_to_pivot, "id bigint, copies bigint, bucket bigint")
    )
    cliques = with_totals(
        materialize(clique_members), ["bucket"], size=F.sum("copies"), root=F.min("id")
    )
    return cliques.selectExpr("id", "size - copies AS links", "root")


def _replicate_to_tiles(members: DataFrame, oversized_buckets: DataFrame) -> DataFrame:
    """Replicate each bucket member to every tile (chunk pair) that includes its chunk.

    The bucket's largest clique occupies the last chunks, which are paired only with the ``open`` chunks that hold
    the remaining members.
    """
    layouts = (
        attach(members, oversized_buckets, "bucket", "inner")
        .groupBy("bucket", "clique")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.expr("max_by(clique, (load, clique)) AS largest"),
            _chunk_count(members, F.max("load")).alias("closed"),
            _chunk_count(members, F.sum("load") - F.max("load")).alias("open"),
        )
    )
    chunk_expr = "if(clique = largest, open + pmod(xxhash64(id), closed), pmod(xxhash64(id), open))"
    return (
        attach(members, materialize(layouts), "bucket")
        .fillna({"open": 1, "closed": 0})
        .filter("open > 0")
        .withColumn("chunk", F.expr(chunk_expr))
        .withColumn(
            "other",
            F.expr("explode(sequence(0, open - 1 + if(chunk < open, closed, 0)))"),
        )
        .withColumns(
            {"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}
        )
    )


def _verify_tiles(tile_members: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    def verify(key, rows):
        bucket, low, high = (part.as_py() for part in key)
        return _verify_tile(rows, measure, bucket, low != high)

    rows = tile_members.select(
        "id",
        "copies",
        "clique",
        "buckets",
        "content",
        "bucket",
        *_TILE_POSITION_COLUMNS,
    )
    tiles = rows.groupBy("bucket", "low", "high")
    return materialize(
        tiles.applyInArrow(verify, "id bigint, links bigint, root bigint")
    )


def _verify_tile(
    rows: pa.Table, measure: SimilarityMeasure, bucket: int, is_cross_chunk: bool
) -> pa.Table:
    clique = rows["clique"].to_numpy()
    chunk = rows["chunk"].to_numpy()
    adjacency = (measure.similarities(rows["content"]) >= measure.linked) & (
        clique[:, None] != clique
    )
    if is_cross_chunk:
        adjacency &= chunk[:, None] != chunk
    linked_idx = np.flatnonzero(adjacency.any(axis=1))
    rows = rows.select(["id", "copies", "buckets"]).take(linked_idx)
    adjacency = adjacency[np.ix_(linked_idx, linked_idx)]

    buckets, counts = flatten_lists(rows["buckets"])
    is_lower = buckets < bucket
    adjacency &= (
        count_pairwise_overlaps(
            buckets[is_lower], lengths_to_segment_ids(counts)[is_lower], len(rows)
        )
        == 0
    )
    ids = rows["id"].to_numpy()
    link_counts = adjacency @ rows["copies"].to_numpy()
    roots = ids[compute_component_labels(np.argwhere(np.triu(adjacency)), len(ids))]
    return pa.table({"id": ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )
