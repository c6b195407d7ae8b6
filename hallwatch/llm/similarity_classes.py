"""Shared similarity join steps: deduplicate, fetch candidate contents, verify matches and find connected components."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallwatch.llm.bloom_filter import BloomFilter
from hallwatch.llm.links import SimilarityMeasure, verify_buckets
from hallwatch.llm.tables import in_steps
from hallwatch.operators.components import connected_components
from hallwatch.operators.joins import attach
from hallwatch.runtime import materialize, materialize_with_count


def similarity_classes(
    contents: DataFrame,
    signatures: DataFrame,
    find_candidates: Callable[[DataFrame], DataFrame],
    measure: SimilarityMeasure,
    chunk_rows: int,
) -> DataFrame:
    """Return each ``id`` with its ``n_links`` and ``class_id``, the smallest id in its connected component.

    ``contents`` has columns ``id, digest, content, size``, and ``signatures`` has ``id, digest`` plus signature
    columns. Rows with equal digests are linked, and a null digest matches nothing. ``find_candidates`` takes the
    signatures of the distinct contents and returns the ``buckets`` of each candidate ``id``.
    """
    signature_cols = signatures.drop("id", "digest").columns
    first_per_id = (
        signatures.groupBy("id")
        .agg(F.min(F.struct("digest", *signature_cols)).alias("first"))
        .select("id", "first.*")
    )
    with in_steps(contents.sparkSession) as retain:
        members = materialize(first_per_id)
        representatives = materialize(
            members.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min("id").alias("id"),
                F.count("*").alias("copies"),
                *(F.first(c).alias(c) for c in signature_cols)
            )
        )
        candidates = find_candidates(representatives).join(
            representatives.select("id", "digest", "copies"), "id"
        )
        matches = verify_buckets(
            materialize(_with_contents(candidates, contents)), measure, chunk_rows
        )
        return retain(_assign_classes(members, representatives, matches))


def _with_contents(candidates: DataFrame, contents: DataFrame) -> DataFrame:
    """Join candidates to their contents. Most rows are not candidates, so a Bloom filter avoids shuffling them."""
    candidates, count = materialize_with_count(candidates)
    filtered_contents = contents.filter(
        BloomFilter(candidates, F.xxhash64("id"), count).may_hold(F.xxhash64("id"))
    )
    return filtered_contents.join(candidates, ["id", "digest"]).dropDuplicates(
        ["id", "digest"]
    )


def _assign_classes(
    members: DataFrame, representatives: DataFrame, matches: DataFrame
) -> DataFrame:
    link_counts = matches.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(matches.selectExpr("id AS a", "root AS b"))
    classes = (
        representatives.select("id", "digest", "copies")
        .join(link_counts, "id", "left")
        .join(components, "id", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, id) AS class_id",
        )
        .filter("n_links > 0")
    )
    return attach(members.select("id", "digest"), classes, "digest").selectExpr(
        "id", "coalesce(n_links, 0) AS n_links", "coalesce(class_id, id) AS class_id"
    )
