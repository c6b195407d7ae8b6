"""Embedding deduplication using random-hyperplane LSH, exact cosine verification and connected components."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallwatch.llm.arrays import flatten_lists
from hallwatch.llm.hyperplanes import Hashing, neighborhoods, scaled
from hallwatch.llm.links import CHUNK_ROWS, SimilarityMeasure
from hallwatch.llm.similarity_classes import similarity_classes
from hallwatch.operators.sampling import SEED

THRESHOLD = 0.95
RECALL = 0.9999

_IS_FINITE_NONZERO = "forall(embedding, x -> abs(x) < double('infinity')) AND exists(embedding, x -> x <> 0)"
_DIGEST = "concat(hex(xxhash64(content)), '-', hex(xxhash64(1, content)))"


def cluster_similar_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    seed: int = SEED,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Cluster rows by linking those whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the smallest id in its connected component) and
    ``kept`` (true for the row with that id). There are no false positives. A pair exactly at the threshold is found
    with probability ``recall`` regardless of table size, closer pairs with higher probability, and identical vectors
    always.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked. Neither are vectors
    of different dimensions. Rows with a null id are dropped. Rows with the same id are deduplicated, keeping the
    vector with the smallest digest.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1.")
    hashing = Hashing.planned(vectors.count(), threshold, recall, seed)
    contents = (
        vectors.filter("vec_id IS NOT NULL")
        .selectExpr(
            "bigint(vec_id) AS id",
            f"if({_IS_FINITE_NONZERO}, embedding, array()) AS content",
        )
        .withColumns(
            {
                "digest": F.expr(f"if(size(content) > 0, {_DIGEST}, NULL)"),
                "size": 4 * F.size("content"),
            }
        )
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sketches = hashing.sign(batch["content"])
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "digest": batch["digest"],
                    "keys": keys,
                    "sketch": sketches,
                }
            )

    clusters = similarity_classes(
        contents,
        contents.mapInArrow(
            compute_signatures,
            "id bigint, digest string, keys array<bigint>, sketch binary",
        ),
        partial(neighborhoods, hashing=hashing, crowd=8 * chunk_rows),
        SimilarityMeasure(
            _cosine_similarity_matrix, threshold, math.cos(math.acos(threshold) / 2)
        ),
        chunk_rows,
    )
    return clusters.selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id = class_id AS kept"
    )


def _cosine_similarity_matrix(contents: pa.ChunkedArray) -> np.ndarray:
    vectors = scaled(flatten_lists(contents)[0].reshape(len(contents), -1))
    dot_products = vectors @ vectors.T
    return dot_products / np.sqrt(
        np.outer(dot_products.diagonal(), dot_products.diagonal())
    )
