"""Near-duplicate text detection using a self-join on the Jaccard similarity of word shingles."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallwatch.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    find_runs,
    slice_texts,
)
from hallwatch.llm.links import CHUNK_ROWS, SimilarityMeasure, count_pairwise_overlaps
from hallwatch.llm.lsh_forest import LshForest, neighborhoods
from hallwatch.llm.similarity_classes import similarity_classes
from hallwatch.llm.words import split_words, window_hashes

SHINGLE_WORDS = 5

# Small enough for the shingles to stay in the CPU cache while every hash function is applied to them.
_SIGNATURE_BATCH_BYTES = 1 << 19


def cluster_similar_documents(
    documents: DataFrame,
    forest: LshForest = LshForest(),
    shingle_size: int = SHINGLE_WORDS,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Cluster rows by linking those whose ``text`` shingles have a Jaccard similarity of at least ``forest.threshold``.

    Returns one row per ``doc_id`` with ``class_id`` (the smallest id in its connected component), ``n_links`` and
    ``kept`` (true for the row with that id). Every link is verified against the full shingle sets. A pair exactly at
    the threshold is found with the forest's recall, closer pairs with higher probability, and identical texts always.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_size`` words
    is a single shingle, so null, empty and blank texts form one cluster. Rows with a null id are dropped. Rows with
    the same id are deduplicated, keeping the text with the smallest digest.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint").alias("id"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text.alias("content"),
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["content"], _SIGNATURE_BATCH_BYTES):
                hashes, counts = hash_shingles(
                    batch["content"][row_slice], shingle_size
                )
                rows = (
                    batch[row_slice]
                    .drop_columns("content")
                    .append_column("elements", _count_distinct_shingles(hashes, counts))
                )
                yield rows.append_column("signature", forest.signatures(hashes, counts))

    def compute_jaccard_matrix(contents: pa.ChunkedArray) -> np.ndarray:
        hashes, counts = hash_shingles(contents, shingle_size)
        overlaps = count_pairwise_overlaps(
            hashes, lengths_to_segment_ids(counts), len(counts)
        )
        return overlaps / (
            overlaps.diagonal()[:, None] + overlaps.diagonal() - overlaps
        )

    clusters = similarity_classes(
        texts.withColumn("size", F.octet_length("content")),
        texts.mapInArrow(
            compute_signatures,
            "id bigint, digest binary, elements bigint, signature binary",
        ),
        partial(neighborhoods, forest=forest),
        SimilarityMeasure(
            compute_jaccard_matrix, forest.threshold, (1 + forest.threshold) / 2
        ),
        chunk_rows,
    )
    return clusters.selectExpr(
        "id AS doc_id", "class_id", "n_links", "id = class_id AS kept"
    )


def hash_shingles(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened shingle hashes, including duplicates, and each text's shingle count (at least one)."""
    hashes, counts = split_words(texts)
    padded = np.insert(hashes, counts.cumsum().repeat(np.maximum(width - counts, 0)), 0)
    counts = np.maximum(counts, width)
    return (
        window_hashes(padded, width)[
            ranges(lengths_to_offsets(counts)[:-1], counts - width + 1)
        ],
        counts - width + 1,
    )


def _count_distinct_shingles(hashes: np.ndarray, counts: np.ndarray) -> pa.Array:
    hash_bits = 64 - len(counts).bit_length()
    keys = np.sort(
        lengths_to_segment_ids(counts).view(np.uint64) << hash_bits
        | hashes >> 64 - hash_bits
    )
    return pa.array(np.bincount((keys[find_runs(keys)[0]] >> hash_bits).view(np.int64)))
