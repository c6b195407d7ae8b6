"""Candidate generation for a cosine similarity join, using random-hyperplane LSH (Charikar, 2002).

Each vector is hashed into several tables, keyed by a few sign bits each. Instead of the vector, the tables store a
sketch of additional sign bits. The Hamming distance between sketches estimates the angle well enough to prune nearly
all false candidates in a bucket.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallwatch.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    flatten_lists,
    mix64,
    text_bytes,
)
from hallwatch.operators.components import compute_component_labels
from hallwatch.operators.joins import attach, union_all
from hallwatch.runtime import materialize

_BUCKET_ROWS = 256
_SKETCH_BITS = 256
_TABLES_PER_PASS = 32


class Hashing(NamedTuple):
    """LSH parameters: ``tables`` hash tables, each keyed by ``bits`` sign bits.

    ``differences`` is the maximum Hamming distance between the sketches of a candidate pair.
    """

    tables: int
    bits: int
    differences: int
    seed: int

    @classmethod
    def planned(
        cls, num_vectors: int, threshold: float, recall: float, seed: int
    ) -> "Hashing":
        """Choose enough bits to keep buckets small, then a table count and Hamming distance that meet ``recall``."""
        p_flip = math.acos(threshold) / math.pi
        p_miss = 1 - recall
        num_bits = max(4, math.ceil(math.log2(max(num_vectors, 1) / _BUCKET_ROWS)))
        num_tables = math.ceil(
            math.log(0.99 * p_miss) / math.log1p(-((1 - p_flip) ** num_bits))
        )
        pmf = [
            math.comb(_SKETCH_BITS, n) * p_flip**n * (1 - p_flip) ** (_SKETCH_BITS - n)
            for n in range(_SKETCH_BITS)
        ]
        return cls(
            num_tables,
            num_bits,
            int(np.searchsorted(np.cumsum(pmf), 1 - 0.01 * p_miss)),
            seed,
        )

    def sign(self, vectors: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Compute each vector's per-table keys and sketch. Each dimensionality has its own hyperplanes and keys."""
        values, lengths = flatten_lists(vectors)
        starts = lengths_to_offsets(lengths)[:-1]
        keys = np.zeros((len(lengths), self.tables), np.uint64)
        sketches = np.zeros((len(lengths), _SKETCH_BITS // 8), np.uint8)
        for dim in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == dim)
            scaled_vectors = scaled(values[starts[rows, None] + np.arange(dim)])
            rng = np.random.default_rng([self.seed, dim])
            sketches[rows] = np.packbits(
                scaled_vectors @ rng.standard_normal((dim, _SKETCH_BITS)) > 0, axis=1
            )
            for table, salt in enumerate(
                rng.integers(2**64, size=self.tables, dtype=np.uint64)
            ):
                signs = scaled_vectors @ rng.standard_normal((dim, self.bits)) > 0
                keys[rows, table] = mix64(
                    signs @ (1 << np.arange(self.bits, dtype=np.uint64)) + salt
                )
        key_lists = to_list_array(
            keys.view(np.int64).ravel(), np.full(len(lengths), self.tables)
        )
        return key_lists, pa.array(
            [sketch.tobytes() for sketch in sketches], pa.binary()
        )


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two, which is exact, so that squaring cannot overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def neighborhoods(signed: DataFrame, hashing: Hashing, crowd: int) -> DataFrame:
    """Return the comparison ``buckets`` for each row of ``signed`` (id, keys, sketch) that has a candidate match.

    Rows with the same key and similar sketches form a bucket. If a key has more than ``crowd`` rows, they all form
    one bucket. A bucket is identified by its smallest id, so vectors that collide in many tables are usually
    compared only once.
    """

    def cluster_sketches(rows):
        ids = rows["id"].to_numpy()
        words = np.frombuffer(b"".join(text_bytes(rows["sketch"])), np.uint64).reshape(
            len(ids), -1
        )[ids.argsort()]
        hamming_distances = sum(
            np.bitwise_count(word[:, None] ^ word).astype(np.int16) for word in words.T
        )
        edges = np.argwhere(np.triu(hamming_distances <= hashing.differences, 1))
        ids = np.sort(ids)
        members = np.unique(edges)
        return pa.table(
            {
                "id": ids[members],
                "bucket": ids[compute_component_labels(edges, len(ids))[members]],
            }
        )

    def assign_buckets(first_table: int) -> DataFrame:
        exploded = signed.select(
            "id",
            "sketch",
            F.explode(F.slice("keys", first_table + 1, _TABLES_PER_PASS)).alias("key"),
        )
        bucket_sizes = exploded.groupBy("key").agg(
            F.count("*").alias("size"), F.min("id").alias("bucket")
        )
        flagged = attach(
            exploded,
            materialize(bucket_sizes.filter(F.col("size") > crowd).drop("size")),
            "key",
        )
        pruned = (
            flagged.filter("bucket IS NULL")
            .groupBy("key")
            .applyInArrow(cluster_sketches, "id bigint, bucket bigint")
        )
        return materialize(pruned.union(flagged.select("id", "bucket").dropna()))

    assignments = union_all(
        map(assign_buckets, range(0, hashing.tables, _TABLES_PER_PASS))
    )
    return assignments.groupBy("id").agg(F.collect_set("bucket").alias("buckets"))
