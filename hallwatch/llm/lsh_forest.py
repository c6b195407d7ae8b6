"""Candidate generation for similarity joins using a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree indexes a set by a label of ``depth`` MinHash values. Trees are stored as sorted labels, so a trie node is
a run of labels with a common prefix. Starting from a set's leaves, prefixes are shortened one tree at a time until
sufficiently similar sets collide with it at the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallwatch.llm.arrays import (
    lengths_to_offsets,
    hash_spans,
    lengths_to_segment_ids,
    ranges,
    text_bytes,
)
from hallwatch.operators.joins import attach
from hallwatch.operators.sampling import SEED
from hallwatch.runtime import materialize

_SMALL_SET_SIZE = 32


@dataclass(frozen=True)
class LshForest:
    """An LSH forest that finds a pair with Jaccard similarity ``threshold`` with probability at least ``recall``."""

    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32
    depth: int = 8
    seed: int = SEED

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1.")
        if (1 - self.threshold) ** self.trees > 1 - self.recall:
            raise ValueError("This recall needs more trees.")

    def signatures(self, elements: np.ndarray, set_sizes: np.ndarray) -> pa.Array:
        """Compute the MinHash signature of each non-empty set of hashes.

        A signature has one label per tree: the tree index followed by its MinHash values, two bytes each.
        """
        rng = np.random.default_rng(self.seed)
        multipliers = (
            rng.integers(2**32, size=(self.trees, self.depth), dtype=np.uint32) | 1
        )
        elements = (elements >> 32).astype(np.uint32) | 1
        starts = lengths_to_offsets(set_sizes)[:-1]
        labels = np.empty((len(set_sizes), self.trees, 1 + self.depth), ">u2")
        labels[:, :, 0] = np.arange(self.trees)
        for (tree, level), multiplier in np.ndenumerate(multipliers):
            labels[:, tree, 1 + level] = (
                np.minimum.reduceat(elements * multiplier, starts) >> 1
            )
        return pa.array([signature.tobytes() for signature in labels], pa.binary())

    def prefix_lengths(self, similarity: float) -> list[int]:
        """Return per-tree prefix lengths, shortened round-robin until the target recall is met at ``similarity``."""
        lengths, tree = [self.depth] * self.trees, 0
        while math.prod(1 - similarity**length for length in lengths) > 1 - self.recall:
            lengths[tree] -= 1
            tree = (tree + 1) % self.trees
        return lengths

    def weakest_link(self, size: int) -> float:
        """Return the lowest similarity at or above the threshold that a set of ``size`` elements can attain.

        Small sets have only a few possible similarity values, so they reach the target recall with longer prefixes.
        """
        if size > _SMALL_SET_SIZE:
            return self.threshold
        union_sizes = np.arange(size, math.ceil(size / self.threshold) + 1)
        similarities = np.arange(1, size + 1)[:, None] / union_sizes
        return float(similarities[similarities >= self.threshold].min())

    def _stops(self) -> tuple[np.ndarray, np.ndarray]:
        """Return lookup tables of a set's own prefix length and the longest one used by any potential match.

        Both are indexed by ``[size - 1, tree]``. The last row applies to all larger sets.
        """
        sizes = range(1, math.ceil((_SMALL_SET_SIZE + 2) / self.threshold) + 1)
        own_lengths = np.array(
            [self.prefix_lengths(self.weakest_link(size)) for size in sizes]
        )
        candidate_lengths = [
            own_lengths[
                max(int(size * self.threshold) - 1, 0) : math.ceil(
                    size / self.threshold
                )
            ]
            for size in sizes
        ]
        return own_lengths, np.array(
            [lengths.max(axis=0) for lengths in candidate_lengths]
        )

    def ascend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each sorted leaf, yield the nodes on its path to the root where it may collide with a similar set."""
        own_lengths, candidate_lengths = self._stops()
        for batch in batches:
            data = b"".join(text_bytes(batch["label"]))
            labels = np.frombuffer(data, ">u2").reshape(len(batch), 1 + self.depth)
            lcp_with_next = (
                np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1)
                - 1
            )
            # Neighbors outside the batch are unknown, so assume a full-depth longest common prefix (LCP) at both ends.
            padded_lcp = np.pad(lcp_with_next, 1, constant_values=self.depth)
            max_lcp = np.maximum(padded_lcp[:-1], padded_lcp[1:])

            size_and_tree = (
                np.minimum(batch["elements"].to_numpy(), len(own_lengths)) - 1,
                labels[:, 0],
            )
            min_lengths = own_lengths[size_and_tree]
            max_lengths = np.minimum(candidate_lengths[size_and_tree], max_lcp)
            node_counts = np.maximum(max_lengths - min_lengths + 1, 0)
            leaf_indices = lengths_to_segment_ids(node_counts)
            nodes = hash_spans(
                data,
                leaf_indices * labels.strides[0],
                2 * (1 + ranges(min_lengths, node_counts)),
            )
            yield pa.record_batch(
                {"node": nodes.view(np.int64), "id": batch["id"].take(leaf_indices)}
            )


def neighborhoods(sets: DataFrame, forest: LshForest) -> DataFrame:
    """Return the candidate ``buckets`` for each of the ``sets`` (id, elements, signature) that collides with another.

    Similar sets collide in many trees. Nodes with the same minimum member ID are merged into one bucket, so those
    sets only need to be shuffled together once or a few times.
    """
    width = 2 * (1 + forest.depth)
    leaves = sets.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1))).alias("tree")
    ).selectExpr(
        f"substring(signature, tree * {width} + 1, {width}) AS label", "id", "elements"
    )
    # Range partitioning spreads a skewed subtree evenly across tasks.
    sorted_leaves = leaves.repartitionByRange("label", "id").sortWithinPartitions(
        "label"
    )
    node_members = materialize(
        sorted_leaves.mapInArrow(forest.ascend, "node bigint, id bigint")
    )
    nodes = node_members.groupBy("node").agg(
        F.min("id").alias("bucket"), F.count("*").alias("members")
    )
    collisions = attach(node_members, nodes.filter("members > 1"), "node", "inner")
    return collisions.groupBy("id").agg(F.collect_set("bucket").alias("buckets"))
