"""Corpus-wide aggregation of high-cardinality keys (nearly one per word) for blocks of documents.

This is equivalent to a group-by followed by a join back to the input. With one row per key, the shuffles would be
many times larger than the corpus. Instead, each block pre-aggregates its keys and sends them as compressed arrays,
one row per key range. Replies contain only the totals, in key order.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from hallwatch.llm.arrays import lengths_to_segment_ids, find_runs

REQUEST_SCHEMA = "sender bigint, receiver bigint, packed binary"
REPLY_SCHEMA = f"{REQUEST_SCHEMA}, counted_keys bigint"


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers, grouping bytes by significance so that small values compress well."""
    byte_planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack`` into a flat int64 array."""
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(np.int64)
        .ravel()
    )


@dataclass(frozen=True)
class KeyTotals:
    """Aggregates values by key across about ``senders`` blocks, using one ``combine`` function per metric.

    Each receiver aggregates a key range from at most about ``fan_in`` senders, so its input is about the size of one
    sender's. With more senders, receivers forward their partial aggregates to the next level of an aggregation tree.
    This bounds group size regardless of corpus size or key skew, and keeps arrays long enough to compress well.
    """

    senders: int
    combine: tuple[np.ufunc, ...]
    fan_in: int = 512
    key_ranges: int = 1

    def request(self, sender: int, keys: np.ndarray, values: np.ndarray) -> pa.Table:
        """Build the ``REQUEST_SCHEMA`` rows for a block.

        ``keys`` must be distinct hashes in ascending order, and ``values`` must have one row per metric.
        """
        next_level = self._receivers()
        range_ids = ((keys >> 32) * np.uint64(next_level.key_ranges) >> 32).view(
            np.int64
        )
        starts, lengths = find_runs(range_ids)
        deltas = np.diff(keys, prepend=np.uint64(0))
        deltas[starts] = keys[starts]
        matrix = np.vstack([deltas.view(np.int64), values])
        packed = [
            pack(matrix[:, start:stop]) for start, stop in zip(starts, starts + lengths)
        ]
        return pa.table(
            {
                "sender": np.full(len(starts), sender),
                "receiver": range_ids[starts] * next_level.senders
                + sender % next_level.senders,
                "packed": pa.array(packed, pa.binary()),
            }
        )

    def replies(self, requests: DataFrame) -> DataFrame:
        """Aggregate the requests and return one ``REPLY_SCHEMA`` row for each.

        ``counted_keys`` sums to the number of distinct keys whose first metric has a nonzero total.
        """
        next_level = self._receivers()
        by_receiver = requests.groupBy("receiver")
        if next_level.senders == 1:
            return by_receiver.applyInArrow(
                lambda rows: self._reply(rows), REPLY_SCHEMA
            )

        def forward_subtotals(group_key, rows):
            keys, subtotals, _ = self._merge(rows)
            return next_level.request(group_key[0].as_py(), keys, subtotals)

        parent_replies = next_level.replies(
            by_receiver.applyInArrow(forward_subtotals, REQUEST_SCHEMA)
        ).groupBy("sender")
        return by_receiver.cogroup(parent_replies).applyInArrow(
            lambda rows, replies: self._reply(rows, replies), REPLY_SCHEMA
        )

    def totals(self, replies: pa.Table) -> np.ndarray:
        """Decode one sender's replies into totals with the same shape as the values it sent."""
        num_metrics = len(self.combine)
        parts = [
            unpack(packed).reshape(num_metrics, -1)
            for packed in replies.sort_by("receiver")["packed"].to_pylist()
        ]
        return np.hstack([np.empty((num_metrics, 0), np.int64), *parts])

    def _receivers(self) -> "KeyTotals":
        num_senders = max(self.senders, 1)
        num_ranges = self.key_ranges * min(num_senders, self.fan_in)
        return replace(
            self, senders=math.ceil(num_senders / self.fan_in), key_ranges=num_ranges
        )

    def _merge(
        self, requests: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return the distinct keys, their aggregated values, and each request's indices into those keys."""
        parts = [
            unpack(packed).reshape(len(self.combine) + 1, -1)
            for packed in requests["packed"].to_pylist()
        ]
        keys = np.concatenate([part[0].view(np.uint64).cumsum() for part in parts])
        order = keys.argsort()
        starts, lengths = find_runs(keys[order])
        values = np.hstack([part[1:] for part in parts])
        totals = np.stack(
            [
                ufunc.reduceat(metric[order], starts)
                for ufunc, metric in zip(self.combine, values)
            ]
        )
        key_indices = np.empty_like(order)
        key_indices[order] = lengths_to_segment_ids(lengths)
        return (
            keys[order[starts]],
            totals,
            np.split(key_indices, np.cumsum([part.shape[1] for part in parts])[:-1]),
        )

    def _reply(
        self, requests: pa.Table, parent_replies: pa.Table | None = None
    ) -> pa.Table:
        _, totals, key_indices = self._merge(requests)
        key_counts = np.zeros(len(key_indices), np.int64)
        if parent_replies is None:
            key_counts[0] = np.count_nonzero(totals[0])
        else:
            totals, key_counts[0] = (
                self.totals(parent_replies),
                pc.sum(parent_replies["counted_keys"]).as_py(),
            )
        # Assign the count to the lowest sender ID so that task retries are deterministic regardless of input order.
        replies = requests.select(["sender", "receiver"])
        replies = replies.append_column(
            "packed",
            pa.array([pack(totals[:, idx]) for idx in key_indices], pa.binary()),
        )
        return replies.sort_by("sender").append_column(
            "counted_keys", pa.array(key_counts)
        )
