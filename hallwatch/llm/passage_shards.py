"""Partition a corpus into bounded shards so that identical substrings of a given length land in the same shard.

Each window of that length selects an anchor, a shorter substring, based only on its content. Windows whose anchor
appears in no other document cannot be duplicates. The rest are routed to a shard keyed by the first corpus region
containing their anchor. Adjacent windows of a duplicated passage map to the same region, so they are shuffled as one
record. Hashes are used only for routing: collisions affect performance but not results.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallwatch.llm.arrays import (
    concat_with_offsets,
    pack_byte_windows,
    lengths_to_segment_ids,
    ranges,
    find_runs,
    mix64,
    text_bytes,
)
from hallwatch.llm.key_totals import REQUEST_SCHEMA, KeyTotals
from hallwatch.runtime import materialize

BLOCK_BYTES = 4 << 20
HOT_ANCHOR_THRESHOLD = 64

_PASSAGE_SCHEMA = (
    "doc_id bigint, text_key bigint, start bigint, content binary, shard bigint"
)
_CROWDED, _UNIQUE = -1, -2
_BATCH_WINDOWS = 1 << 15
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)


class _RoutingSettings(NamedTuple):
    window: int
    anchor: int
    region: int
    crowd: float
    block_bytes: int


def shard_passages(
    texts: DataFrame,
    window_size: int,
    crowd: int = HOT_ANCHOR_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return candidate duplicate passages from ``texts`` (doc_id, text_key, content), with ``start`` and ``shard``.

    A hot anchor, one occurring more than ``crowd`` times, would make its shard grow with the corpus. To avoid this
    skew, its windows are rerouted with the full window as the anchor and in short passages, so that each shard holds
    only a few distinct ones.
    """
    anchor_routing = _RoutingSettings(
        window_size, window_size - (window_size - 3) // 2 + 1, 1024, crowd, block_bytes
    )
    window_routing = _RoutingSettings(
        window_size, window_size, 64, math.inf, block_bytes // 8
    )
    # Split long texts into overlapping chunks to keep block sizes bounded.
    chunk_bytes = block_bytes // 8
    chunk_starts = F.expr(
        f"explode(sequence(0L, octet_length(content) - {window_size}, {chunk_bytes}))"
    )
    chunk = F.expr(
        f"substring(content, int(start) + 1, {chunk_bytes + window_size - 1})"
    )
    passages = _route_passages(
        texts.withColumn("start", chunk_starts).withColumn("content", chunk),
        anchor_routing,
    )
    is_hot = F.col("shard") == _CROWDED
    return passages.filter(~is_hot).unionByName(
        _route_passages(passages.filter(is_hot).drop("shard"), window_routing)
    )


def _route_passages(texts: DataFrame, routing: _RoutingSettings) -> DataFrame:
    total_bytes = texts.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    anchor_totals = KeyTotals(
        total_bytes // routing.block_bytes + 1, (np.add, np.add, np.minimum)
    )

    def group_by_block():
        return texts.withColumn(
            "block", F.expr(f"pmod(xxhash64(doc_id, start), {anchor_totals.senders})")
        ).groupBy("block")

    def count_anchors(key, rows):
        block_id = key[0].as_py()
        return anchor_totals.request(
            block_id, *_Block(rows, routing).anchor_counts(block_id)
        )

    def extract_passages(rows, replies):
        return _Block(rows, routing).passages(*anchor_totals.totals(replies))

    replies = anchor_totals.replies(
        group_by_block().applyInArrow(count_anchors, REQUEST_SCHEMA)
    )
    return materialize(
        group_by_block()
        .cogroup(replies.groupBy("sender"))
        .applyInArrow(extract_passages, _PASSAGE_SCHEMA)
    )


class _Block:
    """The texts of one block, represented as runs of consecutive windows that share an anchor."""

    def __init__(self, rows: pa.Table, routing: _RoutingSettings):
        self.routing = routing
        self.rows = rows.sort_by(
            [(name, "ascending") for name in ("doc_id", "text_key", "start")]
        )
        self.data, self.bounds = concat_with_offsets(text_bytes(self.rows["content"]))
        anchor_positions = _find_anchor_positions(
            self.data, routing.window - routing.anchor + 1
        )
        tail_lengths = np.full(len(rows), routing.window - 1)
        anchor_positions[ranges(self.bounds[1:] - tail_lengths, tail_lengths)] = -1
        starts, lengths = find_runs(anchor_positions)
        in_bounds = anchor_positions[starts] >= 0
        self.starts = starts[in_bounds]
        self.lengths = lengths[in_bounds]
        self.row = lengths_to_segment_ids(
            np.diff(self.starts.searchsorted(self.bounds))
        )
        hashes = _hash_strings(
            self.data, anchor_positions[self.starts].astype(np.int64), routing.anchor
        )
        self.by_hash = hashes.argsort()
        self.firsts, self.occurrences = find_runs(hashes[self.by_hash])
        self.keys = hashes[self.by_hash[self.firsts]]

    def anchor_counts(self, block_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct anchors with their document count (capped at 2), occurrence count and first region."""
        first_run, last_run = (
            reducer.reduceat(self.by_hash, self.firsts)
            for reducer in (np.minimum, np.maximum)
        )
        doc_ids = self.rows["doc_id"].to_numpy()
        doc_counts = 1 + (doc_ids[self.row[first_run]] != doc_ids[self.row[last_run]])
        first_regions = block_id << 32 | self.starts[first_run] // self.routing.region
        return self.keys, np.stack([doc_counts, self.occurrences, first_regions])

    def passages(
        self, doc_counts: np.ndarray, occurrences: np.ndarray, first_regions: np.ndarray
    ) -> pa.Table:
        """Merge runs of windows into passages using the corpus-wide totals for their anchors."""
        anchor_shards = np.select(
            [doc_counts < 2, occurrences > self.routing.crowd],
            [_UNIQUE, _CROWDED],
            first_regions,
        )
        shard_ids = np.empty_like(self.starts)
        shard_ids[self.by_hash] = anchor_shards.repeat(self.occurrences)
        first_runs, run_counts = find_runs(shard_ids, self.row)
        # Repetitive text can map to the same region indefinitely, so split it into region-sized chunks.
        chunk_ids = (
            self.starts - self.starts[first_runs].repeat(run_counts)
        ) // self.routing.region
        first_runs, run_counts = find_runs(shard_ids, self.row, chunk_ids)
        is_shared = shard_ids[first_runs] != _UNIQUE
        first_runs, last_runs = (
            first_runs[is_shared],
            (first_runs + run_counts - 1)[is_shared],
        )
        starts = self.starts[first_runs]
        stops = (
            self.starts[last_runs] + self.lengths[last_runs] + self.routing.window - 1
        )
        row_indices = self.row[first_runs]
        contents = [
            self.data[start:stop]
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        return pa.table(
            {
                "doc_id": self.rows["doc_id"].take(row_indices),
                "text_key": self.rows["text_key"].take(row_indices),
                "start": self.rows["start"].to_numpy()[row_indices]
                + starts
                - self.bounds[row_indices],
                "content": pa.array(contents, pa.binary()),
                "shard": shard_ids[first_runs],
            }
        )


def _find_anchor_positions(data: bytes, num_candidates: int) -> np.ndarray:
    """Return the position in ``data`` of each window's anchor, which starts in its first ``num_candidates`` bytes.

    The anchor offset is that of the lowest-hashing 4-gram among the window's first ``2 * num_candidates``, modulo
    ``num_candidates``. This changes less often than a plain minimizer (Groot Koerkamp and Pibiri, 2024).
    """
    positions = np.arange(len(data), dtype=np.int32)
    if num_candidates == 1:
        return positions
    num_grams = 2 * num_candidates
    grams = pack_byte_windows(data + bytes(num_grams), 4)
    indices = np.arange(_BATCH_WINDOWS + num_grams, dtype=np.uint32)
    for start in range(0, len(data), _BATCH_WINDOWS):
        count = min(_BATCH_WINDOWS, len(data) - start)
        minima = (
            grams[start : start + count + num_grams - 1] * _GOLDEN_RATIO_32 & 0xFFFF0000
            | indices[: count + num_grams - 1]
        )
        covered = 1
        while step := min(covered, num_grams - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step
        offsets = ((minima & 0xFFFF) - indices[:count]).view(np.int32)
        positions[start : start + count] += offsets - (
            offsets >= num_candidates
        ) * np.int32(num_candidates)
    return positions


def _hash_strings(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    packed_bytes = pack_byte_windows(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = mix64(hashes + packed_bytes[starts + offset])
    return hashes
