"""Deduplicate exact substrings across documents using suffix arrays (based on Lee et al., 2022)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hallwatch.llm.arrays import (
    lengths_to_offsets,
    concat_with_offsets,
    pack_byte_windows,
    lengths_to_segment_ids,
    find_runs,
    slice_by_size,
    text_bytes,
)
from hallwatch.llm.passage_shards import (
    BLOCK_BYTES,
    HOT_ANCHOR_THRESHOLD,
    shard_passages,
)
from hallwatch.llm.suffix_array import build_suffix_arrays
from hallwatch.llm.tables import in_steps

MIN_BYTES = 50

_TEXT_KEYS = ["doc_id", "text_key"]
_SORT_BATCH_BYTES = 1 << 20


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    crowd: int = HOT_ANCHOR_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove from each ``text`` every substring of ``min_bytes`` bytes that also occurs under a smaller ``doc_id``.

    Matches are exact, never cross document boundaries, and are evaluated against the original input. Returns every
    input row with three additional columns, which replace any existing columns of the same name:

    - ``removed_spans``: the maximal removed spans, as ``start`` and ``stop`` offsets into the UTF-8 bytes;
    - ``kept_bytes``: the remaining bytes;
    - ``kept_text``: the remaining text, without partial characters left at span boundaries.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and rows with a null
    id are excluded from matching. ``crowd`` (the hot anchor threshold) and ``block_bytes`` control task size and do
    not affect the result.
    """
    if not 16 <= min_bytes <= 4096:
        raise ValueError("min_bytes must be from 16 to 4096.")
    content = F.col("text").cast("binary")
    texts = documents.filter(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= min_bytes)
    ).select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64("text").alias("text_key"),
        content.alias("content"),
    )
    with in_steps(documents.sparkSession) as retain:
        matches = retain(
            _merge_spans(
                _find_repeated_spans(
                    shard_passages(texts, min_bytes, crowd, block_bytes), min_bytes
                )
            )
        )

    docs = documents.drop("removed_spans")
    spans = F.coalesce(matches.spans, F.array()).alias("removed_spans")
    joined = docs.join(
        matches,
        (docs.doc_id == matches.doc_id) & (F.xxhash64(docs.text) == matches.text_key),
        "left",
    )
    return joined.select(docs["*"], spans).withColumns(
        {
            "kept_bytes": F.arrow_udf(_remove_spans_as_bytes, "binary")(
                content, "removed_spans"
            ),
            "kept_text": F.arrow_udf(_remove_spans_as_text, "string")(
                content, "removed_spans"
            ),
        }
    )


def _find_repeated_spans(passages: DataFrame, window_size: int) -> DataFrame:
    """Find the spans of each text that also occur in an earlier document.

    Identical passages are added to their shard's suffix array once, under the smallest ``doc_id``. Copies in other
    documents are marked for removal in full.
    """
    passages = passages.withColumn("passage", F.xxhash64("content"))
    shards = (
        passages.groupBy("shard", "passage", "content")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("shard")
        .agg(
            F.collect_list(F.struct("doc_id", "passage", "content")).alias("passages"),
            F.sum(F.octet_length("content")).alias("size"),
        )
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(batch["size"].to_numpy(), _SORT_BATCH_BYTES):
                yield _search_shards(batch["passages"][chunk], window_size)

    # Shards of similar size need a similar number of suffix-sorting steps, so batch them together.
    first_occurrence_spans = shards.sortWithinPartitions("size").mapInArrow(
        search_batches, "doc_id bigint, passage bigint, offset bigint, length bigint"
    )
    return (
        passages.select(
            *_TEXT_KEYS, "passage", "start", F.octet_length("content").alias("whole")
        )
        .join(first_occurrence_spans, ["doc_id", "passage"], "left")
        .selectExpr(
            *_TEXT_KEYS,
            "start + coalesce(offset, 0) AS start",
            "start + coalesce(offset + length, whole) AS stop"
        )
        .filter("start < stop")
    )


def _search_shards(shards: pa.ListArray, window_size: int) -> pa.RecordBatch:
    """Return the spans that also occur in an earlier document in the same shard, plus one empty span per passage."""
    passages = shards.flatten()
    data, offsets = concat_with_offsets(text_bytes(passages.field("content")))
    byte_to_passage = lengths_to_segment_ids(np.diff(offsets))
    suffixes = build_suffix_arrays(
        data, offsets[lengths_to_offsets(pc.list_value_length(shards).to_numpy())]
    )
    suffixes = suffixes[
        suffixes + window_size <= offsets[byte_to_passage[suffixes] + 1]
    ]

    # Suffixes that start with the same window are adjacent in the suffix array.
    packed_bytes = pack_byte_windows(data)
    run_starts, run_lengths = find_runs(
        *(
            packed_bytes[suffixes + offset]
            for offset in (*range(0, window_size - 8, 8), window_size - 8)
        )
    )
    doc_ids = passages.field("doc_id").to_numpy()[byte_to_passage[suffixes]]
    duplicate_positions = np.sort(
        suffixes[doc_ids > np.minimum.reduceat(doc_ids, run_starts).repeat(run_lengths)]
    )

    run_starts, run_lengths = find_runs(
        duplicate_positions - np.arange(len(duplicate_positions))
    )
    span_starts = np.concatenate([duplicate_positions[run_starts], offsets[:-1]])
    passage_indices = byte_to_passage[span_starts]
    return pa.record_batch(
        {
            "doc_id": passages.field("doc_id").take(passage_indices),
            "passage": passages.field("passage").take(passage_indices),
            "offset": span_starts - offsets[passage_indices],
            "length": np.concatenate(
                [run_lengths + window_size - 1, np.zeros(len(passages), np.int64)]
            ),
        }
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per text."""
    window_spec = Window.partitionBy(*_TEXT_KEYS).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_stop)
        .withColumn("run", F.count_if("after_gap").over(window_spec))
        .groupBy(*_TEXT_KEYS, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy(*_TEXT_KEYS)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _iter_retained_segments(
    contents: pa.Array, spans: pa.Array
) -> Iterator[list[bytes]]:
    for content, removed_spans in zip(text_bytes(contents), spans.to_pylist()):
        offsets = [
            0,
            *(
                offset
                for span in removed_spans
                for offset in (span["start"], span["stop"])
            ),
            len(content),
        ]
        yield [content[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])]


def _remove_spans_as_bytes(contents: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        [b"".join(segments) for segments in _iter_retained_segments(contents, spans)],
        pa.binary(),
    )


def _remove_spans_as_text(contents: pa.Array, spans: pa.Array) -> pa.Array:
    texts = [
        "".join(segment.decode(errors="ignore") for segment in segments)
        for segments in _iter_retained_segments(contents, spans)
    ]
    return pa.array(texts, pa.string())
