"""A two-level index from URLs to web archive captures.

Captures are sorted by URL key and written to shard files. Each shard is a sequence of independently compressed blocks
of lines, followed by a sparse block index with each block's key range, offset and length. A lookup uses binary search
to find the matching shards and then the matching blocks, and reads only those byte ranges.
"""

import gzip
import itertools
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallwatch.llm.shared_files import range_reader, write_file
from hallwatch.llm.tables import arrow_schema
from hallwatch.runtime import parallelism
from hallwatch.sources.folders import Folder

BLOCK_LINES = 1000

_SHARD_SCHEMA = "first string, last string, shard string, offset bigint, length bigint"
_MAX_SHARD_LIST_BYTES = 64 << 20


def url_key(url: Column | str) -> Column:
    """Normalize a URL to a SURT-style key, such as ``com,example)/a?x=1&y=2``.

    The host is reversed so that sites sort together with their subdomains. Case, scheme, credentials, a leading
    ``www``, default ports, the fragment and query parameter order are ignored. Null is treated as an empty URL.
    """
    normalized = F.lower(F.trim(F.coalesce(url, F.lit(""))))
    pattern = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)\.?(?::(?:80|443)|(:\d+))?(?=[/?#]|$)"
    pattern += r"/?([^?#]*)\??([^#]*)"
    host, port, path, query = (
        F.regexp_extract(normalized, pattern, group) for group in range(1, 5)
    )
    sorted_query = F.array_join(
        F.sort_array(F.array_remove(F.split(query, "&"), "")), "&"
    )
    location = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","), port, F.lit(")/"), path
    )
    key = F.concat_ws("?", location, F.nullif(sorted_query, F.lit("")))
    return F.regexp_replace(key, r"[\x00-\x20]", "%20")


def write_index(
    captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> None:
    """Index ``captures`` by the ``key`` column. Each line holds the key, a space and the other columns as JSON.

    Shards are range-partitioned by line rather than by key, so a URL with very many captures spans several shards.
    The shard manifest is written last, and the write fails if the folder already has one.
    """
    schema, folder = (
        arrow_schema(_SHARD_SCHEMA),
        Folder(captures.sparkSession, folder).qualified(),
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in batch["line"].to_pylist())
        blocks = iter(lambda: list(itertools.islice(lines, block_lines)), [])
        if first_block := next(blocks, None):
            metadata = {}
            name = write_file(
                folder,
                ".cdx.gz",
                _serialize_shard(itertools.chain([first_block], blocks), metadata),
            )
            yield pa.RecordBatch.from_pylist([{**metadata, "shard": name}], schema)

    fields = F.to_json(F.struct(*(name for name in captures.columns if name != "key")))
    lines = captures.select(F.concat_ws(" ", "key", fields).alias("line"))
    manifest = (
        lines.repartitionByRange("line")
        .sortWithinPartitions("line")
        .mapInArrow(write_shard, _SHARD_SCHEMA)
    )
    manifest.write.parquet(f"{folder}/shards")


def _serialize_shard(blocks: Iterator[list[str]], metadata: dict) -> Iterator[bytes]:
    """Yield the compressed blocks, followed by the block index.

    Updates ``metadata`` in place with the shard's key range and the block index's offset and length.
    """
    block_index, offset = [], 0
    for lines in blocks:
        block = gzip.compress(
            "".join(f"{line}\n" for line in lines).encode(), 6, mtime=0
        )
        block_index.append(
            (_parse_key(lines[0]), _parse_key(lines[-1]), offset, len(block))
        )
        offset += len(block)
        yield block
    compressed_index = gzip.compress(json.dumps(block_index).encode(), mtime=0)
    metadata.update(
        first=block_index[0][0],
        last=block_index[-1][1],
        offset=offset,
        length=len(compressed_index),
    )
    yield compressed_index


def lookup_captures(
    keys: DataFrame, folder: str, schema: str, prefix: bool = False
) -> DataFrame:
    """Return the captures for each distinct ``key`` in ``keys``, with ``key`` and the columns of ``schema``.

    If ``prefix`` is set, keys are matched as prefixes: ``com,example`` matches a site and its subdomains. A capture
    is then returned once per matching prefix.
    """
    spark, folder = keys.sparkSession, Folder(keys.sparkSession, folder).qualified()
    manifest = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    if (
        manifest.agg(
            F.expr("coalesce(sum(octet_length(first || last) + 100), 0)")
        ).first()[0]
        > _MAX_SHARD_LIST_BYTES
    ):
        raise ValueError(
            "The index has too many shards to list. Write it with fewer shuffle partitions."
        )
    shards = spark.sparkContext.broadcast(sorted(map(tuple, manifest.collect())))
    end_suffix = chr(0x10FFFF) if prefix else ""

    def find_shard_ids(key_batch: pa.Array) -> pa.Array:
        ids = [
            list(_find_overlapping_entries(shards.value, key, key + end_suffix))
            for key in key_batch.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_key_pairs = (
            pair for batch in batches for pair in zip(*batch.to_pydict().values())
        )
        with range_reader(folder) as read:
            for shard_id, pairs in itertools.groupby(
                shard_key_pairs, lambda pair: pair[0]
            ):
                lines = _search_shard(
                    read, shards.value[shard_id], (key for _, key in pairs), end_suffix
                )
                while chunk := list(itertools.islice(lines, 10_000)):
                    yield pa.record_batch({"line": chunk})

    shard_keys = (
        keys.filter("key IS NOT NULL")
        .select(
            F.explode(F.arrow_udf(find_shard_ids, "array<int>")("key")).alias("shard"),
            "key",
        )
        .distinct()
    )
    sorted_keys = shard_keys.repartitionByRange(
        parallelism(spark), "shard", "key"
    ).sortWithinPartitions("shard", "key")
    parts = F.split("line", " ", 2)
    fields = parts[0].alias("key"), F.from_json(parts[1], schema).alias("capture")
    return (
        sorted_keys.mapInArrow(search_partition, "line string")
        .select(*fields)
        .select("key", "capture.*")
    )


def _search_shard(
    read, shard: tuple, keys: Iterator[str], end_suffix: str
) -> Iterator[str]:
    """Yield the lines matching ``keys``, which must be in ascending order. Keys in the same block share one read."""
    _, _, name, *index_byte_range = shard
    block_index = json.loads(gzip.decompress(read(name, *index_byte_range)))
    cached_id, lines = None, []
    for key in keys:
        for block_id in _find_overlapping_entries(block_index, key, key + end_suffix):
            if block_id != cached_id:
                cached_id = block_id
                lines = (
                    gzip.decompress(read(name, *block_index[block_id][2:]))
                    .decode()
                    .split("\n")[:-1]
                )
            yield from lines[
                bisect_left(lines, key, key=_parse_key) : bisect_right(
                    lines, key + end_suffix, key=_parse_key
                )
            ]


def _find_overlapping_entries(
    entries: Sequence[Sequence], low: str, high: str
) -> range:
    """Return the indices of the sorted ``(first_key, last_key, ...)`` entries that overlap ``[low, high]``."""
    start = bisect_left(entries, low, key=lambda entry: entry[1])
    return range(start, bisect_right(entries, high, key=lambda entry: entry[0]))


def _parse_key(line: str) -> str:
    return line[: line.index(" ")]
