"""Read and write web archives: folders on shared storage with WARC files in ``warc`` and a capture index in ``index``."""

import datetime
import itertools
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.llm.arrays import slice_by_size
from hallwatch.llm.capture_index import (
    BLOCK_LINES,
    lookup_captures,
    url_key,
    write_index,
)
from hallwatch.llm.shared_files import range_reader, write_file
from hallwatch.llm.tables import arrow_schema, in_steps
from hallwatch.llm.warc_records import compress_page, decompress_record, scan_file
from hallwatch.operators.joins import attach, union_all
from hallwatch.runtime import materialize, parallelism
from hallwatch.sources.folders import Folder

REVISIT_BYTES = 1000
RECORDS_PER_FILE = 50_000

_LOCATION_TYPE = "struct<name: string, offset: bigint, length: bigint>"
_STORED_RECORD_SCHEMA = f"page_id bigint, url string, record_type string, digest string, size bigint, place {_LOCATION_TYPE}"
_CAPTURE_SCHEMA = (
    f"page_id bigint, size bigint, place {_LOCATION_TYPE}, original {_LOCATION_TYPE}"
)
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary"
)
_BATCH_BYTES = 8 << 20
_RANGE_BYTES = 64 << 10


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime.datetime | None = None,
    revisit_bytes: int = REVISIT_BYTES,
    records_per_file: int = RECORDS_PER_FILE,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write and index one WARC record per row (``page_id``, ``url``, ``html`` as UTF-8) in a new folder.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the largest id is stored as the response and
    the others as revisits. Null html is stored as empty, a null or empty URL becomes ``about:blank``, and characters
    not allowed in a header are percent-encoded. Every row is written, including rows with duplicate ids; a row with
    a null id is always a response. The index only references files written by successful tasks.
    """
    date = f"{(captured_at or datetime.datetime.now()).astimezone(datetime.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    schema = arrow_schema(_STORED_RECORD_SCHEMA)
    warc_dir = _get_warc_dir(pages.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(_iter_row_batches(batches))
        for first_row in rows:
            metadata = []
            file_rows = itertools.chain(
                [first_row], itertools.islice(rows, records_per_file - 1)
            )
            name = write_file(
                warc_dir, ".warc.gz", _iter_gzip_members(file_rows, date, metadata)
            )
            yield pa.RecordBatch.from_pylist(
                [{**row, "place": (name, *row["place"])} for row in metadata], schema
            )

    with in_steps(pages.sparkSession):
        _index_records(
            _with_originals(pages, revisit_bytes).mapInArrow(
                write_files, _STORED_RECORD_SCHEMA
            ),
            folder,
            block_lines,
        )


def index_archive(
    spark: SparkSession, folder: str, block_lines: int = BLOCK_LINES
) -> None:
    """Index the responses and revisits in crawler-written ``warc/*.warc.gz`` files. A corrupt file fails the job."""
    schema = arrow_schema(_STORED_RECORD_SCHEMA)
    warc_dir = _get_warc_dir(spark, folder)

    def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with range_reader(warc_dir) as read_range:
            metadata = (
                {
                    **record._asdict(),
                    "payload": None,
                    "size": len(record.payload),
                    "place": (name, offset, length),
                }
                for batch in batches
                for name in batch["name"].to_pylist()
                for offset, length, record in scan_file(partial(read_range, name))
                if record.record_type in ("response", "revisit")
            )
            while chunk := list(itertools.islice(metadata, RECORDS_PER_FILE)):
                yield pa.RecordBatch.from_pylist(chunk, schema)

    warc_files = spark.read.format("binaryFile").load(
        warc_dir, pathGlobFilter="*.warc.gz"
    )
    file_names = warc_files.selectExpr("substring_index(path, '/', -1) AS name")
    with in_steps(spark):
        _index_records(
            file_names.mapInArrow(scan_files, _STORED_RECORD_SCHEMA),
            folder,
            block_lines,
        )


def find_captures(urls: DataFrame, folder: str, prefix: bool = False) -> DataFrame:
    """Look up the captures of each canonicalized ``url``, using a prefix match if ``prefix`` is set."""
    return lookup_captures(
        urls.select(url_key("url").alias("key")),
        f"{folder}/index",
        _CAPTURE_SCHEMA,
        prefix,
    )


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the records of ``captures`` by their byte ranges.

    Returns each record's ``page_id``, ``url``, ``record_type``, ``refers_to`` id and full raw ``payload``. A revisit
    gets its payload from the original response, or null if that response is missing from the archive.
    """
    schema = arrow_schema(_RECORD_SCHEMA)
    warc_dir = _get_warc_dir(captures.sparkSession, folder)

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with range_reader(warc_dir) as read_range, range_reader(
            warc_dir
        ) as read_original:

            def load_record(location: dict, original: dict | None) -> dict:
                record = decompress_record(read_range(**location))._asdict()
                if record["record_type"] == "revisit":
                    record["payload"] = (
                        original
                        and decompress_record(read_original(**original)).payload
                    )
                return record

            for rows in _iter_row_batches(batches):
                yield pa.RecordBatch.from_pylist(
                    [load_record(row["place"], row["original"]) for row in rows], schema
                )

    # Set the partition count explicitly because capture rows are tiny compared with the records they point to.
    num_partitions = parallelism(captures.sparkSession)
    offset_bucket = F.expr(f"place.offset DIV {_RANGE_BYTES}")
    partitioned = captures.select("size", "place", "original").repartition(
        num_partitions, "place.name", offset_bucket
    )
    return partitioned.sortWithinPartitions("place").mapInArrow(
        fetch_records, _RECORD_SCHEMA
    )


def _get_warc_dir(spark: SparkSession, folder: str) -> str:
    return Folder(spark, f"{folder}/warc").qualified()


def _with_originals(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Return payloads with their digest and, for duplicates, the id and URL of the response that stores them."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
        F.octet_length(payload).alias("size"),
    )
    originals = (
        rows.filter(F.col("size") >= revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min("page_id").alias("first"),
            F.max(F.struct("page_id", "url")).alias("last"),
        )
        .filter("first < last.page_id")
        .selectExpr("digest", "last.page_id AS refers_to", "last.url AS refers_to_url")
    )
    record_type = F.expr("if(page_id < refers_to, 'revisit', 'response')")
    return attach(rows, materialize(originals), "digest").withColumn(
        "record_type", record_type
    )


def _index_records(metadata: DataFrame, folder: str, block_lines: int) -> None:
    """Write the capture index. Revisits include their response's location and size to avoid a second lookup."""
    metadata = materialize(metadata)
    responses, revisits = (
        metadata.filter(F.col("record_type") == kind)
        for kind in ("response", "revisit")
    )
    originals = responses.groupBy("digest").agg(
        F.min("place").alias("original"), F.max("size").alias("full_size")
    )
    captures = union_all([responses, attach(revisits, originals, "digest")]).select(
        url_key("url").alias("key"),
        "page_id",
        F.coalesce("full_size", "size").alias("size"),
        "place",
        "original",
    )
    write_index(materialize(captures), f"{folder}/index", block_lines)


def _iter_row_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    for batch in batches:
        for row_slice in slice_by_size(batch["size"].to_numpy(), _BATCH_BYTES):
            yield batch[row_slice].to_pylist()


def _iter_gzip_members(
    pages: Iterator[dict], date: str, metadata: list[dict]
) -> Iterator[bytes]:
    """Yield each page's compressed record, appending its byte range and non-payload fields to ``metadata``."""
    offset = 0
    for page in pages:
        member = compress_page(page, date)
        metadata.append({**page, "payload": None, "place": (offset, len(member))})
        offset += len(member)
        yield member
