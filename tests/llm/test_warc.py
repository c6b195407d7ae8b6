"""Test the WARC file format, write/read round trip and capture index. URLs and credentials are synthetic."""

import base64
import datetime
import gzip
import hashlib
import random

import pyarrow.parquet as pq
import pytest

from hallwatch.llm import queries, queries_sql
from hallwatch.llm.capture_index import lookup_captures, url_key, write_index
from hallwatch.llm.shared_files import write_file
from hallwatch.llm.warc import find_captures, index_archive, read_records, write_archive
from hallwatch.llm.warc_records import scan_file
from tests.llm.support import generate_text
from tests.support import assert_matches_sql, table, collect_sorted_tuples

SCHEMA = "page_id bigint, url string, html string"
PAGES = [
    (1, "http://www.example.com/a", "é" * 500),
    (2, "https://example.com/a#top", "é" * 500),
    (3, "http://blog.example.com/", "é" * 500),
    (4, "http://example.org/x y\r\nWARC-Type: revisit", "x" * 999),
    (5, "http://example.org/é", "x" * 999),
    (6, None, None),
    (7, "", ""),
    (8, "not a url", "\r\n\r\nWARC/1.1\r\n\r\n\0"),
    (9, "http://example.net/long", generate_text(300_000, 1)),
]


def read_sequentially(path):
    with gzip.open(path) as stream:
        while version := stream.readline():
            assert version == b"WARC/1.1\r\n"
            headers = dict(
                line.decode().rstrip().split(": ", 1)
                for line in iter(stream.readline, b"\r\n")
            )
            yield headers, stream.read(int(headers["Content-Length"]))
            assert stream.read(4) == b"\r\n\r\n"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    pages_df = (
        table(spark, SCHEMA, PAGES)
        .selectExpr("*", "0 AS digest", "0 AS size", "0 AS key")
        .coalesce(2)
    )
    captured_at = datetime.datetime(2026, 1, 2, tzinfo=datetime.timezone.utc)
    write_archive(
        pages_df, f"file:{archive_dir}", captured_at, records_per_file=2, block_lines=2
    )
    return archive_dir


def test_writes_standard_warc_files(archive):
    stored_records = (
        record for path in archive.glob("warc/*") for record in read_sequentially(path)
    )
    records = {
        int(headers["Page-ID"]): (headers, block) for headers, block in stored_records
    }
    assert len({headers["WARC-Record-ID"] for headers, _ in records.values()}) == len(
        PAGES
    )
    for page_id, _, html in PAGES:
        (headers, block), payload = records[page_id], (html or "").encode()
        assert headers["WARC-Date"] == "2026-01-02T00:00:00Z"
        assert (
            headers["WARC-Payload-Digest"]
            == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        assert headers["WARC-Type"] == ("revisit" if page_id < 3 else "response")
        assert block.partition(b"\r\n\r\n")[2] == (b"" if page_id < 3 else payload)
    assert records[1][0]["WARC-Refers-To"] == records[3][0]["WARC-Record-ID"]


def test_lookup_matches_url_variants_and_resolves_revisits(spark, archive):
    urls_df = table(
        spark,
        "url string",
        [("EXAMPLE.com:80/a",), ("example.com/a",), ("example.com/b",), ("zzz.zz",)],
    )
    records_df = read_records(find_captures(urls_df, str(archive)), str(archive))
    assert collect_sorted_tuples(records_df) == [
        (page_id, url, "revisit", 3, html.encode()) for page_id, url, html in PAGES[:2]
    ]
    prefix_matches_df = find_captures(
        table(spark, "url string", [("example.org",)]), str(archive), prefix=True
    )
    assert collect_sorted_tuples(prefix_matches_df.select("page_id")) == [(4,), (5,)]


def make_warc_record(record_type, url, block, digest="sha1:A"):
    header = f"WARC/1.0\r\nwarc-type:{record_type}\r\nWARC-Target-URI: <{url}>\r\nWARC-Payload-Digest: {digest}\r\n"
    header += f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n")


def test_indexes_external_crawler_files(spark, tmp_path):
    http_header = b"HTTP/1.1 200 OK\r\n\r\n"
    body = random.Random(1).randbytes(5 << 20)
    (tmp_path / "warc").mkdir()
    (tmp_path / "warc" / "one.warc.gz").write_bytes(
        make_warc_record("request", "a.org", b"GET /")
        + make_warc_record("response", "a.org", http_header + body)
    )
    (tmp_path / "warc" / "two.warc.gz").write_bytes(
        make_warc_record("revisit", "b.org", http_header)
        + make_warc_record("revisit", "c.org", http_header, "sha1:B")
    )
    index_archive(spark, str(tmp_path))
    captures_df = find_captures(
        table(spark, "url string", [("a.org",), ("b.org",), ("c.org",)]), str(tmp_path)
    )
    assert collect_sorted_tuples(
        read_records(captures_df, str(tmp_path)).selectExpr(
            "url", "record_type", "sha1(payload)"
        )
    ) == [
        ("a.org", "response", hashlib.sha1(body).hexdigest()),
        ("b.org", "revisit", hashlib.sha1(body).hexdigest()),
        ("c.org", "revisit", None),
    ]


def test_rejects_truncated_file():
    data = (2 * make_warc_record("response", "a.org", b"text"))[:-3]
    with pytest.raises(EOFError, match="cut short"):
        list(scan_file(lambda offset, length: data[offset : offset + length]))


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://user:secret@WWW.Example.com:443/A/b?y=2&x=1#top": "com,example)/a/b?x=1&y=2",
        "http://a.b.example.co.uk.:8080": "uk,co,example,b,a:8080)/",
        "example.com?to=a@b": "com,example)/?to=a@b",
        "http://example.com/a b\n": "com,example)/a%20b%20",
        None: ")/",
    }
    assert (
        dict(
            table(spark, "url string", zip(expected_keys))
            .select("url", url_key("url"))
            .collect()
        )
        == expected_keys
    )


def test_hot_key_spans_shards_and_lookup_returns_all_rows(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    captures_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 'k15', concat('k', id)) AS key", "id"
    )
    write_index(captures_df, str(tmp_path), block_lines=7)
    assert (
        spark.read.parquet(f"{tmp_path}/shards")
        .filter("'k15' BETWEEN first AND last")
        .count()
        >= 3
    )
    assert collect_sorted_tuples(
        lookup_captures(captures_df, str(tmp_path), "id bigint")
    ) == collect_sorted_tuples(captures_df)


def test_lookup_reads_only_matching_block(spark, tmp_path):
    write_index(
        spark.range(100, 200).selectExpr("string(id) AS key", "id"),
        str(tmp_path),
        block_lines=10,
    )
    [shard] = tmp_path.glob("*.cdx.gz")
    # Corrupt the first block so that the lookup fails if it reads it.
    shard.write_bytes(bytes(30) + shard.read_bytes()[30:])
    assert collect_sorted_tuples(
        lookup_captures(
            table(spark, "key string", [("155",)]), str(tmp_path), "id bigint"
        )
    ) == [("155", 155)]


def test_write_file_is_atomic_and_idempotent(tmp_path):
    def yield_chunk_then_fail():
        yield b"half"
        raise OSError("lost")

    with pytest.raises(OSError, match="lost"):
        write_file(str(tmp_path), ".warc.gz", yield_chunk_then_fail())
    [filename] = {
        write_file(str(tmp_path), ".warc.gz", [b"half", b" and half"]) for _ in range(2)
    }
    assert [path.name for path in tmp_path.glob("*.warc.gz")] == [filename]


def test_preserves_duplicate_rows_and_null_ids(spark, tmp_path):
    pages_df = table(
        spark, SCHEMA, [PAGES[0], PAGES[0], PAGES[1], PAGES[1], (None, *PAGES[2][1:])]
    )
    write_archive(pages_df, str(tmp_path))
    records_df = read_records(
        find_captures(pages_df, str(tmp_path)), str(tmp_path)
    ).select("page_id", "record_type")
    assert collect_sorted_tuples(records_df) == [
        (None, "response"),
        (1, "revisit"),
        (1, "revisit"),
        (2, "response"),
        (2, "response"),
    ]


@pytest.mark.parametrize("pages", [PAGES, []], ids=["pages", "empty"])
def test_round_trip_matches_reference_sql(spark, tmp_path, pages):
    pq.write_table(table(spark, SCHEMA, pages).toArrow(), tmp_path / "pages.parquet")
    result_df = queries.archive_round_trip(spark, str(tmp_path))
    assert_matches_sql(result_df, tmp_path, queries_sql.ARCHIVE_RECORDS)
