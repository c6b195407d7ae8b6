"""Test suffix arrays, corpus-wide key totals and passage deduplication against brute-force implementations."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hallwatch.llm import queries, queries_sql
from hallwatch.llm.arrays import concat_with_offsets, mix64
from hallwatch.llm.key_totals import REQUEST_SCHEMA, KeyTotals
from hallwatch.llm.passage_shards import shard_passages
from hallwatch.llm.repeated_passages import remove_repeated_passages
from hallwatch.llm.suffix_array import build_suffix_arrays
from tests.llm.support import index_by_id, documents, generate_text
from tests.support import assert_matches_sql

TEXTS = st.one_of(
    st.binary(max_size=60),
    st.lists(st.sampled_from([b"a", b"b", b"ab", b"\0", b"aab"])).map(b"".join),
)


@given(st.lists(TEXTS, min_size=1, max_size=6))
@settings(max_examples=300, deadline=None, database=None)
def test_suffix_arrays_match_sorted_suffixes(texts):
    data, offsets = concat_with_offsets(texts)
    expected = [
        position
        for start, stop in pairwise(offsets)
        for position in sorted(range(start, stop), key=lambda i: data[i:stop])
    ]
    assert build_suffix_arrays(data, offsets).tolist() == expected


@pytest.mark.parametrize("fan_in", [512, 3])
def test_key_totals_match_for_single_and_multi_level_aggregation(spark, fan_in):
    num_senders = 11
    key_totals = KeyTotals(num_senders, (np.add, np.minimum), fan_in)

    def make_keys(sender):
        return np.sort(mix64(np.arange(0, 300, sender + 1, dtype=np.uint64)))

    def build_request(key, _):
        sender = key[0].as_py()
        return key_totals.request(
            sender,
            make_keys(sender),
            np.array([[1], [sender]]).repeat(len(make_keys(sender)), axis=1),
        )

    replies = key_totals.replies(
        spark.range(num_senders)
        .groupBy("id")
        .applyInArrow(build_request, REQUEST_SCHEMA)
    ).toArrow()
    expected_counts = Counter(
        key for sender in range(num_senders) for key in make_keys(sender)
    )
    for sender in range(num_senders):
        actual = key_totals.totals(
            replies.filter(replies["sender"].to_numpy() == sender)
        )
        assert actual.tolist() == [
            [expected_counts[key] for key in make_keys(sender)],
            [0] * len(make_keys(sender)),
        ]
    assert sum(replies["counted_keys"].to_pylist()) == 300
    assert max(Counter(replies["receiver"].to_pylist()).values()) <= fan_in


def deduplicate_by_brute_force(rows, window):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_passage = {}
    for doc_id, content in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(content) - window + 1):
            first_doc_by_passage.setdefault(content[start : start + window], doc_id)
    for doc_id, content in encoded_docs:
        duplicate_mask = np.zeros(len(content), bool)
        for start in range(len(content) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_passage[content[start : start + window]] < doc_id
            ):
                duplicate_mask[start : start + window] = True
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield doc_id, tuple(map(tuple, spans.tolist())), np.frombuffer(
            content, np.uint8
        )[~duplicate_mask].tobytes()


def make_overlapping_corpus():
    rng = random.Random(1)
    passages = [
        generate_text(rng.randint(3, 60), f"passage {index}") for index in range(12)
    ]
    texts = [
        " ".join(
            rng.choice([*passages, generate_text(20, f"{index} {part}")])[
                rng.randrange(9) :
            ]
            for part in range(5)
        )
        for index in range(120)
    ]
    long_text = generate_text(30_000, "long")
    texts += [
        None,
        "",
        "short",
        "short",
        "ab" * 400,
        "ba" * 26,
        "x" * 49,
        "x" * 50,
        "x" * 3000,
        long_text,
        long_text[777:90_000],
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [*rows, rows[0], (rows[1][0], texts[2]), (None, texts[3]), (2**62, texts[4])]


@pytest.mark.parametrize(
    ("window", "crowd", "block_bytes"),
    [(50, 64, 1 << 23), (50, 3, 20_000), (17, 8, 100_000)],
)
def test_deduplication_matches_brute_force(spark, window, crowd, block_bytes):
    rows = make_overlapping_corpus()
    docs_df = documents(
        spark, rows, "removed_spans", "spans", "text_key", "content", "start", "block"
    )
    result = remove_repeated_passages(docs_df, window, crowd, block_bytes).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in result
    )
    assert actual == Counter(deduplicate_by_brute_force(rows, window))
    assert {(row.spans, row.text_key, row.content) for row in result} == {
        ("extra",) * 3
    }


def test_splitting_multibyte_character_leaves_valid_text(spark):
    passage = "x" * 60
    result = index_by_id(
        remove_repeated_passages(
            documents(spark, [f"{passage}é", f"one {passage}è two"])
        )
    )
    assert bytes(result[1].kept_bytes) == b"one \xa8 two"
    assert result[1].kept_text == "one  two"


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(40, 1)
    result_df = remove_repeated_passages(
        documents(
            spark,
            [
                generate_text(20, 2) + text[:30],
                text[30:60] + generate_text(20, 3),
                text,
            ],
        )
    )
    assert result_df.filter("size(removed_spans) > 0").count() == 0


def test_boilerplate_line_does_not_cause_shard_skew(spark):
    boilerplate = generate_text(12, "line")
    docs_df = documents(
        spark,
        [
            f"{generate_text(9, -index)} {boilerplate} {generate_text(9, f'after {index}')}"
            for index in range(3000)
        ],
    )
    texts_df = docs_df.selectExpr("doc_id", "0L AS text_key", "binary(text) AS content")
    shard_sizes_df = (
        shard_passages(texts_df, 50)
        .groupBy("shard")
        .agg(F.count_distinct("content").alias("passages"))
    )
    assert shard_sizes_df.agg(F.max("passages")).first()[0] < 100


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, sample_dir):
    report_df = queries.repeated_passage_report(spark, sample_dir)
    assert_matches_sql(report_df, sample_dir, queries_sql.REMOVED_BYTES)
