"""Tests for source mixing against a sequential earliest-deadline-first (EDF) reference scheduler."""

import itertools
import math
from collections import Counter
from fractions import Fraction

import pytest

from hallwatch.llm import queries
from hallwatch.llm.mixing import mix_sources, compute_tempered_shares
from tests.support import table, collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id bigint, source string"
SHARES_SCHEMA = "source string, share bigint"


def make_corpus(spark, sizes):
    return table(spark, DOCUMENTS_SCHEMA, enumerate(Counter(sizes).elements()))


def earliest_deadline_first(weights):
    block_counts = Counter()
    for slot in itertools.count():
        released = [
            source
            for source, weight in weights.items()
            if math.floor(block_counts[source] / weight) <= slot
        ]
        source = min(
            released,
            key=lambda source: (
                math.ceil((block_counts[source] + 1) / weights[source]),
                source,
            ),
        )
        yield source, block_counts[source]
        block_counts[source] += 1


@pytest.mark.parametrize(
    "shares",
    [dict(a=1), dict(a=5, b=3, c=2), dict(a=60, **dict.fromkeys("bcdefgh", 3), i=17)],
)
def test_mix_matches_edf_schedule_and_stays_within_one_block_of_target(spark, shares):
    weights = {
        source: Fraction(share, sum(shares.values()))
        for source, share in shares.items()
    }
    docs_df = make_corpus(spark, dict.fromkeys(shares, 400))
    rows = mix_sources(
        docs_df, table(spark, SHARES_SCHEMA, shares.items()), 3
    ).collect()
    assert (
        len(rows) == len({(row.slot, row.place) for row in rows}) == 400 * len(shares)
    )
    assert all(row.release <= row.slot < row.deadline for row in rows)

    mix = {row.slot: (row.source, row.block) for row in rows if row.in_mix}
    assert mix == dict(
        enumerate(
            itertools.takewhile(
                lambda entry: entry[1] < 134, earliest_deadline_first(weights)
            )
        )
    )
    block_counts = Counter()
    for slot in range(len(mix)):
        block_counts[mix[slot][0]] += 1
        assert all(
            abs(block_counts[source] - (slot + 1) * weight) < 1
            for source, weight in weights.items()
        )


def test_handles_edge_case_rows_and_shares(spark):
    rows = [
        (1, None),
        (2, "a"),
        (2, "a"),
        (2, "b"),
        (None, "a"),
        (3, "unwanted"),
        (4, "unlisted"),
    ]
    docs_df = table(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", "0 AS slot", "0 AS share", "0 AS position"
    )
    shares_df = table(
        spark,
        SHARES_SCHEMA,
        [(None, 1), ("a", 1), ("a", 2), ("a", None), ("unwanted", 0), ("absent", 9)],
    )
    result_df = mix_sources(docs_df, shares_df).select(
        "doc_id", "source", "target_weight", "slot", "in_mix"
    )
    assert collect_sorted_tuples(result_df) == [
        (1, None, 0.25, 2, False),
        (2, "a", 0.75, 0, True),
        (3, "unwanted", 0, None, False),
        (4, "unlisted", 0, None, False),
    ]
    assert mix_sources(docs_df, shares_df.limit(0)).where("NOT in_mix").count() == 4
    assert (
        mix_sources(
            docs_df.limit(0), compute_tempered_shares(docs_df.limit(0))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="coarser"):
        mix_sources(docs_df, table(spark, SHARES_SCHEMA, [("a", 10**9)]))


def test_small_source_is_repeated_up_to_epoch_limit(spark):
    shares_df = table(spark, SHARES_SCHEMA, [("big", 1), ("small", 1)])
    mix_df = mix_sources(
        make_corpus(spark, {"big": 100, "small": 10}), shares_df, 1, epochs=3
    ).where("in_mix")
    repeats_df = (
        mix_df.groupBy("source", "doc_id")
        .count()
        .toDF("source", "doc_id", "times")
        .groupBy("source", "times")
        .count()
    )
    assert collect_sorted_tuples(repeats_df) == [("big", 1, 31), ("small", 3, 10)]
    assert collect_sorted_tuples(mix_df.select("slot")) == [
        (slot,) for slot in range(61)
    ]


def test_tempered_shares_upweight_small_sources(spark):
    docs_df = make_corpus(spark, {"big": 900, None: 100})
    assert collect_sorted_tuples(
        compute_tempered_shares(docs_df, max_lift=3, resolution=1000)
    ) == [(None, 250, None), ("big", 750, None)]
    assert collect_sorted_tuples(compute_tempered_shares(docs_df, resolution=1000)) == [
        (None, 150, None),
        ("big", 750, None),
    ]


def test_tiny_sources_do_not_truncate_mix(spark):
    docs_df = make_corpus(spark, {"web": 30_000, "books": 20_000, None: 40, "typo": 1})
    assert (
        mix_sources(docs_df, compute_tempered_shares(docs_df)).where("in_mix").count()
        > 33_000
    )


def test_includes_smallest_sources_at_unrounded_weights(spark):
    sizes = {
        "web": 30_000,
        "books": 15_000,
        "code": 4_959,
        "notes": 30,
        "rare": 6,
        "one in 10,000": 5,
    }
    sqrt_sum = sum(map(math.sqrt, sizes.values()))
    shares = {
        source: min(math.sqrt(size) / sqrt_sum, 1.5 * size / 50_000)
        for source, size in sizes.items()
    }
    docs_df = make_corpus(spark, sizes)
    rows = mix_sources(docs_df, compute_tempered_shares(docs_df)).collect()
    assert {row.source for row in rows if row.in_mix} == set(sizes)
    assert {row.source: row.target_weight for row in rows} == pytest.approx(
        {source: share / sum(shares.values()) for source, share in shares.items()},
        rel=1e-9,
    )
    assert all(row.release <= row.slot < row.deadline for row in rows)


@pytest.mark.parametrize(
    "parts",
    [
        [7.3, 0.004],
        [5.7, 3.1, 1.9, 0.61, 0.3, 0.05, 0.021, 0.009, 0.004, 0.004, 0.0007],
    ],
)
def test_fractional_shares_produce_edf_schedule(spark, parts):
    shares = dict(zip("abcdefghijk", parts))
    weights = {
        source: Fraction(share) / sum(map(Fraction, parts))
        for source, share in shares.items()
    }
    docs_df = make_corpus(
        spark, {source: math.ceil(9000 * weight) for source, weight in weights.items()}
    )
    rows = mix_sources(
        docs_df, table(spark, "source string, share double", shares.items()), 1
    ).collect()
    expected = list(
        itertools.islice(
            earliest_deadline_first(weights), max(row.slot for row in rows) + 1
        )
    )
    assert all(expected[row.slot] == (row.source, row.block) for row in rows)


def test_pooled_sources_are_scheduled_round_robin(spark):
    rows = [
        ("big", 1, None),
        (None, 1, "rest"),
        ("small", 1, "rest"),
        ("absent", 1, "rest"),
    ]
    docs_df = make_corpus(spark, {"big": 20, None: 1, "small": 2})
    mix_df = mix_sources(
        docs_df, table(spark, f"{SHARES_SCHEMA}, pool string", rows), 1, epochs=2
    ).where("in_mix")
    assert [row.source for row in mix_df.orderBy("slot").collect()] == [
        *["big", None, "big", "small"] * 2,
        "big",
    ]
    assert collect_sorted_tuples(
        mix_df.select("source", "target_weight").distinct()
    ) == [(None, 0.25), ("big", 0.5), ("small", 0.25)]


def test_long_tail_sources_stay_within_one_block_of_target(spark):
    sizes = {"hot": 12_000, None: 3, **{f"site {i}": 3 + i % 4 for i in range(5000)}}
    docs_df = make_corpus(spark, sizes)
    rows = mix_sources(docs_df, compute_tempered_shares(docs_df), 1).collect()
    assert len({row.slot for row in rows} - {None}) == sum(sizes.values())
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert sum(
        {row.source: row.target_weight for row in rows}.values()
    ) == pytest.approx(1)

    mix = [row for row in rows if row.in_mix]
    assert sorted(row.slot for row in mix) == list(range(len(mix)))
    assert {row.source for row in mix} == set(sizes)
    # A source is furthest below its target just before one of its blocks, and furthest above it just after.
    assert all(
        row.slot * row.target_weight - 1
        < row.block
        < (row.slot + 1) * row.target_weight
        for row in rows
    )


def test_schedule_is_independent_of_partitioning_and_uses_no_python_udfs(
    spark, sample_dir, settings
):
    schedule_df = queries.source_schedule(spark, sample_dir)
    expected = collect_sorted_tuples(schedule_df)
    settings(
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert collect_sorted_tuples(queries.source_schedule(spark, sample_dir)) == expected
    plan = schedule_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        marker in plan for marker in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
