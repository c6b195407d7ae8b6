"""Detect benchmark items in documents, either verbatim or with substituted numbers, names and units."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hallwatch.llm.arrays import to_list_array, ranges, slice_texts
from hallwatch.llm.bloom_filter import BloomFilter
from hallwatch.llm.tables import in_steps
from hallwatch.llm.templates import NAME, PRONOUN, WORD, TemplateTokenizer, Tokens
from hallwatch.llm.words import window_hashes
from hallwatch.operators.joins import attach, with_totals
from hallwatch.runtime import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_BATCH_BYTES = 1 << 19
_WINDOW_JOIN_KEYS = ["templated", "hash"]
_ITEM_KEYS = ["item_id", "templated", "length"]
_MATCH_KEYS = ["doc_id", *_ITEM_KEYS, "for_group"]
_ALIGNMENT_KEYS = [*_MATCH_KEYS, "shift"]
_HAS_WORD = f"array_contains(kinds, {WORD})"
_WINDOW_SCHEMA = (
    "id bigint, templated boolean, hash bigint, position bigint, length bigint, "
    "fillers array<bigint>, kinds array<tinyint>"
)


class MatchSettings(NamedTuple):
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching uses sliding windows of ``window`` tokens. A shorter item with at least ``shortest`` tokens is a single
    window. Matches must cover at least ``tokens`` of the item's tokens, or a fraction ``share`` of them. In a
    template match, a fraction ``consistency`` of the slots must agree with a single substitution. Each alignment
    must also contain at least half a window of literal words, since slots alone would match any table or title.

    Windows shared by more than ``crowd`` items, such as instructions, are considered common. They are matched once
    per group of items with the same common windows. This optimization does not affect the result.
    """

    window: int = 8
    shortest: int = 5
    tokens: int = 13
    share: float = 0.8
    consistency: float = 0.85
    crowd: int = 16


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Flag each ``doc_id`` as ``contaminated`` if its ``text`` contains the ``text`` of a benchmark ``item_id``.

    ``item_ids`` lists the matched items, ``coverage`` is the highest fraction of tokens matched for any item, and
    ``reparameterized`` is true if some item matched only with substituted slot values. Case and punctuation are
    ignored. Null and empty texts match nothing, and an empty benchmark flags no documents. In both inputs, rows with
    a null id are dropped, and rows with the same id are evaluated together.
    """
    doc_ids = (
        documents.filter("doc_id IS NOT NULL")
        .select(F.col("doc_id").cast("bigint"))
        .distinct()
    )
    leaks_by_document = (
        find_leaks(documents, benchmark, settings)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            F.max("reparameterized").alias("reparameterized"),
        )
    )
    return doc_ids.join(leaks_by_document, "doc_id", "left").selectExpr(
        "doc_id",
        "item_ids IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(coverage, 0) AS coverage",
        "coalesce(reparameterized, false) AS reparameterized",
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return one row per matching ``doc_id`` and ``item_id``, with ``coverage`` and ``reparameterized``."""
    with in_steps(documents.sparkSession) as materialize_result:
        item_coverage, group_coverage, members = _compute_match_coverage(
            documents, benchmark, settings
        )
        inherited = (
            group_coverage.join(members, "group")
            .join(item_coverage, ["doc_id", *_ITEM_KEYS], "anti")
            .drop("group")
        )
        return materialize_result(
            item_coverage.unionByName(inherited)
            .filter(_is_leak(settings))
            .groupBy("doc_id", "item_id")
            .agg(
                F.max(F.expr("covered / length")).alias("coverage"),
                F.min("templated").alias("reparameterized"),
            )
        )


def find_leaked_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return the distinct ``doc_id`` values of ``find_leaks``, counting grouped items instead of listing them."""
    with in_steps(documents.sparkSession) as materialize_result:
        item_coverage, group_coverage, members = _compute_match_coverage(
            documents, benchmark, settings
        )
        is_leak = _is_leak(settings)
        join_keys = ["doc_id", "group"]
        leaked_items = (
            group_coverage.select("group", "covered")
            .distinct()
            .join(members, "group")
            .filter(is_leak)
        )
        overrides = (
            item_coverage.drop("covered")
            .join(members, _ITEM_KEYS)
            .join(group_coverage, join_keys)
            .filter(is_leak)
        )
        group_leaks = (
            attach(
                group_coverage,
                leaked_items.groupBy("group", "covered").agg(
                    F.expr("count(*) AS reached")
                ),
                ["group", "covered"],
            )
            .join(
                overrides.groupBy(*join_keys).agg(F.expr("count(*) AS overruled")),
                join_keys,
                "left",
            )
            .filter("reached > coalesce(overruled, 0)")
        )
        return materialize_result(
            item_coverage.filter(is_leak)
            .select("doc_id")
            .union(group_leaks.select("doc_id"))
            .distinct()
        )


def _is_leak(settings: MatchSettings) -> Column:
    covered = F.col("covered")
    return (covered > 0) & (
        (covered >= settings.tokens) | (covered >= settings.share * F.col("length"))
    )


def _compute_match_coverage(
    documents: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return ``covered`` token counts per (document, item) and per (document, ``group``), plus group membership.

    A group's common windows are joined to the documents once, and the count applies to every member. An item is
    matched individually only if the document also contains one of its rare windows. That count overrides the group's,
    even when it is 0.
    """
    item_windows, metrics = materialize_with_metrics(
        _extract_windows(
            benchmark, "item_id", lambda tokens: _select_item_windows(tokens, settings)
        ).distinct(),
        count=F.count("*"),
        bare=F.expr(f"count_if(NOT {_HAS_WORD})"),
        widths=F.collect_set(F.size("fillers")),
    )
    bloom_filter = BloomFilter(item_windows, F.col("hash"), metrics["count"])
    widths = list(metrics["widths"])
    doc_windows = _extract_windows(
        documents,
        "doc_id",
        lambda tokens: _select_document_windows(tokens, widths, bloom_filter),
    )
    candidates = materialize(
        doc_windows.selectExpr(
            "id AS doc_id", *_WINDOW_JOIN_KEYS, "position AS at", "fillers AS found"
        )
    )
    item_windows = item_windows.withColumnRenamed("id", "item_id")
    with_words = item_windows.filter(_HAS_WORD)
    slot_only = (
        item_windows.filter(f"NOT {_HAS_WORD}")
        if metrics["bare"]
        else item_windows.limit(0)
    )

    item_counts = with_words.groupBy(*_WINDOW_JOIN_KEYS).agg(
        F.count_distinct("item_id").alias("holders")
    )
    hot_keys = item_counts.filter(F.col("holders") > settings.crowd).drop("holders")
    common_windows, common_count = materialize_with_count(
        attach(with_words, hot_keys, _WINDOW_JOIN_KEYS, "inner")
    )
    if common_count:
        members = materialize(
            _group_equivalent_items(
                common_windows.unionByName(
                    slot_only.join(common_windows, _ITEM_KEYS, "semi")
                )
            )
        )
        representatives = common_windows.join(
            members.select("group.*"), _ITEM_KEYS, "semi"
        )
        rare_matches = materialize(
            candidates.join(
                with_words.join(hot_keys, _WINDOW_JOIN_KEYS, "anti"), _WINDOW_JOIN_KEYS
            )
        )
        lookups = (
            rare_matches.select("doc_id", *_ITEM_KEYS)
            .distinct()
            .join(common_windows, _ITEM_KEYS)
        )
        matches = (
            rare_matches.unionByName(
                lookups.join(candidates, ["doc_id", *_WINDOW_JOIN_KEYS])
            )
            .withColumn("for_group", F.lit(False))
            .unionByName(
                candidates.join(representatives, _WINDOW_JOIN_KEYS).withColumn(
                    "for_group", F.lit(True)
                )
            )
        )
    else:
        members = item_windows.select(
            *_ITEM_KEYS, F.struct(*_ITEM_KEYS).alias("group")
        ).limit(0)
        matches = candidates.join(with_words, _WINDOW_JOIN_KEYS).withColumn(
            "for_group", F.lit(False)
        )
    coverage = materialize(
        _validate_alignments(_align_tokens(matches, candidates, slot_only), settings)
        .groupBy(*_MATCH_KEYS)
        .agg(
            F.count_distinct(F.when(F.col("is_sound"), F.col("place"))).alias("covered")
        )
    )
    group_coverage = coverage.filter("for_group").select(
        "doc_id", F.struct(*_ITEM_KEYS).alias("group"), "covered"
    )
    return coverage.filter("NOT for_group").drop("for_group"), group_coverage, members


def _group_equivalent_items(windows: DataFrame) -> DataFrame:
    """Group items whose ``windows`` produce identical matches. Each ``group`` is identified by its smallest item key.

    Equivalent items have the same windows at the same relative offsets, and repeat values in the same slots. An id
    with several texts whose windows share a position gets its own group.
    """
    tokens = (
        windows.withColumn(
            "offset",
            F.col("position") - F.min("position").over(Window.partitionBy(*_ITEM_KEYS)),
        )
        .selectExpr(
            *_ITEM_KEYS,
            "hash",
            "offset",
            "posexplode(arrays_zip(kinds, fillers)) AS (step, token)",
        )
        .withColumn(
            "first_equal",
            F.min(F.expr("offset + step")).over(
                Window.partitionBy(*_ITEM_KEYS, "token")
            ),
        )
    )
    patterns = tokens.groupBy(*_ITEM_KEYS).agg(
        F.bit_xor(F.xxhash64("hash", "offset", "step", "first_equal")).alias("pattern"),
        F.when(
            F.count("*") > F.count_distinct("offset", "step"), F.col("item_id")
        ).alias("apart"),
    )
    grouped = with_totals(
        materialize(patterns),
        ["templated", "pattern", "apart"],
        group=F.min(F.struct(*_ITEM_KEYS)),
    )
    return grouped.select(*_ITEM_KEYS, "group")


def _align_tokens(
    matches: DataFrame, candidates: DataFrame, slot_only: DataFrame
) -> DataFrame:
    """Explode window ``matches`` into the tokens of each alignment (an item at a fixed offset in a document).

    ``slot_only`` windows cannot seed an alignment. They are looked up only where they would extend an existing one.
    """
    seeds = matches.withColumn("shift", F.expr("at - position"))
    lookups = (
        seeds.select(*_ALIGNMENT_KEYS)
        .distinct()
        .join(slot_only, _ITEM_KEYS)
        .withColumn("at", F.expr("position + shift"))
    )
    return (
        seeds.unionByName(
            lookups.join(candidates, ["doc_id", *_WINDOW_JOIN_KEYS, "at"])
        )
        .selectExpr(
            "*", "posexplode(arrays_zip(kinds, fillers, found)) AS (step, token)"
        )
        .selectExpr(*_ALIGNMENT_KEYS, "position + step AS place", "token.*")
        .distinct()
    )


def _validate_alignments(tokens: DataFrame, settings: MatchSettings) -> DataFrame:
    """Add ``is_sound``, which is true if a token's alignment has enough literal words and consistent slot values.

    Equal values in the item must map to equal values in the document, and distinct names to distinct names. A slot's
    score measures how well it agrees with the other slots that share its original value or its substituted name.
    """
    alignment_window = Window.partitionBy(*_ALIGNMENT_KEYS)

    def count_by(*columns: str):
        return F.count("*").over(
            Window.partitionBy(*_ALIGNMENT_KEYS, "kinds", *columns)
        )

    related_slot_count = F.greatest(
        count_by("fillers"), F.when(F.col("kinds") == NAME, count_by("found"))
    )
    agreement = F.when(
        ~F.col("kinds").isin(WORD, PRONOUN),
        count_by("fillers", "found") / related_slot_count,
    )
    is_consistent = F.col("consistency").isNull() | (
        F.col("consistency") >= settings.consistency
    )
    return (
        tokens.repartition("doc_id", "item_id")
        .withColumn("agreement", agreement)
        .withColumn("consistency", F.avg("agreement").over(alignment_window))
        .withColumn("words", F.count_if(F.col("kinds") == WORD).over(alignment_window))
        .withColumn(
            "is_sound",
            is_consistent & F.expr(f"2 * words >= least(length, {settings.window})"),
        )
    )


def _extract_windows(
    texts: DataFrame, key: str, select_windows: Callable[[Tokens], Iterator[tuple]]
) -> DataFrame:
    """Extract windows from both the verbatim and the templated tokenization of each text.

    ``select_windows`` yields the ``(width, starts, hashes)`` of the windows to emit.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = TemplateTokenizer()
        for batch in batches:
            for row_slice in slice_texts(batch["text"], _BATCH_BYTES):
                for templated, tokens in zip(
                    (False, True), tokenizer.read(batch["text"][row_slice])
                ):
                    for selection in select_windows(tokens):
                        yield _build_window_batch(
                            batch["id"][row_slice], templated, tokens, *selection
                        )

    valid_texts = texts.filter(F.col(key).isNotNull()).select(
        F.col(key).cast("bigint").alias("id"), "text"
    )
    return valid_texts.mapInArrow(tokenize_partition, _WINDOW_SCHEMA)


def _build_window_batch(
    ids: pa.Array,
    templated: bool,
    tokens: Tokens,
    width: int,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    text_indices = tokens.text[starts]
    widths = np.full(len(starts), width)
    text_starts, text_ends = (
        tokens.text.searchsorted(text_indices, side) for side in ("left", "right")
    )
    token_indices = ranges(starts, widths)
    return pa.record_batch(
        {
            "id": ids.take(text_indices),
            "templated": np.full(len(starts), templated),
            "hash": hashes.view(np.int64),
            "position": starts - text_starts,
            "length": text_ends - text_starts,
            "fillers": to_list_array(
                tokens.value[token_indices].view(np.int64), widths
            ),
            "kinds": to_list_array(tokens.kind[token_indices].view(np.int8), widths),
        }
    )


def _hash_token_windows(tokens: Tokens, width: int) -> np.ndarray:
    return window_hashes(
        np.where(tokens.kind == WORD, tokens.value, tokens.kind), width
    )


def _select_item_windows(tokens: Tokens, settings: MatchSettings) -> Iterator[tuple]:
    """Yield all windows of the benchmark items. An item shorter than the window size is a single window."""
    lengths = np.bincount(tokens.text)[tokens.text]
    for width in range(settings.shortest, min(settings.window, len(lengths)) + 1):
        starts = np.flatnonzero(
            tokens.text[: len(lengths) - width + 1] == tokens.text[width - 1 :]
        )
        starts = starts[np.minimum(lengths[starts], settings.window) == width]
        yield width, starts, _hash_token_windows(tokens, width)[starts]


def _select_document_windows(
    tokens: Tokens, widths: list[int], bloom_filter: BloomFilter
) -> Iterator[tuple]:
    """Yield the document windows that pass the benchmark's Bloom filter. Only these become rows in the join."""
    for width in widths:
        hashes = _hash_token_windows(tokens, width)
        starts = np.flatnonzero(bloom_filter.passes(hashes))
        starts = starts[tokens.text[starts] == tokens.text[starts + width - 1]]
        yield width, starts, hashes[starts]
