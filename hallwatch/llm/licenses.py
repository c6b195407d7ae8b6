"""License detection using a positional index of each template's rarest words and only built-in Spark functions."""

import math
import re
import string
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallwatch.llm.license_templates import NOTICES, PHRASES
from hallwatch.llm.tables import create_local_table

MIN_SCORE = 0.7

_WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"
_RARE_WORD_COUNT = 3
_MAX_TEMPLATE_WORDS = 100_000


class _Template(NamedTuple):
    label: str
    is_phrase: bool
    words: list[str]
    mandatory: list[bool]


def scan_licenses(
    documents: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Label each ``text`` with the license ``phrases`` and ``notices`` it contains.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. Positions are zero-based.
    A phrase must match exactly. A notice must match all its mandatory words and at least ``min_score`` of its total
    weight, where words are weighted by inverse document frequency (IDF) in this corpus. Substitutions are allowed,
    but insertions and deletions are not. The output for each ``doc_id`` is:

    - ``n_words``: the word count;
    - ``n_base``: the number of phrase matches;
    - ``first_word``, ``last_word``: the start positions of the first and last phrase match, or null if there are none;
    - ``base_labels``, ``labels``: the phrase labels and all labels, each deduplicated, sorted and comma-separated;
    - ``score``: the matched fraction of the template weight, averaged over all matches, or 0 if there are none;
    - ``matches``: the ``start``, ``label`` and ``score`` of each match.

    Null text is treated as empty. Rows are deduplicated by ID and text, and null IDs are treated like any other ID.
    """
    templates = [
        _parse_template(label, f"[{text}]", True) for label, text in phrases.items()
    ]
    templates += [_parse_template(label, text, False) for label, text in notices]
    if not all(template.words for template in templates):
        raise ValueError("Every phrase and notice needs a word.")
    if sum(len(template.words) for template in templates) > _MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"The templates go to every executor, so they may have {_MAX_TEMPLATE_WORDS} words at most."
        )

    lowercase_text = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0)
    texts = documents.select(
        "doc_id", F.xxhash64("text").alias("text_key"), words.alias("words")
    )
    weights = _compute_idf_weights(
        texts, {word for template in templates for word in template.words}
    )
    return _summarize_matches(
        _verify_matches(
            _align_templates(texts, templates, weights), templates, weights, min_score
        )
    )


def _parse_template(label: str, text: str, is_phrase: bool) -> _Template:
    parts = re.split(r"[\[\]]", text.encode().lower().decode())
    tokens = [
        (word, i % 2 == 1)
        for i, part in enumerate(parts)
        for word in re.findall(_WORD_PATTERN, part)
    ]
    return _Template(
        label,
        is_phrase,
        [word for word, _ in tokens],
        [is_mandatory for _, is_mandatory in tokens],
    )


def _compute_idf_weights(texts: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute the IDF of each template word. An empty-string sentinel provides the total document count."""
    doc_words = texts.select(
        F.explode(F.array_union("words", F.array(F.lit("")))).alias("word")
    )
    doc_freqs = dict(
        doc_words.filter(F.col("word").isin("", *vocabulary))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _find_rarest_word_positions(
    template: _Template, weights: Mapping[str, float]
) -> list[int]:
    """Return the positions of a template's rarest words.

    If the template has mandatory words, only those are considered, since every match must contain them.
    """
    positions = [
        pos for pos, is_mandatory in enumerate(template.mandatory) if is_mandatory
    ] or range(len(template.words))
    idf_by_position = {pos: weights[template.words[pos]] for pos in positions}
    rarest = sorted(idf_by_position, key=idf_by_position.get, reverse=True)[
        :_RARE_WORD_COUNT
    ]
    # Skip much more common words: they add many lookups, prune few candidates, and are checked in verification anyway.
    return [
        pos for pos in rarest if 2 * idf_by_position[pos] >= idf_by_position[rarest[0]]
    ]


def _align_templates(
    texts: DataFrame, templates: list[_Template], weights: Mapping[str, float]
) -> DataFrame:
    """Return a candidate ``passage`` wherever all of a template's postings align, plus a placeholder row per text."""
    index = [
        (template.words[pos], template_id, pos, len(positions), len(template.words))
        for template_id, template in enumerate(templates)
        for positions in [_find_rarest_word_positions(template, weights)]
        for pos in positions
    ]
    postings = create_local_table(
        texts.sparkSession,
        "word string, template int, place int, needed int, length int",
        index,
    )
    # Append an empty-string sentinel with no postings so that texts without a match stay in the output.
    hits = (
        texts.select(
            "*", F.posexplode(F.array_append("words", "")).alias("position", "word")
        )
        .filter(F.col("word").isin("", *{word for word, *_ in index}))
        .join(F.broadcast(postings), "word", "left")
        .withColumns(
            {
                "start": F.expr("position - place"),
                "n_words": F.size("words").cast("bigint"),
            }
        )
        .filter("template IS NULL OR start > -length")
        .withColumn(
            "passage",
            F.expr("slice(words, greatest(start, 0) + 1, length + least(start, 0))"),
        )
        .drop("words")
    )
    return (
        hits.groupBy(
            "doc_id", "text_key", "n_words", "template", "start", "needed", "passage"
        )
        .agg(F.size(F.collect_set("place")).alias("agreeing"))
        .filter("template IS NULL OR agreeing = needed")
    )


def _verify_matches(
    candidates: DataFrame,
    templates: list[_Template],
    weights: Mapping[str, float],
    min_score: float,
) -> DataFrame:
    """Compare each candidate passage with its template word by word."""
    template_lookup = create_local_table(
        candidates.sparkSession,
        "template int, label string, is_phrase boolean, expected array<struct<word:string, key:boolean, idf:double>>",
        [
            (
                template_id,
                label,
                is_phrase,
                [
                    (word, is_mandatory, weights[word])
                    for word, is_mandatory in zip(words, mandatory)
                ],
            )
            for template_id, (label, is_phrase, words, mandatory) in enumerate(
                templates
            )
        ],
    )

    def sum_idf(words_col: str) -> Column:
        return F.aggregate(words_col, F.lit(0.0), lambda acc, word: acc + word["idf"])

    missing_expr = "filter(expected, (wanted, place) -> NOT wanted.word <=> get(passage, place + least(start, 0)))"
    return (
        candidates.join(F.broadcast(template_lookup), "template", "left")
        .withColumn("missing", F.expr(missing_expr))
        .withColumn("score", 1 - sum_idf("missing") / sum_idf("expected"))
        .filter(
            F.col("template").isNull()
            | (F.col("score") >= min_score)
            & ~F.exists("missing", lambda word: word["key"])
        )
        .withColumn("start", F.greatest("start", F.lit(0)).cast("bigint"))
    )


def _summarize_matches(matches: DataFrame) -> DataFrame:
    def concat_distinct(labels: Column | str) -> Column:
        return F.array_join(F.sort_array(F.collect_set(labels)), ",")

    phrase_start = F.when(F.col("is_phrase"), F.col("start"))
    match = F.when(F.col("template").isNotNull(), F.struct("start", "label", "score"))
    return (
        matches.groupBy("doc_id", "text_key", "n_words")
        .agg(
            F.count(phrase_start).alias("n_base"),
            F.min(phrase_start).alias("first_word"),
            F.max(phrase_start).alias("last_word"),
            concat_distinct(F.when(F.col("is_phrase"), F.col("label"))).alias(
                "base_labels"
            ),
            concat_distinct("label").alias("labels"),
            F.coalesce(F.avg("score"), F.lit(0.0)).alias("score"),
            F.sort_array(F.collect_list(match)).alias("matches"),
        )
        .drop("text_key")
    )
