"""Tests for n-gram scoring against a recursive reference implementation."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hallwatch.llm import queries, queries_sql
from hallwatch.llm.language_model import score_texts
from tests.llm.support import index_by_id, documents
from tests.support import assert_matches_sql, assert_same_rows

END_TOKEN = b" "


class ReferenceNgramModel:
    def __init__(self, texts, order, prior):
        self.order, self.prior = order, prior
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        self.followed = Counter()
        for ngram, count in self.counts.items():
            self.followed[ngram[:-1]] += count
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def grams(self, text):
        tokens = (END_TOKEN, *(text or "").encode().lower().split(), END_TOKEN)
        return [
            tokens[max(stop - self.order, 0) : stop]
            for stop in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (
                self.followed[()] + len(self.vocabulary) + 1
            )
        return (self.counts[ngram] + self.prior * self.probability(ngram[1:])) / (
            self.followed[ngram[:-1]] + self.prior
        )

    def scores(self, text):
        ngrams = self.grams(text)
        base_score, score = (
            sum(math.log10(self.probability(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        )
        return (
            len(ngrams),
            sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            self.followed[()],
            base_score,
            score,
        )


def make_corpus():
    rng = random.Random(2)
    words = [
        "the",
        "The",
        "cat",
        "sat",
        "É",
        "é",
        "a b",
        "x\0",
        "x",
        "long" * 9,
        *map(str, range(30)),
    ]
    lengths = [*(rng.randrange(40) for _ in range(60)), 20_000]
    texts = [
        rng.choice([" ", "\t\n", "\x0b"]).join(
            rng.choices(words, range(40, 0, -1), k=n)
        )
        for n in lengths
    ]
    rows = list(
        enumerate(
            [*texts, "", None, " \r\n", "", "cat", "", "never seen before", "x\x1cy"]
        )
    )
    return [*rows, rows[1], (None, "the cat")]


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 1 << 20), (3, 1 << 20), (3, 300), (5, 2000)]
)
def test_scores_match_reference_model(spark, order, block_bytes):
    rows = make_corpus()
    model = ReferenceNgramModel(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 4 != 3],
        order,
        2.5,
    )
    docs_df = documents(spark, rows, "learned", "block", "score", "tokens")
    scores_df = score_texts(docs_df, F.col("doc_id") % 4 != 3, order, 2.5, block_bytes)
    assert_same_rows(
        scores_df.select(
            "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
        ).collect(),
        [(doc_id, *model.scores(text)) for doc_id, text in rows],
    )


def test_reference_probabilities_sum_to_one_for_any_context():
    model = ReferenceNgramModel([text for _, text in make_corpus()], 3, 2.5)
    for context in [
        (END_TOKEN,),
        (END_TOKEN, b"the"),
        (b"the", b"cat"),
        (b"unknown", b"cat"),
    ]:
        assert sum(
            model.probability((*context, token)) for token in [*model.vocabulary, b"?"]
        ) == pytest.approx(1)


def test_word_order_affects_held_out_scores(spark):
    texts = [
        "the cat sat on the mat",
        "mat the on sat cat the",
        *["the cat sat on the mat today"] * 50,
    ]
    scores = index_by_id(score_texts(documents(spark, texts), F.col("doc_id") > 1))
    assert scores[0].base_score == pytest.approx(scores[1].base_score)
    assert scores[0].score > scores[0].base_score > scores[1].score


def test_scores_are_zero_without_training_rows(spark):
    [row] = score_texts(documents(spark, ["some words"]), F.lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (
        3,
        0,
        0,
        0,
        0,
    )
    assert score_texts(documents(spark, []), F.lit(True)).collect() == []


def test_unigram_columns_match_sql(spark, sample_dir):
    scores_df = queries.language_model_scores(spark, sample_dir)
    assert_matches_sql(scores_df, sample_dir, queries_sql.UNIGRAM_SCORES)
