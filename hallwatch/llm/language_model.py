"""Text scoring with a distributed, corpus-wide n-gram model that does not need to fit on one machine.

Texts are tokenized once, in blocks. Each block fetches the global counts of its own n-grams and builds only the part
of the backoff automaton that is reachable from its texts. No n-grams are pruned.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    to_list_array,
    slice_texts,
)
from hallwatch.llm.backoff_automaton import BackoffAutomaton, Ngrams
from hallwatch.llm.key_totals import REQUEST_SCHEMA, KeyTotals, pack, unpack
from hallwatch.llm.tables import in_steps
from hallwatch.llm.words import split_words, window_hashes
from hallwatch.operators.joins import union_all
from hallwatch.runtime import materialize

ORDER = 3
PRIOR = 500.0
BLOCK_BYTES = 4 << 20

# Separator token: predicted as the end of one text, and used as the entire initial context of the next.
_BOUNDARY = GOLDEN_RATIO_64
_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, learned array<boolean>, lengths array<bigint>, vocabulary binary, tokens binary, "
    "train_tokens bigint"
)
_SCORE_SCHEMA = "doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def score_texts(
    documents: DataFrame,
    train_filter: Column,
    order: int = ORDER,
    prior: float = PRIOR,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every ``text`` with a model trained on the rows that match ``train_filter``.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended. Tokens are identified
    by 64-bit hashes. Each output row has the ``doc_id``, a ``learned`` flag marking training rows, and:

    - ``n_tokens``, ``n_known``: the number of tokens, and how many of them occur in the training data;
    - ``train_tokens``: the total number of tokens in the training data;
    - ``base_score``: the unigram log10 probability, with add-one smoothing and a single unknown token;
    - ``score``, ``perplexity``: the log10 probability and perplexity using n-grams up to ``order``, smoothed by
      ``prior``.

    Null text is treated as empty and yields only the end token. IDs are passed through without deduplication, so
    duplicate rows are trained on and scored each time. With no training rows, all tokens are unknown and all scores
    are 0.
    """
    if order < 1 or prior <= 0:
        raise ValueError("The order and the prior must be positive.")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in slice_texts(batch["text"], block_bytes):
                yield _tokenize_block(batch[block_slice])

    is_train = F.coalesce(train_filter, F.lit(False)).alias("learned")
    rows = documents.select(F.col("doc_id").cast("bigint"), is_train, "text")
    # Hashing a single long is collision-free, so block IDs stay unique.
    blocks = rows.mapInArrow(tokenize, _BLOCK_SCHEMA).withColumn(
        "block", F.xxhash64(F.monotonically_increasing_id())
    )
    with in_steps(documents.sparkSession) as retain_result:
        return retain_result(_score_blocks(materialize(blocks), order, prior))


def _score_blocks(blocks: DataFrame, order: int, prior: float) -> DataFrame:
    block_count, train_tokens = blocks.agg(
        F.count("*"), F.expr("coalesce(sum(train_tokens), 0)")
    ).first()

    aggregator = KeyTotals(block_count, (np.add,))
    counts_by_length = [
        _count_ngrams(blocks, aggregator, length) for length in range(1, order + 1)
    ]
    normalizer = (
        train_tokens
        + counts_by_length[0].agg(F.expr("coalesce(sum(counted_keys), 0)")).first()[0]
        + 1
    )

    def score_block(block, replies):
        totals = [
            aggregator.totals(replies.filter(pc.field("length") == n))[0]
            for n in range(1, order + 1)
        ]
        return _Block(block).scores(totals, normalizer, prior)

    blocks_with_counts = blocks.groupBy("block").cogroup(
        union_all(counts_by_length).groupBy("sender")
    )
    return blocks_with_counts.applyInArrow(score_block, _SCORE_SCHEMA).withColumns(
        {
            "train_tokens": F.lit(train_tokens).cast("bigint"),
            "perplexity": F.expr("pow(10, -score / n_tokens)"),
        }
    )


def _count_ngrams(blocks: DataFrame, aggregator: KeyTotals, length: int) -> DataFrame:
    """Compute global training counts for each block's n-grams, one length at a time to keep the shuffle small."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block_id in enumerate(batch["block"].to_pylist()):
                yield from aggregator.request(
                    block_id, *_Block(batch[i : i + 1]).own_counts(length)
                ).to_batches()

    return materialize(
        aggregator.replies(
            blocks.mapInArrow(build_requests, REQUEST_SCHEMA)
        ).withColumn("length", F.lit(length))
    )


def _tokenize_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(rows["text"])
    vocabulary, tokens = np.unique(
        np.insert(words.hashes, lengths_to_offsets(words.counts), _BOUNDARY),
        return_inverse=True,
    )
    lengths = words.counts + 1
    num_docs = np.array([len(rows)])
    return pa.record_batch(
        {
            "doc_ids": to_list_array(rows["doc_id"], num_docs),
            "learned": to_list_array(rows["learned"], num_docs),
            "lengths": to_list_array(lengths, num_docs),
            "vocabulary": [pack(vocabulary)],
            "tokens": [pack(tokens)],
            "train_tokens": [
                lengths[rows["learned"].to_numpy(zero_copy_only=False)].sum()
            ],
        }
    )


class _Block:
    """A block of texts stored as one token sequence, with boundary tokens before, between and after the texts."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.doc_ids = row["doc_ids"][0].values
        self.learned = row["learned"][0].values.to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"][0].values.to_numpy()
        self.hashes = unpack(row["vocabulary"][0].as_py()).view(np.uint64)[
            unpack(row["tokens"][0].as_py())
        ]
        self.boundaries = lengths_to_offsets(self.lengths)

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-gram hashes and the ID of the n-gram that ends at each token.

        N-grams that would extend past the start of their text map to a sentinel with hash and ID 0, which is
        never counted.
        """
        hashes = window_hashes(np.pad(self.hashes, (length - 1, 0)), length)
        if length > 1:
            hashes[0] = 0
        for offset in range(1, length - 1):
            hashes[self.boundaries[:-1][self.lengths >= offset] + offset] = 0
        keys, ngram_ids = np.unique(hashes, return_inverse=True)
        return keys, ngram_ids.astype(np.int32)

    def own_counts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        keys, ngram_ids = self.ngrams(length)
        counts = np.bincount(
            ngram_ids[1:][self.learned.repeat(self.lengths)], minlength=len(keys)
        )
        return keys, np.where(keys == 0, 0, counts)

    def scores(
        self, totals: list[np.ndarray], normalizer: int, prior: float
    ) -> pa.Table:
        """Score the texts, given the training counts of the block's n-grams of each length."""
        tokens = self.ngrams(1)[1]
        token_probabilities = (totals[0] + 1) / normalizer
        automaton = BackoffAutomaton(
            list(self._levels(tokens, totals)), token_probabilities, prior
        )

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values[1:], self.boundaries[:-1])

        return pa.table(
            {
                "doc_id": self.doc_ids,
                "learned": self.learned,
                "n_tokens": self.lengths,
                "n_known": sum_per_text(np.sign(totals[0])[tokens]),
                "base_score": sum_per_text(np.log10(token_probabilities)[tokens]),
                "score": sum_per_text(automaton.traverse(tokens)),
            }
        )

    def _levels(self, tokens: np.ndarray, totals: list[np.ndarray]) -> Iterator[Ngrams]:
        lower_order_ids = np.zeros_like(tokens)
        for length, counts in enumerate(totals, 1):
            ngram_ids = tokens if length == 1 else self.ngrams(length)[1]
            ends = np.empty(len(counts), np.int64)
            ends[ngram_ids] = np.arange(len(ngram_ids))
            is_text_end = (tokens[ends] == tokens[0]) & (length > 1)
            yield Ngrams(
                tokens[ends],
                lower_order_ids[ends - 1],
                lower_order_ids[ends],
                counts,
                np.where(is_text_end, 0, counts),
            )
            lower_order_ids = ngram_ids
