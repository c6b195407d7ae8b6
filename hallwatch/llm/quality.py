"""Classify text quality with a factorization machine over hashed words, structural statistics and metadata."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallwatch.llm.arrays import (
    concat_with_offsets,
    to_list_array,
    flatten_lists,
    lengths_to_segment_ids,
    find_runs,
    text_bytes,
    slice_texts,
)
from hallwatch.llm.factorization_machine import (
    FactorizationMachine,
    Features,
    TrainingSettings,
    fit_factorization_machine,
)
from hallwatch.llm.tables import in_steps
from hallwatch.llm.words import Words, split_words, window_hashes
from hallwatch.operators.sampling import SEED, sample_rows
from hallwatch.runtime import materialize, materialize_with_count

MAX_LABELS = 32_768

_EXAMPLE_SCHEMA = "id bigint, label double, numbers array<int>, values array<float>"
_BATCH_BYTES = 1 << 20
_BYTE_CLASSES = [
    bytes(byte in members for byte in range(256))
    for members in (
        string.ascii_uppercase.encode(),
        string.digits.encode(),
        b".,",
        b"!?",
        b"#$%&*+<=>@[\\]^_`{|}~",
        b"\n",
    )
]
_STATISTIC_COUNT = len(_BYTE_CLASSES) + 7
_KNOT_COUNT = 9

# Feature index layout: bias term, knots for each statistic, hashed metadata, hashed words.
_METADATA_OFFSET = 1 + _STATISTIC_COUNT * _KNOT_COUNT
_METADATA_BUCKETS = 1 << 10
_WORD_OFFSET = _METADATA_OFFSET + _METADATA_BUCKETS
_WORD_BITS = 15
_FEATURE_COUNT = _WORD_OFFSET + (1 << _WORD_BITS)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier and the ``metadata`` expressions it uses in addition to the ``text`` column."""

    machine: FactorizationMachine
    metadata: Sequence[Column | str] = ()

    def score(self) -> Column:
        """Return the predicted probability of label 1. Null text is treated as empty, null metadata as a category."""
        model = self.machine

        def predict(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            chunks = slice_texts(texts, _BATCH_BYTES)
            scores = [
                model.probabilities(_extract_features(texts[chunk], metadata[chunk]))
                for chunk in chunks
            ]
            return pa.array(np.concatenate([[], *scores]))

        return F.arrow_udf(predict, "double")("text", _hash_metadata(self.metadata))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    max_labels: int = MAX_LABELS,
    settings: TrainingSettings = TrainingSettings(),
    seed: int = SEED,
) -> QualityModel:
    """Fit a classifier on each document's full ``text`` and its ``quality`` label (0 or 1), joined on ``doc_id``.

    At most ``max_labels`` labelled documents are used, sampled by a hash of their id. ``metadata`` expressions are
    evaluated on the documents as categorical features. Null and unmatched labels are ignored. Duplicate ids resolve
    to the lowest label and a single text. With no labels, every score is 0.5.
    """
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(
        "doc_id"
    )
    unique_labels = labels_by_doc.agg(F.min("quality").cast("double").alias("label"))
    texts = documents.select(
        "doc_id", "text", _hash_metadata(metadata).alias("metadata")
    )
    with in_steps(documents.sparkSession):
        matched_labels, label_count = materialize_with_count(
            unique_labels.join(documents, "doc_id", "semi")
        )
        sampled_labels = F.broadcast(
            sample_rows(matched_labels, "doc_id", max_labels, label_count, seed)
        )
        featurized = texts.join(sampled_labels, "doc_id").mapInArrow(
            _featurize_batches, _EXAMPLE_SCHEMA
        )
        examples = featurized.groupBy("id", "label").agg(
            F.min(F.struct("numbers", "values")).alias("features")
        )
        model = fit_factorization_machine(
            materialize(examples.select("id", "label", "features.*")),
            _FEATURE_COUNT,
            settings,
            seed,
        )
    return QualityModel(model, metadata)


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_texts(batch["text"], _BATCH_BYTES):
            indices, values, counts = _extract_features(
                batch["text"][chunk], batch["metadata"][chunk]
            )
            yield pa.record_batch(
                {
                    "id": batch["doc_id"][chunk].cast(pa.int64()),
                    "label": batch["label"][chunk],
                    "numbers": to_list_array(indices, counts),
                    "values": to_list_array(values, counts),
                }
            )


def _hash_metadata(metadata: Sequence[Column | str]) -> Column:
    return F.array(
        *(F.xxhash64(F.lit(index), value) for index, value in enumerate(metadata))
    ).cast("array<bigint>")


def _extract_features(texts: pa.Array, metadata: pa.Array) -> Features:
    words = split_words(texts)
    ones = np.ones(len(texts), np.int64)
    hashes, field_counts = flatten_lists(metadata)
    metadata_features = Features(
        _METADATA_OFFSET + hashes % _METADATA_BUCKETS,
        np.ones(len(hashes)),
        field_counts,
    )

    # Square roots of term frequencies give each bag-of-words vector unit L2 norm.
    text_ids, buckets, counts = _count_hashes(words.hashes, words.counts, _WORD_BITS)
    word_features = Features(
        _WORD_OFFSET + buckets,
        np.sqrt(counts / words.counts[text_ids]),
        np.bincount(text_ids, minlength=len(texts)),
    )

    # Interpolate each statistic between its two nearest knots so that its effect can be nonlinear.
    positions = np.sqrt(_compute_text_statistics(texts, words)) * (_KNOT_COUNT - 1)
    lower_knots = np.minimum(positions.astype(np.int64), _KNOT_COUNT - 2)
    indices = 1 + np.arange(_STATISTIC_COUNT) * _KNOT_COUNT + lower_knots
    weights = positions - lower_knots
    knot_features = Features(
        np.hstack([indices, indices + 1]).ravel(),
        np.hstack([1 - weights, weights]).ravel(),
        2 * _STATISTIC_COUNT * ones,
    )
    return Features.side_by_side(
        [
            Features(0 * ones, ones, ones),
            knot_features,
            metadata_features,
            word_features,
        ]
    )


def _count_hashes(
    hashes: np.ndarray, counts: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket each text's hashes by their leading ``bits`` and return the text indices, buckets and counts."""
    keys = np.sort(
        lengths_to_segment_ids(counts) << bits | (hashes >> 64 - bits).view(np.int64)
    )
    run_starts, run_lengths = find_runs(keys)
    return keys[run_starts] >> bits, keys[run_starts] & (1 << bits) - 1, run_lengths


def _compute_text_statistics(texts: pa.Array, words: Words) -> np.ndarray:
    """Compute one row of character-class, length and repetition statistics per text, each in [0, 1]."""
    data, offsets = concat_with_offsets(text_bytes(texts), b" ")
    byte_counts = np.diff(offsets)
    word_counts = np.maximum(words.counts, 1)
    char_class_ratios = [
        np.add.reduceat(
            np.frombuffer(data.translate(class_table), np.uint8),
            offsets[:-1],
            dtype=np.uint32,
        )
        / byte_counts
        for class_table in _BYTE_CLASSES
    ]

    def average_per_word(text_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, len(texts)) / word_counts

    word_text_ids = lengths_to_segment_ids(words.counts)
    has_next = word_text_ids[1:] == word_text_ids[:-1]
    unigram_text_ids, _, unigram_counts = _count_hashes(words.hashes, words.counts, 32)
    bigram_text_ids, _, bigram_counts = _count_hashes(
        window_hashes(words.hashes, 2)[has_next], word_counts - 1, 32
    )
    return np.column_stack(
        [
            *char_class_ratios,
            words.counts / byte_counts,
            np.square(np.minimum(np.log2(word_counts) / 16, 1)),
            average_per_word(unigram_text_ids, unigram_counts - 1),
            average_per_word(unigram_text_ids, unigram_counts * (unigram_counts - 1.0))
            / word_counts,
            average_per_word(
                word_text_ids[1:], has_next & (words.hashes[1:] == words.hashes[:-1])
            ),
            average_per_word(bigram_text_ids, bigram_counts - 1),
            average_per_word(bigram_text_ids, bigram_counts * (bigram_counts > 2)),
        ]
    )
