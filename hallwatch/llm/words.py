"""Vectorized 64-bit hashing of words and word n-grams for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hallwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    concat_with_offsets,
    hash_spans,
    mix64,
    text_bytes,
)

_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))


class Words(NamedTuple):
    """Flattened word hashes for a batch of texts, with the word count of each text."""

    hashes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word. A null text has no words."""
    data, offsets = concat_with_offsets(text_bytes(texts), b" ")
    in_word = np.frombuffer(data.translate(_IS_WORD_BYTE) + b"\0", bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, stops = boundaries[::2], boundaries[1::2]
    return Words(
        hash_spans(data.lower(), starts, stops - starts),
        np.diff(starts.searchsorted(offsets)),
    )


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window ``hashes[i:i + window_size]``."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    windows = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        windows *= GOLDEN_RATIO_64
        windows += hashes[offset : offset + num_windows]
    return mix64(windows)
