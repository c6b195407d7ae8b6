"""Small numpy and Arrow helpers for work inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit values one to one to values that look random."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths begin, followed by where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive pieces of these lengths, the number of its piece."""
    return np.arange(len(lengths)).repeat(lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, one after the other."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of rows that are equal in all columns."""
    is_bound = np.zeros(len(columns[0]) + 1, bool)
    is_bound[0] = is_bound[-1] = True
    for column in columns:
        is_bound[1:-1] |= column[1:] != column[:-1]
    bounds = is_bound.nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive slices whose sizes add up to less than ``limit`` plus that of one row."""
    for start, length in zip(*find_runs(lengths_to_offsets(sizes)[:-1] // limit)):
        yield slice(int(start), int(start + length))


def slice_texts(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Cut texts into slices of about ``limit`` bytes, which bounds the arrays that are made from each."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The bytes of each text. Null is empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def concat_with_offsets(
    pieces: list[bytes], separator: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """The pieces in a row, each after a ``separator``, and their bounds with it."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    return separator.join([b"", *pieces]), lengths_to_offsets(lengths + len(separator))


def pack_byte_windows(data: bytes, width: int = 8) -> np.ndarray:
    """Element i holds the ``width`` bytes from byte i on, the first as its lowest. Zeros follow the data."""
    return np.ndarray(len(data), f"<u{width}", data + bytes(width), strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of the non-empty spans of ``data``."""
    counts = (lengths + 7) >> 3
    bounds = lengths_to_offsets(counts)
    offsets = ranges(0, counts) << 3
    parts = pack_byte_windows(data)[starts.repeat(counts) + offsets]
    parts[bounds[1:] - 1] <<= ((-lengths & 7) << 3).view(np.uint64)
    bytes_left = (lengths.repeat(counts) - offsets).view(np.uint64)
    return np.add.reduceat(mix64(parts + bytes_left * GOLDEN_RATIO_64), bounds[:-1])


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """An Arrow array of lists with these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements of all lists in a row, and the length of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(
        lists
    ).to_numpy().astype(np.int64)
