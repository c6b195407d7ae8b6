"""A filter of bounded size that drops most rows before a join in which they would find no partner."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_WORDS = 1 << 23
_SHIFTS = (58, 52, 46)


class BloomFilter:
    """Passes every ``hashed`` value of the ``count`` rows, and few others.

    Each hash sets three bits in one of up to eight million 64-bit words. More rows only make it pass more.
    """

    def __init__(self, rows: DataFrame, hashed: Column, count: int):
        size = min(1 << (2 * count).bit_length(), _MAX_WORDS)
        bits = " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(hash, {shift}) & 63))"
            for shift in _SHIFTS
        )
        by_word = rows.select(hashed.alias("hash")).groupBy(
            F.expr(f"hash & {size - 1} AS word")
        )
        used = by_word.agg(F.expr(f"bit_or({bits}) AS bits")).toArrow()
        words = np.zeros(size, np.int64)
        words[used["word"].to_numpy()] = used["bits"].to_numpy()
        self._words = rows.sparkSession.sparkContext.broadcast(words.view(np.uint64))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Inside a task, which of these unsigned hashes may be among the filter's."""
        words = self._words.value
        bits = np.bitwise_or.reduce([1 << (hashes >> shift & 63) for shift in _SHIFTS])
        return words[hashes.view(np.int64) & len(words) - 1] & bits == bits

    def may_hold(self, hashed: Column) -> Column:
        """The same for a column of hashes."""

        def test(hashes: pa.Array) -> pa.Array:
            return pa.array(self.passes(hashes.to_numpy().view(np.uint64)))

        return F.arrow_udf(test, "boolean")(hashed)
