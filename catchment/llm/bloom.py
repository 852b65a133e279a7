"""A Bloom filter built with Spark, used to drop non-matching rows before a join."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 16 MiB of 64-bit words. Inserting more values than words only raises the false positive rate.
MAX_WORDS = 1 << 21

# Each hash sets four bits in one word. Its low bits select the word, and the six bits starting at
# each of these shifts select a bit.
_SHIFTS = (32, 38, 44, 50)


class BloomFilter:
    """A blocked Bloom filter over a single-column DataFrame of 64-bit hashes."""

    def __init__(self, hashes_df: DataFrame):
        value = F.col("value")
        num_words = min(1 << hashes_df.count().bit_length(), MAX_WORDS)
        bitmask = F.expr(
            " | ".join(f"shiftleft(1L, int((value >> {s}) & 63))" for s in _SHIFTS)
        )
        words_df = (
            hashes_df.toDF("value")
            .groupBy(value.bitwiseAND(num_words - 1))
            .agg(F.bit_or(bitmask))
        )
        indices, words = (column.to_numpy() for column in words_df.toArrow().columns)
        self._words = np.zeros(num_words, np.int64)
        self._words[indices] = words

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed hashes that may be in the set."""
        words = self._words[hashes & (len(self._words) - 1)]
        indices = np.arange(len(hashes))
        for shift in _SHIFTS:
            hits = np.flatnonzero(words >> (hashes >> shift & 63) & 1)
            indices = indices[hits]
            words = words[hits]
            hashes = hashes[hits]
        return indices
