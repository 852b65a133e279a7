"""Split a DataFrame by key membership with a Bloom filter, avoiding a shuffle.

A join would shuffle every row once the key set is too large to broadcast. ``Sieve`` broadcasts a
Bloom filter of bounded size instead. It matches every row whose key is in the set, null included,
plus all rows of some false-positive keys. Use it only for operations that leave those
false-positive rows unchanged.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Caps the broadcast row count. Two million keys give a false-positive rate of about 1%.
WORDS = 1 << 19


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter on the ``key`` column. Each value sets three bits in one of the ``words``."""

    key: str
    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Sieve":
        """Build a filter from the keys of ``df``. Filtered tables must use the same key type."""
        words = df.groupBy(_word(key).alias("_word")).agg(
            F.bit_or(_bits(key)).alias("_bits")
        )
        return cls(key, words)

    def caught(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the set, including false positives."""
        return self._sift(df, "semi")

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the remaining rows, whose key is definitely not in the set."""
        return self._sift(df, "anti")

    def _sift(self, df: DataFrame, how: str) -> DataFrame:
        missing_bits = _bits(self.key).bitwiseAND(F.bitwise_not("_bits"))
        might_contain = (_word(self.key) == F.col("_word")) & (missing_bits == 0)
        return df.join(F.broadcast(self.words), might_contain, how)


def _word(key: str) -> Column:
    return F.xxhash64(key).bitwiseAND(WORDS - 1)


def _bits(key: str) -> Column:
    bit_positions = (
        f"int(shiftright(xxhash64(`{key}`), {shift}) & 63)" for shift in (40, 46, 52)
    )
    return F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
