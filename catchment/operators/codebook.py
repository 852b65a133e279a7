"""Dictionary encoding of long, frequently repeated values to reduce shuffle size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.sources.scratch import materialize

# Caps the size of the broadcast dictionary. Values without a code are left unencoded.
MAX_CODES = 100_000


class Codebook:
    """A dictionary of integer codes for the value combinations of ``columns`` in ``examples``."""

    def __init__(self, examples: DataFrame, columns: Sequence[str]):
        self._columns = columns
        most_frequent = (
            examples.groupBy(*columns).count().orderBy(F.desc("count")).limit(MAX_CODES)
        )
        entries = most_frequent.select(F.struct(*columns).alias("_entry"))
        # Materialize so that encoding, decoding and any retried task see the same codes.
        self._codes = materialize(
            entries.withColumn("_code", F.monotonically_increasing_id())
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``_code`` and set the encoded columns to null in rows that match the dictionary."""
        join_condition = F.struct(*self._columns) == F.col("_entry")
        joined = df.join(F.broadcast(self._codes), join_condition, "left")
        encoded_cols = {
            name: F.when(F.isnull("_code"), F.col(name)) for name in self._columns
        }
        return joined.withColumns(encoded_cols).drop("_entry")

    def decode(self, df: DataFrame) -> DataFrame:
        """Restore the original values of a DataFrame produced by :meth:`encode`."""
        decoded_cols = {
            name: F.coalesce(name, f"_entry.{name}") for name in self._columns
        }
        joined = df.join(F.broadcast(self._codes), "_code", "left")
        return joined.withColumns(decoded_cols).drop("_code", "_entry")
