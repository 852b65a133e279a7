"""Deterministic deduplication by key."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchment.operators.combine import join_null_safe
from catchment.operators.sieve import Sieve
from catchment.sources.scratch import materialize

# Maximum number of duplicate keys to broadcast directly. Above this, an approximate membership
# filter (Sieve) is broadcast instead.
FEW_KEYS = 500_000

DuplicateSplit = tuple[DataFrame, DataFrame]


def deduplicate(
    df: DataFrame, key: Sequence[Column | str], order_by: Sequence[Column] = ()
) -> DataFrame:
    """Keep the first row per key by ``order_by``, breaking ties on all columns from left to right.

    Ordering by every column makes the result independent of input order, so a retried task picks
    the same row. Spark plans the row number filter as a window group limit on both sides of the
    shuffle, so each task shuffles one row per key regardless of the number of duplicates.
    """
    tie_breakers = [F.asc_nulls_last(name) for name in df.columns]
    return _keep_first_per_key(df, key, [*order_by, *tie_breakers])


def deduplicate_wide(
    df: DataFrame,
    key: str,
    order_by: Mapping[str, Callable[[str], Column]],
    mark: str | None = None,
    split: DuplicateSplit | None = None,
) -> DataFrame:
    """Run :func:`deduplicate` on a wide table with few duplicates, preserving column pruning.

    ``order_by`` maps column names to sort functions. Full rows are ranked only for potentially
    duplicated keys; all other rows bypass the ranking and its shuffle. If given, ``mark`` names a
    flag column that is true for the ranked rows. ``df`` is scanned repeatedly, so it should be
    materialized. Pass ``split`` to reuse an existing :func:`split_duplicates` result.
    """
    unique_df, duplicates_df = split or split_duplicates(df, key)
    deduplicated_df = deduplicate(
        duplicates_df, [key], [sort_fn(name) for name, sort_fn in order_by.items()]
    )
    if mark:
        return unique_df.withColumn(mark, F.lit(False)).union(
            deduplicated_df.withColumn(mark, F.lit(True))
        )
    return unique_df.union(deduplicated_df)


def split_duplicates(df: DataFrame, key: str) -> DuplicateSplit:
    """Split ``df`` into rows with a unique key and potential duplicates.

    The second DataFrame holds every row with a duplicated key, and possibly a few false positives.
    Only the keys are shuffled, regardless of how many are duplicated.
    """
    duplicate_keys = materialize(
        df.groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicate_keys.count() <= FEW_KEYS:
        duplicate_keys = F.broadcast(duplicate_keys)
        return join_null_safe(df, duplicate_keys, key, "anti"), join_null_safe(
            df, duplicate_keys, key, "semi"
        )
    key_filter = Sieve.of(duplicate_keys, key)
    return key_filter.passed(df), key_filter.caught(df)


def _keep_first_per_key(
    df: DataFrame, key: Sequence[Column | str], order_by: Sequence[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
