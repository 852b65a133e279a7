"""DataFrame helpers for joining computed results back to input rows of any schema."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_BYTES_SETTING = "spark.catchment.llm.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column_name).cast("string")), F.lit(""))


def row_key(id_column: str, *content_columns: str | Column) -> Column:
    """Build a join key that tolerates null or duplicate ids. Duplicate rows share a key."""
    return F.struct(
        F.col(id_column).cast("long").alias("id"),
        F.xxhash64(*content_columns).alias("hash"),
    )


def join_results(df: DataFrame, key: Column, results_df: DataFrame) -> DataFrame:
    """Left join the materialized ``results_df`` to ``df`` on its unique ``key`` column."""
    key_col = temp_column_name()
    result_col = temp_column_name()
    packed_df = broadcast_if_small(results_df).select(F.struct("*").alias(result_col))
    keyed_df = df.withColumn(key_col, key)
    joined_df = keyed_df.join(
        packed_df, F.col(key_col) == F.col(result_col)["key"], "left"
    ).drop(key_col)
    return expand_struct(
        joined_df, result_col, (name for name in results_df.columns if name != "key")
    )


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Broadcast a DataFrame within the size threshold, to avoid shuffling the other join side.

    Size is measured as JSON, since compression makes the on-disk size a poor estimate.
    """
    threshold = materialized_df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    (size_bytes,) = materialized_df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    return (
        F.broadcast(materialized_df)
        if (size_bytes or 0) <= int(threshold)
        else materialized_df
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write in the ``with`` block.

    Otherwise the files remain until garbage collection, alongside those of the final join back to
    the input. An explicit session setting is left unchanged.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def temp_column_name() -> str:
    """Return a unique name for a temporary column."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(
    df: DataFrame, struct_col: str, field_names: Iterable[str]
) -> DataFrame:
    """Replace a struct column with the given fields as top-level columns."""
    return df.withColumns({name: F.col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )
