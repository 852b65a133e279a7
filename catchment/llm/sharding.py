"""Deterministic shuffling into equal-sized shards, using only built-in Spark functions.

Rows are numbered from 0 to n - 1, and a keyed Feistel network maps each number to a position in
the same range (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). Shard and slot
are the remainder and quotient of that position. Changing the seed therefore only changes a
projection over the numbered rows: a new epoch needs no sort, shuffle or lookup table.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment.llm.frames import temp_column_name
from catchment.sources.scratch import materialize

FEISTEL_ROUNDS = 6

# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
_ROW_BITS = 33


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` columns.

    Shard sizes differ by at most one row, and slots within a shard are contiguous from 0. The
    result depends on the data and the seed, not on the input partitioning. See
    ``assign_row_numbers`` for how nulls, ties and duplicate rows are handled. With fewer rows than
    shards, the last shards are empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    numbered_df, row_count = assign_row_numbers(df, order_by)
    position_col = temp_column_name()
    shard = (F.col(position_col) % num_shards).cast("int")
    return (
        numbered_df.withColumn(
            position_col, permute(df.sparkSession, F.col("row_number"), row_count, seed)
        )
        .withColumns(
            {"shard": shard, "slot": _integer_divide(F.col(position_col), num_shards)}
        )
        .drop(position_col)
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files by name yields slot order.

    Rows are range-partitioned by shard and slot, so one shard can span many tasks.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def assign_row_numbers(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Return ``df`` with a zero-based ``row_number`` ordered by ``order_by``, and the row count.

    Nulls sort first, and ties are broken by a hash of the whole row. Duplicate rows get consecutive
    numbers and are distributed across tasks like any other rows, so they don't cause skew.
    """
    data_cols = [f"column_{i}" for i in range(len(df.columns))]
    sort_keys = [f"key_{i}" for i in range(len(order_by) + 1)]
    # Sort before assigning IDs to duplicates, so that a retried task assigns the same IDs.
    sorted_df = materialize(
        df.select("*", *order_by, F.xxhash64(F.to_json(F.struct("*"))))
        .toDF(*data_cols, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("copy", F.monotonically_increasing_id())
        .repartitionByRange(*sort_keys, "copy")
        .sortWithinPartitions(*sort_keys)
        .select(*data_cols, F.monotonically_increasing_id().alias("serial"))
    )

    # Convert partition-local indices to global row numbers using cumulative partition sizes.
    partition_id = F.shiftright("serial", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(p, 0)
            for p in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    offset = F.from_json(F.lit(str(offsets)), "array<long>")[partition_id]
    temp_col = temp_column_name()
    numbered_df = sorted_df.select(
        *data_cols, offset + F.col("serial") % (1 << _ROW_BITS)
    )
    numbered_df = numbered_df.toDF(*df.columns, temp_col).withColumn(
        "row_number", F.col(temp_col)
    )
    return numbered_df.drop(temp_col), offsets[-1]


def permute(spark: SparkSession, index: Column, domain_size: int, seed: int) -> Column:
    """Map ``index`` through a seeded permutation of 0 to ``domain_size`` - 1.

    The Feistel network permutes a range padded to the next perfect square. Out-of-range results
    are permuted again until they are back in range (cycle walking). Spark expressions can't loop
    indefinitely, so jobs over ``spark.range`` first find a step limit that suffices for all inputs.
    """
    radix = math.isqrt(max(domain_size - 1, 0)) + 1

    def cycle_walk(start: Column, max_steps: int) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(max_steps)),
            _feistel(start, radix, seed),
            lambda acc, _: F.when(acc < domain_size, acc).otherwise(
                _feistel(acc, radix, seed)
            ),
        )

    max_steps = 4
    while (
        spark.range(domain_size)
        .filter(cycle_walk(F.col("id"), max_steps) >= domain_size)
        .count()
    ):
        max_steps *= 2
    return cycle_walk(index, max_steps)


def _feistel(value: Column, radix: int, seed: int) -> Column:
    """Permute 0 to ``radix``² - 1, using a value's two base-``radix`` digits as the halves."""

    def make_state(left: Column, right: Column) -> Column:
        return F.struct(left.alias("left"), right.alias("right"))

    def apply_round(state: Column, round_no: Column) -> Column:
        round_hash = F.pmod(
            F.xxhash64(F.lit(seed).cast("long"), round_no, state["right"]), F.lit(radix)
        )
        return make_state(state["right"], (state["left"] + round_hash) % radix)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)),
        make_state(_integer_divide(value, radix), value % radix),
        apply_round,
        lambda state: state["left"] * radix + state["right"],
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor).cast("long"))
