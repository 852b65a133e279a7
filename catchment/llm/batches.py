"""Helpers for applying vectorised Python functions to a DataFrame in size-bounded Arrow slices."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from catchment.llm.frames import temp_column_name, expand_struct

# Intermediate arrays are 10-30x the size of the input text, so this bounds per-task memory.
SLICE_BYTES = 2 << 20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# A batch includes the row that exceeds this limit, so leave headroom for it to fit in one slice.
_BATCH_BYTES = SLICE_BYTES * 7 // 8

BatchFunction = Callable[..., Sequence]


def with_computed_columns(
    df: DataFrame, batch_fn: BatchFunction, schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns of ``schema``, computed from ``inputs``. Other columns stay in the JVM.

    ``batch_fn`` takes one Arrow array per input and returns one array or list per new column.
    Spark broadcasts its closure, so anything it captures must be bounded in size.
    """
    limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in iter_slices(batch.flatten()):
                yield to_record_batch(
                    batch_fn(*columns), arrow_schema
                ).to_struct_array()
        release_memory()

    # Wrapping the UDF in explode() stops Spark from re-evaluating it for a downstream filter.
    result_col = temp_column_name()
    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    result_df = df.withColumn(result_col, F.explode(F.array(compute_udf(input_struct))))
    return expand_struct(result_df, result_col, spark_schema.names)


def map_slices(df: DataFrame, batch_fn: BatchFunction, schema: str) -> DataFrame:
    """Map each slice of ``df``, passed as one Arrow array per column, to any number of rows."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = arrow_schema_of(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in iter_slices(batch.columns):
                yield to_record_batch(batch_fn(*columns), arrow_schema)
        release_memory()

    return df.mapInArrow(map_batches, schema)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one slice, unless the session already configures a limit.

    By default a batch holds 10,000 rows, and its copies in the JVM and the Python worker use
    unbounded off-heap memory. Spark reads the setting only at execution time, so it is left set
    on the session.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system.

    Python workers are reused, so each allocator would otherwise retain its peak from earlier jobs.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def arrow_schema_of(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema. Requires a session, so it is driver-only."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, cast to ``schema``."""
    arrays = [
        (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )
        for values, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array over ``data`` without copying it. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unflatten_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_python_values(values: pa.Array) -> list:
    """Convert strings or binaries to Python objects, and numeric lists to NumPy arrays."""
    return values.to_numpy(zero_copy_only=False).tolist()


def iter_slices(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    """Yield row slices of at most ``SLICE_BYTES``. An oversized row gets its own slice."""
    row_bytes = np.full(len(columns[0]), 8 * len(columns))
    for column in columns:
        if pa.types.is_list(column.type):
            row_bytes += 8 * pc.list_value_length(column).fill_null(0).to_numpy()
        elif column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    end_offsets, start = np.cumsum(row_bytes), 0
    while start < len(end_offsets):
        limit = end_offsets[start] - row_bytes[start] + SLICE_BYTES
        stop = max(start + 1, int(np.searchsorted(end_offsets, limit, "right")))
        yield [column[start:stop] for column in columns]
        start = stop
