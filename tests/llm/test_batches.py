"""Tests for the size limit on Arrow batches sent to Python workers. All texts are synthetic."""

import pytest
from pyspark.sql import functions as F

from catchment.llm.batches import SLICE_BYTES, map_slices, with_computed_columns

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_OPERATORS = {
    "added": lambda df, compute: with_computed_columns(
        df, compute, "held long", F.col("text")
    ),
    "mapped": lambda df, compute: map_slices(df, compute, "held long"),
}


@pytest.mark.parametrize("way", BATCH_OPERATORS)
def test_batch_size_does_not_exceed_slice_bytes(spark, way):
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    df = spark.range(0, 3000, 1, 1).selectExpr("rpad(string(id), 4000, 'x') AS text")
    sizes = BATCH_OPERATORS[way](
        df, lambda texts: [[texts.get_total_buffer_size()] * len(texts)]
    )
    row_count, max_bytes = sizes.agg(F.count("held"), F.max("held")).first()
    assert row_count == 3000 and max_bytes <= SLICE_BYTES


def test_preserves_configured_batch_size_limit(spark, configure):
    configure(MAX_BATCH_BYTES_KEY, 5000)
    map_slices(spark.range(3), lambda ids: [ids], "id long")
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "5000"
