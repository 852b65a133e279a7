"""Tests that shards are balanced, complete and deterministic."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from catchment.llm.queries import document_shards, read_table
from catchment.llm.sharding import (
    assign_shards,
    assign_row_numbers,
    permute,
    write_shards,
)
from tests.llm.corpus import collect_sorted, make_documents_with_ids


@pytest.mark.parametrize("total", [0, 1, 2, 5, 17, 100, 1025])
def test_permute_is_bijective(spark, total):
    positions_df = spark.range(total).select(permute(spark, F.col("id"), total, seed=3))
    assert sorted(position for (position,) in positions_df.collect()) == list(
        range(total)
    )


def test_order_is_shuffled_and_depends_only_on_seed(spark):
    df = spark.range(2000).toDF("doc_id")
    first = collect_sorted(assign_shards(df, 7, seed=1), "shard", "slot")
    assert first == collect_sorted(
        assign_shards(df.repartition(5), 7, seed=1), "shard", "slot"
    )
    second = collect_sorted(assign_shards(df, 7, seed=2), "shard", "slot")
    assert sum(a == b for a, b in zip(first, second)) < 10
    assert abs(np.corrcoef(range(2000), [slot for _, slot in first])[0, 1]) < 0.1
    assert sorted(slot * 7 + shard for shard, slot in first) == list(range(2000))


def test_row_numbers_follow_sort_order_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df, total = assign_row_numbers(
        spark.range(500).selectExpr("-3 * id AS doc_id"), ["doc_id"]
    )
    assert (collect_sorted(numbered_df, "row_number"), total) == (list(range(500)), 500)


def test_assigns_slots_to_nulls_ties_and_duplicate_rows(spark):
    rows = [(None, None), (None, "a"), (1, "a"), (1, "b"), *[(2, "same")] * 30]
    results = [
        Counter(assign_shards(make_documents_with_ids(spark, input_rows), 4).collect())
        for input_rows in (rows, rows[::-1])
    ]
    assert results[0] == results[1]
    assert sorted(row.slot * 4 + row.shard for row in results[0]) == list(range(34))
    assert {row.row_number for row in results[0] if row.doc_id is None} == {0, 1}


def test_written_shards_are_sorted_by_slot(spark, tmp_path: Path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_shards(
        assign_shards(spark.range(301).toDF("doc_id"), 3), str(tmp_path / "out")
    )
    for shard, size in enumerate([101, 100, 100]):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(size))


def test_query_covers_all_documents_without_python_udfs(spark, sample):
    shards_df = document_shards(spark, sample.extracts)
    texts = collect_sorted(read_table(spark, sample.extracts, "documents"), "text")
    expected = [(len(text.encode()) + 16, zlib.crc32(text.encode())) for text in texts]
    assert collect_sorted(shards_df, "size", "text_crc32") == expected
    assert Counter(collect_sorted(shards_df, "shard")) == dict.fromkeys(
        range(40), len(texts) // 40
    )
    assert "Python" not in shards_df._jdf.queryExecution().executedPlan().toString()
