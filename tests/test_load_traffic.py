"""A POS load scans for duplicates once and writes in tasks small enough to sort in memory."""

import pytest
from pyspark.sql import functions as F

from catchment import session
from catchment.catalog import QUERIES
from catchment.operators import dedup
from catchment.operators.codebook import Codebook

LOADING_QUERIES = [
    "silver_pos",
    "gold_refresh",
    "quality_assessment",
    "quality_repair_actions",
    "silver_load",
    "silver_profile",
    "silver_quarantine_summary",
]


@pytest.mark.parametrize("name", LOADING_QUERIES)
def test_line_item_ids_are_scanned_for_duplicates_once(
    spark, raw, tmp_path, monkeypatch, name
):
    for table, bronze_df in raw.bronze(
        pos=[{}, {}, {"line_item_id": "L000000"}]
    ).items():
        bronze_df.write.parquet(f"{tmp_path}/{table}.parquet")
    keys, original_materialize = [], dedup.materialize
    monkeypatch.setattr(
        dedup,
        "materialize",
        lambda df: keys.extend(df.columns) or original_materialize(df),
    )
    QUERIES[name](spark, str(tmp_path))
    assert keys.count("line_item_id") == 1


def test_encoded_write_splits_large_partition_and_preserves_rows(
    spark, layer, monkeypatch
):
    monkeypatch.setattr(session, "SMALL_TASK_BYTES", 4000)
    df = spark.range(0, 4000, 1, 4).withColumn("name", F.lit("tea"))
    with layer.change() as change:
        change.replace_partitions(
            df, F.lit("t"), F.lit("a"), {"t": []}, Codebook(df, ["name"])
        )
    assert len(change["t"].inputFiles()) > 1
    assert sorted(change["t"].collect()) == df.collect()
    assert spark.conf.get(session.TASK_BYTES_SETTING, None) is None


@pytest.mark.parametrize(
    ("own", "used"), [("1GB", "16777216"), ("8m", "8m"), ("900", "900")]
)
def test_configured_task_size_is_restored_after_overlapping_writes(
    spark, configure, own, used
):
    configure(session.TASK_BYTES_SETTING, own)
    first_context = session.small_tasks(spark)
    first_context.__enter__()
    with session.small_tasks(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(session.TASK_BYTES_SETTING) == used
    assert spark.conf.get(session.TASK_BYTES_SETTING) == own
