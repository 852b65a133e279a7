"""Test that partitioned writes use a bypass-merge shuffle, which streams to disk and can't spill."""

import pytest

from catchment.catalog import QUERIES
from catchment.silver import filing
from catchment.sources.layer import Change
from tests.shuffles import get_shuffle_partition_counts

LOADING_QUERIES = [
    "gold_refresh",
    "quality_assessment",
    "quality_repair_actions",
    "silver_load",
    "silver_profile",
    "silver_quarantine_summary",
]


@pytest.mark.parametrize("name", LOADING_QUERIES)
def test_pos_and_crm_writes_cap_shuffle_partitions_at_bypass_merge_threshold(
    spark, raw, tmp_path, configure, monkeypatch, name
):
    bronze = raw.bronze(pos=[{}] * filing.BULK_PARTITIONS, crm=[{"customer_id": "C1"}])
    for table, df in bronze.items():
        df.write.parquet(f"{tmp_path}/{table}.parquet")
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    configure("spark.sql.shuffle.partitions", bypass_threshold + 1)
    configure(filing.ROWS_PER_PARTITION_SETTING, 1)
    partition_counts = []
    original_write = Change._write_routed

    def write_spy(change, df, columns):
        partition_counts.extend(
            get_shuffle_partition_counts(df, filing.PARTITION_COLUMN)
        )
        original_write(change, df, columns)

    monkeypatch.setattr(Change, "_write_routed", write_spy)
    QUERIES[name](spark, str(tmp_path))
    assert partition_counts == [bypass_threshold, bypass_threshold]
