"""Tests that streaming results match batch results regardless of file order or restarts."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from catchment.incremental.pos_merge import CHANGED_IN_LOAD_COLUMN, read_merged_lines
from catchment.streaming import daily_revenue, quality_monitor
from catchment.streaming.silver_pos import start_silver_pos
from catchment.streaming.till_feed import read_pos_stream


@pytest.fixture
def replay(spark, layer, tmp_path):
    """Return a runner that streams one file per micro-batch and replays the first batch.

    Simulates a crash after the first batch is written but before its checkpoint commit.
    """
    input_dir = str(tmp_path / "inbox")

    def process_batches(batches, start_query):
        for df in batches:
            df.coalesce(1).write.mode("append").parquet(input_dir)
        start_query(
            read_pos_stream(spark, input_dir, files_per_batch=1), layer
        ).awaitTermination()

    def run(start_query, first_batch, *remaining_batches):
        process_batches([first_batch], start_query)
        for commit_file in Path(layer.folder).glob("checkpoints/*/commits/*"):
            commit_file.unlink()
        process_batches(remaining_batches, start_query)
        return layer.snapshot()

    return run


def test_streaming_silver_pos_matches_batch_result(corrupted, replay):
    df = corrupted.bronze["pos_raw"]
    batches = [df.filter(F.pmod(F.hash("*"), 3) == bucket) for bucket in range(3)]
    snapshot = replay(start_silver_pos, *batches)
    assert snapshot.version == 3
    corrupted.answers.check(
        "silver_pos", read_merged_lines(snapshot).drop(CHANGED_IN_LOAD_COLUMN)
    )


def test_daily_revenue_deduplicates_and_counts_late_rows(raw, replay):
    def make_sale(line_item_id, amount, event_time, arrival_time):
        timestamps = {
            "transaction_date": event_time,
            "extracted_timestamp": arrival_time,
        }
        return {"line_item_id": line_item_id, "final_price_kes": amount} | timestamps

    future_dated = make_sale("A", 1, "2035-01-01", "2025-03-01")
    at_cutoff = make_sale("B", "10.0", "2025-03-05 12:00:00", "2025-03-12 12:00:00")
    past_cutoff = make_sale(
        "C", 100, "2025-03-05 12:00:00", "2025-03-12 12:00:00.000001"
    )
    invalid_price = make_sale("B", "n/a", "2025-03-05", "unknown")
    snapshot = replay(
        daily_revenue.start_daily_revenue,
        raw("pos", future_dated, at_cutoff, past_cutoff, invalid_price),
        raw("pos", at_cutoff | {"final_price_kes": "10"}, past_cutoff, invalid_price),
        raw(
            "pos",
            make_sale("D", 5, "2025-03-01", "2025-03-02"),
            make_sale("E", 7, None, "2025-03-02"),
        ),
    )
    assert sorted(snapshot[daily_revenue.TABLE].collect()) == [
        ("S1", date(2025, 3, 1), 1, 5, 5, 0),
        ("S1", date(2025, 3, 5), 2, 10, 15, 2),
        ("S1", date(2035, 1, 1), 1, 1, 1, 0),
    ]


def test_quality_monitor_aggregates_daily_metrics_across_batches(raw, replay):
    stores = raw("stores", {"store_id": "S1"})
    invalid_row = {
        "final_price_kes": "-1",
        "transaction_date": "soon",
        "store_id": "S9",
    }
    snapshot = replay(
        lambda stream_df, layer: quality_monitor.start_quality_monitor(
            stream_df, stores, layer
        ),
        raw("pos", invalid_row, *[{}] * 500),
        raw("pos", invalid_row | {"extracted_timestamp": "2025-05-01 02:00:00"}),
        raw("pos", *[{}] * 499),
    )
    assert sorted(snapshot[quality_monitor.TABLE].collect()) == [
        ("2025-05-01", 1, 0, 1, 1, 0, "FAILED"),
        ("2025-06-02", 1000, 999, 1, 1, 99.9, "MET"),
    ]
