"""Tests for atomic layer commits and for scratch tables in the shared checkpoint directory."""

import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from catchment.sources.layer import ConcurrentChangeError
from catchment.sources.scratch import materialize, scratch_scope, get_scratch_root


def ids(df):
    return sorted(row.id for row in df.collect())


def list_layer_files(layer):
    return {path for path in Path(layer.folder).rglob("*") if path.is_file()}


def test_readers_see_previous_snapshot_until_commit(spark, layer):
    old = layer.store(a=spark.range(1), b=spark.range(1))
    with layer.change(note="second") as txn:
        txn.replace("a", spark.range(2))
        assert ids(txn["a"]) == [0, 1]
        assert ids(layer.snapshot()["a"]) == [0]
        txn.replace("b", spark.range(3))
    new = layer.snapshot()
    assert (ids(new["a"]), ids(new["b"]), new.notes) == (
        [0, 1],
        [0, 1, 2],
        {"note": "second"},
    )
    assert ids(old["a"]) == [0]


def test_failed_transaction_rolls_back(spark, layer):
    layer.store(a=spark.range(1))
    files_before = list_layer_files(layer)
    with pytest.raises(Exception, match="broken"):
        layer.store(
            a=spark.range(5),
            b=spark.range(1).select(F.raise_error("broken").cast("int")),
        )
    assert list_layer_files(layer) == files_before
    assert ids(layer.snapshot()["a"]) == [0]


def test_commit_is_rejected_after_concurrent_write(spark, layer):
    with pytest.raises(ConcurrentChangeError), layer.change() as stale_txn:
        stale_txn.replace("a", spark.range(5))
        layer.store(a=spark.range(1))
    assert ids(layer.snapshot()["a"]) == [0]


def test_replace_partitions_preserves_files_of_other_partitions(spark, layer):
    partition_key = F.expr("string(id div 10)")
    with layer.change() as first:
        first.replace_partitions(
            spark.range(0, 30, 5), F.lit("t"), partition_key, {"t": []}
        )
        first.replace("whole", spark.range(1))
    with layer.change() as second:
        second.replace_partitions(
            spark.range(11, 12), F.lit("t"), partition_key, {"t": ["1", "2"]}
        )
        second.replace("whole", spark.range(2))
    assert ids(layer.snapshot()["t"]) == [0, 5, 11]
    assert ids(second.read("t", ["1", "7"])) == [11]
    assert second.folders("t", ["0"]) == first.folders("t", ["0"])
    assert layer.superseded_folders() == first.folders("t", ["1", "2"]) + first.folders(
        "whole"
    )


def test_multi_table_write_creates_all_tables_including_empty_ones(spark, layer):
    df = spark.range(3).withColumn("extra", F.lit("x"))
    with layer.change() as txn:
        txn.replace_several(
            df, F.lit("full"), {"full": ["id"], "empty": ["extra", "id"]}
        )
    snapshot = layer.snapshot()
    assert (snapshot["full"].columns, ids(snapshot["full"])) == (["id"], [0, 1, 2])
    assert (snapshot["empty"].columns, ids(snapshot["empty"])) == (["extra", "id"], [])


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_table_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_dir = get_table_dir(materialize(spark.range(3)))
    with scratch_scope():
        scoped_dir = get_table_dir(materialize(spark.range(3)))
        assert scoped_dir.exists()
    assert unscoped_dir.parents[1] == Path(
        get_scratch_root(spark).removeprefix("file:")
    )
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_session(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_scratch_root(make_session("yarn", {"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    assert get_scratch_root(make_session("local[2]", {})) == tempfile.gettempdir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_session("yarn", {}))


def test_file_listing_is_cached_until_table_changes(spark, layer, monkeypatch):
    calls, read = [], type(spark.read).parquet
    monkeypatch.setattr(
        type(spark.read),
        "parquet",
        lambda self, *paths: calls.append(paths) or read(self, *paths),
    )
    with layer.change() as txn:
        txn.replace("a", spark.range(3))
        assert txn["a"].join(txn["a"], "id").count() == 3
        txn.append("a", spark.range(2))
    assert txn["a"].count() == txn.read("a").count() == 5
    assert len(calls) == 2
