"""Test that each incremental load yields the same table as batch cleaning all data so far."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.business import DEFAULT_AS_OF
from catchment.incremental import loads
from catchment.incremental.crm_upsert import LOAD_REPORT_TABLE, upsert_crm_load
from catchment.incremental.loads import is_load_applied, record_applied
from catchment.incremental.pos_merge import (
    build_id_range_filter,
    merge_pos_load,
    read_merged_lines,
)
from catchment.operators.screening import get_valid_rows, get_quarantined_rows
from catchment.plans.silver_load import load_silver
from catchment.silver.crm import clean_crm
from catchment.silver.filing import (
    CHANGED_IN_LOAD_COLUMN,
    LOAD_TIMESTAMP_COLUMN,
    ROWS_PER_PARTITION_SETTING,
)
from catchment.silver.pos import clean_pos
from catchment.sources.schemas import SILVER_COLUMNS
from tests.rows import collect_by_key, collect_column_by_key
from tests.shuffles import count_shuffled_rows


def split_into_loads(df: DataFrame, num_loads: int):
    """Yield (load number, load rows, cumulative rows), split by row hash, not by key or time."""
    load_dfs = [
        df.filter(F.pmod(F.xxhash64("*"), num_loads) == i) for i in range(num_loads)
    ]
    for load_no, load_df in enumerate(load_dfs, start=1):
        yield load_no, load_df, reduce(DataFrame.union, load_dfs[:load_no])


def get_rewritten_partitions(before, after, table):
    """Return the partitions whose folders differ between two snapshots."""
    names = {*before.partitions(table), *after.partitions(table)}
    return {
        name
        for name in names
        if before.folders(table, [name]) != after.folders(table, [name])
    }


def sold_on(day, **values):
    ids = {"line_item_id": f"L{day}", "transaction_id": f"T{day}"}
    return ids | {"transaction_date": f"2024-03-0{day} 12:00:00"} | values


def test_merge_matches_batch_result_after_every_load(corrupted, layer):
    before, changed_in_load = {}, {}
    for load_no, load_df, cumulative_df in split_into_loads(
        corrupted.bronze["pos_raw"], 3
    ):
        snapshot = merge_pos_load(load_df, layer, load_no)
        batch_df = clean_pos(cumulative_df)
        after = collect_by_key(get_valid_rows(batch_df), "line_item_id")
        changed_in_load |= {
            key: load_no for key, row in after.items() if before.get(key) != row
        }
        expected = {key: (*row, changed_in_load[key]) for key, row in after.items()}
        assert collect_by_key(read_merged_lines(snapshot), "line_item_id") == expected
        quarantined_df = get_quarantined_rows(snapshot["pos_quarantine"])
        assert set(quarantined_df.collect()) == set(
            get_quarantined_rows(batch_df).collect()
        )
        before = after


def test_late_rows_move_remove_and_backfill_lines_without_rewriting_other_months(
    raw, layer
):
    def make_line(line_item_id, transaction_id, sale_date, **values):
        return {
            "line_item_id": line_item_id,
            "transaction_id": transaction_id,
            "transaction_date": sale_date,
        } | values

    first_df = raw(
        "pos",
        make_line("moves", "T1", "2024-03-01"),
        make_line("spoilt", "T2", "2024-04-02"),
        make_line("undated", "T3", None),
        make_line("leaves-basket", "T4", "2024-05-02", customer_id="lender"),
        make_line("loses-customer", "T4", "2024-05-02", customer_id=None),
        make_line("resent", "T5", "2024-09-01"),
    )
    second_df = raw(
        "pos",
        make_line("moves", "T1", "2024-02-01"),
        make_line("spoilt", "T2", "2024-04-01", quantity="two"),
        make_line("undated", "T3", "2024-06-01"),
        make_line("leaves-basket", "T9", "2024-05-01"),
        make_line("resent", "T5", "2024-09-02"),
        make_line("new", "T6", "2024-09-03"),
    )
    before = merge_pos_load(first_df, layer, 1)
    merge_pos_load(second_df, layer, 2)
    after = merge_pos_load(raw("pos", make_line("latecomer", "T3", None)), layer, 3)

    lines = collect_by_key(read_merged_lines(after), "line_item_id")
    month_and_load_by_id = {
        key: (row.transaction_date.month, row[CHANGED_IN_LOAD_COLUMN])
        for key, row in lines.items()
    }
    assert month_and_load_by_id == {
        "moves": (2, 2),
        "undated": (6, 2),
        "latecomer": (6, 3),
        "leaves-basket": (5, 2),
        "loses-customer": (5, 2),
        "resent": (9, 1),
        "new": (9, 2),
    }
    assert lines["loses-customer"].customer_id is None
    assert [row.raw_row.line_item_id for row in after["pos_quarantine"].collect()] == [
        "spoilt"
    ]
    assert after.folders("pos", ["2024-09"])[:1] == before.folders("pos", ["2024-09"])


def test_correction_rewrites_only_affected_day_partition_and_bucket(
    raw, layer, configure
):
    configure(ROWS_PER_PARTITION_SETTING, 1)
    lines = [
        sold_on(n % 9 + 1, line_item_id=f"L{n}", transaction_id=n) for n in range(1000)
    ]
    bronze = raw.bronze(pos=lines, crm=[{"customer_id": n} for n in range(20)])
    before = load_silver(bronze, layer, DEFAULT_AS_OF, tables=["pos", "crm"])

    correction_df = raw("pos", lines[4] | {"transaction_date": "2024-03-05 11:00:00"})
    merge_pos_load(correction_df, layer, 1)
    after = upsert_crm_load(
        raw("crm", {"customer_id": 4, "record_version": 2}), layer, 1
    )
    assert get_rewritten_partitions(before, after, "pos") == {"2024-03-05"}
    assert (
        len(get_rewritten_partitions(before, after, "crm"))
        == 1
        < len(after.partitions("crm"))
    )
    batch_df = get_valid_rows(clean_pos(bronze["pos_raw"].union(correction_df)))
    assert set(after["pos"].drop(LOAD_TIMESTAMP_COLUMN).collect()) == set(
        batch_df.collect()
    )
    versions = collect_column_by_key(after["crm"], "customer_id", "record_version")
    assert versions == dict.fromkeys(map(str, range(20))) | {"4": 2}


def test_first_correction_splits_small_month_into_daily_partitions(raw, layer):
    snapshots = [
        merge_pos_load(raw("pos", *rows), layer, load_no)
        for load_no, rows in enumerate(
            [
                map(sold_on, (1, 2, 3)),
                *([sold_on(d, extracted_timestamp="0")] for d in (1, 2)),
            ],
            1,
        )
    ]
    assert snapshots[0].partitions("pos") == ["2024-03"]
    assert get_rewritten_partitions(snapshots[1], snapshots[2], "pos") == {"2024-03-02"}


@pytest.mark.parametrize("few_keys", [0, 1000])
def test_partition_rewrite_does_not_shuffle_unchanged_rows(
    spark, layer, configure, monkeypatch, few_keys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(loads, "FEW_KEYS", few_keys)
    existing_df = spark.range(300).selectExpr("id", "'old' AS note")
    snapshot = layer.store(pos=existing_df, pos_quarantine=existing_df.limit(0))
    old_location_expr = "named_struct('table', 'pos', 'partition', '') AS old_place"
    changed_df = spark.range(3).selectExpr("id", "'new' AS note", old_location_expr)
    _, rewritten_df = loads.plan_partition_rewrite(snapshot, "pos", changed_df, "id")
    assert count_shuffled_rows(rewritten_df, "note") <= 3
    assert collect_column_by_key(rewritten_df, "id", "note") == {
        n: "new" if n < 3 else "old" for n in range(300)
    }


def test_redelivered_lines_without_ids_are_deduplicated(raw, layer):
    load_df = raw("pos", {"transaction_id": None}, {"line_item_id": None})
    for load_no in (1, 2):
        snapshot = merge_pos_load(load_df, layer, load_no)
        assert (snapshot["pos"].count(), snapshot["pos_quarantine"].count()) == (1, 1)


def test_outlier_id_does_not_widen_id_range_filter(spark):
    ids_df = spark.range(1_000_000).selectExpr("format_string('T-%07d', id) AS name")
    load_df = ids_df.filter("name >= 'T-0995000' OR name = 'T-0000007'")
    assert ids_df.filter(build_id_range_filter(load_df)).count() == 5001


def test_merge_is_atomic_and_idempotent(raw, layer, monkeypatch):
    merge_pos_load(raw("pos"), layer, 1)
    load_df = raw("pos", {})

    def raise_connection_error(*_):
        raise ConnectionError("cluster lost")

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(loads, "record_applied", raise_connection_error)
        merge_pos_load(load_df, layer, 2)
    assert read_merged_lines(layer.snapshot()).isEmpty()

    snapshot = merge_pos_load(load_df, layer, 2)
    assert merge_pos_load(load_df, layer, 2).version == snapshot.version
    assert read_merged_lines(merge_pos_load(raw("pos"), layer, 3)).count() == 1


def test_merge_rejects_target_table_without_raw_values(raw, layer):
    layer.store(pos=raw("pos"), crm=raw("crm"))
    for apply_load in (merge_pos_load, upsert_crm_load):
        with pytest.raises(ValueError, match="full load"):
            apply_load(raw("pos"), layer, 1)


def test_applied_loads_are_recorded_as_contiguous_ranges(layer):
    with layer.change() as change:
        for load_no in (5, 1, 2, 4, 9, 3):
            record_applied(change, "t", load_no)
    assert list(layer.snapshot().notes.values()) == [[[1, 5], [9, 9]]]
    assert [n for n in range(12) if is_load_applied(change, "t", n)] == [
        1,
        2,
        3,
        4,
        5,
        9,
    ]


def test_upsert_matches_batch_result_and_reports_change_counts(corrupted, layer):
    before = {}
    for load_no, load_df, cumulative_df in split_into_loads(
        corrupted.bronze["crm_raw"], 3
    ):
        snapshot = upsert_crm_load(load_df, layer, load_no)
        batch_df = clean_crm(cumulative_df)
        after = collect_by_key(get_valid_rows(batch_df), "customer_id")
        assert (
            collect_by_key(
                snapshot["crm"].select(*SILVER_COLUMNS["crm"]), "customer_id"
            )
            == after
        )
        quarantined_df = get_quarantined_rows(snapshot["crm_quarantine"])
        assert set(quarantined_df.collect()) == set(
            get_quarantined_rows(batch_df).collect()
        )
        assert collect_by_key(snapshot[LOAD_REPORT_TABLE], "load_no")[load_no] == (
            load_no,
            load_df.count(),
            len(after.keys() - before.keys()),
            sum(after[key] != before[key] for key in after.keys() & before.keys()),
            len(before.keys() - after.keys()),
            len(after),
            sum(row.customer_status == "Active" for row in after.values()),
        )
        before = after


def test_upsert_ignores_stale_version_even_if_latest_is_quarantined(raw, layer):
    def make_customers(version):
        return [
            {"customer_id": customer_id, "record_version": version}
            for customer_id in "AB"
        ]

    first_snapshot = upsert_crm_load(raw("crm", *make_customers(2)), layer, 1)
    upsert_crm_load(raw("crm", make_customers(3)[1] | {"last_name": None}), layer, 2)
    last_snapshot = upsert_crm_load(raw("crm", *make_customers(1)), layer, 3)
    assert collect_column_by_key(
        last_snapshot["crm"], "customer_id", "record_version"
    ) == {"A": 2}
    assert (
        last_snapshot["crm"].first()[LOAD_TIMESTAMP_COLUMN]
        == first_snapshot["crm"].first()[LOAD_TIMESTAMP_COLUMN]
    )
    changes_df = (
        last_snapshot[LOAD_REPORT_TABLE]
        .orderBy("load_no")
        .select("inserted", "updated", "removed")
    )
    assert changes_df.collect() == [(2, 0, 0), (0, 0, 1), (0, 0, 0)]
    assert (
        upsert_crm_load(raw("crm", *make_customers(9)), layer, 3).version
        == last_snapshot.version
    )
