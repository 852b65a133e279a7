"""Test that a bulk merge of mostly new line items writes them without staging a copy."""

from catchment.incremental import pos_merge
from catchment.incremental.pos_merge import merge_pos_load, read_merged_lines
from catchment.operators.screening import get_valid_rows
from catchment.silver.filing import CHANGED_IN_LOAD_COLUMN, ROWS_PER_PARTITION_SETTING
from catchment.silver.pos import clean_pos
from catchment.sources.scratch import materialize
from tests.rows import collect_by_key, collect_column_by_key, make_records


def test_stages_only_existing_lines(raw, layer, configure, monkeypatch):
    configure(ROWS_PER_PARTITION_SETTING, 1)
    columns = "line_item_id transaction_id transaction_date customer_id"
    staged_counts = []
    existing_rows = [
        ("stays", "T1", "2024-03-01", "C1"),
        ("moves", "T2", "2024-03-02", "C2"),
    ]
    late_rows = [
        ("moves", "T9", "2024-02-02", "C2"),
        ("lends", "T3", "2024-04-01", "C3"),
        existing_rows[0],
    ]
    new_rows = [{"transaction_id": f"N{n}", "product_id": n % 3} for n in range(40)]
    first_df = raw(
        "pos", *make_records(columns, *existing_rows, ("borrows", "T3", None, None))
    )
    second_df = raw(
        "pos", *make_records(columns, *late_rows), *new_rows, {"quantity": "two"}
    )

    def materialize_spy(df):
        materialized_df = materialize(df)
        if "old_place" in materialized_df.columns:
            staged_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(pos_merge, "materialize", materialize_spy)
    merge_pos_load(first_df, layer, 1)
    snapshot = merge_pos_load(second_df, layer, 2)
    merged_df = read_merged_lines(snapshot)
    batch_df = get_valid_rows(clean_pos(first_df.union(second_df)))
    assert staged_counts == [2]
    assert collect_by_key(
        merged_df.drop(CHANGED_IN_LOAD_COLUMN), "line_item_id"
    ) == collect_by_key(batch_df, "line_item_id")
    changed_in_load = collect_column_by_key(
        merged_df, "line_item_id", CHANGED_IN_LOAD_COLUMN
    )
    assert changed_in_load == dict.fromkeys(changed_in_load, 2) | {"stays": 1}
    assert snapshot["pos_quarantine"].count() == 1
