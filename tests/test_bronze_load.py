"""Test the control totals of a bronze load."""

from catchment.plans.bronze_load import LOAD_REPORT, export_sources, load_bronze
from catchment.sources.layer import Change
from tests.rows import collect_by_key


def test_control_totals_do_not_use_observed_metrics_during_write(
    raw, layer, tmp_path, monkeypatch, capsys
):
    # These edge-case values are synthetic.
    stores = [{"store_id": "é\r", "store_name": 'a,"b"'}]
    export_sources(raw.bronze(stores=stores), str(tmp_path / "csv"))
    original_replace = Change.replace
    monkeypatch.setattr(
        Change,
        "replace",
        lambda self, table, df: df.explain() or original_replace(self, table, df),
    )
    bronze = load_bronze(str(tmp_path / "csv"), layer)
    assert "CollectMetrics" not in capsys.readouterr().out
    totals = collect_by_key(bronze[LOAD_REPORT], "table_name")["stores_raw"]
    expected_nulls = len(bronze["stores_raw"].columns) - 4
    assert (totals.rows_loaded, totals.null_cells, totals.text_length) == (
        1,
        expected_nulls,
        14,
    )
