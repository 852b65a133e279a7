"""Test the command-line interface."""

from catchment.catalog import QUERIES
from catchment.cli import main
from catchment.plans.layers import AS_OF_SETTING
from catchment.sources.warehouse import Warehouse


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_query_shows_or_saves_result(spark, sample, tmp_path, capsys):
    main(["query", sample.warehouse.folder, "top_customers"], spark)
    assert "Platinum" in capsys.readouterr().out
    main(
        ["query", sample.extracts, "silver_stores", "--save", str(tmp_path / "out")],
        spark,
    )
    sample.answers.check("silver_stores", spark.read.parquet(str(tmp_path / "out")))


def test_query_accepts_as_of_date_override(spark, sample, tmp_path, configure):
    configure(AS_OF_SETTING, "")
    options = ["--as-of", "2021-06-30", "--save", str(tmp_path / "out")]
    main(["query", sample.warehouse.folder, "store_recent_efficiency", *options], spark)
    assert spark.read.parquet(str(tmp_path / "out")).filter("line_count > 0").isEmpty()


def test_merged_and_streamed_lines_appear_in_bronze_and_reports(spark, raw, tmp_path):
    warehouse_dir, load_dir, inbox_dir = (
        str(tmp_path / name) for name in ("warehouse", "load", "inbox")
    )
    raw("pos", {"category": "Food"}).write.parquet(load_dir)
    raw("pos", {"category": "Food", "line_item_id": "streamed"}).write.parquet(
        inbox_dir
    )

    main(["merge", warehouse_dir, "pos", "--load", load_dir, "--load-no", "1"], spark)
    main(["stream", warehouse_dir, "silver_pos", "--inbox", inbox_dir], spark)
    assert QUERIES["category_sales"](spark, warehouse_dir).first().revenue_kes == 20
    assert Warehouse(spark, warehouse_dir).bronze.snapshot()["pos_raw"].count() == 2


def test_compaction_preserves_rows_and_supersedes_small_folders(
    spark, tmp_path, capsys
):
    layer = Warehouse(spark, str(tmp_path)).layer("appended")
    with layer.change() as change:
        for start in (0, 2):
            change.append("t", spark.range(start, start + 2))
    main(["compact", str(tmp_path), "appended"], spark)
    main(["superseded", str(tmp_path), "appended"], spark)
    assert sorted(row.id for row in layer.snapshot()["t"].collect()) == [0, 1, 2, 3]
    assert sorted(capsys.readouterr().out.split()) == sorted(change.folders("t"))
