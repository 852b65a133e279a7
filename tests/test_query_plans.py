"""Properties of the physical plans that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from catchment.catalog import QUERIES
from catchment.operators.dedup import deduplicate
from catchment.reports.customers import compute_travel_flows
from catchment.sources.scratch import materialize


@pytest.fixture
def plan(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 2000)

    def capture_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_partial_deduplication_runs_before_shuffle(sample, plan):
    physical_plan = plan(deduplicate(sample.bronze["hr_raw"], [F.trim("employee_id")]))
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", physical_plan
    )


def test_columns_are_pruned_except_for_duplicate_line_items(spark, sample, plan):
    physical_plan = plan(QUERIES["category_sales"](spark, sample.extracts))
    scans = dict(
        re.findall(
            r"(?s)BroadcastHashJoin [^\n]* (Left\w+).*?(FileScan[^\n]*)", physical_plan
        )
    )
    assert (
        "product_name" in scans["LeftSemi"] and "product_name" not in scans["LeftAnti"]
    )
    assert len(re.findall("FileScan.*product_name", physical_plan)) == 1


@pytest.mark.parametrize(
    "name",
    [
        "expansion_priority",
        "expansion_scenarios",
        "infrastructure_revenue_trend",
        "county_leaderboards",
        "dashboard_county_feed",
    ],
)
def test_expansion_queries_read_only_latest_monthly_sales_partition(
    spark, sample, monkeypatch, name
):
    warehouse_dir = sample.warehouse.folder
    read_paths = []
    original_read = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda self, *paths: read_paths.extend(paths) or original_read(self, *paths),
    )
    QUERIES[name](spark, warehouse_dir)
    assert {
        path.rpartition(".")[2] for path in read_paths if "/silver/pos/" in path
    } == {"2025-12"}


def test_recent_efficiency_prunes_columns_and_pushes_down_date_filter(
    spark, sample, plan
):
    physical_plan = plan(
        QUERIES["store_recent_efficiency"](spark, sample.warehouse.folder)
    )
    (scan,) = re.findall(r"FileScan parquet \[transaction_date.*", physical_plan)
    assert "GreaterThanOrEqual(transaction_date,2025-09-30" in scan
    columns = re.findall(r"(\w+):", scan.split("ReadSchema: struct<")[1])
    assert columns == ["transaction_date", "store_id", "customer_id", "final_price_kes"]


def test_top_n_query_avoids_global_sort(spark, sample, plan):
    physical_plan = plan(QUERIES["top_customers"](spark, sample.warehouse.folder))
    assert "TakeOrderedAndProject" in physical_plan and "Exchange" not in physical_plan


def test_skew_join_splits_hot_customer_key_across_tasks(spark, sample, plan, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    pos_df = spark.range(60_000).selectExpr(
        "if(id % 3 > 0, 'trade', string(id)) AS customer_id",
        "string(id) AS transaction_id",
        "'North' AS store_county",
        "decimal(1) AS final_price_kes",
    )
    silver = sample.warehouse.silver.snapshot()
    crm_df = (
        silver["crm"]
        .select("customer_id", "county")
        .union(spark.sql("SELECT 'trade', 'North'"))
    )
    flows_df = compute_travel_flows(materialize(pos_df), crm_df, silver["gis_counties"])
    assert flows_df.collect()[0].transactions == 40_000
    assert "skew=true" in plan(flows_df)
