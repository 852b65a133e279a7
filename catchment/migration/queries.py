"""Run the migration parity check on a warehouse or a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from catchment.migration.parity import check_parity
from catchment.plans.layers import open_layers
from catchment.sources.warehouse import Warehouse


def warehouse_legacy_parity(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report, per silver and gold column, how many rows differ under the legacy logic and why."""
    layers = open_layers(spark, folder)
    workspace = Warehouse(spark, output)
    return check_parity(
        layers.bronze, layers.stored_silver(workspace), workspace, layers.as_of
    )
