"""Unified read access to bronze, silver and gold tables, whether stored or derived on demand."""

from collections import ChainMap
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from catchment.business import DEFAULT_AS_OF
from catchment.functions.months import add_months, month_end
from catchment.gold.customers import aggregate_customer_purchases
from catchment.gold.stores import build_sales_profile, with_store_benchmarks
from catchment.gold.tables import derive_gold
from catchment.plans.gold_refresh import get_up_to_date_marts
from catchment.plans.silver_load import load_silver
from catchment.silver.filing import (
    get_latest_sales_month,
    get_quarantine_table_name,
    read_sales_partitions,
)
from catchment.silver.tables import derive_silver
from catchment.sources.layer import Snapshot
from catchment.sources.schemas import SILVER_COLUMNS
from catchment.sources.scratch import materialize
from catchment.sources.tables import (
    LazyTables,
    Tables,
    read_extracts,
    read_map_extracts,
)
from catchment.sources.warehouse import Warehouse

AS_OF_SETTING = "spark.catchment.asOf"

# The POS columns used by the marts and the sales reports.
SALES_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "store_id",
    "store_county",
    "customer_id",
    "quantity",
    "discount_kes",
    "final_price_kes",
    "payment_method",
)


@dataclass(frozen=True)
class Layers:
    """The bronze, silver, gold and map tables, keyed by name, with their as-of date."""

    bronze: Tables
    silver: Tables
    gold: Tables
    maps: Tables
    as_of: date
    published_silver: Snapshot
    stored_marts: frozenset[str]

    def silver_for_months(self, start_date: date, end_date: date) -> Tables:
        """Return silver with ``pos`` pruned to the months from ``start_date`` to ``end_date``.

        Partition pruning only applies to a stored ``pos`` table. A derived one is returned
        unfiltered, so callers must still apply their own date filter.
        """
        if "pos" not in self.published_silver:
            return self.silver
        pos_df = read_sales_partitions(
            self.published_silver, start_date.replace(day=1), month_end(end_date)
        )
        return ChainMap({"pos": pos_df}, self.silver)

    def silver_for_recent_months(self, num_months: int) -> Tables:
        """Return :meth:`silver_for_months` for the as-of month and the ``num_months`` before it."""
        return self.silver_for_months(add_months(self.as_of, -num_months), self.as_of)

    def silver_for_latest_month(self) -> Tables:
        """Return :meth:`silver_for_months` for the latest sales month up to the as-of month."""
        if "pos" not in self.published_silver:
            return self.silver
        month = get_latest_sales_month(self.published_silver, self.as_of)
        return self.silver_for_months(month, month)

    def stored_silver(
        self, warehouse: Warehouse, tables: tuple[str, ...] = tuple(SILVER_COLUMNS)
    ) -> Tables:
        """Return stored silver and quarantine tables, loading them into ``warehouse`` if needed."""
        if all(
            get_quarantine_table_name(table) in self.published_silver
            for table in tables
        ):
            return self.published_silver
        return load_silver(self.bronze, warehouse.silver, self.as_of, tables=tables)

    def buying_customers(self) -> DataFrame:
        """Return the stored customer mart if available, else compute only the purchase totals."""
        if "customer_value" in self.stored_marts:
            return self.gold["customer_value"]
        return aggregate_customer_purchases(
            self.silver["pos"], self.silver["crm"], self.as_of
        )

    def benchmarked_stores(self) -> DataFrame:
        """Return the store mart if stored, else compute benchmarks without scoring customers."""
        if "store_performance" in self.stored_marts:
            return self.gold["store_performance"]
        profile_df = build_sales_profile(
            self.silver["pos"], self.silver["stores"], self.as_of
        )
        return with_store_benchmarks(profile_df, self.silver["competitor_stores"])


def open_layers(
    spark: SparkSession, folder: str, *, reuses_sales: bool = False
) -> Layers:
    """Open a warehouse folder, or a folder of raw Parquet extracts.

    Published tables are read from storage; all others are derived lazily from the upstream
    layer. The same query therefore runs quickly on a refreshed warehouse and still works on raw
    extracts. A job that reads ``pos`` more than once should pass ``reuses_sales``: if the table
    has to be derived, its ``SALES_COLUMNS`` are then cleaned once and materialized.

    The as-of date comes from the session's ``spark.catchment.asOf``, falling back to the
    warehouse's last refresh and then to ``DEFAULT_AS_OF``. A mart stored for a different date or
    silver version is stale and is recomputed instead.
    """
    warehouse = Warehouse(spark, folder)
    stored_silver = warehouse.silver.snapshot()
    stored_gold = warehouse.gold.snapshot()
    gold_is_current = stored_gold.notes.get("silver_version") == stored_silver.version
    as_of = date.fromisoformat(
        spark.conf.get(AS_OF_SETTING, None)
        or (gold_is_current and stored_gold.notes["as_of"])
        or stored_silver.notes.get("load_date")
        or DEFAULT_AS_OF.isoformat()
    )
    bronze = ChainMap(warehouse.bronze.snapshot(), read_extracts(spark, folder))
    derived_silver = derive_silver(bronze, as_of)
    staged_silver = LazyTables(
        ["pos"] if reuses_sales else [],
        lambda table: materialize(derived_silver[table].select(*SALES_COLUMNS)),
    )
    silver = ChainMap(stored_silver, staged_silver, derived_silver)
    fresh_marts = get_up_to_date_marts(stored_gold, stored_silver, as_of)
    gold = derive_gold(silver, as_of, fresh_marts)
    maps = ChainMap(warehouse.maps.snapshot(), read_map_extracts(spark, folder))
    return Layers(
        bronze, silver, gold, maps, as_of, stored_silver, frozenset(fresh_marts)
    )
