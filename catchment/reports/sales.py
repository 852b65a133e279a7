"""Sales reports by county, month, category and product."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.measures import holds, mean, sum_money, percent, safe_divide
from catchment.functions.months import month_index, month_index_column
from catchment.functions.sales import sale_date_column
from catchment.functions.text import county_key
from catchment.operators.ranking import window_aggregate, rank_by, get_top_n

UNLISTED_PRODUCT_NAME = "Generic Product"


def summarise_monthly_by_county(pos: DataFrame, as_of: date) -> DataFrame:
    """Aggregate customers, transactions, stores and revenue per county-month, ranked per month.

    The latest month is the last one with sales up to ``as_of``, since misdated lines can be later.
    """
    # Each distinct count expands the input rows, so pre-aggregate lines to basket level first.
    baskets = pos.groupBy(
        county_key("store_county"),
        F.year(sale_date_column()).alias("year"),
        F.month(sale_date_column()).alias("month"),
        *("customer_id", "transaction_id", "store_id"),
    ).agg(
        F.sum("final_price_kes").alias("amount"),
        F.count("final_price_kes").alias("priced"),
    )
    monthly_totals = baskets.groupBy("county_key", "year", "month").agg(
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("transaction_id").alias("total_transactions"),
        F.count_distinct("store_id").alias("store_count"),
        sum_money("amount").alias("total_revenue_kes"),
        safe_divide(F.sum("amount"), F.sum("priced")).alias(
            "avg_transaction_value_kes"
        ),
    )
    month = month_index_column(F.col("year"), F.col("month"))
    latest_month = window_aggregate(F.max(F.when(month <= month_index(as_of), month)))
    partition_cols = ["year", "month"]
    return monthly_totals.withColumns(
        {
            "revenue_rank": rank_by(
                "total_revenue_kes", "county_key", within=partition_cols
            ),
            "ticket_rank": rank_by(
                "avg_transaction_value_kes", "county_key", within=partition_cols
            ),
            "is_latest_month": holds(month == latest_month),
        }
    )


def summarise_by_category(pos: DataFrame) -> DataFrame:
    """Aggregate revenue, units and transactions per category, excluding null categories."""
    return (
        pos.dropna(subset="category")
        .groupBy("category")
        .agg(
            sum_money("final_price_kes").alias("revenue_kes"),
            F.sum("quantity").alias("units"),
            F.count_distinct("transaction_id").alias("transactions"),
        )
    )


def get_best_sellers(pos: DataFrame, products: DataFrame, count: int = 10) -> DataFrame:
    """Return the top products by POS line count, with their catalogue names."""
    product_lines = pos.dropna(subset="product_id")
    line_counts = product_lines.groupBy("product_id").agg(
        F.count("*").alias("line_count")
    )
    product_names = products.groupBy("product_id").agg(
        F.min("product_name").alias("product_name")
    )
    return (
        get_top_n(line_counts, count, [F.desc("line_count"), "product_id"])
        .join(product_names, "product_id", "left")
        .fillna({"product_name": UNLISTED_PRODUCT_NAME})
        .select("position", "product_id", "product_name", "line_count")
    )


def summarise_catalog(products: DataFrame, pos: DataFrame) -> DataFrame:
    """Compute mean cost, price, margin and stock, and the share of products sold, per category.

    Inventory value is approximated as total units in stock times the mean retail price.
    """
    sold_products = pos.select("product_id", F.lit(True).alias("has_sold")).distinct()
    metric_cols = (
        "unit_cost_kes",
        "retail_price_kes",
        "margin_percentage",
        "stock_level",
    )
    category_stats = (
        products.distinct()
        .join(sold_products, "product_id", "left")
        .groupBy("category")
        .agg(
            F.count("*").alias("product_rows"),
            *(mean(name).alias(f"avg_{name}") for name in metric_cols),
            F.sum("stock_level").alias("stock"),
            F.sum("retail_price_kes").alias("prices"),
            F.count_distinct("product_id").alias("products"),
            F.count_distinct(F.when(F.col("has_sold"), F.col("product_id"))).alias(
                "products_sold"
            ),
        )
    )
    mean_price = safe_divide(
        window_aggregate(F.sum("prices")), window_aggregate(F.sum("product_rows"))
    )
    return category_stats.select(
        "category",
        "product_rows",
        *(f"avg_{name}" for name in metric_cols),
        (F.col("stock") * F.col("avg_retail_price_kes")).alias("inventory_value_kes"),
        (window_aggregate(F.sum("stock")) * mean_price).alias(
            "total_inventory_value_kes"
        ),
        "products",
        "products_sold",
        percent("products_sold", "products").alias("coverage_pct"),
    )
