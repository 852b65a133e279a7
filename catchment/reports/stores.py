"""Store reports: watchlists, efficiency and cannibalisation by new store openings."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchment.business import FIRST_TRADING_DAY
from catchment.functions.measures import (
    mean,
    sum_money,
    or_zero,
    percent,
    safe_divide,
    round_score,
)
from catchment.functions.months import add_months
from catchment.functions.sales import (
    is_identified_customer,
    sale_date_column,
    is_sold_between,
)
from catchment.functions.text import county_key
from catchment.gold.stores import DAYS_FROM_OPENING_TO_FIRST_SALE
from catchment.operators.combine import aggregate_by_groupings
from catchment.operators.ranking import rank_by
from catchment.sources.schemas import SILVER_COLUMNS
from catchment.sources.scratch import materialize

NUM_MOST_EFFICIENT_STORES = 10
NUM_BEST_AND_WORST_STORES = 15
RECENT_MONTHS = 3


def build_watchlists(store_benchmarks: DataFrame) -> DataFrame:
    """Build one table of three store watchlists: most efficient, cannibalisation risk and newest."""

    def row_number_by(*order_by: Column, partition_by: tuple[str, ...] = ()) -> Column:
        return F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by, "store_id")
        )

    efficiency_rank = row_number_by(
        round_score("efficiency_score").desc(), round_score("revenue_per_sqm").desc()
    )
    cannibalisation_rank = row_number_by(
        county_key("county"),
        F.asc("vs_county_average"),
        partition_by=("cannibalization_risk",),
    )
    positions = {
        "most_efficient": F.when(
            efficiency_rank <= NUM_MOST_EFFICIENT_STORES, efficiency_rank
        ),
        "cannibalization": F.when(
            F.col("cannibalization_risk") == 1, cannibalisation_rank
        ),
        "newest": row_number_by(F.desc("opening_date")),
    }
    output_cols = [
        "store_name",
        "county",
        "efficiency_score",
        "revenue_per_sqm",
        "vs_county_average",
        "competitors_in_county",
        "total_revenue_kes",
        "opening_date",
    ]
    estimated_first_sale = F.date_add("opening_date", DAYS_FROM_OPENING_TO_FIRST_SALE)
    return (
        store_benchmarks.withColumns(positions)
        .unpivot(["store_id", *output_cols], list(positions), "list_name", "position")
        .dropna(subset="position")
        .select("list_name", "store_id", "position", *output_cols)
        .withColumn("first_transaction_estimate", estimated_first_sale)
    )


def summarise_by_format_and_county(store_benchmarks: DataFrame) -> DataFrame:
    """Compute mean efficiency per store format, and per county with an underperforming store."""
    return aggregate_by_groupings(
        store_benchmarks,
        {
            "format": F.coalesce("store_format", F.lit("")),
            "county": county_key("county"),
        },
        F.count("*").alias("store_count"),
        F.count_if(F.col("underperforming_flag") == 1).alias("underperforming_stores"),
        F.avg("revenue_per_sqm").alias("avg_revenue_per_sqm"),
        F.avg("efficiency_score").alias("avg_efficiency"),
    ).filter("summary_by = 'format' OR underperforming_stores > 0")


def compute_recent_efficiency(
    pos: DataFrame, stores: DataFrame, as_of: date
) -> DataFrame:
    """Compute each store's revenue and customers per square metre over the last three months."""
    recent_sales = (
        pos.filter(is_sold_between(add_months(as_of, -RECENT_MONTHS), as_of))
        .groupBy("store_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("customer_id").alias("unique_customers"),
            sum_money("final_price_kes").alias("total_revenue_kes"),
            mean("final_price_kes").alias("avg_transaction_kes"),
        )
    )
    revenue_per_sqm = F.col("revenue_per_sqm")

    def is_top_ranked(score: Column) -> Column:
        return revenue_per_sqm.isNotNull() & (
            rank_by(score, "store_id") <= NUM_BEST_AND_WORST_STORES
        )

    return (
        stores.select(*SILVER_COLUMNS["stores"])
        .join(recent_sales, "store_id", "left")
        .fillna(0, ["line_count", "unique_customers", "total_revenue_kes"])
        .withColumns(
            {
                "revenue_per_sqm": safe_divide("total_revenue_kes", "size_sqm"),
                "customers_per_sqm": safe_divide("unique_customers", "size_sqm"),
            }
        )
        .withColumns(
            {
                "is_best": is_top_ranked(revenue_per_sqm),
                "is_worst": is_top_ranked(-revenue_per_sqm),
            }
        )
    )


def compute_cannibalisation(
    pos: DataFrame, stores: DataFrame, as_of: date, window_days: int = 90
) -> DataFrame:
    """Compute revenue and customers lost per pair of new and older stores in the same county.

    Compares the ``window_days`` before the new store's first sale with the ``window_days`` starting
    on that date. The older store must have been trading since the start of the first window, and
    the second window must be complete by ``as_of``. Lines on ``FIRST_TRADING_DAY`` are excluded
    because undated lines default to that date. Sales are pre-aggregated to one row per store,
    customer and day before stores are paired.
    """
    store_counties = stores.select("store_id", county_key("county")).filter(
        "county_key <> ''"
    )
    visits = materialize(
        pos.filter(is_sold_between(FIRST_TRADING_DAY + timedelta(days=1), as_of))
        .groupBy("store_id", "customer_id", sale_date_column().alias("day"))
        .agg(F.sum("final_price_kes").alias("revenue"))
        .join(store_counties, "store_id")
    )
    first_sale_dates = visits.groupBy("county_key", "store_id").agg(
        F.min("day").alias("first_day")
    )
    eligible_stores = first_sale_dates.filter(
        F.col("first_day") <= as_of - timedelta(days=window_days - 1)
    )
    store_pairs = materialize(
        eligible_stores.toDF("county_key", "new_store_id", "first_sale_date")
        .join(
            first_sale_dates.toDF("county_key", "older_store_id", "older_first_day"),
            "county_key",
        )
        .filter(F.datediff("first_sale_date", "older_first_day") >= window_days)
    )

    def is_in_pre_window(day: Column) -> Column:
        return F.datediff(day, "first_sale_date").between(-window_days, -1)

    def is_in_post_window(day: Column) -> Column:
        return F.datediff(day, "first_sale_date").between(0, window_days - 1)

    def sum_revenue_if(condition: Column) -> Column:
        return or_zero(sum_money(F.when(condition, F.col("revenue"))))

    pair_keys = ["new_store_id", "older_store_id"]
    older_store_visits = visits.withColumnRenamed("store_id", "older_store_id")
    daily_revenue = older_store_visits.groupBy("older_store_id", "day").agg(
        F.sum("revenue").alias("revenue")
    )
    pair_revenue = (
        daily_revenue.join(store_pairs, "older_store_id")
        .groupBy(*pair_keys, "first_sale_date")
        .agg(
            sum_revenue_if(is_in_pre_window(F.col("day"))).alias("revenue_before_kes"),
            sum_revenue_if(is_in_post_window(F.col("day"))).alias("revenue_after_kes"),
        )
    )

    openings = store_pairs.select("new_store_id", "first_sale_date").distinct()
    new_store_customers = (
        visits.join(openings, F.col("store_id") == F.col("new_store_id"))
        .filter(is_identified_customer() & is_in_post_window(F.col("day")))
        .select("county_key", "customer_id", "new_store_id", "first_sale_date")
        .distinct()
    )
    visit_dates = older_store_visits.groupBy(
        "county_key", "customer_id", "older_store_id"
    ).agg(F.collect_list("day").alias("days"))
    customer_counts = (
        visit_dates.join(new_store_customers, ["county_key", "customer_id"])
        .filter(F.exists("days", is_in_pre_window))
        .groupBy(*pair_keys)
        .agg(
            F.count("*").alias("shared_customers"),
            F.count_if(~F.exists("days", is_in_post_window)).alias("lost_customers"),
        )
    )
    revenue_change = F.col("revenue_after_kes") - F.col("revenue_before_kes")
    return (
        pair_revenue.withColumn(
            "change_pct", percent(revenue_change, "revenue_before_kes")
        )
        .join(customer_counts, pair_keys, "left")
        .fillna(0, ["shared_customers", "lost_customers"])
    )
