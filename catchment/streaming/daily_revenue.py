"""Daily and month-to-date revenue per store, updated incrementally from the POS feed.

A watermark would make the result depend on arrival order: one sale misdated years ahead would
cause every valid one to be dropped as late. Instead, lateness is computed from each row's own two
timestamps, and rows are deduplicated against a stored table of the lines counted so far.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from catchment.functions.measures import holds, sum_money, or_zero
from catchment.functions.months import format_year_month
from catchment.functions.parsing import MONEY_TYPE, parse_number, parse_timestamp
from catchment.incremental.loads import is_load_applied, record_applied
from catchment.session import run_concurrently
from catchment.sources.layer import Layer
from catchment.sources.scratch import materialize
from catchment.streaming.till_feed import start_batch_writer

TABLE = "store_daily_revenue"
COUNTED_LINES_TABLE = "counted_lines"

MAX_DELAY = timedelta(hours=168)

_STORE_DAY_KEY = ["store_id", "sale_date"]
_LINE_KEY = [*_STORE_DAY_KEY, "line_item_id", "amount"]


def start_daily_revenue(
    feed: DataFrame, layer: Layer, every: str | None = None
) -> StreamingQuery:
    """Stream distinct line counts, revenue and late-row counts to ``store_daily_revenue``."""
    sales_df = feed.select(
        "store_id",
        "line_item_id",
        parse_number("final_price_kes", MONEY_TYPE).alias("amount"),
        parse_timestamp("transaction_date").alias("sold_at"),
        parse_timestamp("extracted_timestamp").alias("arrived_at"),
    ).dropna(subset="sold_at")
    flagged_df = sales_df.withColumns(
        {
            "sale_date": F.col("sold_at").cast("date"),
            "is_late": holds(F.col("arrived_at") - F.col("sold_at") > F.lit(MAX_DELAY)),
        }
    ).select(*_LINE_KEY, "is_late")
    return start_batch_writer(
        flagged_df,
        layer,
        TABLE,
        lambda df, load_no: _merge_batch(df, layer, load_no),
        every,
    )


def _merge_batch(sales_df: DataFrame, layer: Layer, load_no: int) -> None:
    """Merge a batch into the affected month partitions, unless an earlier run has applied it."""
    snapshot = layer.snapshot()
    if is_load_applied(snapshot, TABLE, load_no):
        return
    month = format_year_month("sale_date")
    distinct_df = materialize(
        sales_df.groupBy(*sales_df.columns).agg(F.count("*").alias("copies"))
    )
    months, min_id, max_id = distinct_df.agg(
        F.collect_set(month), F.min("line_item_id"), F.max("line_item_id")
    ).first()

    new_df = distinct_df.filter("NOT is_late").select(_LINE_KEY)
    if COUNTED_LINES_TABLE in snapshot:
        # IDs increase over time, so this range filter skips the files of older batches.
        in_id_range = F.col("line_item_id").between(F.lit(min_id), F.lit(max_id))
        new_df = materialize(
            _exclude_counted_lines(
                new_df, snapshot.read(COUNTED_LINES_TABLE, months).filter(in_id_range)
            )
        )
    increments_df = new_df.selectExpr(
        *_STORE_DAY_KEY, "1 AS line_count", "amount AS revenue_kes"
    )
    late_df = distinct_df.filter("is_late").selectExpr(
        *_STORE_DAY_KEY, "copies AS late_rows"
    )
    subtotals_df = increments_df.unionByName(late_df, allowMissingColumns=True)
    if TABLE in snapshot:
        subtotals_df = subtotals_df.unionByName(
            snapshot.read(TABLE, months).select(subtotals_df.columns)
        )

    writes = {
        COUNTED_LINES_TABLE: (new_df, []),
        TABLE: (_aggregate_daily_totals(subtotals_df), months),
    }
    with layer.change() as change:

        def write_table(table: str) -> None:
            df, overwrite_partitions = writes[table]
            change.replace_partitions(
                df, F.lit(table), month, {table: overwrite_partitions}
            )

        run_concurrently(layer.spark, write_table, writes)
        record_applied(change, TABLE, load_no)


def _exclude_counted_lines(lines_df: DataFrame, counted_df: DataFrame) -> DataFrame:
    return lines_df.join(
        counted_df,
        [lines_df[name].eqNullSafe(counted_df[name]) for name in _LINE_KEY],
        "anti",
    )


def _aggregate_daily_totals(subtotals_df: DataFrame) -> DataFrame:
    daily_df = subtotals_df.groupBy(*_STORE_DAY_KEY).agg(
        or_zero(F.sum("line_count")).alias("line_count"),
        or_zero(sum_money("revenue_kes")).alias("revenue_kes"),
        or_zero(F.sum("late_rows")).alias("late_rows"),
    )
    month_window = Window.partitionBy(
        "store_id", format_year_month("sale_date")
    ).orderBy("sale_date")
    month_to_date = F.sum("revenue_kes").over(month_window).alias("month_to_date_kes")
    return daily_df.select(
        *_STORE_DAY_KEY, "line_count", "revenue_kes", month_to_date, "late_rows"
    )
