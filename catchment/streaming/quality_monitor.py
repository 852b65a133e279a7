"""Daily data quality monitoring for the POS feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from catchment.functions.measures import percent
from catchment.functions.parsing import MONEY_TYPE, parse_number, parse_timestamp
from catchment.quality.checks import AMOUNT_METRIC, TARGETS, classify_target_status
from catchment.sources.layer import Layer
from catchment.sources.scratch import materialize
from catchment.streaming.till_feed import start_batch_writer

TABLE = "pos_quality"


def start_quality_monitor(
    feed: DataFrame, stores_df: DataFrame, layer: Layer, every: str | None = None
) -> StreamingQuery:
    """Stream error counts and amount validity status per extraction day to ``pos_quality``.

    Spark keeps the running counts in state, one small row per day, and emits the days that a batch
    updated. Those rows are upserted, so replaying a batch after a restart is idempotent.
    """
    known_stores_df = stores_df.select(
        "store_id", F.lit(True).alias("listed")
    ).distinct()
    line_count = F.count("*")
    valid_count = F.count_if(parse_number("final_price_kes", MONEY_TYPE) >= 0)
    daily_df = (
        feed.join(known_stores_df, "store_id", "left")
        .groupBy(F.substring("extracted_timestamp", 1, 10).alias("extract_day"))
        .agg(
            line_count.alias("line_count"),
            valid_count.alias("valid_amounts"),
            F.count_if(parse_timestamp("transaction_date").isNull()).alias(
                "invalid_dates"
            ),
            F.count_if(F.isnull("listed")).alias("orphan_lines"),
            percent(valid_count, line_count).alias("validity_pct"),
            classify_target_status(
                percent(valid_count, line_count), TARGETS[AMOUNT_METRIC]
            ).alias("status"),
        )
    )
    return start_batch_writer(
        daily_df, layer, TABLE, lambda df, _: _upsert(df, layer), every
    )


def _upsert(updates_df: DataFrame, layer: Layer) -> None:
    with layer.change() as change:
        if TABLE in change:
            updates_df = materialize(updates_df)
            updates_df = updates_df.unionByName(
                change[TABLE].join(updates_df, "extract_day", "anti")
            )
        change.replace(TABLE, updates_df)
