"""Ingest delivered CSV files line by line, so that a malformed line never affects the others.

The input has one row per line: ``file_name``, ``line_no``, ``feed`` and ``line_text``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.measures import sum_money, or_zero
from catchment.functions.parsing import MONEY_TYPE, parse_number
from catchment.sources.csv_files import (
    build_field_select_exprs,
    split_record,
    strip_trailing_cr,
)
from catchment.sources.layer import Layer, Snapshot
from catchment.sources.schemas import RAW_COLUMNS, get_raw_table_name
from catchment.sources.tables import Tables

BAD_LINE_COLUMNS = ("file_name", "line_no", "line_text")


def extract_data_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Return a feed's lines with file headers dropped and trailing CRs stripped."""
    feed_lines = lines.filter((F.col("feed") == feed) & (F.col("line_no") > 1))
    return feed_lines.select(
        "file_name", "line_no", strip_trailing_cr("line_text").alias("line_text")
    )


def parse_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Parse a feed's lines into columns, retaining ``line_text`` only for malformed lines.

    A line is well formed if it has exactly one field per feed column. Empty fields become null.
    """
    columns = RAW_COLUMNS[get_raw_table_name(feed)]
    fields = split_record(F.col("line_text"), len(columns))
    malformed_text_expr = "if(fields IS NULL, line_text, NULL) AS line_text"
    fields_df = extract_data_lines(lines, feed).withColumn("fields", fields)
    return fields_df.selectExpr(
        "file_name",
        "line_no",
        malformed_text_expr,
        *build_field_select_exprs("fields", columns),
    )


def ingest_lines(lines: DataFrame, feed: str, layer: Layer) -> Snapshot:
    """Write well-formed lines to ``<feed>_lines`` and quarantine the rest in ``<feed>_bad_lines``."""
    with layer.change() as transaction:
        transaction.replace_several(
            parse_lines(lines, feed),
            F.when(F.isnull("line_text"), f"{feed}_lines").otherwise(
                f"{feed}_bad_lines"
            ),
            {
                f"{feed}_lines": [
                    "file_name",
                    "line_no",
                    *RAW_COLUMNS[get_raw_table_name(feed)],
                ],
                f"{feed}_bad_lines": BAD_LINE_COLUMNS,
            },
        )
    return transaction


def reconcile_pos_files(lines: DataFrame, ingested: Tables) -> DataFrame:
    """Per POS file, report delivered, valid and quarantined line counts, and totals for valid lines."""
    delivered_counts = (
        lines.filter(F.col("feed") == "pos")
        .groupBy("file_name")
        .agg(F.count_if(F.col("line_no") > 1).alias("data_lines"))
    )
    valid_stats = (
        ingested["pos_lines"]
        .groupBy("file_name")
        .agg(
            F.count("*").alias("good_lines"),
            F.count_distinct("transaction_id").alias("transactions"),
            F.count_distinct("product_name").alias("product_names"),
            sum_money(parse_number("final_price_kes", MONEY_TYPE)).alias("revenue_kes"),
        )
    )
    bad_lines = ingested["pos_bad_lines"]
    quarantined_counts = bad_lines.groupBy("file_name").agg(
        F.count("*").alias("quarantined_lines")
    )
    metrics = (
        "good_lines",
        "quarantined_lines",
        "transactions",
        "product_names",
        "revenue_kes",
    )
    return (
        delivered_counts.join(valid_stats, "file_name", "left")
        .join(quarantined_counts, "file_name", "left")
        .select(
            "file_name", "data_lines", *(or_zero(name).alias(name) for name in metrics)
        )
    )
