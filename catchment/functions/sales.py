"""Shared column expressions for cleaned POS lines."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from catchment.business import ANONYMOUS


def is_identified_customer() -> Column:
    """Check whether a line's customer ID is neither null nor anonymous."""
    return F.col("customer_id") != ANONYMOUS


def sale_date_column() -> Column:
    """Return the calendar date of the transaction."""
    return F.col("transaction_date").cast("date")


def is_sold_between(start_date: date, end_date: date) -> Column:
    """Build an inclusive date range filter that supports Parquet predicate pushdown."""
    start = F.lit(start_date.isoformat()).cast("timestamp_ntz")
    end = F.lit((end_date + timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    return (F.col("transaction_date") >= start) & (F.col("transaction_date") < end)
