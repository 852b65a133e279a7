"""Calendar month arithmetic, month indexes and ``yyyy-MM`` formatting."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_index(day: date) -> int:
    """Return the number of months from January of year 0 to the month of ``day``."""
    return day.year * 12 + day.month - 1


def month_index_column(year: Column, month: Column) -> Column:
    """Compute :func:`month_index` from year and month (1-12) columns."""
    return year * 12 + month - 1


def format_year_month(column: Column | str) -> Column:
    """Format a date or local timestamp as ``yyyy-MM``, regardless of the session time zone."""
    column = F.col(column) if isinstance(column, str) else column
    return F.substring(column.cast("date").cast("string"), 1, 7)


def add_months(day: date, months: int) -> date:
    """Add months to a date, clamping to the last day of the target month."""
    year, month = divmod(month_index(day) + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])
