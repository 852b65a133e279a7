"""Clean the company's store records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.operators.screening import (
    conform_to_schema,
    quarantine_where,
    is_unparseable,
)


def clean_stores(raw: DataFrame) -> DataFrame:
    """Cast stores to the silver schema and quarantine those with an invalid floor area.

    Floor area is never imputed, because all per-area metrics depend on it.
    """
    return quarantine_where(
        conform_to_schema(raw, "stores"),
        {
            "unreadable_size_sqm": is_unparseable("size_sqm"),
            "size_not_positive": F.col("size_sqm") <= 0,
        },
    )
