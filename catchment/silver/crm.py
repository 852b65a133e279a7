"""Clean CRM customer records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.parsing import parse_date, parse_number
from catchment.functions.text import has_duplicate_suffix
from catchment.operators.dedup import deduplicate
from catchment.operators.screening import conform_to_schema, quarantine_where

# Default values for missing contact details.
CONTACT_DEFAULTS = {"phone": "unknown", "email": "email@unknown"}


def clean_crm(raw: DataFrame) -> DataFrame:
    """Return the latest validated record per customer, by registration date and then version.

    Marked duplicates and rows without an ID are dropped. If the latest record is quarantined,
    there is no fallback to older records, because they have been superseded at the source.
    """
    latest_first = [
        parse_date("registration_date").desc_nulls_last(),
        parse_number("record_version", "int").desc_nulls_last(),
    ]
    unmarked_df = raw.filter(~has_duplicate_suffix("customer_id"))
    return validate_customers(deduplicate(unmarked_df, ["customer_id"], latest_first))


def validate_customers(raw: DataFrame) -> DataFrame:
    """Cast rows to the silver schema; quarantine missing names and invalid scores or frequencies."""
    column_exprs = {
        name: F.coalesce(name, F.lit(default))
        for name, default in CONTACT_DEFAULTS.items()
    }
    column_exprs["record_version"] = parse_number("record_version", "int")
    return quarantine_where(
        conform_to_schema(raw, "crm", column_exprs, number_default=0),
        {
            "missing_name": F.isnull("first_name") | F.isnull("last_name"),
            "feedback_out_of_range": ~F.col("feedback_score").between(0, 10),
            "negative_frequency": F.col("purchase_frequency_monthly") < 0,
        },
    )
