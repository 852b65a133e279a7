"""Clean point-of-sale (POS) line items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.parsing import parse_number, parse_timestamp
from catchment.operators.dedup import DuplicateSplit, deduplicate_wide, split_duplicates
from catchment.operators.ordering import Ordering
from catchment.operators.screening import (
    conform_to_schema,
    quarantine_where,
    is_unparseable,
)
from catchment.operators.sieve import Sieve
from catchment.sources.schemas import SILVER_COLUMNS

# Dates that can't be parsed or imputed default to opening time on the first trading day.
FALLBACK_SALE_TIME = "2023-01-01 07:00:00"

# Any characters beyond this length in a customer ID are a duplicate marker.
CUSTOMER_ID_LENGTH = 15

NUMERIC_COLUMNS = (
    "unit_price_kes",
    "quantity",
    "total_price_kes",
    "discount_kes",
    "final_price_kes",
)

# Columns whose raw values are copied to silver unchanged.
PASSTHROUGH_COLUMNS = tuple(
    name
    for name in SILVER_COLUMNS["pos"]
    if name not in (*NUMERIC_COLUMNS, "transaction_date", "customer_id")
)


def split_duplicate_lines(raw: DataFrame) -> DuplicateSplit:
    """Split raw lines into unique rows and potential duplicates. This shuffles every line ID."""
    return split_duplicates(raw, "line_item_id")


def clean_pos(
    raw: DataFrame,
    earlier_dates: DataFrame | None = None,
    split: DuplicateSplit | None = None,
) -> DataFrame:
    """Return one validated row per line item, with missing values imputed from its basket.

    Deduplication keeps the row with the lowest date string (nulls first), breaking ties by earliest
    extraction time. A missing date is filled with the basket's maximum date string. A missing
    customer is filled from the previous line, or else the next line. Lines with invalid amounts
    are quarantined after imputation, so their date and customer can still fill other lines.

    ``earlier_dates`` holds ``transaction_id`` and ``transaction_date`` for previously ingested
    rows that are not in ``raw``; incremental loads need it for date imputation.
    ``split`` is an optional precomputed result of :func:`split_duplicate_lines`.
    """
    return validate_lines(deduplicate_lines(raw, earlier_dates, split))


def deduplicate_lines(
    raw: DataFrame,
    earlier_dates: DataFrame | None = None,
    split: DuplicateSplit | None = None,
) -> DataFrame:
    """Deduplicate lines and add fill values from their basket (first step of :func:`clean_pos`)."""
    sort_order = {
        "transaction_date": F.asc_nulls_first,
        "extracted_timestamp": F.asc_nulls_last,
    }
    deduped_df = deduplicate_wide(
        raw, "line_item_id", sort_order, mark="was_ranked", split=split
    )
    return _add_basket_context(deduped_df, raw, earlier_dates)


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Cast and validate each deduplicated line independently (second step of :func:`clean_pos`)."""
    # Wrap the parsing in a generator (explode) so it runs once. With plain columns, the optimizer
    # would inline it into every predicate of a downstream filter on the quarantine reason.
    parsed_numbers = F.struct(
        *(parse_number(n, SILVER_COLUMNS["pos"][n]).alias(n) for n in NUMERIC_COLUMNS)
    )
    lines_df = lines_df.withColumn("parsed", F.explode(F.array(parsed_numbers)))

    fallback_time = F.lit(FALLBACK_SALE_TIME).cast("timestamp_ntz")
    customer_id = F.coalesce(
        "customer_id", "previous_line.customer_id", "next_customer_id"
    )
    column_exprs = {name: F.col(f"parsed.{name}") for name in NUMERIC_COLUMNS} | {
        "quantity": F.abs(F.col("parsed.quantity").cast("bigint")).try_cast("int"),
        "transaction_date": F.coalesce(parse_timestamp("filled_date"), fallback_time),
        "customer_id": F.substring(customer_id, 1, CUSTOMER_ID_LENGTH),
    }
    return quarantine_where(
        conform_to_schema(lines_df, "pos", column_exprs),
        {
            "missing_line_item_id": F.isnull("line_item_id"),
            **{f"unreadable_{name}": is_unparseable(name) for name in NUMERIC_COLUMNS},
            "negative_amount": F.least(
                "unit_price_kes", "final_price_kes", "discount_kes"
            )
            < 0,
            "discount_above_total": F.col("discount_kes") > F.col("total_price_kes"),
        },
    )


def _add_basket_context(
    lines_df: DataFrame, raw: DataFrame, earlier_dates: DataFrame | None
) -> DataFrame:
    """Add ``filled_date``, plus ``previous_line`` and ``next_customer_id`` for incomplete lines.

    Full rows are shuffled and sorted by basket only if they lack a date or customer, or were
    already shuffled for deduplication. Other rows skip the shuffle and contribute only their keys
    and customer ID to baskets with a missing customer.

    A basket's fill date also depends on dropped duplicates. It is unioned in as an extra first row
    rather than joined, so a skewed basket is split like any other ordered group. That row has no
    customer, so it does not affect customer imputation.
    """
    skips_shuffle = F.expr(
        "NOT was_ranked AND transaction_date IS NOT NULL AND customer_id IS NOT NULL"
    )
    complete_df = lines_df.filter(skips_shuffle)
    customers_df = complete_df.select("transaction_id", "line_item_id", "customer_id")
    customers_df = Sieve.of(raw.filter("customer_id IS NULL"), "transaction_id").caught(
        customers_df
    )
    fill_values_df = customers_df.unionByName(
        _get_basket_fill_dates(raw, earlier_dates), allowMissingColumns=True
    )
    basket_rows_df = (
        lines_df.filter(~skips_shuffle)
        .withColumn("only_lends", F.lit(False))
        .unionByName(
            fill_values_df.withColumn("only_lends", F.lit(True)),
            allowMissingColumns=True,
        )
    )
    context_df = Ordering.fitted_to(
        raw, ["transaction_id"], ["line_item_id"]
    ).with_neighbours(
        basket_rows_df,
        earlier={
            "lent_date": F.col("basket_date"),
            "previous_line": F.struct("customer_id"),
        },
        following={"next_customer_id": F.col("customer_id")},
    )
    combined_df = complete_df.unionByName(
        context_df.filter("NOT only_lends"), allowMissingColumns=True
    )
    return combined_df.withColumn(
        "filled_date", F.coalesce("transaction_date", "lent_date")
    )


def _get_basket_fill_dates(
    raw: DataFrame, earlier_dates: DataFrame | None
) -> DataFrame:
    """Return the maximum date string for each basket that has a row with a null date."""
    dates_df = raw.select("transaction_id", "transaction_date")
    missing_date_filter = Sieve.of(
        dates_df.filter("transaction_date IS NULL"), "transaction_id"
    )
    if earlier_dates is not None:
        dates_df = dates_df.unionByName(earlier_dates)
    return (
        missing_date_filter.caught(dates_df)
        .groupBy("transaction_id")
        .agg(
            F.max("transaction_date").alias("basket_date"),
            F.bool_or(F.isnull("transaction_date")).alias("has_gap"),
        )
        .filter("has_gap AND basket_date IS NOT NULL")
        .drop("has_gap")
    )
