"""Verify raw extracts before cleaning: issue counts, key match rates and value distributions."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.business import ANONYMOUS
from catchment.functions.measures import holds, sum_money, or_zero, percent, safe_divide
from catchment.functions.parsing import (
    MONEY_TYPE,
    RATE_TYPE,
    parse_date,
    parse_number,
    parse_timestamp,
)
from catchment.operators.combine import join_single_rows, union_all
from catchment.sources.scratch import materialize
from catchment.sources.tables import Tables

# Staff id format: role code, hire year, three letters and a serial number.
STAFF_ID_PATTERN = r"^[A-Z]{2,3}-[0-9]{4}-[A-Z]{3}-[0-9]{4}\z"
UNLISTED_PRODUCT_MARKER = "FAKE-PROD-"

# Target percentages that a load must exceed to pass.
VALID_SHIFT_TARGET = 95
MATCH_TARGETS = {"pos_staff": 95, "pos_product": 98}

CATEGORICAL_COLUMNS = {
    "pos_raw": ("payment_method", "shift", "hour"),
    "employee_shifts_raw": ("shift_type",),
    "products_raw": ("category", "seasonality"),
    "hr_raw": ("department", "shift"),
    "crm_raw": ("county", "customer_segment"),
}


def verify_pos(pos_raw: DataFrame) -> DataFrame:
    """Return one row of issue counts, validity rates and summary metrics for a POS extract."""
    issue_counts = {
        "missing_staff": F.count_if(F.isnull("staff_id")),
        "invalid_shifts": F.count_if(F.col("shift") == "Invalid"),
        "missing_customers": F.count_if(F.isnull("customer_id")),
        "negative_quantities": F.count_if(parse_number("quantity", "int") < 0),
        "invalid_dates": F.count_if(parse_timestamp("transaction_date").isNull()),
        "fake_products": F.count_if(
            F.col("product_id").contains(UNLISTED_PRODUCT_MARKER)
        ),
    }
    line_count = F.count("*")
    transaction_count = F.count_distinct("transaction_id")
    valid_staff_id_count = F.count_if(F.col("staff_id").rlike(STAFF_ID_PATTERN))
    valid_shift_pct = percent(
        F.count_if(~F.col("shift").isin("Invalid", "Unknown")), line_count
    )
    total_sales = sum_money(parse_number("final_price_kes", MONEY_TYPE))
    return pos_raw.agg(
        line_count.alias("line_count"),
        transaction_count.alias("transactions"),
        F.count_distinct("store_id").alias("stores"),
        *(count.alias(name) for name, count in issue_counts.items()),
        sum(issue_counts.values()).alias("total_issues"),
        percent(valid_staff_id_count, line_count).alias("staff_format_pct"),
        valid_shift_pct.alias("valid_shift_pct"),
        holds(valid_shift_pct > VALID_SHIFT_TARGET).alias("shift_target_met"),
        total_sales.alias("total_sales_kes"),
        safe_divide(total_sales, transaction_count).alias("avg_transaction_kes"),
        safe_divide(line_count, transaction_count).alias("lines_per_transaction"),
    )


def verify_staff(hr_raw: DataFrame, shifts_raw: DataFrame) -> DataFrame:
    """Return one row of headcounts, malformed id counts and hours for the HR and shift extracts."""
    job_title = F.col("job_title")
    overtime_hours = parse_number("overtime_hours", RATE_TYPE)
    employee_metrics_df = hr_raw.agg(
        F.count("*").alias("employee_rows"),
        F.count_distinct("employee_id").alias("distinct_employee_ids"),
        F.count_if(~holds(F.col("employee_id").rlike(STAFF_ID_PATTERN))).alias(
            "malformed_ids"
        ),
        F.count_if(F.isnull("store_id")).alias("head_office_staff"),
        F.count("store_id").alias("store_staff"),
        F.count_if(job_title == "Store Manager").alias("managers"),
        F.count_if(job_title == "Cashier").alias("cashiers"),
    )
    shift_metrics_df = shifts_raw.agg(
        F.count("*").alias("shift_rows"),
        F.count_distinct("employee_id").alias("employees_with_shifts"),
        F.sum(parse_number("hours_worked", RATE_TYPE)).alias("total_hours"),
        F.sum(overtime_hours).alias("total_overtime_hours"),
        percent(F.count_if(overtime_hours > 0), F.count("*")).alias(
            "overtime_shift_pct"
        ),
    )
    return join_single_rows(employee_metrics_df, shift_metrics_df)


def compute_key_match_rates(bronze: Tables, as_of: date) -> DataFrame:
    """Return the match rate of distinct foreign keys for each relationship between tables.

    Foreign and reference keys are unioned into a single aggregation, so partial aggregation
    deduplicates them before the shuffle.
    """
    is_cashier = F.col("job_title") == "Cashier"
    is_active_store_staff = F.isnotnull("store_id") & ~holds(
        parse_date("termdate") <= as_of
    )
    employee_id = F.col("employee_id")
    store_id = F.col("store_id")
    foreign_keys = {
        "pos_raw": {
            "pos_staff": F.col("staff_id"),
            "pos_product": F.col("product_id"),
            "pos_customer": F.nullif("customer_id", F.lit(ANONYMOUS)),
            "pos_store": store_id,
        },
        "employee_shifts_raw": {"shift_staff": employee_id, "shift_store": store_id},
    }
    reference_keys = {
        "hr_raw": {
            "pos_staff": F.when(is_cashier, employee_id),
            "shift_staff": F.when(is_active_store_staff, employee_id),
        },
        "products_raw": {
            "pos_product": F.when(F.isnotnull("category"), F.col("product_id"))
        },
        "crm_raw": {"pos_customer": F.col("customer_id")},
        "stores_raw": {"pos_store": store_id, "shift_store": store_id},
    }
    keys_df = union_all(
        _unpivot_columns(bronze[table], columns, "link", "id").withColumn(
            "in_use", F.lit(is_foreign_key)
        )
        for is_foreign_key, keys_by_table in (
            (True, foreign_keys),
            (False, reference_keys),
        )
        for table, columns in keys_by_table.items()
    )
    foreign_keys_df = (
        keys_df.dropna(subset="id")
        .groupBy("link", "id")
        .agg(
            F.bool_or("in_use").alias("used"),
            F.bool_or(~F.col("in_use")).alias("known"),
        )
        .filter("used")
    )

    def build_match_stats(relationship: str) -> Column:
        key_count = F.count_if(F.col("link") == relationship)
        matched_count = F.count_if((F.col("link") == relationship) & F.col("known"))
        match_pct = or_zero(percent(matched_count, key_count))
        return F.struct(
            F.lit(relationship).alias("link"),
            key_count.alias("distinct_keys"),
            matched_count.alias("matched_keys"),
            (key_count - matched_count).alias("unmatched_keys"),
            match_pct.alias("match_pct"),
            (match_pct > F.lit(MATCH_TARGETS.get(relationship))).alias("target_met"),
        )

    match_stats = F.array(
        *(
            build_match_stats(relationship)
            for columns in foreign_keys.values()
            for relationship in columns
        )
    )
    return foreign_keys_df.agg(match_stats.alias("links")).select(F.inline("links"))


def compute_value_distributions(bronze: Tables) -> DataFrame:
    """Return value counts and percentages for the main categorical columns and the hour of sale."""
    hour = F.lpad(F.hour(parse_timestamp("transaction_date")).cast("string"), 2, "0")
    values_df = union_all(
        _unpivot_columns(
            bronze[table],
            {name: hour if name == "hour" else F.col(name) for name in column_names},
            "attribute",
            "attribute_value",
        ).select(F.lit(table).alias("table_name"), "*")
        for table, column_names in CATEGORICAL_COLUMNS.items()
    )
    all_counts_df = values_df.groupBy(*values_df.columns).agg(
        F.count("*").alias("row_count")
    )
    counts_df = materialize(
        all_counts_df.filter("attribute <> 'hour' OR attribute_value IS NOT NULL")
    )
    totals_df = counts_df.groupBy("table_name", "attribute").agg(
        F.sum("row_count").alias("total")
    )
    return (
        counts_df.dropna(subset="attribute_value")
        .join(totals_df, ["table_name", "attribute"])
        .select(*counts_df.columns, percent("row_count", "total").alias("pct"))
    )


def _unpivot_columns(
    df: DataFrame, columns: dict[str, Column], variable_col: str, value_col: str
) -> DataFrame:
    wide_df = df.select(*(column.alias(name) for name, column in columns.items()))
    return wide_df.unpivot([], list(columns), variable_col, value_col)
