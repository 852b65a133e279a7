"""Staff reports: cashier performance, store staffing, workload and off-shift sales."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.functions.measures import holds, mean, sum_money, or_zero
from catchment.functions.parsing import (
    MINUTES_PER_DAY,
    RATE_TYPE,
    minutes_since_midnight,
    parse_date,
    parse_number,
)
from catchment.functions.sales import sale_date_column
from catchment.functions.text import has_duplicate_suffix, map_synonyms
from catchment.operators.dedup import deduplicate
from catchment.operators.ranking import flag_top_n
from catchment.sources.scratch import materialize

# Shift names by shift group. Any name not listed here defaults to Day.
SHIFT_GROUPS = {
    "Standard": ("Standard",),
    "Night": ("Night", "Midnight", "Late", "Double", "Unknown", "Invalid"),
}

NUM_BUSIEST_STAFF = 5


def summarise_cashier_sales(pos: DataFrame) -> DataFrame:
    """Aggregate transactions, sales and most frequent shift per staff member in the POS data."""
    usual_shift = F.coalesce(F.mode("shift", deterministic=True), F.lit("Unknown"))
    cashier_totals = (
        pos.dropna(subset="staff_id")
        .groupBy("staff_id")
        .agg(
            F.count_distinct("transaction_id").alias("transactions"),
            sum_money("final_price_kes").alias("total_sales_kes"),
            usual_shift.alias("usual_shift"),
        )
    )
    return flag_top_n(
        materialize(cashier_totals),
        "is_top_five",
        NUM_BUSIEST_STAFF,
        "transactions",
        "staff_id",
    )


def compute_cashier_utilisation(
    hr: DataFrame, pos: DataFrame, as_of: date
) -> DataFrame:
    """Compute utilisation and transaction load of active cashiers, per shift group and overall."""
    active_cashiers = hr.select(
        "employee_id", _cashier_shift_group(as_of).alias("shift_group")
    ).dropna()
    transaction_counts = pos.groupBy(F.col("staff_id").alias("employee_id")).agg(
        F.count_distinct("transaction_id").alias("load")
    )
    cashiers = materialize(
        active_cashiers.join(transaction_counts, "employee_id", "left")
    )

    def min_employee_by(sort_key: Column) -> Column:
        return F.min_by(
            "employee_id",
            F.when(sort_key.isNotNull(), F.struct(sort_key, "employee_id")),
        )

    agg_exprs = (
        F.count("*").alias("pool_size"),
        F.count("load").alias("cashiers_used"),
        mean("load").alias("avg_transactions"),
        min_employee_by(-F.col("load")).alias("most_active_id"),
        F.max("load").alias("most_transactions"),
        min_employee_by(F.col("load")).alias("least_active_id"),
        F.min("load").alias("least_transactions"),
    )
    overall_stats = cashiers.agg(F.lit("All").alias("shift_group"), *agg_exprs)
    return cashiers.groupBy("shift_group").agg(*agg_exprs).unionByName(overall_stats)


def summarise_staffing(hr: DataFrame, as_of: date) -> DataFrame:
    """Count staff by role and cashier shift per store and at head office, with store averages."""
    role = F.col("job_title")
    shift_group = _cashier_shift_group(as_of)
    headcounts = hr.groupBy("store_id").agg(
        (F.col("store_id") == "").alias("is_head_office"),
        F.count("*").alias("employees"),
        F.count_if(role == "Store Manager").alias("managers"),
        F.count_if(role == "Cashier").alias("cashiers"),
        F.count_if(_is_employed(as_of)).alias("active_employees"),
        F.count_if(shift_group == "Day").alias("day_cashiers"),
        F.count_if(shift_group == "Night").alias("night_cashiers"),
    )
    headcounts = materialize(headcounts)
    mean_cols = {
        f"avg_store_{name}": name for name in ("employees", "managers", "cashiers")
    }
    return _add_peer_means(
        headcounts, headcounts.filter("NOT is_head_office"), mean_cols
    )


def summarise_workload(shifts_raw: DataFrame) -> DataFrame:
    """Aggregate shifts, hours and overtime per employee, with the averages across all staff."""
    shifts = deduplicate(
        shifts_raw.filter(~has_duplicate_suffix("shift_id")), ["shift_id"]
    )
    shift_hours = shifts.dropna(subset="employee_id").select(
        "employee_id",
        parse_number("hours_worked", RATE_TYPE).alias("hours"),
        parse_number("overtime_hours", RATE_TYPE).alias("overtime"),
    )
    employee_totals = materialize(
        shift_hours.groupBy("employee_id").agg(
            F.count("*").alias("total_shifts"),
            or_zero(F.sum("hours")).cast("decimal(18,2)").alias("total_hours"),
            or_zero(F.sum("overtime")).cast("decimal(18,2)").alias("total_overtime"),
            F.count_if(~holds(F.col("hours") >= 0)).alias("invalid_hour_shifts"),
        )
    )
    mean_cols = {
        f"avg_{name}": f"total_{name}" for name in ("shifts", "hours", "overtime")
    }
    flagged = flag_top_n(
        employee_totals, "is_top_five", NUM_BUSIEST_STAFF, "total_shifts", "employee_id"
    )
    return _add_peer_means(flagged, employee_totals, mean_cols).select(
        *employee_totals.columns, *mean_cols, "is_top_five"
    )


def match_sales_to_shifts(pos: DataFrame, shifts_raw: DataFrame) -> DataFrame:
    """Count the POS lines recorded during and outside their cashier's shifts, per store.

    A range join would pair each of a cashier's lines with every one of their shifts. Instead,
    shifts are encoded as hourly bitmaps of covered minutes and lines are aggregated per minute.
    This allows an equi-join with at most one match per row and sixty rows per join key.
    """
    sold_at = F.col("transaction_date")
    sales_by_minute = pos.groupBy(
        "store_id",
        "staff_id",
        (F.unix_date(sale_date_column()) * 24 + F.hour(sold_at)).alias("hour"),
        F.minute(sold_at).alias("minute"),
    ).agg(F.count("*").alias("lines"), F.sum("final_price_kes").alias("revenue"))
    # Hint a sort-merge join: the optimizer underestimates the exploded shifts and may broadcast them.
    shift_bitmaps = _build_shift_bitmaps(shifts_raw).hint("merge")
    joined = sales_by_minute.join(
        shift_bitmaps, ["store_id", "staff_id", "hour"], "left"
    )

    def count_lines_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("lines")).otherwise(0))

    is_on_shift = holds(F.getbit("covered", "minute") == 1)
    is_off_shift = F.isnotnull("staff_id") & ~is_on_shift
    return joined.groupBy("store_id").agg(
        F.sum("lines").alias("line_count"),
        count_lines_if(F.isnull("staff_id")).alias("lines_without_staff"),
        count_lines_if(is_on_shift).alias("lines_on_shift"),
        count_lines_if(is_off_shift).alias("lines_off_shift"),
        or_zero(sum_money(F.when(is_off_shift, F.col("revenue")))).alias(
            "revenue_off_shift_kes"
        ),
        F.count_distinct(F.when(is_off_shift, F.col("staff_id"))).alias(
            "cashiers_off_shift"
        ),
    )


def _build_shift_bitmaps(shifts_raw: DataFrame) -> DataFrame:
    """Build a bitmap per store, employee and hour, with a bit set for each minute on shift."""
    start_minute = minutes_since_midnight(F.col("start_time"))
    duration = F.pmod(
        minutes_since_midnight(F.col("end_time")) - start_minute, MINUTES_PER_DAY
    )
    shifts = shifts_raw.select(
        "store_id",
        F.col("employee_id").alias("staff_id"),
        F.unix_date(parse_date("shift_date")).alias("day"),
        start_minute.alias("start"),
        (start_minute + duration).alias("stop"),
    )
    hour_offsets = F.expr("sequence(int(start div 60), int((stop - 1) div 60))")
    shift_hours = (
        shifts.dropna()
        .filter("stop > start")
        .withColumn("offset", F.explode(hour_offsets))
    )
    minute_mask = F.expr(
        "shiftleft(1L, least(stop - 60 * offset, 60))"
        " - shiftleft(1L, greatest(start - 60 * offset, 0))"
    )
    epoch_hour = (F.col("day") * 24 + F.col("offset")).alias("hour")
    return shift_hours.groupBy("store_id", "staff_id", epoch_hour).agg(
        F.bit_or(minute_mask).alias("covered")
    )


def _is_employed(as_of: date) -> Column:
    return F.isnull("termdate") | (F.col("termdate") > as_of)


def _cashier_shift_group(as_of: date) -> Column:
    """Return the shift group for active, rostered store cashiers and null for other employees."""
    shift = F.col("shift")
    is_active_cashier = (
        (F.col("job_title") == "Cashier")
        & (F.col("store_id") != "")
        & ~shift.isin("", "Off")
        & _is_employed(as_of)
    )
    return F.when(is_active_cashier, map_synonyms(shift, SHIFT_GROUPS, "Day"))


def _add_peer_means(
    df: DataFrame, peers: DataFrame, mean_cols: dict[str, str]
) -> DataFrame:
    """Add ``peers`` column means to every row; ``mean_cols`` maps output to source columns."""
    peer_means = peers.agg(
        F.struct(*(mean(source).alias(name) for name, source in mean_cols.items()))
    )
    return df.withColumn("means", peer_means.scalar()).select(*df.columns, "means.*")
