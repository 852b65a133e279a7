"""Cap the share of anonymous POS rows by assigning generated customer ids."""

import logging
import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.business import ANONYMOUS
from catchment.functions.measures import holds, percent
from catchment.operators.ordering import Ordering
from catchment.sources.layer import Layer, Snapshot
from catchment.sources.scratch import materialize

log = logging.getLogger(__name__)

MAX_ANONYMOUS_SHARE = Fraction(5, 100)

# Generated ids are this prefix plus six digits; the underscore distinguishes them from real ids.
GENERATED_ID_PREFIX = "CUST_2023"

# Hashes are uniformly distributed, so their leading bits give range buckets without sampling.
_BLOCK_BITS = 12


class RepairRejectedError(RuntimeError):
    """The repaired table failed validation and was not published."""


def cap_anonymous_share(
    pos_raw: DataFrame,
    layer: Layer,
    max_share: Fraction = MAX_ANONYMOUS_SHARE,
    seed: int = 0,
) -> Snapshot:
    """Assign generated customer ids to randomly sampled anonymous baskets until the cap is met.

    Publishes the repaired ``pos_raw``, the ``anonymous_baskets`` with their assigned ids and the
    resulting ``anonymous_share``, but only if the row count is unchanged and the cap is met.
    """
    stats_before = anonymous_share(pos_raw).first()
    allowed_rows = math.floor(stats_before.total_rows * max_share)
    with layer.change() as change:
        baskets_df = _sample_baskets(
            pos_raw, stats_before.anonymous_rows - allowed_rows, seed
        )
        change.replace("anonymous_baskets", baskets_df)
        change.replace(
            "pos_raw", _with_new_customers(pos_raw, change["anonymous_baskets"])
        )
        change.replace("anonymous_share", anonymous_share(change["pos_raw"]))

        stats_after = change["anonymous_share"].first()
        log.info("Anonymous rows after the repair: %s", stats_after.asDict())
        if (
            stats_after.total_rows != stats_before.total_rows
            or stats_after.anonymous_rows > allowed_rows
        ):
            raise RepairRejectedError(
                f"Expected at most {allowed_rows} anonymous rows, got {stats_after}."
            )
    return change


def anonymous_share(pos: DataFrame) -> DataFrame:
    """Return a single row with ``total_rows``, ``anonymous_rows`` and ``anonymous_pct``."""
    row_count = F.count("*")
    anonymous_count = F.count_if(F.col("customer_id") == ANONYMOUS)
    return pos.agg(
        row_count.alias("total_rows"),
        anonymous_count.alias("anonymous_rows"),
        percent(anonymous_count, row_count).alias("anonymous_pct"),
    )


def _sample_baskets(pos_raw: DataFrame, excess_rows: int, seed: int) -> DataFrame:
    """Assign new ids to anonymous baskets in seeded hash order until ``excess_rows`` is covered."""
    baskets_df = materialize(
        pos_raw.filter(F.col("customer_id") == ANONYMOUS)
        .groupBy("transaction_id")
        .agg(F.count("*").alias("anonymous_rows"))
    ).withColumn("draw", F.xxhash64(F.lit(seed), "transaction_id"))

    hash_order = Ordering(
        [], ["draw", "transaction_id"], F.shiftright("draw", 64 - _BLOCK_BITS)
    )
    cumulative_df = hash_order.with_running_total(
        baskets_df, "rows_so_far", F.col("anonymous_rows")
    )
    is_sampled = F.col("rows_so_far") - F.col("anonymous_rows") < excess_rows
    new_id = F.format_string(f"{GENERATED_ID_PREFIX}%06d", F.pmod("draw", 1_000_000))
    return cumulative_df.select(
        "transaction_id",
        "anonymous_rows",
        F.when(is_sampled, new_id).alias("new_customer_id"),
    )


def _with_new_customers(pos_raw: DataFrame, baskets_df: DataFrame) -> DataFrame:
    """Apply the generated customer ids. Only anonymous rows are joined; the rest are unchanged."""
    is_anonymous = holds(F.col("customer_id") == ANONYMOUS)
    sampled_df = baskets_df.dropna(subset="new_customer_id")
    repaired_df = (
        pos_raw.filter(is_anonymous)
        .join(sampled_df, "transaction_id", "left")
        .withColumn("customer_id", F.coalesce("new_customer_id", "customer_id"))
    )
    return pos_raw.filter(~is_anonymous).unionByName(
        repaired_df.select(pos_raw.columns)
    )
