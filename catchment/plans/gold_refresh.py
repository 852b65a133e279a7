"""Rebuild the gold layer from silver."""

import logging
from collections import ChainMap
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.measures import as_double, first_match, or_zero
from catchment.gold.tables import MARTS, SILVER_INPUTS, derive_gold
from catchment.operators.combine import union_all
from catchment.operators.constraints import Constraints
from catchment.session import run_concurrently
from catchment.sources.layer import Change, Layer, Snapshot
from catchment.sources.tables import LazyTables, Tables

log = logging.getLogger(__name__)

_MART_LINEAGE_KEY = "mart_origins"


class IncompleteSilverError(LookupError):
    """Raised when gold can't be built because silver tables are missing."""


def refresh_gold(
    silver: Tables,
    gold: Layer,
    as_of: date,
    *,
    marts: Sequence[str] = tuple(MARTS),
    run_id: str | None = None,
) -> Snapshot:
    """Build the marts in dependency order, validate their keys, and publish them atomically.

    ``marts`` limits the refresh to a subset, such as ``DAILY_MARTS``. The other marts keep their
    rows and their lineage (as-of date and silver version).
    Every stored mart is then registered as a SQL view named ``gold_<name>``.
    """
    require_silver(silver)
    lineage = _build_lineage(silver, as_of)
    with gold.change(**lineage, run_id=run_id) as change:
        change.notes.setdefault(_MART_LINEAGE_KEY, {}).update(
            dict.fromkeys(marts, lineage)
        )
        upstream_marts = derive_gold(
            silver, as_of, get_up_to_date_marts(change, silver, as_of)
        )
        build_marts(
            change, lambda name: MARTS[name].build(silver, upstream_marts, as_of), marts
        )
    change.register_views("gold")
    return change


def require_silver(silver: Tables) -> None:
    """Raise :class:`IncompleteSilverError` if any silver table that the marts read is missing."""
    missing = [table for table in SILVER_INPUTS if table not in silver]
    if missing:
        raise IncompleteSilverError(
            f"Load silver first; it lacks {', '.join(missing)}."
        )


def get_up_to_date_marts(gold: Snapshot, silver: Tables, as_of: date) -> Tables:
    """Return the stored marts that were built for ``as_of`` from this version of silver."""
    expected = _build_lineage(silver, as_of)
    names = (
        name
        for name, lineage in gold.notes.get(_MART_LINEAGE_KEY, {}).items()
        if lineage == expected
    )
    return LazyTables(names, gold.read)


def build_marts(
    change: Change,
    build_df: Callable[[str], DataFrame],
    marts: Sequence[str] = tuple(MARTS),
) -> None:
    """Write marts and validate their keys, starting each as soon as its dependency is written."""

    def build_mart(name: str) -> None:
        change.replace(name, build_df(name))
        Constraints(key=MARTS[name].key).enforce(name, change)
        log.info("Built and checked %s.", name)
        run_concurrently(
            change.spark, build_mart, [m for m in marts if MARTS[m].reads == name]
        )

    run_concurrently(
        change.spark, build_mart, [m for m in marts if MARTS[m].reads not in marts]
    )


def compute_control_totals(gold: Tables) -> DataFrame:
    """Return each mart's row count and control column sum, for reconciling two refreshes."""
    mart_names = (name for name in MARTS if name in gold)
    return union_all(
        control_total(name, gold[name], MARTS[name].control_column)
        for name in mart_names
    )


def compute_dated_control_totals(gold: Snapshot) -> DataFrame:
    """Return :func:`compute_control_totals` with the ``as_of`` date each mart was built for."""
    as_of_cases = (
        (F.col("table_name") == name, lineage["as_of"])
        for name, lineage in gold.notes.get(_MART_LINEAGE_KEY, {}).items()
    )
    return compute_control_totals(gold).withColumn(
        "as_of", first_match(as_of_cases).cast("date")
    )


def control_total(table_name: str, df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the table name, its row count and the sum of ``column``."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        as_double(or_zero(F.sum(column))).alias("control_total"),
    )


def _build_lineage(silver: Tables, as_of: date) -> dict:
    """Return a mart's lineage metadata. Silver that is derived rather than stored has version 0."""
    stored_silver = silver.maps[0] if isinstance(silver, ChainMap) else silver
    version = stored_silver.version if isinstance(stored_silver, Snapshot) else 0
    return {"as_of": as_of.isoformat(), "silver_version": version}
