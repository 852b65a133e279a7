"""Union, join and aggregation helpers, including joins on the county key."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.functions.text import county_key


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching the columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def join_null_safe(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """Perform a null-safe left, semi or anti join on a single key column."""
    join_condition = F.col(key).eqNullSafe(F.col("_other_key"))
    return left.join(
        right.withColumnRenamed(key, "_other_key"), join_condition, how
    ).drop("_other_key")


def join_single_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine the columns of two single-row DataFrames into one row."""
    unioned = left.unionByName(right, allowMissingColumns=True)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))


def aggregate_by_groupings(
    df: DataFrame, groupings: Mapping[str, Column], *aggregates: Column
) -> DataFrame:
    """Compute the same aggregates for several groupings in a single pass.

    Each output row holds the grouping name in ``summary_by`` and the group key in ``group_value``.
    Rows with a null group key are excluded from that grouping.
    """
    group_structs = (
        F.struct(F.lit(name).alias("summary_by"), value.alias("group_value"))
        for name, value in groupings.items()
    )
    exploded = df.select("*", F.inline(F.array(*group_structs))).dropna(
        subset="group_value"
    )
    return exploded.groupBy("summary_by", "group_value").agg(*aggregates)


def per_county(df: DataFrame, county_col: str, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per ``county_key``.

    County keys are low-cardinality and skewed, so tables are pre-aggregated before joining on
    them. This avoids both join fan-out and sending a large county to a single task.
    """
    return df.groupBy(county_key(county_col)).agg(*aggregates)


def build_county_lookup(counties: DataFrame, **columns: str) -> DataFrame:
    """Return aliased county columns per ``county_key``, using the lowest id for duplicate keys."""
    aggregates = (
        F.min_by(source_col, "county_id").alias(alias)
        for alias, source_col in columns.items()
    )
    return per_county(counties, "county_name", *aggregates)


def join_by_county(df: DataFrame, county_col: str, *lookups: DataFrame) -> DataFrame:
    """Add ``county_key`` and left join lookup tables that have one row per key.

    Blank county names never match.
    """
    joined = df.withColumn("county_key", county_key(county_col))
    for lookup in lookups:
        joined = joined.join(lookup.filter("county_key <> ''"), "county_key", "left")
    return joined
