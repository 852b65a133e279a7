"""Top-N selection for tables of any size, and ranks and tiers for county and store tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchment.functions.measures import first_match, safe_divide, round_score


def get_top_n(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first ``n`` rows with their ``position``. Each task emits only its local top N."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def flag_top_n(
    df: DataFrame, flag_col: str, n: int, measure: str, key: str
) -> DataFrame:
    """Flag the ``n`` rows with the highest measure, breaking ties by ascending unique key."""
    top_df = (
        df.orderBy(F.desc(measure), key)
        .limit(n)
        .select(key, F.lit(True).alias(flag_col))
    )
    return df.join(F.broadcast(top_df), key, "left").fillna({flag_col: False})


def window_aggregate(aggregate: Column, within: Sequence[str] = ()) -> Column:
    """Evaluate an aggregate over a window of the whole table, or one partitioned by ``within``.

    This and the functions below move all rows into a single task. Use them only on tables whose
    size is bounded by the number of counties, own stores or months, not by transaction volume.
    """
    return aggregate.over(Window.partitionBy(*within))


def normalize_by_max(value: Column | str) -> Column:
    """Divide the value by its table-wide maximum, so that different measures share one scale."""
    return safe_divide(value, window_aggregate(F.max(value)))


def rank_by(
    score: Column | str, *tie_breakers: Column | str, within: Sequence[str] = ()
) -> Column:
    """Number the rows from 1 by descending score, nulls last."""
    window = Window.partitionBy(*within).orderBy(
        round_score(score).desc_nulls_last(), *tie_breakers
    )
    return F.row_number().over(window)


def rollout_tier(score: Column | str) -> Column:
    """Return tier 1 at or above the 75th percentile, 2 at or above the median, otherwise 3.

    A null score gives a null tier.
    """
    score = round_score(score)
    return first_match(
        [
            (score >= window_aggregate(F.percentile(score, 0.75)), 1),
            (score >= window_aggregate(F.percentile(score, 0.5)), 2),
            (score.isNotNull(), 3),
        ]
    )
