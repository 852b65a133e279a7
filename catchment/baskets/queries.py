"""Market basket queries that run on a warehouse or a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from catchment.baskets.itemsets import compute_association_rules, find_frequent_itemsets
from catchment.plans.layers import open_layers


def basket_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return association rules for product pairs, with support, confidence and lift."""
    return compute_association_rules(open_layers(spark, folder).silver["pos"])


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return all frequent itemsets of two or more products."""
    return find_frequent_itemsets(open_layers(spark, folder).silver["pos"])
