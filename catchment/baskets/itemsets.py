"""Exact frequent itemset mining for baskets of any size.

Infrequent products are pruned first, which bounds the basket size: at a minimum support of
``1 / n``, at most ``n`` times the mean basket size products remain. Pairs are then enumerated only
within small baskets, where the cost is linear. Large baskets are checked only for candidate pairs
that can still reach the support threshold. Larger itemsets are built one item at a time from the
previous level's frequent itemsets, as in Apriori (Agrawal and Srikant, 1994).
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from catchment.functions.measures import or_zero, safe_divide
from catchment.operators.combine import union_all
from catchment.sources.scratch import materialize

MAX_SMALL_BASKET = 48

# Maximum number of itemsets to broadcast. The itemset count depends on the minimum support and the
# basket sizes, not on the number of baskets.
MAX_BROADCAST_SETS = 500_000


@dataclass(frozen=True)
class Baskets:
    """Baskets filtered to their frequent products.

    ``products`` maps each ``product_id`` to an ``item`` index, in ascending order of frequency, and
    its ``baskets`` count. ``contents`` holds the sorted ``items`` of each multi-item ``basket``.
    ``size_per_item`` is the mean size of those baskets, weighted by their number of items.
    """

    total: int
    min_count: int
    products: DataFrame
    contents: DataFrame
    size_per_item: float

    @classmethod
    def from_lines(
        cls, pos: DataFrame, min_baskets: int, inverse_support: int
    ) -> "Baskets":
        """Keep products in at least ``min_baskets`` baskets and ``1 / inverse_support`` of all."""
        # One pass yields a row per (basket, product) and a null-product subtotal row per basket.
        lines = pos.dropna(subset="product_id").withColumnRenamed(
            "transaction_id", "basket"
        )
        grouping_sets = [["basket", "product_id"], ["basket"]]
        grouped = lines.groupingSets(grouping_sets, *grouping_sets[0]).agg(
            F.grouping_id().alias("is_total")
        )
        count_metrics = Observation()
        size_metrics = Observation()
        size = F.size("items").cast("bigint")
        grouped = grouped.observe(
            count_metrics, F.count_if(F.isnull("product_id")).alias("baskets")
        )
        basket_products = materialize(
            grouped.dropna(subset="product_id").drop("is_total")
        )
        min_count = max(
            min_baskets, math.ceil(count_metrics.get["baskets"] / inverse_support)
        )
        products = materialize(
            basket_products.groupBy("product_id")
            .agg(F.count("*").alias("baskets"))
            .filter(F.col("baskets") >= min_count)
            .withColumn(
                "item", F.row_number().over(Window.orderBy("baskets", "product_id"))
            )
        )
        contents = materialize(
            basket_products.join(products, "product_id")
            .groupBy("basket")
            .agg(F.sort_array(F.collect_list("item")).alias("items"))
            .filter(size > 1)
            .observe(
                size_metrics,
                or_zero(safe_divide(F.sum(size * size), F.sum(size))).alias("per_item"),
            )
        )
        return cls(
            count_metrics.get["baskets"],
            min_count,
            products,
            contents,
            size_metrics.get["per_item"],
        )


def compute_association_rules(
    pos: DataFrame, min_baskets: int = 3, inverse_support: int = 10_000
) -> DataFrame:
    """Compute support, confidence and lift for every frequent product pair, in both directions."""
    baskets = Baskets.from_lines(pos, min_baskets, inverse_support)
    rules = find_frequent_pairs(baskets).selectExpr(
        "stack(2, first, second, second, first) AS (antecedent_item, consequent_item)",
        "baskets AS baskets_together",
    )
    for side in ("antecedent", "consequent"):
        products = baskets.products.select("item", "product_id", "baskets")
        rules = rules.join(
            products.toDF(f"{side}_item", side, f"{side}_baskets"), f"{side}_item"
        )
    total_baskets = F.lit(baskets.total)
    confidence = safe_divide("baskets_together", "antecedent_baskets")
    return rules.select(
        "antecedent",
        "consequent",
        "baskets_together",
        safe_divide("baskets_together", total_baskets).alias("support"),
        confidence.alias("confidence"),
        safe_divide(confidence, safe_divide("consequent_baskets", total_baskets)).alias(
            "lift"
        ),
    )


def find_frequent_itemsets(
    pos: DataFrame, min_baskets: int = 5, inverse_support: int = 2000
) -> DataFrame:
    """Return all frequent itemsets of two or more products, as sorted ``|``-delimited IDs."""
    baskets = Baskets.from_lines(pos, min_baskets, inverse_support)
    pairs = find_frequent_pairs(baskets).select(
        F.array("first", "second").alias("members"), "baskets"
    )
    levels = [materialize(pairs)]

    singletons = baskets.contents.selectExpr(
        "items", "posexplode(items) AS (place, item)"
    )
    occurrences = _extend_occurrences(
        levels[0], singletons.withColumn("members", F.array("item"))
    )
    while not levels[-1].isEmpty():
        occurrences = _extend_occurrences(
            _generate_candidates(levels[-1]), occurrences, store=True
        )
        counts = occurrences.groupBy("members").agg(F.count("*").alias("baskets"))
        levels.append(materialize(counts.filter(F.col("baskets") >= baskets.min_count)))

    product_set = F.array_join(F.sort_array(F.collect_list("product_id")), "|")
    return (
        union_all(levels)
        .withColumn("item", F.explode("members"))
        .join(baskets.products.select("item", "product_id"), "item")
        .groupBy("members", "baskets")
        .agg(product_set.alias("product_set"))
        .select(
            "product_set",
            F.size("members").alias("set_size"),
            "baskets",
            safe_divide("baskets", F.lit(baskets.total)).alias("support"),
        )
    )


def find_frequent_pairs(baskets: Baskets) -> DataFrame:
    """Return ``first, second, baskets`` for every item pair that meets the minimum support."""
    is_small = F.size("items") <= MAX_SMALL_BASKET
    small_baskets = baskets.contents.filter(is_small)
    large_baskets = baskets.contents.filter(~is_small)
    is_frequent = F.col("baskets") >= baskets.min_count
    if baskets.size_per_item <= MAX_SMALL_BASKET:
        # Too few large baskets to justify pruning: enumerating all pairs is still linear.
        return _count_pairs(
            _split_into_chunks(small_baskets).union(_spread(large_baskets))
        ).filter(is_frequent)

    small_pair_counts = _count_pairs(_split_into_chunks(small_baskets))
    large_items = _explode_items(large_baskets)
    large_item_counts = large_items.groupBy("item").agg(
        F.count("*").alias("large_baskets")
    )

    # A pair can be frequent in large baskets alone only if both of its items are.
    frequent_items = large_item_counts.filter(
        F.col("large_baskets") >= baskets.min_count
    )
    pruned_baskets = (
        large_items.join(frequent_items, "item", "semi")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    large_pair_counts = _count_pairs(_spread(pruned_baskets))

    # Any other pair also needs support from small baskets. Look it up in the large baskets only if
    # it can still reach the threshold.
    large_count_upper_bound = F.least("first_presence", "second_presence")
    candidate_pairs = (
        small_pair_counts.join(
            large_item_counts.toDF("first", "first_presence"), "first"
        )
        .join(large_item_counts.toDF("second", "second_presence"), "second")
        .filter(
            large_count_upper_bound.between(
                baskets.min_count - F.col("baskets"), baskets.min_count - 1
            )
        )
    )
    candidate_matches = (
        candidate_pairs.join(large_items.toDF("basket", "first"), "first")
        .join(large_items.toDF("basket", "second"), ["basket", "second"], "semi")
        .select("first", "second", F.lit(1).alias("baskets"))
    )
    return (
        union_all([small_pair_counts, large_pair_counts, candidate_matches])
        .groupBy("first", "second")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(is_frequent)
    )


def _explode_items(contents: DataFrame) -> DataFrame:
    return contents.select("basket", F.explode("items").alias("item"))


def _split_into_chunks(contents: DataFrame) -> DataFrame:
    """Emit one row per chunk of up to ``MAX_SMALL_BASKET`` items, with its offset in ``stripe``."""
    offsets_expr = (
        f"explode(sequence(0, size(items) - 1, {MAX_SMALL_BASKET})) AS stripe"
    )
    return contents.selectExpr("items", offsets_expr)


def _spread(contents: DataFrame) -> DataFrame:
    """Chunk large baskets and repartition evenly, as each chunk is costly relative to its size."""
    num_partitions = int(contents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _split_into_chunks(contents).repartition(num_partitions)


def _count_pairs(chunks: DataFrame) -> DataFrame:
    """Count the pairs formed by each item in a chunk and every later item in the same basket."""
    first_expr = (
        f"posexplode(slice(items, stripe + 1, {MAX_SMALL_BASKET})) AS (place, first)"
    )
    second_expr = "explode(slice(items, stripe + place + 2, size(items))) AS second"
    pairs = chunks.selectExpr("*", first_expr).selectExpr("first", second_expr)
    # Items are never null, but downstream joins would push this filter into only their own branch
    # of the plan, causing Spark to enumerate the pairs twice.
    pairs = pairs.filter("first IS NOT NULL AND second IS NOT NULL")
    return pairs.groupBy("first", "second").agg(F.count("*").alias("baskets"))


def _generate_candidates(frequent_itemsets: DataFrame) -> DataFrame:
    """Generate the (k+1)-itemsets whose k-item prefix and suffix are both frequent."""
    heads = frequent_itemsets.selectExpr(
        "members[0] AS head", "slice(members, 2, size(members)) AS shared"
    )
    tails = frequent_itemsets.selectExpr(
        "members AS tail", "slice(members, 1, size(members) - 1) AS shared"
    )
    return heads.join(tails, "shared").select(
        F.concat(F.array("head"), "tail").alias("members")
    )


def _extend_occurrences(
    itemsets: DataFrame, prefix_occurrences: DataFrame, store: bool = False
) -> DataFrame:
    """Extend prefix occurrences by one item, returning a row per itemset and containing basket.

    An occurrence can only be extended by its ``items`` after ``place``: the later items in its
    basket that extended the same prefix. Carrying them in the row avoids rejoining to the baskets.
    """
    by_prefix = itemsets.groupBy(F.expr("slice(members, 1, size(members) - 1) AS stem"))
    extensions = materialize(
        by_prefix.agg(F.expr("collect_list(element_at(members, -1)) AS endings"))
    )
    (itemset_count,) = extensions.agg(or_zero(F.sum(F.size("endings")))).first()
    if itemset_count <= MAX_BROADCAST_SETS:
        extensions = F.broadcast(extensions)
    matching_items_expr = (
        "array_intersect(slice(items, place + 2, size(items)), endings) AS items"
    )
    extended = prefix_occurrences.withColumnRenamed("members", "stem").join(
        extensions, "stem"
    )
    extended = extended.selectExpr("stem", matching_items_expr)
    if store:
        extended = materialize(extended.filter("size(items) > 0"))
    return extended.selectExpr("*", "posexplode(items) AS (place, item)").selectExpr(
        "concat(stem, array(item)) AS members", "items", "place"
    )
