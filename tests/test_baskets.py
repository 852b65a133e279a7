"""Test basket analysis against brute force.

The data is skewed: some baskets are very large, and one product is in a third of all baskets.
"""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from catchment.baskets import itemsets
from catchment.baskets.itemsets import (
    MAX_SMALL_BASKET,
    compute_association_rules,
    find_frequent_itemsets,
)
from catchment.sources.tables import create_small_dataframe
from tests.rows import collect_column_by_key


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(0)
    products = [f"P{i}" for i in range(400)]
    small_baskets = [set(rng.sample(products, rng.randint(1, 9))) for _ in range(600)]
    large_baskets = [set(rng.sample(products, 2 * MAX_SMALL_BASKET)) for _ in range(7)]
    frequent_itemset = {"flour", "eggs", "milk", "sugar", "butter"}
    for basket in small_baskets[:3] + large_baskets[:2]:
        basket |= frequent_itemset
    for basket in small_baskets[::3] + large_baskets:
        basket.add("bag")
    for basket in large_baskets[:5]:
        basket |= {"pallet", "wrap"}
    return small_baskets + large_baskets


@pytest.fixture(scope="module")
def pos(spark, baskets):
    lines = [(f"T{i}", item) for i, basket in enumerate(baskets) for item in basket]
    dirty_lines = [*lines[:200], ("T0", None), ("empty", None)]
    return create_small_dataframe(
        spark, lines + dirty_lines, "transaction_id string, product_id string"
    )


@pytest.mark.parametrize("small_basket", [4, 48, 150])
def test_association_rules(pos, baskets, monkeypatch, small_basket):
    monkeypatch.setattr(itemsets, "MAX_SMALL_BASKET", small_basket)
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    rules = {
        (row.antecedent, row.consequent): row
        for row in compute_association_rules(pos).collect()
    }
    assert rules.keys() == {pair for pair, count in pair_counts.items() if count >= 3}
    for (antecedent, consequent), row in rules.items():
        count = pair_counts[antecedent, consequent]
        confidence = count / item_counts[antecedent]
        lift = confidence * len(baskets) / item_counts[consequent]
        assert tuple(row)[2:] == pytest.approx(
            (count, count / len(baskets), confidence, lift)
        )


def test_frequent_itemsets(pos, baskets):
    expected = {}

    def extend_itemset(prefix, transactions):
        counts = Counter(
            item for basket in transactions for item in basket if [item] > prefix[-1:]
        )
        for item, count in counts.items():
            if count >= 5:
                if prefix:
                    expected["|".join([*prefix, item])] = count
                extend_itemset(
                    [*prefix, item],
                    [basket for basket in transactions if item in basket],
                )

    extend_itemset([], baskets)
    assert {"butter|eggs|flour|milk|sugar", "bag|pallet|wrap"} <= expected.keys()
    assert (
        collect_column_by_key(find_frequent_itemsets(pos), "product_set", "baskets")
        == expected
    )


def test_itemset_extension_avoids_sort_merge_join(
    spark, configure, monkeypatch, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    original_materialize = itemsets.materialize
    monkeypatch.setattr(
        itemsets, "materialize", lambda df: df.explain() or original_materialize(df)
    )
    lines = [(f"T{i}", item) for i in range(5) for item in "abc"]
    itemsets_df = find_frequent_itemsets(
        create_small_dataframe(spark, lines, "transaction_id string, product_id string")
    )
    counts = collect_column_by_key(itemsets_df, "product_set", "baskets")
    assert counts == dict.fromkeys(["a|b", "a|c", "b|c", "a|b|c"], 5)
    assert not re.search(r"SortMergeJoin \[(basket|stem)", capsys.readouterr().out)
