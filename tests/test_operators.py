"""Test the table-level operators against plain Python reference results on skewed data."""

import random
from collections import Counter
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from catchment.operators import dedup, graph
from catchment.operators.constraints import ConstraintError, Constraints, ForeignKey
from catchment.operators.dedup import deduplicate
from catchment.operators.graph import connected_components
from catchment.operators.ordering import ROWS_PER_BLOCK_SETTING, Ordering, add_ntiles
from catchment.operators.regression import LinearModel, fit_least_squares
from catchment.sources.tables import create_small_dataframe
from tests.rows import collect_by_key


@pytest.fixture
def skewed():
    """Return ordered ``(id, value)`` rows by group, with one hot key and long runs of nulls."""
    rng = random.Random(0)
    groups = {}
    for row_id in range(400):
        value = None if row_id // 40 % 2 or rng.random() < 0.3 else rng.randrange(100)
        group = rng.choice(["hot", "hot", "hot", None, f"g{rng.randrange(40)}"])
        groups.setdefault(group, []).append((row_id, value))
    return groups


@pytest.fixture(params=["whole groups", "blocks"])
def ordered(request, spark, skewed, configure):
    if request.param == "blocks":
        configure(ROWS_PER_BLOCK_SETTING, 7)
    records = [(group, *row) for group, rows in skewed.items() for row in rows]
    random.Random(1).shuffle(records)
    df = create_small_dataframe(spark, records, "g string, id int, v int")
    ordering = Ordering.fitted_to(df, ["g"], ["id"])
    assert (ordering.block is not None) == (request.param == "blocks")
    return df, ordering


def test_running_totals(ordered, skewed):
    df, ordering = ordered
    actual = collect_by_key(
        ordering.with_running_total(df, "total", F.coalesce("v", F.lit(0))), "id"
    )
    for group in skewed.values():
        expected = list(accumulate(value or 0 for _, value in group))
        assert [actual[row_id].total for row_id, _ in group] == expected


def test_rows_at_positions(ordered, skewed):
    df, ordering = ordered
    positions = [1, 7, 8, 150, 999]
    actual = {
        (row.id, row.place)
        for row in ordering.at_positions(df, "place", positions).collect()
    }
    assert actual == {
        (g[p - 1][0], p) for g in skewed.values() for p in positions if p <= len(g)
    }


def test_lag_and_lead_values(ordered, skewed):
    df, ordering = ordered
    lag_exprs = {"known": F.col("v"), "previous": F.struct("v")}
    actual = collect_by_key(
        ordering.with_neighbours(df, lag_exprs, {"next": F.col("v")}), "id"
    )
    for group in skewed.values():
        values = [value for _, value in group]
        for index, (row_id, _) in enumerate(group):
            row = actual[row_id]
            assert row.known == next(
                (v for v in reversed(values[:index]) if v is not None), None
            )
            assert row.previous == ((values[index - 1],) if index else None)
            assert row.next == [*values, None][index + 1]


def test_only_large_groups_are_split_and_blocks_are_balanced(spark, configure):
    configure(ROWS_PER_BLOCK_SETTING, 1000)
    df = spark.range(60_000).withColumn("g", F.expr("if(id % 3 = 0, -1, id div 10)"))
    block_expr = Ordering.fitted_to(df, ["g"], ["id"]).block
    blocks = df.select("g", block_expr.alias("block")).dropna().collect()
    assert {row.g for row in blocks} == {-1}
    assert len(blocks) == 20_000
    assert max(Counter(blocks).values()) < 2000


@pytest.mark.parametrize("count", [0, 1, 3, 5, 103])
def test_add_ntiles_matches_builtin_ntile(spark, tiny_blocks, count):
    df = spark.range(count).select(
        F.col("id").cast("string"), F.expr("nullif(id * 7 % 4, 2)").alias("v")
    )
    measures = {"up": F.col("v"), "down": -F.col("v")}
    expected = {
        n: F.ntile(5).over(Window.orderBy(value, "id")) for n, value in measures.items()
    }
    actual_df = add_ntiles(df, measures, "id", tiles=5)
    assert collect_by_key(actual_df, "id") == collect_by_key(
        df.withColumns(expected), "id"
    )


def test_deduplicate_applies_ordering_and_breaks_ties_by_row_values(spark):
    records = [
        ("a", None, 2),
        ("a", "y", 2),
        ("a", "x", 1),
        ("a", "y", 2),
        (None, "z", 0),
    ]
    for permutation in (records, records[::-1]):
        df = create_small_dataframe(
            spark, permutation, "k string, name string, version int"
        )
        deduplicated_df = deduplicate(df, ["k"], [F.desc("version")])
        assert set(deduplicated_df.collect()) == {("a", "y", 2), (None, "z", 0)}
        assert deduplicated_df.count() == 2


@pytest.mark.parametrize("few_keys", [0, 1000])
def test_deduplicate_wide_matches_deduplicate(spark, monkeypatch, few_keys):
    monkeypatch.setattr(dedup, "FEW_KEYS", few_keys)
    rng = random.Random(0)
    ids = rng.choices([None, *range(150)], k=400)
    records = [(row_id, *rng.choices([None, 1], k=3)) for row_id in ids]
    df = create_small_dataframe(spark, records, "id int, a int, version int, b int")
    actual_df = dedup.deduplicate_wide(df, "id", {"version": F.desc})
    expected_df = deduplicate(df, ["id"], [F.desc("version")])
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def test_connected_components_handles_long_chains_stars_and_self_loops(spark):
    nodes = list(range(3000))
    random.Random(0).shuffle(nodes)
    shuffled, star = nodes[:2000], nodes[2000:]
    ascending = list(range(-1500, 0))
    edges = [pair for chain in (shuffled, ascending) for pair in zip(chain, chain[1:])]
    edges += [(star[0], node) for node in star] * 2 + [(9999, 9999)]
    actual = dict(
        connected_components(
            create_small_dataframe(spark, edges, "a long, b long")
        ).collect()
    )
    components = {min(members): members for members in (shuffled, ascending, star)}
    assert actual == {
        n: root for root, members in components.items() for n in members if n != root
    }


def test_large_graph_is_never_broadcast(spark, monkeypatch, capsys):
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph, "materialize", lambda df: df.explain() or original_materialize(df)
    )
    edges_df = spark.range(90_000).filter("id % 3 > 0").selectExpr("id", "id - 1")
    components_df = connected_components(edges_df)
    assert (
        components_df.count()
        == components_df.filter("component = node - node % 3").count()
        == 60_000
    )
    assert "Broadcast" not in capsys.readouterr().out


def test_least_squares_matches_numpy_after_table_round_trip(spark):
    points = np.random.default_rng(0).normal([1000, 0, 5], [1, 50, 2], size=(200, 3))
    df = create_small_dataframe(spark, points.tolist(), "a double, b double, y double")
    model = LinearModel.from_table(
        fit_least_squares(df, ["a", "b"], "y").to_table(spark)
    )
    design_matrix = np.column_stack([np.ones(200), points[:, :2]])
    expected = design_matrix @ np.linalg.lstsq(design_matrix, points[:, 2])[0]
    assert [row[0] for row in df.select(model.prediction()).collect()] == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    "second, count", [("2 * a + 1", 50), ("0.1D", 50), ("a * a", 0)]
)
def test_least_squares_returns_empty_model_when_rank_deficient(spark, second, count):
    df = spark.range(count).selectExpr("id / 7 AS a", f"{second} AS b", "sin(id) AS y")
    assert fit_least_squares(df, ["a", "b"], "y") == LinearModel(count, None, {})


def test_constraints_report_every_violation(spark):
    records = [
        ("a", 1, "p"),
        ("a", 1, "p"),
        (None, 1, None),
        ("b", -1, "gone"),
        ("c", None, "p"),
    ]
    tables = {
        "child": create_small_dataframe(
            spark, records, "id string, size int, owner string"
        ),
        "parent": create_small_dataframe(spark, [("p",), ("p",)], "owner string"),
    }
    constraints = Constraints(
        ["id"], {"range": lambda col: col("size") < 0}, ForeignKey("owner", "parent")
    )
    violations = Counter(
        (row.rule, row.id) for row in constraints.violations("child", tables).collect()
    )
    assert violations == {
        ("primary_key", "a"): 2,
        ("primary_key", None): 1,
        ("range", "b"): 1,
        ("foreign_key", "b"): 1,
    }
    with pytest.raises(
        ConstraintError, match="'primary_key': 3, 'range': 1, 'foreign_key': 1"
    ):
        constraints.enforce("child", tables)
    constraints.enforce("child", tables | {"child": tables["child"].filter("id = 'c'")})
