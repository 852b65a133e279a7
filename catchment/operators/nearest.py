"""Nearest-neighbour search with no distance limit, using branch and bound on a hierarchical grid.

Each query point starts at the root cell, which contains all points. At each level its candidate
cells are expanded, and a child is pruned if its lower distance bound exceeds the smallest upper
bound. A query therefore visits a few dozen cells per level, in both dense and sparse regions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchment.functions.geo import KM_PER_DEGREE
from catchment.operators.spatial import UNITS_PER_DEGREE, distance_km
from catchment.sources.scratch import materialize

MAX_POINTS_PER_LEAF = 32

# Number of low-order coordinate bits dropped at each grid level. Each cell has up to 16 children.
_LEVELS = range(30, -1, -2)

# Broadcast threshold. Coarse levels have few cells with many query points each, so a shuffle join
# would be skewed.
_SMALL_CELL_COUNT = 200_000

_HALF_CIRCLE_UNITS = 180 * UNITS_PER_DEGREE
_TOLERANCE_KM = 1e-9


def nearest(
    query_points: DataFrame, points: DataFrame, tie_tolerance_km: float = 0.0
) -> DataFrame:
    """Find the nearest point to each distinct query ``y, x``, returning ``y, x, label, km``.

    ``points`` has columns ``y, x, label``; if it is empty, so is the result. Points within
    ``tie_tolerance_km`` of the minimum distance are tied, and the smallest label is chosen.
    """
    points = materialize(points.groupBy("y", "x").agg(F.min("label").alias("label")))
    cells = materialize(_build_cells(points))
    level_stats = (
        cells.groupBy("bits")
        .agg(F.count("*"), F.min("cell"), F.max("points"))
        .collect()
    )
    leaf_bits = max(
        (
            bits
            for bits, *_, max_points in level_stats
            if max_points <= MAX_POINTS_PER_LEAF
        ),
        default=0,
    )
    single_cell_levels = (
        (bits, cell)
        for bits, num_cells, cell, _ in level_stats
        if num_cells == 1 and bits >= leaf_bits
    )
    root_bits, root_cell = min(single_cell_levels, default=(0, 0))

    query_window = Window.partitionBy("y", "x")
    distance = distance_km("y", "x", "to_y", "to_x")
    # Materialize so that the root cell id is a regular join key rather than a literal in the plan.
    candidates = materialize(
        query_points.select("y", "x", F.lit(root_cell).alias("parent")).distinct()
    )
    for bits, num_cells, *_ in sorted(
        (row for row in level_stats if leaf_bits <= row.bits < root_bits), reverse=True
    ):
        parent_id = _cell_id(F.lit(bits - _LEVELS.step), "to_y", "to_x")
        children = cells.filter(F.col("bits") == bits).withColumn("parent", parent_id)
        candidates = (
            candidates.join(
                F.broadcast(children) if num_cells <= _SMALL_CELL_COUNT else children,
                "parent",
            )
            .withColumn("km", distance)
            .withColumn(
                "sure_km", F.min(F.col("km") + F.col("radius_km")).over(query_window)
            )
            .filter(
                F.col("km") - F.col("radius_km")
                <= F.col("sure_km") + tie_tolerance_km + _TOLERANCE_KM
            )
            .select("y", "x", F.col("cell").alias("parent"))
        )
    leaf_points = points.select(_cell_id(F.lit(leaf_bits), "y", "x"), "y", "x", "label")
    return (
        candidates.join(leaf_points.toDF("parent", "to_y", "to_x", "label"), "parent")
        .withColumn("km", distance)
        .withColumn("least_km", F.min("km").over(query_window))
        .filter(F.col("km") <= F.col("least_km") + tie_tolerance_km)
        .groupBy("y", "x")
        .agg(F.min("label").alias("label"), F.min_by("km", "label").alias("km"))
    )


def _build_cells(points: DataFrame) -> DataFrame:
    """Return the non-empty cells at every level, each with a bounding circle for its points."""
    height, width = (F.max(axis) - F.min(axis) + 1 for axis in ("y", "x"))
    return (
        points.withColumn("bits", F.explode(F.lit(list(_LEVELS))))
        .groupBy("bits", _cell_id(F.col("bits"), "y", "x").alias("cell"))
        .agg(
            F.count("*").alias("points"),
            *(
                F.expr(f"(min({axis}) + max({axis})) DIV 2 AS to_{axis}")
                for axis in ("y", "x")
            ),
            (F.hypot(height, width) / 2 * KM_PER_DEGREE / UNITS_PER_DEGREE).alias(
                "radius_km"
            ),
        )
    )


def _cell_id(bits: Column, y_col: str, x_col: str) -> Column:
    cell_y, cell_x = (
        F.call_function("shiftright", F.col(axis) + _HALF_CIRCLE_UNITS, bits)
        for axis in (y_col, x_col)
    )
    return F.shiftleft(cell_y, 32) + cell_x
