"""Radius search on a hierarchical grid index, avoiding all-pairs joins in dense clusters.

Points have integer ``y`` and ``x`` coordinates in microdegrees. A square grid turns the search
into equi-joins on cell id. Dense cells are subdivided recursively, and a cell that lies entirely
within a query point's radius contributes its precomputed aggregates, so only cells that intersect
the circle's boundary are expanded. Results are exact.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from catchment.functions.geo import KM_PER_DEGREE, haversine_km
from catchment.operators.combine import union_all
from catchment.sources.scratch import materialize

UNITS_PER_DEGREE = 1_000_000

# A cell with more than MAX_POINTS_PER_CELL points is split into _CELL_SUBDIVISIONS parts per axis.
MAX_POINTS_PER_CELL = 64
_CELL_SUBDIVISIONS = 4

_KM_PER_UNIT = KM_PER_DEGREE / UNITS_PER_DEGREE
_CELLS_PER_ROW = 1 << 32


def distance_km(y: str, x: str, other_y: str, other_x: str) -> Column:
    """Return the great-circle distance between two points, given their coordinate columns."""
    return haversine_km(
        *(F.col(name) / UNITS_PER_DEGREE for name in (y, x, other_y, other_x))
    )


def aggregate_weight(df: DataFrame, weight_col: str) -> Column:
    """Aggregate a weight column: sum if it is numeric, sorted set union if it is an array."""
    if isinstance(df.schema[weight_col].dataType, ArrayType):
        return F.sort_array(
            F.array_distinct(F.flatten(F.collect_set(weight_col)))
        ).alias(weight_col)
    return F.sum(weight_col).alias(weight_col)


@dataclass(frozen=True)
class Grid:
    """A square grid sized so that points within ``radius_km`` lie in the same or adjacent cells."""

    radius_km: float
    max_latitude: float

    def __post_init__(self) -> None:
        if not 0 < self.diagonal_km(2) <= self.radius_km:
            raise ValueError(
                "The radius must be positive, and the area within 44° of the equator."
            )

    @property
    def side(self) -> int:
        """The side length of a cell in coordinate units."""
        min_km_per_unit = _KM_PER_UNIT * math.cos(math.radians(self.max_latitude))
        return math.ceil(1.001 * self.radius_km / min_km_per_unit)

    def diagonal_km(self, divisions: float = 1) -> float:
        """Return the maximum distance within a cell after splitting each axis by ``divisions``."""
        return math.sqrt(2) * self.side * _KM_PER_UNIT / divisions

    def strip(self, coordinate: str, divisions: int = 1) -> Column:
        """Return the grid row or column index of a coordinate."""
        return F.floor(F.col(coordinate) * divisions / self.side)

    def cell(self, divisions: int = 1, y: str = "y", x: str = "x") -> Column:
        """Return a point's cell id after splitting each axis by ``divisions``."""
        return self.strip(y, divisions) * _CELLS_PER_ROW + self.strip(x, divisions)

    def patch(self, y: str = "y", x: str = "x") -> Column:
        """Return a point's patch (quarter cell) id. Any two points in one are within the radius."""
        return self.cell(2, y, x)

    def cells_around(self) -> Column:
        """Explode to one row for each of the nine cells that can contain a point's neighbours."""
        offsets = [dy * _CELLS_PER_ROW + dx for dy in (-1, 0, 1) for dx in (-1, 0, 1)]
        cell_id = self.cell()
        return F.explode(F.array(*(cell_id + offset for offset in offsets)))


class PointIndex:
    """A materialized spatial index over distinct points, structured as a tree of grid cells.

    ``points_df`` has ``y``, ``x``, ``label`` and the ``weight_cols``, which are aggregated per
    cell: numbers by sum, and low-cardinality arrays by set union.
    Building takes one pass per tree level, each over the dense cells only. Evenly distributed
    points need a single pass, and the coordinate resolution limits the tree to a few levels.
    """

    def __init__(
        self, points_df: DataFrame, grid: Grid, weight_cols: Sequence[str] = ()
    ):
        self._grid = grid
        self._weights = list(weight_cols)
        self._levels: list[DataFrame] = []
        leaf_dfs, leaf_node_dfs = [], []
        remaining_df = materialize(points_df)
        for level in count():
            divisions = _CELL_SUBDIVISIONS**level
            remaining_df = remaining_df.withColumn("cell", grid.cell(divisions))
            cells_df = materialize(self._summarise(remaining_df, divisions))
            self._levels.append(union_all([cells_df.drop("points"), *leaf_node_dfs]))

            with_counts_df = remaining_df.join(
                cells_df.select("cell", "points"), "cell"
            )
            leaf_df = with_counts_df.filter(F.col("points") <= MAX_POINTS_PER_CELL)
            neighbour_bound_km = F.when(
                F.col("points") > 1, grid.diagonal_km(divisions)
            ).otherwise(grid.diagonal_km(divisions / _CELL_SUBDIVISIONS))
            leaf_dfs.append(
                leaf_df.select(
                    *points_df.columns, neighbour_bound_km.alias("company_km")
                )
            )
            if cells_df.filter(F.col("points") > MAX_POINTS_PER_CELL).isEmpty():
                self._levels.append(self._as_nodes(remaining_df))
                break
            leaf_node_dfs = [self._as_nodes(leaf_df)]
            dense_df = with_counts_df.filter(F.col("points") > MAX_POINTS_PER_CELL)
            remaining_df = materialize(dense_df.select(points_df.columns))
        self._points = union_all(leaf_dfs)

    @property
    def points(self) -> DataFrame:
        """The indexed points with a ``company_km`` column.

        It is an upper bound on the distance to the nearest neighbour within the radius, if any.
        """
        return self._points

    def search(
        self, query_df: DataFrame, reach_km: Column, itemise_km: Column
    ) -> DataFrame:
        """Join each query point to everything within ``reach_km``, which is at most the radius.

        Every indexed point in range is covered exactly once: either individually, with its
        ``label`` and distance ``km``, or in a cell aggregate where both are null. Points within
        ``itemise_km`` are always returned individually. Both kinds of row have the weight columns
        and a ``south``, ``west`` corner that lies in the same patch as the points they cover.
        """
        frontier_df = self._spread(query_df).withColumn(
            "parent", self._grid.cells_around()
        )
        min_km, max_km = self._distance_bounds()
        is_point = F.isnull("cell")
        can_aggregate = (max_km <= reach_km) & (min_km > itemise_km)
        km = F.when(is_point, distance_km("y", "x", "south", "west")).alias("km")

        match_dfs = []
        for level, nodes_df in enumerate(self._levels):
            candidates_df = frontier_df.join(nodes_df, "parent").filter(
                min_km <= reach_km
            )
            # Top-level cells span several patches, so they are always expanded.
            if level:
                match_dfs.append(candidates_df.filter(is_point | can_aggregate))
                candidates_df = candidates_df.filter(~(is_point | can_aggregate))
            frontier_df = candidates_df.select(
                *query_df.columns, F.col("cell").alias("parent")
            )
        result_df = union_all(match_dfs).select(
            *query_df.columns, "south", "west", "label", *self._weights, km
        )
        return result_df.filter(F.isnull("km") | (F.col("km") <= reach_km))

    def _summarise(self, points_df: DataFrame, divisions: int) -> DataFrame:
        cells_df = points_df.groupBy("cell").agg(
            F.count("*").alias("points"),
            F.min("y").alias("south"),
            F.max("y").alias("north"),
            F.min("x").alias("west"),
            F.max("x").alias("east"),
            F.lit(None).cast(points_df.schema["label"].dataType).alias("label"),
            *(aggregate_weight(points_df, name) for name in self._weights),
        )
        parent = self._grid.cell(
            max(divisions // _CELL_SUBDIVISIONS, 1), "south", "west"
        )
        return cells_df.withColumn("parent", parent)

    def _as_nodes(self, points_df: DataFrame) -> DataFrame:
        """Convert points to child nodes of their cell, with zero-size bounds and a null cell id."""
        return points_df.selectExpr(
            "cell AS parent",
            "bigint(NULL) AS cell",
            "y AS south",
            "y AS north",
            "x AS west",
            "x AS east",
            "label",
            *self._weights,
        )

    def _spread(self, query_df: DataFrame) -> DataFrame:
        """Repartition to avoid skew: queries in dense areas cost far more than their size implies."""
        if len(self._levels) <= 2:
            return query_df
        num_partitions = int(
            query_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return query_df.repartition(num_partitions, "y", "x")

    def _distance_bounds(self) -> tuple[Column, Column]:
        """Return lower and upper bounds on the distance from a query point to a bounding box.

        The bounds use a planar approximation and are widened to allow for its error.
        """
        span = math.radians(3 * self._grid.side / UNITS_PER_DEGREE)
        margin = span * (1 + math.tan(math.radians(self._grid.max_latitude)))

        def planar_distance_km(dy: str, dx: str) -> Column:
            scaled_dx = f"{dx} * cos(radians(y / {UNITS_PER_DEGREE}))"
            return F.expr(f"sqrt(pow({dy}, 2) + pow({scaled_dx}, 2))") * _KM_PER_UNIT

        min_km = planar_distance_km(
            "greatest(south - y, y - north, 0)", "greatest(west - x, x - east, 0)"
        )
        max_km = planar_distance_km(
            "greatest(y - south, north - y)", "greatest(x - west, east - x)"
        )
        return min_km * (1 - margin), max_km * (1 + margin)
