"""Greedy spatial thinning: select points in priority order, keeping them a radius apart.

The greedy algorithm is sequential, but its effects are local. The map is therefore partitioned
into overlapping tiles, and each task checks a tile's points in priority order against a grid index
of those already selected. A point is selected only if no point missing from the task's input could
take precedence. Selected points and their neighbours are then removed, and the next iteration
processes the rest. The result is identical to that of the sequential algorithm.

The first iteration shuffles only the top few points of each patch (quarter cell), which resolves
most dense clusters without moving all their points. For long dependency chains, such as points
ranked in order along a road, later iterations use more points per patch and larger tiles.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import count, product

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchment.functions.geo import EARTH_RADIUS_KM
from catchment.operators.combine import union_all
from catchment.operators.spatial import UNITS_PER_DEGREE, Grid, distance_km
from catchment.sources.scratch import materialize

# Tile side in cells per iteration; later iterations reuse the last value. Bounds task memory.
TILE_CELLS = (24, 96, 192)
OVERLAP_CELLS = 6

# Limit on points per patch in the first iteration, and its growth factor per iteration.
POINTS_PER_PATCH = 12
_DEPTH_GROWTH_FACTOR = 64

# Maximum undecided points tracked per patch. Above this, the whole patch is treated as undecided.
_UNDECIDED_PER_PATCH = 4


def select_spaced_points(
    points: DataFrame, priority: Sequence[str], grid: Grid
) -> DataFrame:
    """Select each point that has no higher-priority selected point within the radius.

    ``points`` must be a materialized table with ``y`` and ``x`` columns. The ``priority`` columns
    are sorted ascending and must form a unique key.
    """
    selected_dfs, undecided_df = [], points
    selector = _make_tile_selector(points.columns, grid.radius_km, grid.diagonal_km(2))
    for iteration in count():
        side = TILE_CELLS[min(iteration, len(TILE_CELLS) - 1)]
        depth = min(POINTS_PER_PATCH * _DEPTH_GROWTH_FACTOR**iteration, 2**31 - 1)
        tiles_df = _tiles(undecided_df, priority, grid, side, depth).repartition("tile")
        selected_df = tiles_df.sortWithinPartitions("tile", *priority).mapInArrow(
            selector, points.schema
        )
        selected_dfs.append(materialize(selected_df))
        undecided_df = materialize(
            join_selected_points(undecided_df, selected_dfs[-1], grid, "anti")
        )
        if undecided_df.isEmpty():
            break
    return union_all(selected_dfs)


def join_selected_points(
    points: DataFrame, selected_df: DataFrame, grid: Grid, how: str = "inner"
) -> DataFrame:
    """Join points to the selected points within the radius, added as the ``picked`` struct column.

    A patch contains at most one selected point, so join fan-out is at most 36 rows per point.
    """
    zones_df = selected_df.select(
        grid.cells_around().alias("zone"), F.struct("*").alias("picked")
    )
    within_radius = distance_km("y", "x", "picked.y", "picked.x") <= grid.radius_km
    return points.join(
        zones_df, (grid.cell() == F.col("zone")) & within_radius, how
    ).drop("zone")


def _tiles(
    points: DataFrame, priority: Sequence[str], grid: Grid, side: int, depth: int
) -> DataFrame:
    """Replicate the top ``depth`` points per patch to each tile covering them, overlap included."""
    patch_rank = F.row_number().over(
        Window.partitionBy(grid.patch()).orderBy(*priority)
    )
    df = points.withColumn("place", patch_rank).filter(F.col("place") <= depth)
    cells_outside = []
    for tile_col, cell_index in (
        ("tile_row", grid.strip("y")),
        ("tile_column", grid.strip("x")),
    ):
        first, last = (
            F.floor((cell_index + sign * OVERLAP_CELLS) / side) for sign in (-1, 1)
        )
        df = df.withColumn(tile_col, F.explode(F.sequence(first, last)))
        tile_start = F.col(tile_col) * side
        cells_outside += [tile_start - cell_index, cell_index - (tile_start + side - 1)]
    return df.withColumns(
        {
            "tile": F.shiftleft("tile_row", 32) + F.col("tile_column"),
            "patch_row": grid.strip("y", 2),
            "patch_column": grid.strip("x", 2),
            "is_own": F.greatest(*cells_outside) <= 0,
            "on_rim": F.greatest(*cells_outside) == OVERLAP_CELLS,
            "hides_more": F.col("place") == depth,
        }
    )


def _make_tile_selector(
    columns: list[str], radius_km: float, patch_diagonal_km: float
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function that selects points from sorted tiles.

    It is a closure so that this package does not need to be installed on the executors.
    """
    input_cols = (
        "tile",
        "patch_row",
        "patch_column",
        "y",
        "x",
        "is_own",
        "on_rim",
        "hides_more",
    )
    sorted_offsets = sorted(
        product(range(-2, 3), repeat=2), key=lambda offset: math.hypot(*offset)
    )

    def has_neighbour(
        points_by_patch: dict, row: int, column: int, lat: float, lon: float
    ) -> bool:
        for dy, dx in sorted_offsets:
            for other_lat, other_lon, max_km in points_by_patch.get(
                (row + dy, column + dx), ()
            ):
                lon_term = (
                    math.cos(lat)
                    * math.cos(other_lat)
                    * math.sin((lon - other_lon) / 2) ** 2
                )
                haversine = math.sin((lat - other_lat) / 2) ** 2 + lon_term
                if 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(haversine)) <= max_km:
                    return True
        return False

    def select_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_tile, selected, undecided = None, {}, {}
        for batch in batches:
            output_indices = []
            records = zip(
                *(
                    batch[name].to_numpy(zero_copy_only=False).tolist()
                    for name in input_cols
                )
            )
            for index, (
                tile,
                row,
                column,
                y,
                x,
                in_tile,
                on_boundary,
                at_limit,
            ) in enumerate(records):
                if tile != current_tile:
                    current_tile = tile
                    selected = {}
                    undecided = defaultdict(list)
                position = math.radians(y / UNITS_PER_DEGREE), math.radians(
                    x / UNITS_PER_DEGREE
                )
                if has_neighbour(selected, row, column, *position):
                    pass
                elif on_boundary or has_neighbour(undecided, row, column, *position):
                    undecided[row, column].append((*position, radius_km))
                else:
                    selected[row, column] = [(*position, radius_km)]
                    output_indices += [index] * in_tile
                if (
                    at_limit
                    or len(undecided.get((row, column), ())) > _UNDECIDED_PER_PATCH
                ):
                    undecided[row, column] = [
                        (*position, radius_km + patch_diagonal_km)
                    ]
            yield batch.select(columns).take(pa.array(output_indices, pa.int64()))

    return select_points
