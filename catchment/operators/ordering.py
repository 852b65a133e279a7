"""Skew-resistant row numbers, running totals and lag/lead values for groups of any size.

A window function sorts each group in a single task, which fails when one group is a third of the
table or all of it. This module range-partitions such groups into blocks of consecutive rows.
Windows run per block, and one summary row per block propagates totals and edge values across block
boundaries. Results are exact for any boundaries; the sample that selects them only affects balance.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

ROWS_PER_BLOCK_SETTING = "spark.catchment.rowsPerBlock"
DEFAULT_ROWS_PER_BLOCK = 50_000

# Blocks are hash-partitioned, which only balances well if each task can take several. A table
# with at most this many blocks fits in one task regardless of skew, so it is not sampled.
BLOCKS_PER_TASK = 8

# Caps the number of boundaries collected to the driver and of block summaries broadcast.
MAX_BOUNDARIES = 20_000

_SAMPLES_PER_BLOCK = 32
_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by ``group`` and sorted by ``order``, ascending with nulls first.

    ``order`` must be unique within a group. ``block`` is the block number expression: it is
    non-decreasing along the sort order in split groups and null in all other groups. It is
    ``None`` when every group fits in one task.
    """

    group: Sequence[str]
    order: Sequence[str]
    block: Column | None

    @classmethod
    def fitted_to(
        cls, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> "Ordering":
        """Find the groups in ``df`` that are too large for one task and select their boundaries.

        This eagerly counts and samples ``df``, so it should be materialized. The ordering can
        then be reused on any DataFrame with a similar distribution.
        """
        configured_block_size = df.sparkSession.conf.get(ROWS_PER_BLOCK_SETTING, None)
        row_count = df.count()
        block_size = max(
            int(configured_block_size or DEFAULT_ROWS_PER_BLOCK),
            row_count // MAX_BOUNDARIES,
        )
        if row_count <= BLOCKS_PER_TASK * block_size:
            return cls(group_cols, order_cols, None)

        samples_per_block = min(_SAMPLES_PER_BLOCK, block_size)
        sample = df.select(*group_cols, *order_cols).sample(
            samples_per_block / block_size, seed=0
        )
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_cols)
        )
        boundaries_df = (
            sample.withColumn("_place", row_number)
            .filter(F.col("_place") % samples_per_block == 0)
            .agg(
                F.sort_array(F.collect_list(F.struct(*group_cols, *order_cols))).alias(
                    "cuts"
                )
            )
        )
        num_boundaries, boundaries_json = boundaries_df.select(
            F.size("cuts"), F.to_json("cuts")
        ).first()
        if not num_boundaries:
            return cls(group_cols, order_cols, None)
        boundaries = F.from_json(F.lit(boundaries_json), ArrayType(sample.schema))
        return cls(
            group_cols,
            order_cols,
            _block_number(boundaries, num_boundaries, group_cols, order_cols),
        )

    def with_running_total(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the cumulative sum of the non-null ``value`` per group, including the current row."""
        running_sum = F.sum(value).over(
            self._window().rowsBetween(Window.unboundedPreceding, 0)
        )
        if self.block is None:
            return df.withColumn(output_col, running_sum)
        df = df.withColumn(_BLOCK_COLUMN, self.block)
        with_offsets = self._spread(self._with_summaries(df, self._offsets(df, value)))
        total = running_sum + F.coalesce("_before", F.lit(0))
        return with_offsets.withColumn(output_col, total).drop(
            _BLOCK_COLUMN, "_before", "_inside"
        )

    def with_position(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.with_running_total(df, output_col, F.lit(1))

    def at_positions(
        self, df: DataFrame, output_col: str, positions: Sequence[int]
    ) -> DataFrame:
        """Return the rows at a few ``positions`` per group, sorting only the blocks that hold them."""
        row_number = F.row_number().over(self._window()).cast("bigint")
        if self.block is not None:
            df = df.withColumn(_BLOCK_COLUMN, self.block)
            block_offset = F.col("_before")
            block_size = F.col("_inside")
            contains_position = F.exists(
                F.lit(list(positions)),
                lambda p: (p - block_offset).between(1, block_size),
            )
            df = self._with_summaries(df, self._offsets(df, F.lit(1)))
            df = self._spread(df.filter(F.isnull(_BLOCK_COLUMN) | contains_position))
            row_number = row_number + F.coalesce(block_offset, F.lit(0))
        numbered = df.withColumn(output_col, row_number).drop(
            _BLOCK_COLUMN, "_before", "_inside"
        )
        return numbered.filter(F.col(output_col).isin(*positions))

    def with_neighbours(
        self,
        df: DataFrame,
        earlier: Mapping[str, Column],
        following: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add lag and lead values within each group.

        Each ``earlier`` column is the last non-null value before the current row; wrap the value
        in a struct to get the previous row's value even if it is null. Each ``following`` column
        is the value in the next row.
        """
        following = following or {}
        window = self._window()
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        neighbour_cols = {
            name: F.last(value, True).over(preceding_window)
            for name, value in earlier.items()
        }
        neighbour_cols |= {
            name: F.lead(value).over(window) for name, value in following.items()
        }
        if self.block is None:
            return df.withColumns(neighbour_cols)

        is_last_in_block = F.lead(F.lit(True)).over(window).isNull()
        for name in earlier:
            neighbour_cols[name] = F.coalesce(neighbour_cols[name], name)
        for name in following:
            neighbour_cols[name] = F.when(is_last_in_block, F.col(name)).otherwise(
                neighbour_cols[name]
            )
        df = df.withColumn(_BLOCK_COLUMN, self.block)
        with_edge_values = self._with_summaries(
            df, self._edge_values(df, earlier, following)
        )
        return (
            self._spread(with_edge_values)
            .withColumns(neighbour_cols)
            .drop(_BLOCK_COLUMN)
        )

    def _window(self) -> WindowSpec:
        block_cols = [] if self.block is None else [_BLOCK_COLUMN]
        return Window.partitionBy(*self.group, *block_cols).orderBy(*self.order)

    def _spread(self, df: DataFrame) -> DataFrame:
        # Force a shuffle: an existing partitioning by group would satisfy the window and stay skewed.
        return df.repartition(*self.group, _BLOCK_COLUMN)

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(_BLOCK_COLUMN)

    def _per_block(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        return (
            df.filter(F.isnotnull(_BLOCK_COLUMN))
            .groupBy(*self.group, _BLOCK_COLUMN)
            .agg(*aggregates)
        )

    def _offsets(self, df: DataFrame, value: Column) -> DataFrame:
        preceding_window = self._across_blocks().rowsBetween(
            Window.unboundedPreceding, -1
        )
        block_totals = self._per_block(df, F.sum(value).alias("_inside"))
        return block_totals.withColumn(
            "_before", F.coalesce(F.sum("_inside").over(preceding_window), F.lit(0))
        )

    def _edge_values(
        self,
        df: DataFrame,
        earlier: Mapping[str, Column],
        following: Mapping[str, Column],
    ) -> DataFrame:
        """Return the lag and lead values each block needs from the blocks before and after it."""
        sort_key = F.struct(*self.order)
        block_edges = self._per_block(
            df,
            *(
                F.max_by(v, F.when(v.isNotNull(), sort_key)).alias(n)
                for n, v in earlier.items()
            ),
            *(F.min_by(v, sort_key).alias(n) for n, v in following.items()),
        )
        block_window = self._across_blocks()
        preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
        return block_edges.withColumns(
            {name: F.last(name, True).over(preceding_window) for name in earlier}
            | {name: F.lead(name).over(block_window) for name in following}
        )

    def _with_summaries(self, df: DataFrame, summaries: DataFrame) -> DataFrame:
        # Only split groups have summaries, at most two per boundary. A struct key is null-safe.
        join_key = F.struct(*self.group, _BLOCK_COLUMN)
        keyed_summaries = summaries.withColumn("_key", join_key).drop(
            *self.group, _BLOCK_COLUMN
        )
        return (
            df.withColumn("_key", join_key)
            .join(F.broadcast(keyed_summaries), "_key", "left")
            .drop("_key")
        )


def add_ntiles(
    df: DataFrame, measures: Mapping[str, Column], tie_break_col: str, tiles: int
) -> DataFrame:
    """Add ``ntile(tiles)`` over the whole table for each measure, without a global sort.

    Measures must be integers or monetary amounts and are ordered ascending with nulls first.
    ``tie_break_col`` must be unique. Only the last row of each tile is collected, and every row is
    assigned a tile by comparison with those boundaries. ``df`` is scanned repeatedly, so it should
    be materialized.
    """
    value_type = "decimal(38,2)"
    tile_size, remainder = divmod(df.count(), tiles)
    tile_ends = [tile * tile_size + min(tile, remainder) for tile in range(1, tiles)]

    measure_cols = {
        name: measure.cast(value_type) for name, measure in measures.items()
    }
    unpivoted = df.withColumns(measure_cols).unpivot(
        tie_break_col, list(measures), "measure", "value"
    )
    ordering = Ordering.fitted_to(unpivoted, ["measure"], ["value", tie_break_col])
    boundaries = ordering.at_positions(unpivoted, "position", tile_ends).collect()

    ntile_cols = dict.fromkeys(measures, F.lit(1))
    for boundary in boundaries:
        row_key = F.struct(measure_cols[boundary.measure].alias("value"), tie_break_col)
        boundary_key = F.struct(
            F.lit(boundary.value).cast(value_type).alias("value"),
            F.lit(boundary[tie_break_col])
            .cast(df.schema[tie_break_col].dataType)
            .alias(tie_break_col),
        )
        ntile_cols[boundary.measure] += (row_key > boundary_key).cast("int")
    return df.withColumns(ntile_cols)


def _block_number(
    boundaries: Column,
    num_boundaries: int,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
) -> Column:
    """Count the sorted boundaries before the row by binary search; null if its group has none."""
    sort_key = F.struct(*group_cols, *order_cols)
    strides = F.lit(
        [1 << power for power in reversed(range(num_boundaries.bit_length()))]
    )

    def advance_search(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundaries, index + stride - 1) < sort_key, index + stride
        ).otherwise(index)

    def is_in_same_group(boundary: Column) -> Column:
        condition = boundary.isNotNull()
        for name in group_cols:
            condition &= boundary[name].eqNullSafe(F.col(name))
        return condition

    def null_if_group_not_split(index: Column) -> Column:
        lower = F.get(boundaries, index - 1)
        upper = F.get(boundaries, index)
        return F.when(is_in_same_group(lower) | is_in_same_group(upper), index)

    return F.aggregate(strides, F.lit(0), advance_search, null_if_group_not_split)
