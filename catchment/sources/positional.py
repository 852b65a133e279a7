"""Repair tables that were bulk loaded by position from files with one extra column.

The loader is unaware of headers and quoting. From the extra field on, every value is shifted into
the wrong column, and the table's last column contains the last two fields.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.functions.text import contains_duplicate_marker
from catchment.sources.delivered_lines import extract_data_lines
from catchment.sources.layer import Layer, Snapshot
from catchment.sources.schemas import RAW_COLUMNS, SILVER_COLUMNS, get_raw_table_name


@dataclass(frozen=True)
class PositionalFeed:
    """A feed whose table lacks one source column, and how to split its merged last column."""

    name: str
    split_tail: Callable[[Column], tuple[Column, Column]]

    @property
    def file_columns(self) -> tuple[str, ...]:
        """The columns of the source files, in order."""
        return RAW_COLUMNS[get_raw_table_name(self.name)]

    @property
    def table_columns(self) -> tuple[str, ...]:
        """The columns of the narrower target table, in order; silver uses the same layout."""
        return tuple(SILVER_COLUMNS[self.name])

    @property
    def table(self) -> str:
        """The name of the positionally loaded table."""
        return f"{self.name}_positional"


def _split_at_first_comma(tail: Column) -> tuple[Column, Column]:
    parts = F.split(tail, ",", 2)
    return F.get(parts, 0), F.get(parts, 1)


def _split_after_date(tail: Column) -> tuple[Column, Column]:
    return tail.substr(1, 10), tail.substr(12, 20)


POS_FEED = PositionalFeed("pos", _split_at_first_comma)
COMPETITOR_STORES_FEED = PositionalFeed("competitor_stores", _split_after_date)


def load_by_position(
    lines_df: DataFrame, feed: PositionalFeed, layer: Layer
) -> Snapshot:
    """Load lines as the bulk loader would; those with too few fields go to ``<table>_rejected``."""
    num_columns = len(feed.table_columns)
    split_df = extract_data_lines(lines_df, feed.name).withColumn(
        "pieces", F.split("line_text", ",", num_columns)
    )
    parsed_df = split_df.select(
        "file_name",
        "line_no",
        F.when(F.size("pieces") < num_columns, F.col("line_text")).alias("line_text"),
        *(
            _null_if_empty(F.get("pieces", index)).alias(name)
            for index, name in enumerate(feed.table_columns)
        ),
    )
    rejected_table = f"{feed.table}_rejected"
    with layer.change() as change:
        change.replace_several(
            parsed_df,
            F.when(F.isnull("line_text"), feed.table).otherwise(rejected_table),
            {
                feed.table: ["file_name", "line_no", *feed.table_columns],
                rejected_table: ["file_name", "line_no", "line_text"],
            },
        )
    return change


def repair_column_shift(loaded_df: DataFrame, feed: PositionalFeed) -> DataFrame:
    """Remap shifted values to their correct columns and drop the extra source field.

    A row is ``suspect`` unless its last column holds exactly two values: a quoted comma or a
    missing field has shifted it further, which a positional repair can't undo.
    """
    *leading_columns, last_column = feed.table_columns
    values = [
        *map(F.col, leading_columns),
        *map(_null_if_empty, feed.split_tail(F.col(last_column))),
    ]
    remapped_columns = zip(feed.file_columns, values, strict=True)
    return loaded_df.select(
        "file_name",
        "line_no",
        *(
            value.alias(name)
            for name, value in remapped_columns
            if name in feed.table_columns
        ),
        (~F.regexp_count(last_column, F.lit(",")).eqNullSafe(1)).alias("suspect"),
    )


def sample_remapped_rows(
    loaded_df: DataFrame, feed: PositionalFeed, num_rows: int = 5
) -> DataFrame:
    """Return the loaded and repaired values of the first rows not marked as duplicates."""
    originals_df = loaded_df.filter(~contains_duplicate_marker(feed.table_columns[0]))
    sample_df = originals_df.orderBy("file_name", "line_no").limit(num_rows)

    def unpivot_values(df: DataFrame, value_column: str) -> DataFrame:
        return df.unpivot(
            ["file_name", "line_no"], feed.table_columns, "column_name", value_column
        )

    repaired_df = unpivot_values(repair_column_shift(sample_df, feed), "repaired")
    return unpivot_values(sample_df, "loaded").join(
        repaired_df, ["file_name", "line_no", "column_name"]
    )


def _null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))
