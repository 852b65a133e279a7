"""Byte-exact reader and writer for the source systems' CSV format.

Files are UTF-8 with a header line and CRLF line endings. Values containing commas, quotes or line
breaks are enclosed in double quotes, with inner quotes doubled. A source may be a file or a folder.
Files ending in ``.gz`` are decompressed on read, one task per file.

Spark's built-in CSV source rewrites line breaks inside values and can't split multiline files
across tasks. This module therefore reads and writes plain text lines, which can be parallelised.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from catchment.operators.ordering import Ordering
from catchment.sources.scratch import materialize

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers prevent backtracking, so matching takes linear time on any record.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'

# monotonically_increasing_id() stores the row number within a partition in its low 33 bits.
_ROWS_PER_TASK = 1 << 33

# Gzip files aren't splittable, so keep them small.
RECORDS_PER_GZIP_FILE = 100_000


class CsvFormatError(ValueError):
    """Raised when a file has an unexpected header or an unclosed quote."""


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Write a DataFrame to a new folder of CSV files; nulls and empty strings become empty fields."""
    header = ",".join(df.columns)
    values = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in df.columns]
    quoted = F.when(
        _needs_quotes(F.concat(*values)), F.concat_ws(",", *map(_quote_field, values))
    )
    record = quoted.otherwise(F.concat_ws(",", *values))
    records_per_file = RECORDS_PER_GZIP_FILE if gzip else _ROWS_PER_TASK
    is_first_in_file = (
        F.monotonically_increasing_id() % _ROWS_PER_TASK % records_per_file == 0
    )
    # explode() ensures that row IDs are assigned by the write tasks, even for a local relation.
    records = df.select(F.explode(F.array(record)).alias("record"))
    lines = records.select(
        F.concat_ws("\r\n", F.when(is_first_in_file, header), "record")
    )
    if df.isEmpty():
        lines = df.sparkSession.range(1, numPartitions=1).select(F.lit(header))
    compression_options = (
        {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"} if gzip else {}
    )
    lines.write.options(maxRecordsPerFile=records_per_file, **compression_options).text(
        path, lineSep="\r\n"
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV into string columns; empty fields become null and other values are unchanged.

    Outside quotes, LF or CRLF ends a record, any other CR is part of the value, and empty lines
    are skipped. The read fails on a header that doesn't match the schema, a stray quote, or a
    record with the wrong field count, as each would otherwise silently misalign columns.
    """
    header_pattern = ",".join(f'"?{re.escape(name)}"?' for name in schema.names)
    first_column = schema.names[0].lower()
    may_be_header = F.lower(
        F.substring("line_text", 1, len(first_column) + 1)
    ).contains(first_column)
    is_header = may_be_header & F.col("line_text").rlike(rf"(?i)^{header_pattern}\r?\z")
    lines = _read_lines(spark, path)
    if _validate_and_check_single_line_records(lines, is_header):
        records = lines.filter(~is_header)
    else:
        records = _merge_multiline_records(materialize(lines))

    records = records.filter(~F.col("line_text").isin("", "\r"))
    records = records.select(strip_trailing_cr("line_text").alias("record"))
    malformed_error = F.expr(
        "raise_error('Malformed CSV record: ' || left(record, 200))"
    )
    fields = F.coalesce(split_record(F.col("record"), len(schema)), malformed_error)
    fields_df = records.select(fields.alias("fields"))
    return fields_df.selectExpr(*build_field_select_exprs("fields", schema.names))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name, line_no, line_text``, numbered from 1 with the LF stripped."""
    lines = materialize(_read_lines(spark, path))
    numbered = _build_line_ordering(lines).with_position(lines, "line_no")
    return numbered.select("file_name", "line_no", "line_text")


def split_record(record: Column, num_fields: int) -> Column:
    """Split a record into values; null unless it has exactly ``num_fields`` well-formed fields."""
    is_well_formed = record.rlike(
        rf"^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{num_fields - 1}}}\z"
    )
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    quote_aware_split = F.when(is_well_formed, F.transform(fields, _unquote_field))
    simple_split = F.when(
        _count_occurrences(record, ",") == num_fields - 1, F.split(record, ",")
    )
    return F.when(record.contains('"'), quote_aware_split).otherwise(simple_split)


def build_field_select_exprs(fields_col: str, columns: Sequence[str]) -> list[str]:
    """Build SQL expressions that expand a split record into named columns, with empty values as null."""
    return [
        f"nullif({fields_col}[{index}], '') AS `{name}`"
        for index, name in enumerate(columns)
    ]


def strip_trailing_cr(line_col: str) -> Column:
    """Strip the trailing CR left by a CRLF line ending."""
    # Slicing bytes avoids two scans over the line's characters.
    stripped_expr = (
        f"string(substring(binary({line_col}), 1, octet_length({line_col}) - 1))"
    )
    return F.expr(f"if(endswith({line_col}, char(13)), {stripped_expr}, {line_col})")


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines; ``toggles`` is 1 if an odd quote count opens or closes a multiline value."""
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
        (_count_occurrences(F.col("value"), '"') % 2).alias("toggles"),
    )


def _validate_and_check_single_line_records(
    lines: DataFrame, is_header: Column
) -> bool:
    """Validate each file's header and quotes, and return whether lines can be parsed in any order."""
    file_stats = lines.groupBy("file_name").agg(
        F.min_by(is_header, F.when(F.col("split") == 0, F.col("serial"))).alias(
            "has_header"
        ),
        F.count_if(is_header).alias("headers"),
        F.sum("toggles").alias("toggles"),
    )
    missing_header_file, unclosed_quote_file, needs_ordering = file_stats.selectExpr(
        "min(file_name) FILTER (WHERE NOT has_header)",
        "min(file_name) FILTER (WHERE toggles % 2 = 1)",
        "bool_or(toggles > 0 OR headers > 1)",
    ).first()
    if missing_header_file:
        raise CsvFormatError(
            f"{missing_header_file} doesn't start with the declared columns."
        )
    if unclosed_quote_file:
        raise CsvFormatError(f"{unclosed_quote_file} has a quote that is never closed.")
    return not needs_ordering


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Drop headers and merge multiline records, the n-th of which spans quote toggles 2n - 1 to 2n."""
    ordering = _build_line_ordering(lines)
    with_toggle_count = ordering.with_running_total(lines, "toggled", F.col("toggles"))
    header_keys = (
        lines.filter("split = 0")
        .groupBy("file_name")
        .agg(F.min("serial").alias("serial"))
    )
    data_lines = with_toggle_count.join(
        materialize(header_keys), ["file_name", "serial"], "anti"
    )

    is_single_line = F.expr("toggles = 0 AND toggled % 2 = 0")
    sorted_lines = F.sort_array(F.collect_list(F.struct(*ordering.order, "line_text")))[
        "line_text"
    ]
    merged_records = (
        data_lines.filter(~is_single_line)
        .groupBy("file_name", F.expr("(toggled + 1) DIV 2"))
        .agg(F.array_join(sorted_lines, "\n").alias("line_text"))
    )
    return (
        data_lines.filter(is_single_line)
        .select("line_text")
        .union(merged_records.select("line_text"))
    )


def _build_line_ordering(lines: DataFrame) -> Ordering:
    return Ordering.fitted_to(lines, ["file_name"], ["split", "serial"])


def _count_occurrences(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def _needs_quotes(text: Column) -> Column:
    # An anchored match is far cheaper than an unanchored search that restarts at every character.
    return ~text.rlike('^[^",\r\n]*+\\z')


def _quote_field(value: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(_needs_quotes(value), quoted).otherwise(value)


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
