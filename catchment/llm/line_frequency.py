"""Remove boilerplate lines, such as menus and disclaimers, that recur across a host's documents."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.llm.frames import (
    join_results,
    broadcast_if_small,
    row_key,
    sanitize_text,
)
from catchment.sources.scratch import materialize, scratch_scope


class LineFrequencyThresholds(NamedTuple):
    """Per-host document frequency thresholds for removing a line.

    A line is removed if it exceeds both ``max_documents`` and ``max_share``. The count protects
    small hosts, and the share scales the rule with host size. A document is flagged as depleted
    if the fraction of its line characters that remains is below ``min_remaining``.
    """

    max_documents: int = 5
    max_share: float = 0.005
    min_remaining: float = 0.3


def remove_frequent_lines(
    docs_df: DataFrame,
    thresholds: LineFrequencyThresholds = LineFrequencyThresholds(),
    host: str = "source",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``removed_lines`` (zero-based line numbers), ``clean_text`` and ``depleted`` columns.

    Line comparison ignores case, spacing and numeric values; blank lines are kept. Documents with
    identical text count once, so copied documents are not treated as boilerplate and duplicate
    rows have no effect. Rows with a null host are grouped as one host. A null or empty text gets
    an empty ``clean_text`` and is not depleted. Only line hashes are shuffled for counting.
    """
    key = row_key(doc_id, host, text)
    lines = F.split(sanitize_text(text), "\n")
    with scratch_scope() as persist_result:
        hashed_df = materialize(
            docs_df.select(
                key.alias("key"),
                F.xxhash64(host).alias("host"),
                F.transform(
                    F.transform(lines, _normalise_line), _line_hash_and_length
                ).alias("lines"),
            )
        )
        removals_df = persist_result(_find_lines_to_remove(hashed_df, thresholds))

    annotated_df = join_results(docs_df, key, removals_df).withColumns(
        {
            "removed_lines": F.coalesce("removed_lines", F.array().cast("array<int>")),
            "depleted": F.coalesce("depleted", F.lit(False)),
        }
    )

    def build_clean_text(all_lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), "removed_lines"
        )
        return F.array_join(
            F.transform(kept_indices, lambda index: all_lines[index]), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per line.
    return annotated_df.withColumn(
        "clean_text", F.transform(F.array(lines), build_clean_text)[0]
    )


def _find_lines_to_remove(
    hashed_df: DataFrame, thresholds: LineFrequencyThresholds
) -> DataFrame:
    """Return ``key, removed_lines, depleted`` for documents with at least one line to remove."""
    occurrences_df = (
        hashed_df.withColumn("total", _sum_characters(F.col("lines")))
        .select("key", "host", "total", F.posexplode("lines").alias("number", "line"))
        .select("key", "host", "total", "number", "line.*")
        .filter("characters > 0")
    )
    doc_count = F.count_distinct("key.hash")
    host_counts_df = hashed_df.groupBy("host").agg(doc_count.alias("host_documents"))
    repeated_lines_df = (
        occurrences_df.groupBy("host", "line")
        .agg(doc_count.alias("documents"))
        .filter(F.col("documents") > thresholds.max_documents)
    )
    frequent_lines_df = materialize(
        repeated_lines_df.join(materialize(host_counts_df), "host")
        .filter(F.col("documents") > thresholds.max_share * F.col("host_documents"))
        .select("host", "line")
    )

    remaining_chars = F.col("total") - _sum_characters(F.col("removed"))
    return (
        occurrences_df.join(broadcast_if_small(frequent_lines_df), ["host", "line"])
        .groupBy("key", "total")
        .agg(
            F.sort_array(F.collect_set(F.struct("number", "characters"))).alias(
                "removed"
            )
        )
        .select(
            "key",
            F.col("removed.number").alias("removed_lines"),
            (remaining_chars < thresholds.min_remaining * F.col("total")).alias(
                "depleted"
            ),
        )
    )


def _normalise_line(line: Column) -> Column:
    collapsed = F.regexp_replace(F.lower(line), r"\s{2,}|[\t-\r]", " ")
    return F.trim(F.regexp_replace(collapsed, r"\d+", "0"))


def _line_hash_and_length(line: Column) -> Column:
    return F.struct(F.xxhash64(line).alias("line"), F.length(line).alias("characters"))


def _sum_characters(lines: Column) -> Column:
    return F.aggregate(lines["characters"], F.lit(0), lambda acc, x: acc + x)
