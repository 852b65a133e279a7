"""Tests for all operators and stages on empty tables, nulls, duplicates and extra columns."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from catchment.llm.decontamination import find_contamination
from catchment.llm.frames import (
    BROADCAST_BYTES_SETTING,
    SHUFFLE_CLEANUP_SETTING,
    join_results,
    releasing_shuffles,
    row_key,
)
from catchment.llm.line_frequency import remove_frequent_lines
from catchment.llm.near_duplicates import find_near_duplicates
from catchment.llm.queries import URL_RULES, load_piece_model
from catchment.llm.repeated_spans import find_repeated_spans
from catchment.llm.sentence_pieces import encode
from catchment.llm.sharding import assign_shards
from catchment.llm.site_templates import extract_main_text
from catchment.llm.text_measures import compute_text_metrics
from catchment.llm.toxicity import Term, ToxicityModel, score_toxicity
from catchment.llm.url_filter import classify_urls
from catchment.session import run_concurrently
from catchment.sources.tables import create_small_dataframe
from corpus_pipeline import STAGES
from tests.llm.corpus import TextGenerator

SAMPLE_TEXT = TextGenerator(1).text(60)
LONG_TEXT = TextGenerator(2).text(400_000)
ROWS = [
    (None, None),
    (None, SAMPLE_TEXT),
    (1, SAMPLE_TEXT),
    (1, SAMPLE_TEXT),
    (1, ""),
    (2, None),
    (3, LONG_TEXT),
]
CONFLICTING_COLUMNS = """key id hash node component bucket block passage words lines row serial column_0 key_0
    input_0 repeats score toxic kept spans matches contaminated ids shard depleted rule
    a.b""".split()


def make_benchmark(df):
    return create_small_dataframe(
        df.sparkSession, [(1, SAMPLE_TEXT)], "item_id long, text string"
    )


# Each operator, paired with the input columns it overwrites.
OPERATORS = {
    "sharding": (lambda df: assign_shards(df, 3), "shard"),
    "urls": (lambda df: classify_urls(df, URL_RULES), "rule"),
    "near_duplicates": (find_near_duplicates, "kept"),
    "repeated_spans": (find_repeated_spans, "spans"),
    "quality": (lambda df: compute_text_metrics(remove_frequent_lines(df)), "depleted"),
    "pieces": (lambda df: encode(df, load_piece_model()), "ids"),
    "leaks": (
        lambda df: find_contamination(df, make_benchmark(df)),
        "matches contaminated",
    ),
    "toxicity": (
        lambda df: score_toxicity(df, ToxicityModel([Term("nitwit")])),
        "score toxic",
    ),
    "html": (extract_main_text, "text"),
}


def make_edge_case_table(spark, rows):
    df = create_small_dataframe(spark, rows, "doc_id long, text string")
    derived_cols = {
        "page_id": F.col("doc_id"),
        "html": F.col("text"),
        "n_chars": F.length("text"),
    }
    null_cols = dict.fromkeys(["url", "source", "lang"], F.lit(None).cast("string"))
    return df.withColumns(
        derived_cols | null_cols | {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def test_join_results_with_and_without_broadcast(spark, configure):
    df = make_edge_case_table(spark, ROWS[:-1])
    join_key = row_key("doc_id", "text")
    results_df = df.select(
        join_key.alias("key"), F.length("text").alias("score")
    ).distinct()
    for threshold in (1 << 20, -1):
        configure(BROADCAST_BYTES_SETTING, threshold)
        configure("spark.sql.autoBroadcastJoinThreshold", threshold)
        rows = join_results(df, join_key, results_df).collect()
        assert [row.score == row.n_chars for row in rows] == [True] * 6


@pytest.mark.parametrize("choice", [None, "false", "true"])
def test_releasing_shuffles_restores_session_config(spark, configure, choice):
    if choice:
        configure(SHUFFLE_CLEANUP_SETTING, choice)
    with releasing_shuffles(spark):
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == (choice or "true")
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) == choice


@pytest.mark.parametrize("rows", [[], ROWS], ids=["empty", "odd"])
def test_operators_preserve_rows_and_passthrough_columns(spark, rows):
    df = make_edge_case_table(spark, rows)

    def preserves_input(name):
        operator, overwritten = OPERATORS[name]
        passthrough = [
            f"`{column}`" for column in df.columns if column not in overwritten.split()
        ]
        result = operator(df)
        same_rows = Counter(result.select(passthrough).collect()) == Counter(
            df[passthrough].collect()
        )
        return same_rows and len(set(result.columns)) == len(result.toArrow().columns)

    assert dict(
        zip(OPERATORS, run_concurrently(spark, preserves_input, OPERATORS))
    ) == dict.fromkeys(OPERATORS, True)


@pytest.mark.parametrize(
    ("rows", "sizes"), [([], [0] * 5), (ROWS, [7, 6, 7, 7, 7])], ids=["empty", "odd"]
)
def test_stages_preserve_clean_rows_and_columns(spark, sample, rows, sizes):
    df = make_edge_case_table(spark, rows)
    results = run_concurrently(
        spark, lambda stage: stage[1](spark, df, sample.extracts).toArrow(), STAGES
    )
    assert [result.num_rows for result in results] == sizes
    for result in results[:-1]:
        assert result.column_names == df.columns
        assert all(
            set(result[name].to_pylist()) <= {name} for name in CONFLICTING_COLUMNS
        )
