"""Tests for per-document text metrics and per-host removal of frequent lines."""

import re
from collections import Counter

from catchment.llm.line_frequency import LineFrequencyThresholds, remove_frequent_lines
from catchment.llm.queries import quality_verdicts, read_table
from catchment.llm.text_measures import compute_text_metrics
from catchment.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents,
    collect_sorted,
)

MEASURES = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def plain_measures(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def collect_cleaned_text(spark, rows, thresholds):
    rows_with_ids = ((doc_id, *row) for doc_id, row in enumerate(rows))
    docs = create_small_dataframe(
        spark, rows_with_ids, "doc_id long, source string, text string"
    )
    return collect_sorted(
        remove_frequent_lines(docs, thresholds), "clean_text", "depleted"
    )


def test_text_metrics_match_reference_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "a a a a",
        "a b c x a b c\n \n \nx\nx\nx \n#|é",
    ]
    actual = collect_sorted(
        compute_text_metrics(make_documents(spark, texts)), *MEASURES
    )
    assert actual == list(map(plain_measures, texts))
    assert actual[-1] == (11, 13, 2, 1, 8)


def test_removes_frequent_lines_per_host(spark):
    articles = [TextGenerator(seed).text(20) for seed in range(3)]
    rows = [
        ("a", f"Page 1 of 20\n{articles[0]}\n\nPAGE 1 OF 20"),
        ("a", f"{articles[1]}\n page  7\tof 9 "),
        ("a", "page 3 of 3\nhi"),
        ("b", f"Page 1 of 20\n{articles[2]}"),
        ("b", "Page 1 of 20\nPage 1 of 20\nPage 1 of 20"),
        ("a", None),
    ]
    assert collect_cleaned_text(
        spark, rows, LineFrequencyThresholds(max_documents=2)
    ) == [
        (f"{articles[0]}\n", False),
        (articles[1], False),
        ("hi", True),
        (rows[3][1], False),
        (rows[4][1], False),
        ("", False),
    ]


def test_duplicates_count_once_and_large_hosts_use_share_threshold(spark):
    rows = [(None, "a copied text")] * 9 + [
        (None, f"menu\n{word}") for word in ("ab", "cd", "ef")
    ]
    rows += [
        ("big", f"{'menu' if n < 3 else 'x' * n}\n{'y' * (n + 1)}") for n in range(10)
    ]
    actual = [
        text
        for text, _ in collect_cleaned_text(
            spark, rows, LineFrequencyThresholds(2, max_share=0.3)
        )
    ]
    assert actual == ["a copied text"] * 9 + ["ab", "cd", "ef"] + [
        text for _, text in rows[12:]
    ]


def test_query_matches_reference_on_sample(spark, sample):
    texts = collect_sorted(read_table(spark, sample.extracts, "documents"), "text")
    rows = collect_sorted(
        quality_verdicts(spark, sample.extracts), *MEASURES, "base_failed", "kept"
    )
    assert [row[:5] for row in rows] == list(map(plain_measures, texts))
    assert all(
        failed == (n < 50 or 2 * repeats > n) for n, *_, repeats, failed, _ in rows
    )
    verdict_counts = Counter(row[5:] for row in rows)
    assert verdict_counts[True, True] == 0 and verdict_counts[
        False, False
    ] < 0.01 * len(rows)
