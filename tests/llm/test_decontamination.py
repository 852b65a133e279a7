"""Tests that exact and edited copies of benchmark items are detected without false positives."""

import random
import re

import numpy as np

from catchment.llm import bloom
from catchment.llm.alignment import GAP, MATCH, MISMATCH, align
from catchment.llm.decontamination import find_contamination
from catchment.llm.queries import benchmark_contamination, read_table
from catchment.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents,
    collect_sorted,
)


def reference_alignment_score(query, passage):
    prev_row, best_score = [0] * (len(passage) + 1), 0
    for query_word in query:
        row = [0]
        for j, passage_word in enumerate(passage):
            match_score = MATCH if query_word == passage_word else MISMATCH
            row.append(
                max(0, prev_row[j] + match_score, prev_row[j + 1] + GAP, row[j] + GAP)
            )
        prev_row, best_score = row, max(best_score, *row)
    return best_score


def collect_matches(spark, texts, items):
    benchmark = create_small_dataframe(spark, items, "item_id long, text string")
    result = find_contamination(make_documents(spark, texts), benchmark)
    return [list(map(tuple, matches)) for matches in collect_sorted(result, "matches")]


def test_alignment_score_matches_reference_implementation():
    rng = random.Random(1)
    for _ in range(300):
        query, passage = (
            np.array(rng.choices(range(4), k=rng.randrange(14))) for _ in "qp"
        )
        score, start, end = align(query, passage)
        assert score == reference_alignment_score(query, passage)
        assert score == reference_alignment_score(query, passage[start:end])


def test_detects_copies_at_correct_word_offsets(spark):
    gen = TextGenerator(1)
    item = gen.text(40)
    short_item = gen.text(5)
    long_item = gen.text(300)
    texts = [
        f"{gen.text(5000)} {item.upper().replace(' ', ', ')}. {gen.text(50)}",
        f"{' '.join(item.split()[:30])} {gen.text(2000)} {item} {short_item}",
        " ".join(long_item.split()[100:130]),
        " ".join(item.split()[:13]),
        " ".join(item.split()[:12]),
        " ".join(sorted(item.split())),
        *EDGE_CASE_TEXTS,
    ]
    items = [
        (1, item),
        (1, item),
        (2, short_item),
        (None, long_item),
        (4, None),
        (5, ""),
        (6, "one"),
    ]
    assert collect_matches(spark, texts, items) == [
        [(1, 1.0, 5000, 5040)],
        [(1, 1.0, 2030, 2070), (2, 1.0, 2070, 2075)],
        [(None, 0.1, 0, 30)],
        [(1, 0.325, 0, 13)],
        *[[]] * (2 + len(EDGE_CASE_TEXTS)),
    ]


def test_edited_copy_scores_match_full_alignment_with_saturated_bloom_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_WORDS", 2)
    gen = TextGenerator(2)
    item = gen.text(40)
    texts = [
        f"{gen.text(30)} {gen.edited(item, n % 9)} {gen.text(9)}" for n in range(150)
    ]
    expected = [
        reference_alignment_score(item.split(), text.split()) / MATCH / 40
        for text in texts
    ]
    assert [
        matches[0][1] for matches in collect_matches(spark, texts, [(7, item)])
    ] == expected


def test_empty_benchmark_yields_no_matches(spark):
    assert collect_matches(spark, ["some words in a row"], []) == [[]]


def test_query_flags_documents_containing_benchmark_items(spark, sample):
    def read_normalized_texts(table, key):
        texts = collect_sorted(
            read_table(spark, sample.extracts, table), "text", key=key
        )
        return [" ".join(re.findall(r"\w+", text.lower())) for text in texts]

    items = read_normalized_texts("benchmark", "item_id")
    expected = [
        any(item in text for item in items)
        for text in read_normalized_texts("documents", "doc_id")
    ]
    assert any(expected)
    assert (
        collect_sorted(benchmark_contamination(spark, sample.extracts), "contaminated")
        == expected
    )
