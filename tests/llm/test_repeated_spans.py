"""Tests that suffix arrays match a naive sort and removed spans match a brute-force window scan."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from catchment.llm.passages import MemoryLimits, extract_candidate_passages
from catchment.llm.queries import read_table, repeated_span_removal
from catchment.llm.repeated_spans import find_repeated_spans, remove_repeated_spans
from catchment.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents,
    collect_sorted,
    make_documents_with_ids,
)


def reference_span_results(texts, window):
    seen, results = set(), []
    for content in ((text or "").encode() for text in texts):
        windows = [content[i : i + window] for i in range(len(content) - window + 1)]
        removal_mask = bytearray(len(content))
        for start in (i for i, candidate in enumerate(windows) if candidate in seen):
            removal_mask[start : start + window] = b"x" * window
        seen.update(windows)
        kept_bytes = bytes(
            byte for byte, removed in zip(content, removal_mask) if not removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", removal_mask)], kept_bytes)
        )
    return results


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize("bucket_size", [3, 50, 10_000])
def test_concatenated_buckets_equal_suffix_array(bucket_size):
    rng = random.Random(1)
    block = bytes(rng.choices(b"ab\x00\xff", k=150))
    for text in (
        b"",
        b"a",
        b"banana",
        b"\x00" * 200,
        b"ab" * 170,
        block * 3 + b"c" + block[:99],
    ):
        sorter = SuffixSorter(np.frombuffer(text, np.uint8))
        suffix_array = np.concatenate(
            list(sorter.sorted_buckets(np.arange(len(text)), bucket_size))
        )
        assert suffix_array.tolist() == sorted(
            range(len(text)), key=lambda start: text[start:]
        )


def test_bucket_size_is_bounded_for_single_repeated_byte():
    buckets = SuffixSorter(np.zeros(50_000, np.uint8)).sorted_buckets(
        np.arange(50_000), 1000
    )
    assert max(map(len, buckets)) < 2000


@pytest.mark.parametrize(
    ("window", "limits"),
    [
        (50, MemoryLimits()),
        (50, MemoryLimits(4000, 64, 200, 900)),
        (9, MemoryLimits(4000, 64, 30, 100)),
    ],
)
def test_spans_match_reference_across_windows_and_memory_limits(
    spark, configure, window, limits
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    generator = TextGenerator(2)
    article = generator.text(9000)
    boilerplate = generator.text(14)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            article,
            generator.edited(article, 40),
            article[5000:5049],
            article[7000:7100] * 2,
        ),
        *(f"{generator.text(5)} {boilerplate} {generator.text(5)}" for _ in range(60)),
        *("x" * length for length in (49, 50, 51, 700)),
        *(boilerplate[:40], boilerplate[40:], generator.text(30) * 3),
    ]
    generator.chance.shuffle(texts)
    spans_df = find_repeated_spans(make_documents(spark, texts), window, limits)
    rows = collect_sorted(spans_df, "spans", "kept_bytes")
    assert [(list(map(tuple, s)), k or b"") for s, k in rows] == reference_span_results(
        texts, window
    )


def test_common_passage_does_not_skew_buckets(spark):
    generator = TextGenerator(3)
    boilerplate = generator.text(8)
    docs = make_documents(
        spark,
        (f"{generator.text(8)} {boilerplate} {generator.text(8)}" for _ in range(1500)),
    )
    texts_df = docs.selectExpr(
        "doc_id AS id", "xxhash64(text) AS hash", "binary(text) AS content"
    )
    passages_df = extract_candidate_passages(
        texts_df, 50, MemoryLimits(rare_anchor=500, common_anchor=5000)
    )
    bucket_sizes_df = passages_df.groupBy("bucket").agg(
        F.sum(F.length("passage")).alias("size")
    )
    assert 0 < bucket_sizes_df.agg(F.max("size")).first()[0] <= 5000


def test_span_removal_respects_utf8_boundaries_and_handles_edge_case_ids(spark):
    shared = "0123456789" * 5
    rows = [(1, f"é{shared}é"), (2, f"<©{shared}è>"), (2, f"<©{shared}è>"), (1, shared)]
    rows += [(None, shared), (3, shared), (4, None), (-1, "short")]
    expected = [rows[0], (2, "<©è>"), (2, "<©è>"), *rows[3:5], (3, ""), *rows[6:]]
    actual = remove_repeated_spans(make_documents_with_ids(spark, rows)).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_query_matches_reference_on_sample(spark, sample):
    texts = collect_sorted(read_table(spark, sample.extracts, "documents"), "text")
    expected = [
        (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for size, (spans, kept_bytes) in zip(
            (len(t.encode()) for t in texts), reference_span_results(texts, 50)
        )
    ]
    result = repeated_span_removal(spark, sample.extracts)
    assert collect_sorted(result, *result.columns[1:]) == expected
