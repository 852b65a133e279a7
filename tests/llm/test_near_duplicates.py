"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import re
from itertools import combinations

import numpy as np
import pytest

from catchment.llm import near_duplicates
from catchment.llm.frames import BROADCAST_BYTES_SETTING
from catchment.llm.minhash import CirculantMinHash
from catchment.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from catchment.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents,
    collect_sorted,
    make_documents_with_ids,
)


def brute_force_groups(texts, shingle_size):
    shingle_sets = []
    for text in texts:
        words = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        )
        starts = range(max(len(words) - shingle_size, 0) + 1) if words else []
        shingle_sets.append(
            {" ".join(words[start : start + shingle_size]) for start in starts}
        )
    groups = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= 80 * len(a | b):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return [(len(shingle_sets[i]), group, group == i) for i, group in enumerate(groups)]


def collect_duplicate_groups(spark, texts, shingle_size):
    groups_df = find_near_duplicates(
        make_documents(spark, texts), shingle_words=shingle_size
    )
    return collect_sorted(groups_df, "n_shingles", "component_id", "kept")


def make_mixed_corpus():
    generator = TextGenerator(1)
    original = generator.text(120)
    footer = generator.text(40)
    edit_chain = [generator.text(150)]
    for _ in range(15):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *(
            generator.edited(original, generator.chance.randint(2, 9))
            for _ in range(150)
        ),
        *(
            f"{generator.text(generator.chance.randint(3, 12))} {footer}"
            for _ in range(80)
        ),
        *(generator.text(60) for _ in range(30)),
        *("a b c d e", "a b c d e f", "A b c d e f g h", "ONE"),
    ]
    generator.chance.shuffle(texts)
    return texts


@pytest.mark.parametrize("size", [2, 5])
def test_groups_match_brute_force_on_mixed_corpus(spark, size):
    texts = make_mixed_corpus()
    assert collect_duplicate_groups(spark, texts, size) == brute_force_groups(
        texts, size
    )


def test_large_table_plan_matches_brute_force(spark, configure, monkeypatch):
    configure(BROADCAST_BYTES_SETTING, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 2)
    texts = make_mixed_corpus()
    assert collect_duplicate_groups(spark, texts, 2) == brute_force_groups(texts, 2)


def test_minhash_signatures_estimate_jaccard_similarity():
    shingles = np.random.default_rng(1).integers(-(2**63), 2**63, (50, 1000))
    minhash = CirculantMinHash()
    matches = minhash.signatures(shingles[:, :800]) == minhash.signatures(
        shingles[:, 200:]
    )
    assert matches.mean() == pytest.approx(0.6, abs=0.015)
    assert matches.mean(axis=1).std() < 0.04


def test_keeps_one_row_per_group_with_duplicate_rows(spark):
    rows = [
        (3, "a b"),
        (1, "A  b"),
        (1, "A  b"),
        (1, "other"),
        (None, "a b"),
        (4, None),
        (5, ""),
    ]
    deduplicated = drop_near_duplicates(make_documents_with_ids(spark, rows)).collect()
    assert sorted(map(tuple, deduplicated), key=str) == sorted(rows[2:], key=str)


def test_rejects_threshold_too_low_for_lsh_bands(spark):
    with pytest.raises(ValueError, match="more bands"):
        find_near_duplicates(make_documents(spark, []), threshold=0.4)


def test_query_matches_reference_sql(spark, sample):
    sample.answers.check(
        "near_duplicate_groups", near_duplicate_groups(spark, sample.extracts)
    )
