"""Tests for fuzzy term matching, quotation handling and model accuracy on held-out labels.

The insults and their misspellings are synthetic test data.
"""

import random
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from catchment.llm.lexicon import Lexicon, allowed_edits
from catchment.llm.queries import read_table, toxicity_scores
from catchment.llm.toxicity import Term, ToxicityModel, score_toxicity
from catchment.llm.toxicity_training import train_toxicity_model
from catchment.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents,
    collect_sorted,
)


@cache
def distance(a, b):
    if not a or not b:
        return len(a + b)
    costs = [
        distance(a[1:], b),
        distance(a, b[1:]),
        distance(a[1:], b[1:]) - (a[0] == b[0]),
    ]
    if len(a) > 1 and a[:2] == b[:2][::-1]:
        costs.append(distance(a[2:], b[2:]))
    return 1 + min(costs)


def train_model(spark, toxic, clean):
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic) + len(clean))
    ]
    labels = create_small_dataframe(spark, labels, "doc_id long, toxic int")
    return train_toxicity_model(make_documents(spark, toxic + clean), labels)


def test_lexicon_finds_nearest_term_by_edit_distance():
    rng = random.Random(1)

    def make_word(max_length):
        return "".join(rng.choices("abé", k=rng.randint(0, max_length)))

    for max_length in (5, 6, 10, 14):
        terms = sorted({make_word(max_length) for _ in range(25)} - {""})
        words = [make_word(max_length + 3) for _ in range(400)]
        expected = []
        for candidate in words:
            distances = [(distance(candidate, term), i) for i, term in enumerate(terms)]
            matches = (
                (edits, i) for edits, i in distances if edits <= allowed_edits(terms[i])
            )
            expected.append(min(matches, default=None))
        actual = zip(*Lexicon(terms).nearest(pa.array(words)))
        assert [
            (edits, term) if term >= 0 else None for term, edits in actual
        ] == expected


def test_flags_misspellings_but_not_quotations(spark):
    model = ToxicityModel([Term("nitwit"), Term("clown")], innocent=["crown"])
    cases = {
        "You are a nitwit.": True,
        "you utter N1TWIT!!": True,
        "You nitiwt,go away": True,
        "you cl*wn": True,
        '"Hello" you nitwit "there"': True,
        'The label "nitwit" is unkind.': False,
        'Someone wrote "you are a nitwit and a clown" on the wall.': False,
        "You wear a crown.": False,
        **dict.fromkeys(EDGE_CASE_TEXTS, False),
    }
    scored = collect_sorted(
        score_toxicity(make_documents(spark, cases), model), "toxic", "score"
    )
    assert dict(zip(cases, (toxic for toxic, _ in scored))) == cases
    assert all(0 < score < 1 for _, score in scored)


def test_flags_toxic_passage_in_long_text_but_not_scattered_matches():
    model = ToxicityModel([Term("nitwit"), Term("blockhead")])
    filler = "and so on " * 30_000
    toxic_passage = "you nitwit, you blokhead, you utter n1twit"
    texts = [
        f"{toxic_passage} {filler}",
        f"{filler} {toxic_passage} {filler}",
        f"{filler} {toxic_passage}",
    ]
    texts += [f"nitwit {filler} blockhead {filler} nitwit", f"nitwit {filler}"]
    scores = model.scores(pa.array(texts))
    assert (scores >= 0.3).tolist() == [True, True, True, False, False]
    assert scores.tolist() == pytest.approx(
        [model.scores(pa.array([text]))[0] for text in texts]
    )


def test_flags_single_exact_second_person_insult_in_long_text():
    model = ToxicityModel([Term("nitwit"), Term("clown", weight=0.4)])
    filler = "and so on " * 3000
    cases = [
        "you nitwit",
        "you n1twit",
        "you clown",
        '"you nitwit"',
        "they called you nitwit",
    ]
    scores = model.scores(pa.array([f"{filler} {case} {filler}" for case in cases]))
    assert scores[0] >= 0.3
    assert all(scores[1:] < 0.1)


def test_training_learns_insults_but_not_filler_from_near_duplicates(spark):
    generator = TextGenerator(1, vocabulary=20_000)
    insults = ["nitwit", "dimwit", "blockhead", "numbskull"]

    def make_toxic_text():
        return " ".join(
            f"{generator.text(40)} {word}"
            for word in generator.chance.sample(insults, 3)
        )

    original = make_toxic_text()
    toxic = [make_toxic_text() for _ in range(40)] + [
        generator.edited(original, 2) for _ in range(40)
    ]
    texts = toxic + [generator.text(120) for _ in range(300)]
    labels = [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts))]
    labels += [(None, 1), (100, None), (0, 1), (9999, 1)]
    labels = create_small_dataframe(spark, labels, "doc_id long, toxic int")
    model = train_toxicity_model(make_documents(spark, texts), labels)
    assert sorted(term.word for term in model.terms) == sorted(insults)
    unseen = [make_toxic_text(), "what a blokhead, what a n1twit", generator.text(120)]
    assert (model.scores(pa.array(unseen)) >= 0.3).tolist() == [True, True, False]


def test_training_counts_large_near_duplicate_group_once(spark):
    generator = TextGenerator(2, vocabulary=20_000)
    insults = (
        "nitwit dimwit blockhead numbskull dunce oaf twerp lout churl cretin".split()
    )

    def make_toxic_text(gap):
        return " ".join(
            f"{generator.text(gap)} {word}"
            for word in generator.chance.sample(insults, 3)
        )

    toxic = [make_toxic_text(20) for _ in range(100)]
    clean = [generator.text(60) for _ in range(1900)]
    original = make_toxic_text(132)
    baseline_model = train_model(spark, [*toxic, original], clean)
    model = train_model(
        spark, toxic + [generator.edited(original, 6) for _ in range(1000)], clean
    )
    assert sorted(term.word for term in model.terms) == sorted(insults)
    assert model.coefficients == pytest.approx(baseline_model.coefficients, rel=0.01)
    assert (model.scores(pa.array([original, generator.text(60)])) >= 0.3).tolist() == [
        True,
        False,
    ]


def test_large_vocabulary_does_not_truncate_terms_or_allowlist(spark):
    generator = TextGenerator(3)
    letters = [chr(0x4E00 + i) for i in range(448)]
    near_matches = [f"blockhe{a}{b}" for a in letters for b in letters]
    filler_words = [f"w{i}" for i in range(50_001)]

    def make_shuffled_texts(words, n_texts):
        return [
            " ".join(generator.chance.sample(words, len(words))) for _ in range(n_texts)
        ]

    toxic = [
        f"{generator.text(10)} {word}" for word in ["blockhead"] * 20 + ["nitwit"] * 7
    ]
    model = train_model(
        spark,
        toxic + make_shuffled_texts(filler_words, 8),
        make_shuffled_texts(near_matches, 4),
    )
    assert len(set(near_matches) - set(model.innocent)) == 0
    assert [term.word for term in model.terms] == ["blockhead", "nitwit"]


def test_training_keeps_high_confidence_terms_with_low_attribution(spark):
    generator = TextGenerator(4)
    common = "nitwit dimwit blockhead numbskull dunce".split()
    rare = "oaf twerp lout churl cretin wretch".split()
    insults = common * 900 + [" ".join(rare), " ".join([*common, "scoundrel"])] * 12
    toxic = [f"{generator.text(5)} {words}" for words in insults]
    model = train_model(spark, toxic, [generator.text(100) for _ in range(1000)])
    assert sorted(term.word for term in model.terms) == sorted(
        [*common, *rare, "scoundrel"]
    )
    assert all(model.scores(pa.array(["what a twerp", "what a scoundrel"])) >= 0.3)


def test_model_trained_without_labels_flags_nothing(spark):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    model = train_toxicity_model(
        docs, create_small_dataframe(spark, [], "doc_id long, toxic int")
    )
    assert not any(collect_sorted(score_toxicity(docs, model), "toxic"))


def test_precision_and_recall_on_held_out_labels(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    held_out_df = toxicity_scores(spark, input_dir).filter("held_out")
    rows = held_out_df.join(read_table(spark, input_dir, "labels"), "doc_id").collect()
    true_positives = sum(row.toxic * row.predicted for row in rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)


def test_held_out_labels_do_not_affect_scores(spark, sample, tmp_path):
    before_df = toxicity_scores(spark, sample.extracts)
    labels_df = read_table(spark, sample.extracts, "labels").join(before_df, "doc_id")
    flipped_df = labels_df.select(
        "doc_id", F.expr("if(held_out, 1 - toxic, toxic) AS toxic")
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample.extracts, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    after_df = toxicity_scores(spark, str(tmp_path))
    assert collect_sorted(after_df, "score") == collect_sorted(before_df, "score")
