"""Train a toxicity model from labelled documents.

The lexicon is built from document frequencies over the full labelled set, with each group of
near-duplicates counted once:

1. A word is a candidate if its share of toxic documents is unlikely under the base rate.
2. Each toxic document splits one unit of attribution among its candidates. This identifies words
   that only occur in a passage repeated across many toxic documents. A word with low attribution
   is still kept if the documents where it has a meaningful share give it high confidence. A
   low-confidence word is dropped if it has few documents and high-confidence words explain them all.
3. Fuzzy matches of each term are used to estimate whether its misspellings are also toxic.

Only the two coefficients of the final logistic regression are fitted on a bounded sample.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchment.llm.arrays import is_run_start
from catchment.llm.batches import map_slices, with_computed_columns
from catchment.llm.frames import broadcast_if_small, sanitize_text
from catchment.llm.lexicon import MAX_TERM_LENGTH, Lexicon
from catchment.llm.near_duplicates import find_near_duplicates
from catchment.llm.toxicity import Term, ToxicityModel, logistic, tokenize_for_lexicon
from catchment.sources.scratch import materialize, scratch_scope

# Priors: the number of abusive words, the share of documents containing such a word that are
# toxic, and the weight of a misspelling.
_EXPECTED_TERMS = 100
_TOXIC_SHARES = (0.6, 0.95)
_MISSPELLING_WEIGHT = 0.8

# Short shingles link edited copies to each other, even when their original is unlabelled.
_SHINGLE_WORDS = 3

_MIN_PROBABILITY = 0.02
_HIGH_CONFIDENCE_ODDS = 99
_MIN_ATTRIBUTION = 0.02
_ATTRIBUTION_ROUNDS = 3


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 100_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit a model to ``labels`` with columns ``doc_id, toxic`` (0 or 1).

    Each term is evaluated on the texts that contain it, however rare, and all qualifying terms are
    kept. ``sample_rows`` limits the labelled texts, sampled by hash, used for the regression.
    Label rows with nulls are ignored. Exact duplicates count once, as toxic if any label is toxic.
    Near-duplicates with the same label share a total weight of one. Unless both classes are
    present, the model has no terms and classifies nothing as toxic.
    """
    with scratch_scope():
        valid_labels = labels.select(doc_id, "toxic").na.drop()
        valid_labels = materialize(
            valid_labels.groupBy(doc_id).agg(F.max(F.col("toxic") == 1).alias("toxic"))
        )
        distinct_texts = materialize(
            docs.select(doc_id, sanitize_text(text).alias("text"))
            .join(broadcast_if_small(valid_labels), doc_id)
            .groupBy(F.xxhash64("text").alias("hash"))
            .agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))
        )
        examples = _with_sample_weights(distinct_texts)
        counts = materialize(_count_document_frequencies(examples))
        vocab_size, toxic_total, clean_total = counts.agg(
            F.count("*"), F.sum("toxic"), F.sum("clean")
        ).first()
        if not toxic_total or not clean_total:
            return ToxicityModel([])
        base_rate = toxic_total / (toxic_total + clean_total)

        selected = _select_terms(examples, counts, vocab_size, base_rate)
        lexicon = Lexicon(selected["word"].to_pylist())
        misspelling_weights, allowlist = _evaluate_fuzzy_matches(
            counts, lexicon, base_rate
        )
        terms = list(
            map(
                Term, lexicon.terms, selected["weight"].to_pylist(), misspelling_weights
            )
        )
        coefficients = _fit_logistic_regression(
            examples, ToxicityModel(terms, allowlist), sample_rows
        )
        return ToxicityModel(terms, allowlist, coefficients)


def _with_sample_weights(texts: DataFrame) -> DataFrame:
    """Add the sample weight ``portion``: 1 / same-label texts in the near-duplicate group."""
    components = find_near_duplicates(texts, _SHINGLE_WORDS, doc_id="hash")
    group_keys = ["component_id", "toxic"]
    members = materialize(components.select("hash", *group_keys))
    sizes = materialize(members.groupBy(group_keys).count().filter("count > 1"))
    weights = materialize(
        members.join(sizes, group_keys).selectExpr("hash", "1 / count AS portion")
    )
    return texts.join(broadcast_if_small(weights), "hash", "left").fillna(
        {"portion": 1.0}
    )


def _count_document_frequencies(examples: DataFrame) -> DataFrame:
    """Return ``word, toxic, clean``: each word's weighted document frequency per class."""

    def count_batch(texts: pa.Array, toxic: pa.Array, sample_weights: pa.Array) -> list:
        vocabulary, text_indices, codes = _distinct_words(texts)
        is_toxic = toxic.to_numpy(zero_copy_only=False)
        weights_by_class = sample_weights.to_numpy() * [is_toxic, ~is_toxic]
        return [
            vocabulary,
            *(
                np.bincount(codes, w[text_indices], len(vocabulary))
                for w in weights_by_class
            ),
        ]

    labelled = examples.select("text", "toxic", "portion")
    # Round so that a group's weights sum to exactly one, regardless of summation order.
    return (
        map_slices(labelled, count_batch, "word string, toxic double, clean double")
        .filter(F.length("word").between(1, MAX_TERM_LENGTH))
        .groupBy("word")
        .agg(*(F.round(F.sum(label), 9).alias(label) for label in ("toxic", "clean")))
    )


def _select_terms(
    examples: DataFrame, counts: DataFrame, vocab_size: int, base_rate: float
) -> pa.Table:
    """Return ``word, weight, log_odds`` for candidates the labels support, most confident first."""
    candidates = materialize(_find_candidate_terms(counts, vocab_size, base_rate))
    occurrences = materialize(_find_candidate_occurrences(examples, candidates))
    scored = _with_attribution(candidates, occurrences).join(
        _count_unexplained_documents(candidates, occurrences), "word", "left"
    )
    # In a vocabulary this large, some words occur in this many toxic texts and no clean ones by chance.
    chance_threshold = math.log(vocab_size) / -math.log(base_rate)
    has_evidence = F.col("unexplained") | (F.col("toxic") > chance_threshold)
    is_selected = has_evidence & (F.col("blame") >= _MIN_ATTRIBUTION)

    scored = scored.join(
        _count_unambiguous_documents(candidates, occurrences), "word", "left"
    )
    is_selected |= _log_odds(F.col("uncrowded"), vocab_size, base_rate) >= math.log(
        _HIGH_CONFIDENCE_ODDS
    )
    selected = scored.filter(is_selected).select("word", "weight", "log_odds").toArrow()
    return selected.sort_by([("log_odds", "descending"), ("word", "ascending")])


def _log_odds(toxic_count: Column, vocab_size: int, base_rate: float) -> Column:
    """Return the log-odds that a word is abusive, given ``toxic_count`` and the ``clean`` column."""

    def log_likelihood_ratio(excess_rate: float) -> Column:
        toxic_rate = base_rate + (1 - base_rate) * excess_rate
        return toxic_count * math.log(toxic_rate / base_rate) + F.col(
            "clean"
        ) * math.log(1 - excess_rate)

    prior = (
        _EXPECTED_TERMS / len(_TOXIC_SHARES) / max(vocab_size, 100 * _EXPECTED_TERMS)
    )
    return math.log(prior) + F.greatest(*map(log_likelihood_ratio, _TOXIC_SHARES))


def _find_candidate_terms(
    counts: DataFrame, vocab_size: int, base_rate: float
) -> DataFrame:
    """Filter ``counts`` to potentially abusive words, adding ``log_odds`` and ``weight``."""
    toxic, clean = F.col("toxic"), F.col("clean")
    probability = 1 / (1 + F.exp(-F.col("log_odds")))
    return (
        counts.withColumn("log_odds", _log_odds(toxic, vocab_size, base_rate))
        .filter(probability >= _MIN_PROBABILITY)
        .withColumn("weight", probability * toxic / (toxic + clean))
    )


def _find_candidate_occurrences(
    examples: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return ``word, hash, portion`` for each candidate in each toxic text."""

    def explode_words(
        texts: pa.Array, hashes: pa.Array, sample_weights: pa.Array
    ) -> list[pa.Array]:
        vocabulary, text_indices, codes = _distinct_words(texts)
        return [
            vocabulary.take(codes),
            hashes.take(text_indices),
            sample_weights.take(text_indices),
        ]

    toxic_examples = examples.filter("toxic").select("text", "hash", "portion")
    words = map_slices(
        toxic_examples, explode_words, "word string, hash long, portion double"
    )
    return words.join(broadcast_if_small(candidates.select("word")), "word")


def _with_attribution_shares(
    occurrences: DataFrame, candidates: DataFrame, score: Column
) -> DataFrame:
    """Add ``share``: each occurrence's ``score``, normalised over the candidates in its text."""
    scored = occurrences.join(candidates.select("word", score.alias("claim")), "word")
    total_score = F.sum("claim").over(Window.partitionBy("hash"))
    return scored.withColumn("share", F.col("claim") / total_score)


def _with_attribution(candidates: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Add ``blame``: a word's mean attribution share in its toxic documents, refined iteratively."""
    attributed = candidates.withColumn("blame", F.lit(1.0))
    weighted_mean = F.sum(F.col("share") * F.col("portion")) / F.sum("portion")
    for _ in range(_ATTRIBUTION_ROUNDS):
        shares = _with_attribution_shares(
            occurrences, attributed, F.col("blame") * F.col("weight")
        )
        means = shares.groupBy("word").agg(weighted_mean.alias("blame"))
        attributed = materialize(candidates.join(means, "word"))
    return attributed


def _count_unexplained_documents(
    candidates: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Flag as ``unexplained`` all high-confidence words and the candidates of toxic texts with none."""
    confident = candidates.filter(F.col("log_odds") >= math.log(_HIGH_CONFIDENCE_ODDS))
    explained = occurrences.join(confident, "word", "left_semi").select("hash")
    flagged = (
        occurrences.join(explained, "hash", "left_anti")
        .select("word")
        .union(confident.select("word"))
    )
    return flagged.distinct().withColumn("unexplained", F.lit(True))


def _count_unambiguous_documents(
    candidates: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Return ``word, uncrowded``: the weighted count of toxic texts where a word meets the minimum share."""
    shares = _with_attribution_shares(occurrences, candidates, F.col("weight")).filter(
        F.col("share") >= _MIN_ATTRIBUTION
    )
    return shares.groupBy("word").agg(F.sum("portion").alias("uncrowded"))


def _evaluate_fuzzy_matches(
    counts: DataFrame, lexicon: Lexicon, base_rate: float
) -> tuple[list[float], list[str]]:
    """Return each term's misspelling weight and an allowlist of benign words that fuzzy-match a term."""
    matched = with_computed_columns(
        counts, lexicon.nearest, "term long, edits long", F.col("word")
    )
    fuzzy_matches = materialize(matched.filter("term >= 0 AND edits > 0"))
    benign_words = fuzzy_matches.filter("clean >= 2 AND clean > toxic").select("word")
    allowlist = benign_words.toArrow()["word"].sort().to_pylist()

    # Words seen only once are the best proxy for unseen words.
    doc_count = F.col("toxic") + F.col("clean")
    sums = (F.round(F.sum(column), 9) for column in (F.col("toxic"), doc_count))
    singleton_counts = fuzzy_matches.filter(doc_count <= 1).groupBy("term").agg(*sums)
    misspelling_weights = [_MISSPELLING_WEIGHT] * len(lexicon.terms)
    for term_index, toxic_count, total_count in singleton_counts.collect():
        excess = (toxic_count - base_rate * total_count) / (1 - base_rate)
        misspelling_weights[term_index] = max(excess + _MISSPELLING_WEIGHT, 0) / (
            total_count + 1
        )
    return misspelling_weights, allowlist


def _fit_logistic_regression(
    examples: DataFrame, model: ToxicityModel, sample_rows: int
) -> np.ndarray:
    """Fit a logistic regression by Newton's method, with a small L2 penalty for separable classes."""
    features_df = with_computed_columns(
        examples,
        lambda texts: [list(model.features(texts))],
        "row array<double>",
        F.col("text"),
    )
    sample = features_df.drop("text").orderBy("hash").limit(sample_rows).toArrow()
    features = np.stack(sample["row"].to_numpy())
    labels = sample["toxic"].to_numpy()
    sample_weights = sample["portion"].to_numpy()
    ridge = 0.1 * np.eye(features.shape[1])
    coefficients = np.zeros(features.shape[1])
    for _ in range(30):
        predicted = logistic(features @ coefficients)
        gradient = (
            features.T @ (sample_weights * (predicted - labels)) + ridge @ coefficients
        )
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted)) @ features
            + ridge
        )
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary and the distinct (text index, word code) pairs, sorted by text."""
    words = tokenize_for_lexicon(texts).folded()
    pairs = np.sort(words.texts() << 32 | words.codes)
    pairs = pairs[is_run_start(pairs)]
    return words.vocabulary, pairs >> 32, pairs & 0xFFFFFFFF
