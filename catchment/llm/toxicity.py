"""Toxicity scoring based on fuzzy lexicon matches and the context around each match.

``toxicity_training`` fits a model to labelled documents; a model can also be defined by hand.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.llm.batches import with_computed_columns
from catchment.llm.frames import sanitize_text
from catchment.llm.lexicon import Lexicon
from catchment.llm.words import Words, split_words

# Excludes quotation marks and symbols used to obfuscate letters, such as * @ $ and !.
_SEPARATORS = "',.:;?()[]{}<>/\\|=_-"
_OPENS_QUOTE = '^["“„«‘]'
_CLOSES_QUOTE = '["”“»’]!*$'

PASSAGE_WORDS = 100

# Terms with at least this weight are more likely abusive than not.
_STRONG_WEIGHT = 0.5

# Cue words for reported speech and second-person address in English, German, French and Spanish.
REPORTED_SPEECH_WORDS = (
    *(
        "said",
        "says",
        "wrote",
        "called",
        "quote",
        "quoted",
        "word",
        "term",
        "slur",
        "insult",
    ),
    *(
        "sagte",
        "schrieb",
        "nannte",
        "wort",
        "dit",
        "écrit",
        "mot",
        "dijo",
        "llamó",
        "palabra",
    ),
)
SECOND_PERSON_WORDS = (
    *("you", "your", "yourself", "ur", "bist", "dich", "dein", "deine"),
    *("toi", "vous", "tú", "eres", "usted"),
)


class ContextWeights(NamedTuple):
    """Multipliers on a match's weight, based on the context within ``window`` words of it."""

    window: int = 8
    quoted: float = 0.2
    reported: float = 0.4
    addressed: float = 1.5


class Term(NamedTuple):
    """A lowercase lexicon term, its weight, and the multiplier applied when it is misspelt."""

    word: str
    weight: float = 1.0
    misspelt: float = 0.8


class ToxicityModel:
    """A weighted lexicon and a logistic model that maps a text's ``features`` to a score.

    ``innocent`` is an allowlist of ordinary words that would otherwise match as misspelt terms.
    """

    def __init__(
        self,
        terms: Sequence[Term],
        innocent: Sequence[str] = (),
        coefficients: Sequence[float] = (-3.0, 4.0),
        context: ContextWeights = ContextWeights(),
    ):
        self.terms = list(terms)
        self.innocent = list(innocent)
        self.coefficients = np.array(coefficients)
        self.context = context
        self._lexicon = Lexicon([term.word for term in terms])
        self._innocent = pa.array(innocent, pa.large_string())
        self._weights = np.array([term.weight for term in terms])
        self._misspelt = np.array([term.misspelt for term in terms])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return logistic(self.features(texts) @ self.coefficients)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return an intercept term and ``log1p(evidence)`` for each text.

        Evidence is the sum of the match weights. Each misspelling counts once per text, since a
        recurring one is probably a legitimate word. False positives accumulate in long texts, so
        the sum is divided by ``sqrt(1 + word_count / PASSAGE_WORDS)``. To keep a long text from
        diluting a burst of abuse, its evidence is at least that of its highest-scoring passage.
        Within a passage, the highest-weighted match is dropped as a possible false positive, unless
        it is an exact match of a strong term addressed to the reader.
        """
        raw_words = tokenize_for_lexicon(texts)
        words = raw_words.folded()
        term_ids, edit_distances = self._lexicon.nearest(words.vocabulary)
        matched = np.flatnonzero(term_ids >= 0)
        matched = matched[~_is_in(words.vocabulary.take(matched), self._innocent)]
        vocab_weights = np.zeros(len(term_ids))
        vocab_weights[matched] = (
            self._weights[term_ids[matched]]
            * self._misspelt[term_ids[matched]] ** edit_distances[matched]
        )

        match_positions = np.flatnonzero((vocab_weights > 0)[words.codes])
        text_ids = words.bounds.searchsorted(match_positions, "right") - 1
        codes = words.codes[match_positions]
        _, inverse, counts = np.unique(
            text_ids << 32 | codes, return_inverse=True, return_counts=True
        )
        repeat_discounts = np.where(edit_distances[codes] > 0, 1 / counts[inverse], 1)
        context_factors, is_addressed = self._in_context(
            raw_words, words, match_positions, text_ids
        )
        match_weights = vocab_weights[codes] * repeat_discounts * context_factors
        is_direct_abuse = (
            is_addressed
            & (edit_distances[codes] == 0)
            & (vocab_weights[codes] >= _STRONG_WEIGHT)
        )
        evidence = _normalise_by_length(
            np.bincount(text_ids, match_weights, len(texts)), words.counts()
        )
        passage_ends = match_positions.searchsorted(
            np.minimum(match_positions + PASSAGE_WORDS, words.bounds[text_ids + 1])
        )
        burst_weights = _sum_burst_weights(match_weights, is_direct_abuse, passage_ends)
        np.maximum.at(
            evidence, text_ids, _normalise_by_length(burst_weights, PASSAGE_WORDS)
        )
        return np.column_stack([np.ones(len(texts)), np.log1p(evidence)])

    def _in_context(
        self,
        raw_words: Words,
        words: Words,
        match_positions: np.ndarray,
        text_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's context multiplier and whether it is addressed to the reader."""
        window_start = np.maximum(
            match_positions - self.context.window, words.bounds[text_ids]
        )
        window_end = np.minimum(
            match_positions + self.context.window, words.bounds[text_ids + 1] - 1
        )

        def has_cue_in_window(cues: Sequence[str]) -> np.ndarray:
            positions = np.flatnonzero(
                _is_in(words.vocabulary, pa.array(cues))[words.codes]
            )
            return positions.searchsorted(window_start) < positions.searchsorted(
                window_end, "right"
            )

        def find_quote_positions(pattern: str) -> np.ndarray:
            has_quote = pc.match_substring_regex(raw_words.vocabulary, pattern)
            positions = np.flatnonzero(
                has_quote.to_numpy(zero_copy_only=False)[raw_words.codes]
            )
            return np.concatenate([[-1], positions, [len(raw_words.codes)]])

        open_quotes = find_quote_positions(_OPENS_QUOTE)
        close_quotes = find_quote_positions(_CLOSES_QUOTE)
        quote_start = open_quotes[
            open_quotes.searchsorted(match_positions, "right") - 1
        ]
        quote_end = close_quotes[close_quotes.searchsorted(quote_start)]
        is_quoted = (
            (quote_start >= window_start)
            & (quote_end >= match_positions)
            & (quote_end <= window_end)
        )
        is_reported = has_cue_in_window(REPORTED_SPEECH_WORDS)
        is_addressed = (
            has_cue_in_window(SECOND_PERSON_WORDS) & ~is_quoted & ~is_reported
        )
        _, quoted_factor, reported_factor, addressed_factor = self.context
        return (
            quoted_factor**is_quoted
            * reported_factor**is_reported
            * addressed_factor**is_addressed,
            is_addressed,
        )


def score_toxicity(
    docs_df: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a ``toxic`` flag for scores at or above ``threshold``.

    Each document is scored independently on its full text. Null or empty text gets the same score
    as text with no matches. Requires no shuffle.
    """
    scored_df = with_computed_columns(
        docs_df,
        lambda texts: [model.scores(texts)],
        "score double",
        sanitize_text(text_col),
    )
    return scored_df.withColumn("toxic", F.col("score") >= threshold)


def tokenize_for_lexicon(texts: pa.Array) -> Words:
    """Split texts into unnormalised words. Call ``folded()`` on them before lexicon matching."""
    return split_words(texts, _SEPARATORS)


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def _normalise_by_length(
    weight: np.ndarray, word_count: np.ndarray | int
) -> np.ndarray:
    return weight / np.sqrt(1 + word_count / PASSAGE_WORDS)


def _sum_burst_weights(
    weights: np.ndarray, is_direct_abuse: np.ndarray, passage_ends: np.ndarray
) -> np.ndarray:
    """Sum the weights in the passage starting at each match.

    The largest weight is excluded unless its match is flagged in ``is_direct_abuse``.
    """
    bounds = np.column_stack([np.arange(len(passage_ends)), passage_ends]).ravel()

    def reduce_per_passage(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(np.append(values, 0), bounds)[::2]

    max_weight = reduce_per_passage(np.maximum, weights)
    exclude_max = max_weight > reduce_per_passage(np.maximum, weights * is_direct_abuse)
    return reduce_per_passage(np.add, weights) - max_weight * exclude_max


def _is_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(values, value_set.cast(values.type)).to_numpy(zero_copy_only=False)
