"""Per-document metrics for filtering out short, garbled or repetitive text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.llm.batches import to_python_values, with_computed_columns
from catchment.llm.frames import sanitize_text
from catchment.llm.words import Words, split_words

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 3

_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def compute_text_metrics(docs_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add five exact count columns, all 0 for null or empty text. Requires no shuffle.

    - ``n_words`` and ``word_chars``: words split on ASCII whitespace, and their total code points.
    - ``n_symbols``: characters in ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    """
    return with_computed_columns(
        docs_df, _compute_metrics, _SCHEMA, sanitize_text(text_col)
    )


def is_short_or_repetitive(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Return a predicate for short or repetitive text, on the ``compute_text_metrics`` columns."""
    word_count = F.col("n_words")
    return (word_count < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * word_count
    )


def _compute_metrics(texts: pa.Array) -> list:
    words = split_words(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    symbol_counts, dup_line_counts = [], []
    for content in to_python_values(texts.cast(pa.large_binary())):
        lines = [line for line in content.split(b"\n") if line.strip()]
        symbol_counts.append(len(content) - len(content.translate(None, SYMBOLS)))
        dup_line_counts.append(len(lines) - len(set(lines)))

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values))[words.bounds])

    return [
        words.counts(),
        sum_per_text(word_lengths),
        symbol_counts,
        dup_line_counts,
        sum_per_text(_is_in_repeated_ngram(words)),
    ]


def _is_in_repeated_ngram(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in their text."""
    starts = words.window_starts(REPEAT_WORDS)
    prefix_ids = words.texts()[starts]
    # Extend the n-gram prefixes one word at a time, keeping only those that still have a duplicate.
    for offset in range(REPEAT_WORDS):
        extended_ids = prefix_ids * len(words.vocabulary) + words.codes[starts + offset]
        _, prefix_ids, counts = np.unique(
            extended_ids, return_inverse=True, return_counts=True
        )
        has_duplicate = counts[prefix_ids] > 1
        starts = starts[has_duplicate]
        prefix_ids = prefix_ids[has_duplicate]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[np.add.outer(starts, np.arange(REPEAT_WORDS))] = True
    return is_repeated
