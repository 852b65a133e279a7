"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from catchment.sources.tables import create_small_dataframe

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n",
        " \t\r\x0b\x0c",
        "one",
        "One  two\n",
        "a\x00b c",
        "\xa0 no\xa0break",
    ),
    *(
        "ÉCOLE école İ ß",
        "😀 ▁marker ▁▁ <s> <0x41> \ufffd",
        "ab " * 400,
        "x" * 3000,
        "日本語の文",
    ),
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with sequential ids starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def collect_sorted(df: DataFrame, *columns: str, key: str = "doc_id") -> list:
    """Collect ``columns`` sorted by ``key``, as values for one column or tuples for several."""
    rows = sorted(df.select(key, *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


class TextGenerator:
    """Seeded random text generator with a synthetic vocabulary."""

    def __init__(self, seed: int, vocabulary: int = 3000):
        self.chance = random.Random(seed)
        syllables = [c + v for c in "bdfgklmnprstvz" for v in "aeiouéü"]
        self._words = [
            "".join(self.chance.choices(syllables, k=self.chance.randint(1, 4)))
            for _ in range(vocabulary)
        ]

    def text(self, num_words: int) -> str:
        """Return ``num_words`` random words separated by spaces."""
        return " ".join(self.chance.choices(self._words, k=num_words))

    def edited(self, text: str, num_edits: int) -> str:
        """Apply ``num_edits`` random word substitutions, insertions or deletions to ``text``."""
        words = text.split()
        for _ in range(num_edits):
            index = self.chance.randrange(len(words))
            num_deleted, num_inserted = self.chance.choice([(1, 1), (0, 1), (1, 0)])
            words[index : index + num_deleted] = self.text(num_inserted).split()
        return " ".join(words)
