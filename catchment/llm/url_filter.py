"""Allow or block URLs using glob rules, all evaluated in a single pass over each URL.

The patterns are concatenated into one bit vector, with one bit per pattern position, and run
as a Shift-And automaton (Baeza-Yates and Gonnet, "A New Approach to Text Searching",
1992). Each URL byte costs a few operations per 64 positions, with no backtracking.
"""

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.llm.batches import flatten_bytes, with_computed_columns

ALLOW, BLOCK = "allow", "block"

# Limits the bitmasks sent to each task to 64 MiB.
MAX_POSITIONS = 1 << 20

# Number of 64-bit state words processed per chunk, small enough to fit in the CPU cache.
_MAX_STATE_WORDS = 1 << 16


class Rule(NamedTuple):
    """A verdict for URLs whose canonical form, ``.host/path``, fully matches ``glob``.

    ``*`` matches any characters except ``/``, so it stays within the host or a path segment.
    ``**`` matches any characters, and ``?`` matches one character except ``/``.
    """

    name: str
    glob: str
    verdict: str


def build_site_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """Build a rule matching paths that start with ``path`` on a host and its subdomains."""
    return Rule(host + path, f"*.{host}{path or '/'}**", verdict)


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], default: str = ALLOW, url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the name of the applied ``rule`` and the ``verdict``.

    The matching rule with the longest name takes precedence. Ties go to block rules, then to
    input order. If no rule matches, the rule is null and the verdict is ``default``.
    A URL that is null or has no ``://`` has an empty host and path. No shuffle is required.
    """
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    automaton = GlobAutomaton([rule.glob for rule in ranked_rules])
    names = pa.array([rule.name for rule in ranked_rules] + [None], pa.string())
    verdicts = pa.array([rule.verdict for rule in ranked_rules] + [default])

    def classify_batch(canonical_urls: pa.Array) -> tuple[pa.Array, pa.Array]:
        rule_indices = automaton.first_match(canonical_urls)
        return names.take(rule_indices), verdicts.take(rule_indices)

    parsed = pages.withColumns(
        {"host": url_host(F.col(url)), "path": url_path(F.col(url))}
    )
    canonical_url = F.concat(F.lit("."), "host", "path")
    return with_computed_columns(
        parsed, classify_batch, "rule string, verdict string", canonical_url
    )


class GlobAutomaton:
    """A multi-pattern glob matcher. A set bit means that a glob has matched up to that position."""

    def __init__(self, globs: Sequence[str]):
        patterns = [re.findall(rb"(?s)\*+|.", glob.encode()) for glob in globs]
        num_positions = sum(len(tokens) + 1 for tokens in patterns)
        if num_positions > MAX_POSITIONS:
            raise ValueError(
                f"The rules have {num_positions} positions; {MAX_POSITIONS} fit."
            )
        num_words = num_positions // 64 + 1
        # Transition masks per byte value: positions it advances into, and positions it self-loops on.
        self._enter, self._stay = np.zeros((2, 256, num_words), np.uint64)
        self._first, self._last = np.zeros((2, num_words), np.uint64)

        any_byte = np.arange(256)
        in_segment = any_byte != ord("/")
        is_utf8_continuation = any_byte >> 6 == 0b10
        ends, position = [], 0
        for tokens in patterns:
            _set_bit(self._first, ..., position)
            for token in tokens:
                if token.startswith(b"*"):
                    _set_bit(
                        self._stay, in_segment if token == b"*" else any_byte, position
                    )
                    continue
                position += 1
                if token == b"?":
                    _set_bit(self._enter, in_segment & ~is_utf8_continuation, position)
                    _set_bit(self._stay, is_utf8_continuation, position)
                else:
                    _set_bit(self._enter, token[0], position)
            _set_bit(self._last, ..., position)
            ends.append(position)
            position += 1
        self._ends = np.array(ends, np.int64)

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of each text's first matching glob, or the number of globs if none match."""
        content, offsets = flatten_bytes(texts)
        starts, lengths = offsets[:-1], np.diff(offsets)
        longest_first = np.argsort(-lengths)
        glob_indices = np.empty(len(texts), np.int64)
        chunk_size = max(1, _MAX_STATE_WORDS // len(self._first))
        for chunk_start in range(0, len(texts), chunk_size):
            rows = longest_first[chunk_start : chunk_start + chunk_size]
            glob_indices[rows] = self._first_accepted(
                self._run(content, starts[rows], lengths[rows])
            )
        return glob_indices

    def _run(
        self, content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the final state for each text. Texts must be sorted by descending length."""
        states = np.tile(self._first, (len(starts), 1))
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
        for offset, count in enumerate(active_counts):
            state = states[:count]
            byte = content[starts[:count] + offset]
            shifted = state << np.uint64(1)
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state[:] = (shifted & self._enter[byte]) | (state & self._stay[byte])
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = (states & self._last).astype("<u8").view(np.uint8)
        bits = np.unpackbits(accepted, axis=1, bitorder="little")
        first_index = np.searchsorted(self._ends, bits.argmax(axis=1))
        return np.where(accepted.any(axis=1), first_index, len(self._ends))


def _set_bit(masks: np.ndarray, rows: object, position: int) -> None:
    masks[rows, position // 64] |= np.uint64(1 << position % 64)
