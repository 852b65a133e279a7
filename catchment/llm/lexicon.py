"""Fuzzy lookup of words in a lexicon by edit distance.

Each word's Levenshtein automaton traverses the lexicon's trie, pruning a branch as soon as it has
no active state. The automata are bit vectors, so all (word, node) pairs at the same depth advance
in one vectorised step.

Pruning is ineffective near the root, where every word is within a few edits of every prefix. A
second trie therefore stores the reversed terms, and each traversal allows fewer edits in the half
of a term that it reads first: a matching word must have most of one half right (Mihov and Schulz,
"Fast Approximate Search in Large Dictionaries", 2004).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from catchment.llm.arrays import concat_ranges
from catchment.llm.batches import flatten_bytes

MAX_EDITS = 2

# The automaton for the longest matchable word must fit in a 64-bit integer.
MAX_TERM_LENGTH = 60 - MAX_EDITS

# Target number of bitmasks (words times alphabet size) per lookup batch.
_MASKS_PER_STEP = 1 << 16


def allowed_edits(term: str) -> int:
    """Allow one edit per four characters, up to ``MAX_EDITS``, as short terms match too easily."""
    return min(len(term) // 4, MAX_EDITS)


class Lexicon:
    """Distinct terms indexed by a forward and a reverse trie."""

    def __init__(self, terms: Sequence[str]):
        self.terms = list(terms)
        self._longest = max(map(len, terms), default=0)
        if self._longest > MAX_TERM_LENGTH:
            raise ValueError(f"A term may have at most {MAX_TERM_LENGTH} characters.")
        # Characters that occur in the terms get ids starting at 1; all others map to 0.
        alphabet = sorted({ord(character) for term in terms for character in term})
        self._letters = np.zeros(max(alphabet, default=0) + 2, np.int32)
        self._letters[alphabet] = range(1, len(alphabet) + 1)
        self._allowed = np.array([allowed_edits(term) for term in terms], np.int64)
        self._tries = [
            _Trie(terms, self._letters, reverse) for reverse in (False, True)
        ]

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's nearest term within its edit limit, and the distance.

        An edit is an insertion, deletion, substitution or adjacent transposition. Ties resolve to
        the first term, and unmatched words get index -1.
        """
        no_match = (MAX_EDITS + 1) * len(self.terms)
        best = np.full(len(words), no_match)
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        candidates = np.flatnonzero(lengths <= self._longest + MAX_EDITS)
        batch_size = max(_MASKS_PER_STEP // (self._letters.max() + 1), 256)
        for batch in (
            candidates[start : start + batch_size]
            for start in range(0, len(candidates), batch_size)
        ):
            for rows, term_ids, edits in self._matches(
                words.take(batch), lengths[batch]
            ):
                is_match = edits <= self._allowed[term_ids]
                np.minimum.at(
                    best,
                    batch[rows[is_match]],
                    (edits * len(self.terms) + term_ids)[is_match],
                )
        edits, term_ids = np.divmod(best, max(len(self.terms), 1))
        return np.where(best < no_match, term_ids, -1), edits

    def _matches(self, words: pa.Array, lengths: np.ndarray) -> Iterator[tuple]:
        utf32_bytes = flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le")
        char_ids = self._letters.take(np.frombuffer(utf32_bytes, "<u4"), mode="clip")
        rows = np.repeat(np.arange(len(words)), lengths)
        positions = concat_ranges(0, lengths)
        for trie, bit_positions in zip(
            self._tries, (positions, lengths[rows] - 1 - positions)
        ):
            masks = np.zeros((len(words), self._letters.max() + 1), np.int64)
            np.add.at(
                masks.ravel(), rows * masks.shape[1] + char_ids, 1 << bit_positions
            )
            yield from trie.walk(masks, lengths)


class _Trie:
    """A trie in breadth-first order. A node's budget is the most edits allowed for its prefix."""

    def __init__(self, terms: Sequence[str], char_ids: np.ndarray, reverse: bool):
        budgets, term_ids = {"": 0}, {}
        for term_id, term in enumerate(terms):
            max_edits = allowed_edits(term)
            key = term[::-1] if reverse else term
            # One middle character belongs to neither half, so no transposition can span both.
            half_length = (len(term) - reverse) // 2
            half_budget = max(max_edits - reverse, 0) // 2
            for depth in range(1, len(term) + 1):
                budget = half_budget if depth <= half_length else max_edits
                budgets[key[:depth]] = max(budgets.get(key[:depth], 0), budget)
            term_ids[key] = term_id

        prefixes = sorted(budgets, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        parents = np.array([node_ids[prefix[:-1]] for prefix in prefixes[1:]], np.int64)
        self._children = np.bincount(parents, minlength=len(prefixes))
        self._first_child = 1 + np.cumsum(self._children) - self._children
        self._letter = np.array(
            [0, *(char_ids[ord(prefix[-1])] for prefix in prefixes[1:])], np.int64
        )
        self._budget = np.array([budgets[prefix] for prefix in prefixes])
        self._term = np.array([term_ids.get(prefix, -1) for prefix in prefixes])

    def walk(self, masks: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Traverse the trie, yielding word indices, term indices and edit distances per depth.

        ``masks`` holds a bitmask of each character's positions in each word. Bit j of
        ``states[k]`` is set if the word's first j characters are within k edits of the node's
        prefix. ``swaps`` holds the states where the prefix's last character may start a
        transposition.
        """
        words = np.arange(len(lengths))
        nodes = np.zeros(len(lengths), np.int64)
        states = np.repeat(
            (2 << np.arange(MAX_EDITS + 1)[:, None]) - 1, len(words), axis=1
        )
        swaps = np.zeros_like(states)
        while words.size:
            fan_out = self._children[nodes]
            parents = np.repeat(np.arange(len(words)), fan_out)
            words = words[parents]
            nodes = concat_ranges(self._first_child[nodes], fan_out)
            char_mask = masks.ravel()[words * masks.shape[1] + self._letter[nodes]]

            # An automaton stays active if it has edit budget left or can match this character.
            flat_states = np.concatenate([np.zeros_like(states[:1]), states]).ravel()
            under_budget = self._budget[nodes] * states.shape[1] + parents
            active = np.flatnonzero(
                flat_states[under_budget]
                | flat_states[under_budget + states.shape[1]] & char_mask
            )
            words = words[active]
            nodes = nodes[active]
            parents = parents[active]
            char_mask = char_mask[active]

            previous = states.take(parents, axis=1)
            swapped = swaps.take(parents, axis=1) & char_mask
            states = (previous & char_mask) << 1
            swaps = previous[:-1] & char_mask >> 1
            for k in range(MAX_EDITS):
                states[k + 1] |= (
                    previous[k] | (previous[k] | states[k]) << 1 | swapped[k] << 2
                )

            terminal = np.flatnonzero(self._term[nodes] >= 0)
            accepting = states.take(terminal, axis=1) >> lengths[words[terminal]] & 1
            yield words[terminal], self._term[
                nodes[terminal]
            ], MAX_EDITS + 1 - accepting.sum(axis=0)
