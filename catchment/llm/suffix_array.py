"""Blockwise suffix sorting with a difference cover.

The method is from Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix Sorting" (2007). The
suffixes whose position lies in the cover, modulo the period, are ranked first. For any two
positions, some shift smaller than the period moves both into the cover. Two suffixes that share a
prefix of one period can therefore be ordered by comparing two ranks, however long their common
prefix is. Splitters partition the suffixes into buckets, and only one bucket's sort keys are in
memory at a time.
"""

from collections.abc import Iterator

import numpy as np

from catchment.llm.arrays import is_run_start

# Every remainder modulo the period is the difference of two members of the cover.
PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

BUCKET_SUFFIXES = 1 << 16

_WORD_BYTES = 8
_IN_COVER = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_INDEX_IN_COVER = np.cumsum(_IN_COVER) - 1
_COVERED_AFTER = _IN_COVER[np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD]
_COMMON_SHIFT = (
    (_COVERED_AFTER[:, None] & _COVERED_AFTER[None, :]).argmax(axis=2).ravel()
)


class SuffixSorter:
    """Sorts any subset of a text's suffixes, identified by their start positions."""

    def __init__(self, text: np.ndarray):
        self._length = len(text)
        padded = np.concatenate([text, np.zeros(PERIOD + _WORD_BYTES, np.uint8)])
        self._words = np.ndarray(len(text) + PERIOD, ">u8", padded, strides=(1,))
        self._ranks = np.zeros(
            (len(text) // PERIOD + 1) * len(DIFFERENCE_COVER), np.int32
        )
        self._rank_cover_sample()

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``suffixes`` in consecutive chunks of about ``bucket_size``."""
        if len(suffixes) <= bucket_size:
            yield self._sort(suffixes)
            return
        num_buckets = -(-len(suffixes) // bucket_size)
        oversampling = min(32, len(suffixes) // num_buckets)
        sample = np.random.default_rng(0).choice(
            suffixes, num_buckets * oversampling, replace=False
        )
        splitters = self._sort(sample)[oversampling::oversampling]
        bucket_ids = np.concatenate(
            [
                self._splitters_passed(chunk, splitters)
                for chunk in np.array_split(suffixes, num_buckets)
            ]
        )
        for bucket_id in range(num_buckets):
            yield self._sort(suffixes[bucket_ids == bucket_id])

    def _sort(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then quicksort all ties at once by cover rank."""
        order, is_start = self._sort_by_first_period(suffixes)
        tied, slots = order, np.arange(len(order))
        while (unresolved := _find_tied_positions(is_start)).size:
            tied = tied[unresolved]
            is_start = is_start[unresolved]
            slots = slots[unresolved]
            run_starts = np.flatnonzero(is_start)
            run_lengths = np.diff(run_starts, append=len(tied))
            pivots = np.repeat(run_starts + run_lengths // 2, run_lengths)
            partition_keys = 3 * pivots + np.sign(
                self._compare_by_cover(tied, tied[pivots])
            )
            permutation = _stable_argsort(partition_keys)
            tied = tied[permutation]
            is_start = is_run_start(partition_keys[permutation])
            order[slots] = tied
        return order

    def _rank_cover_sample(self) -> None:
        """Rank the sample by prefix doubling. Steps are whole periods, so they stay in the cover."""
        sample = np.add.outer(
            np.arange(0, self._length, PERIOD), DIFFERENCE_COVER
        ).ravel()
        tied, is_start = self._sort_by_first_period(sample[sample < self._length])
        slots, step = np.arange(len(tied)), PERIOD
        while tied.size:
            self._ranks[_sample_index(tied)] = np.maximum.accumulate(slots * is_start)
            unresolved = _find_tied_positions(is_start)
            tied = tied[unresolved]
            is_start = is_start[unresolved]
            slots = slots[unresolved]
            _refine_ties(tied, is_start, self._rank(tied + step))
            step *= 2

    def _sort_by_first_period(
        self, suffixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes sorted by their first ``PERIOD`` bytes, and a mask of run starts."""
        prefixes = self._word(suffixes)
        by_prefix = np.argsort(prefixes)
        order = suffixes[by_prefix]
        is_start = is_run_start(prefixes[by_prefix])
        for offset in range(_WORD_BYTES, PERIOD, _WORD_BYTES):
            _refine_ties(order, is_start, self._word(order + offset))
        return order, is_start

    def _splitters_passed(
        self, suffixes: np.ndarray, splitters: np.ndarray
    ) -> np.ndarray:
        """Count the sorted splitters less than or equal to each suffix, using binary search."""
        prefixes = self._word(suffixes)
        splitter_prefixes = self._word(splitters)
        low = np.searchsorted(splitter_prefixes, prefixes)
        high = np.searchsorted(splitter_prefixes, prefixes, "right")
        while (unresolved := np.flatnonzero(low < high)).size:
            mid = (low[unresolved] + high[unresolved]) // 2
            is_less = self._precedes(suffixes[unresolved], splitters[mid])
            high[unresolved[is_less]] = mid[is_less]
            low[unresolved[~is_less]] = mid[~is_less] + 1
        return low.astype(np.int32)

    def _precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_less = self._compare_by_cover(left, right) < 0
        for offset in reversed(range(0, PERIOD, _WORD_BYTES)):
            left_word = self._word(left + offset)
            right_word = self._word(right + offset)
            is_less = np.where(left_word == right_word, is_less, left_word < right_word)
        return is_less

    def _compare_by_cover(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes with equal first ``PERIOD`` bytes; negative where ``left`` is smaller."""
        shift = _COMMON_SHIFT[(left & (PERIOD - 1)) * PERIOD + (right & (PERIOD - 1))]
        return self._rank(left + shift) - self._rank(right + shift)

    def _rank(self, cover_positions: np.ndarray) -> np.ndarray:
        """Return the rank of each position in the cover.

        Ranks past the end of the text are negative, so a suffix sorts before any longer suffix
        that it is a prefix of.
        """
        ranks = self._ranks.take(_sample_index(cover_positions), mode="clip")
        return np.where(
            cover_positions < self._length, ranks, self._length - 1 - cover_positions
        )

    def _word(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions].astype(np.uint64)


def _sample_index(cover_positions: np.ndarray) -> np.ndarray:
    return (
        cover_positions // PERIOD * len(DIFFERENCE_COVER)
        + _INDEX_IN_COVER[cover_positions & (PERIOD - 1)]
    )


def _find_tied_positions(is_start: np.ndarray) -> np.ndarray:
    """Return the indices that belong to runs of length two or more."""
    return np.flatnonzero(~(is_start & np.roll(is_start, -1)))


def _refine_ties(order: np.ndarray, is_start: np.ndarray, keys: np.ndarray) -> None:
    """Sort each run of ties by ``keys`` and split it where they differ, in place."""
    run_ids = np.cumsum(is_start)
    needs_split = np.zeros(len(order) + 1, bool)
    needs_split[run_ids[is_run_start(keys) & ~is_start]] = True
    indices = np.flatnonzero(needs_split[run_ids])
    by_key = indices[np.argsort(keys[indices])]
    sorted_indices = by_key[_stable_argsort(run_ids[by_key])]
    order[indices] = order[sorted_indices]
    is_start[indices] |= is_run_start(keys[sorted_indices])


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 31-bit keys.

    Packing each index into its key's low bits and sorting is much faster than ``np.argsort``.
    """
    return np.sort(keys << 32 | np.arange(len(keys))) & 0xFFFFFFFF
