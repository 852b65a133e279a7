"""Word shingling and circulant MinHash signatures.

C-MinHash (Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation", 2022)
uses two permutations instead of one per signature value. The first shuffles the universe. The
second, circularly shifted by k positions, gives value k. All values for one shingle are therefore
a contiguous slice of the second permutation and cost a single memory read.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from catchment.llm.arrays import is_run_start, combine_hashes
from catchment.llm.words import hash_ngrams, split_words

UNIVERSE_SIZE = 1 << 20

_SHINGLES_PER_STEP = 512


class CirculantMinHash:
    """Computes MinHash signatures of length ``bands * rows`` and their LSH buckets.

    Two sets with Jaccard similarity s share no band with probability (1 - s^rows)^bands. With the
    defaults, that is 5e-7 at 0.8 and 1e-10 at 0.85.
    """

    def __init__(self, bands: int = 48, rows: int = 6, seed: int = 0):
        self.bands, self.rows = bands, rows
        rng = np.random.default_rng(seed)
        self._scatter = rng.permutation(UNIVERSE_SIZE).astype(np.int32)
        permutation = rng.permutation(UNIVERSE_SIZE).astype(np.int32)
        self._circle = np.concatenate([permutation, permutation[: bands * rows - 1]])

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no band."""
        return (1 - similarity**self.rows) ** self.bands

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return a signature matrix with one row per set of shingle hashes."""
        num_hashes = self.bands * self.rows
        windows = np.lib.stride_tricks.sliding_window_view(self._circle, num_hashes)
        signatures = np.full((len(shingle_sets), num_hashes), UNIVERSE_SIZE, np.int32)
        for signature, shingles in zip(signatures, shingle_sets):
            indices = self._scatter[shingles & (UNIVERSE_SIZE - 1)]
            for start in range(0, len(indices), _SHINGLES_PER_STEP):
                chunk_min = windows[indices[start : start + _SHINGLES_PER_STEP]].min(
                    axis=0
                )
                np.minimum(signature, chunk_min, out=signature)
        return signatures

    def buckets(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row of LSH bucket keys per set, hashing each band's id and values."""
        bands = (
            self.signatures(shingle_sets)
            .reshape(len(shingle_sets), self.bands, self.rows)
            .astype(np.uint64)
        )
        band_ids = np.arange(1, self.bands + 1, dtype=np.uint64)
        return combine_hashes([band_ids, *np.moveaxis(bands, 2, 0)]).view(np.int64)


def shingle_hashes(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles (see ``shingle_set``)."""
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    ngrams = hash_ngrams(hashes, size).view(np.int64)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < size:
            shingle_sets.append(
                hash_ngrams(hashes[start:end], max(end - start, 1)).view(np.int64)
            )
        else:
            sorted_ngrams = np.sort(ngrams[start : end - size + 1])
            shingle_sets.append(sorted_ngrams[is_run_start(sorted_ngrams)])
    return shingle_sets


def shingle_set(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return the ASCII-lowercased ``size``-word shingles. A shorter text forms a single shingle."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(size, len(words))))))
