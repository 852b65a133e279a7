"""Dictionary-encoded tokenization, so that each distinct word is processed once per batch."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from catchment.llm.arrays import combine_hashes
from catchment.llm.batches import unflatten_bytes, flatten_bytes, to_python_values


class Words(NamedTuple):
    """Tokenized texts: ``codes[bounds[i]:bounds[i + 1]]`` are text i's indices into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        return self.vocabulary_hashes()[self.codes]

    def vocabulary_hashes(self) -> np.ndarray:
        """Return the hash of each vocabulary entry."""
        entries = to_python_values(self.vocabulary.cast(pa.large_binary()))
        return np.fromiter(map(xxhash.xxh3_64_intdigest, entries), np.uint64)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start indices of all windows of ``size`` words that fit within one text."""
        ends = np.repeat(self.bounds[1:], self.counts())
        return np.flatnonzero(np.arange(len(self.codes)) + size <= ends)

    def without(self, exclude_mask: pa.Array) -> "Words":
        """Drop the words whose vocabulary entry is true in ``exclude_mask``."""
        is_dropped = exclude_mask.to_numpy(zero_copy_only=False)[self.codes]
        offsets = self.bounds - np.searchsorted(np.flatnonzero(is_dropped), self.bounds)
        return Words(self.vocabulary, self.codes[~is_dropped], offsets)

    def folded(self) -> "Words":
        """Lowercase words and trim non-alphanumerics from both ends. Some words may become empty."""
        lowercased = pc.utf8_lower(self.vocabulary)
        has_non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
        trimmed = pc.replace_substring_regex(
            lowercased.filter(has_non_alnum), r"^[^\pL\pM\pN]+|[^\pL\pM\pN]+$", ""
        )
        encoded = pc.replace_with_mask(
            lowercased, has_non_alnum, trimmed
        ).dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.bounds
        )


def split_words(texts: pa.Array, separators: str = "") -> Words:
    """Split non-null texts on ASCII whitespace and on the ASCII characters in ``separators``."""
    if separators:
        content, offsets = flatten_bytes(texts)
        translation_table = bytes.maketrans(
            separators.encode("ascii"), b" " * len(separators)
        )
        translated = np.frombuffer(
            content.tobytes().translate(translation_table), np.uint8
        )
        texts = unflatten_bytes(translated, offsets).view(pa.large_string())
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    words = Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)
    return words.without(pc.equal(words.vocabulary, ""))


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, treating punctuation as a separator."""
    words = split_words(texts, string.punctuation).folded()
    return words.without(pc.equal(words.vocabulary, ""))


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a combined hash for each window of ``size`` consecutive word hashes."""
    count = max(len(hashes) - size + 1, 0)
    return combine_hashes(hashes[offset : offset + count] for offset in range(size))
