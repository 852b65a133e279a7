"""SentencePiece encoding with a lookup table of distinct chunks, and decoding.

SentencePiece replaces spaces with markers. As long as no piece has a marker after a non-marker
character, a text splits into chunks (a run of markers and the following word) that can be tokenized
independently. A corpus has far fewer distinct chunks than words, so Spark counts them, each is
tokenized once, and the token ids are joined back to the chunks' positions.

The join is map-side, because shuffling one row per word would move several times the corpus size.
The most frequent chunks are broadcast, up to a fixed limit. The remaining rare chunks are
deduplicated and tokenized within the task that reads them.
"""

import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from catchment.llm.batches import (
    arrow_schema_of,
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    map_slices,
    to_python_values,
    with_computed_columns,
)
from catchment.llm.frames import sanitize_text
from catchment.llm.words import Words
from catchment.sources.scratch import materialize, scratch_scope

SPACE_MARKER = "▁"

# With at most one token per byte, the broadcast table stays under 350 bytes per chunk.
DEFAULT_CACHED_CHUNKS = 200_000
MAX_CACHED_CHUNK_BYTES = 64

# Appending this protobuf field to a serialized model clears the normalizer's character map and
# disables the dummy prefix and extra whitespace removal.
_NO_NORMALISER_PROTO = bytes.fromhex("1a06 1200 1800 2000")


def get_tokenizer_path(filename: str) -> str:
    """Return the path to ``filename`` under the ``TOKENIZER_DIR`` environment variable's value."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


class PieceModel:
    """A SentencePiece model applied chunk by chunk. Executors do not need the model file."""

    def __init__(self, path: str):
        proto = Path(path).read_bytes()
        self.processor = SentencePieceProcessor(model_proto=proto)
        self._bare = SentencePieceProcessor(model_proto=proto + _NO_NORMALISER_PROTO)
        for piece in self.processor.id_to_piece(
            list(range(self.processor.vocab_size()))
        ):
            if re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece):
                raise ValueError(f"The piece {piece!r} crosses a whitespace marker.")

    def chunks(self, texts: pa.Array) -> Words:
        """Normalize the texts with the model and split them before each run of space markers."""
        normalized = pa.array(
            map(self.processor.normalize, to_python_values(texts)), pa.large_string()
        )
        content, offsets = flatten_bytes(normalized)
        first_byte, second_byte, third_byte = SPACE_MARKER.encode()
        markers = np.flatnonzero(content[:-2] == first_byte)
        markers = markers[
            (content[markers + 1] == second_byte) & (content[markers + 2] == third_byte)
        ]
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[markers] = True
        is_boundary[markers + 3] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_array = (
            unflatten_bytes(content, boundaries)
            .view(pa.large_string())
            .dictionary_encode()
        )
        return Words(
            dict_array.dictionary,
            dict_array.indices.to_numpy(),
            boundaries.searchsorted(offsets),
        )

    def segment(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids for each chunk."""
        ids = (
            self._bare.encode(to_python_values(chunks), num_threads=1)
            if len(chunks)
            else []
        )
        return pa.array(ids, pa.list_(pa.int32()))

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token ids to text."""
        return [
            self.processor.decode(ids.tolist()) or ""
            for ids in to_python_values(id_lists)
        ]


def encode(
    docs: DataFrame,
    model: PieceModel,
    max_cached_chunks: int = DEFAULT_CACHED_CHUNKS,
    text: str = "text",
) -> DataFrame:
    """Add ``ids``, identical to SentencePiece's encoding of the full text, without BOS or EOS ids.

    Null or empty texts have no ids. ``max_cached_chunks`` limits the size of the broadcast lookup
    table and does not affect the result. Set it to 0 to skip chunk counting and its shuffle.
    """
    encoder = _make_encoder(
        model, build_frequent_chunk_table(docs, model, max_cached_chunks, text)
    )
    return with_computed_columns(
        docs, lambda texts: [encoder(texts)], "ids array<int>", sanitize_text(text)
    )


def decode(encoded: DataFrame, model: PieceModel, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text for the token ids. Null lists count as empty; null ids are skipped."""
    non_null_ids = F.coalesce(F.array_compact(ids), F.array().cast("array<int>"))
    return with_computed_columns(
        encoded,
        lambda id_lists: [model.decode(id_lists)],
        "decoded string",
        non_null_ids,
    )


def encode_and_decode(
    docs: DataFrame,
    model: PieceModel,
    max_cached_chunks: int = DEFAULT_CACHED_CHUNKS,
    text: str = "text",
) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""
    encoder = _make_encoder(
        model, build_frequent_chunk_table(docs, model, max_cached_chunks, text)
    )

    def round_trip(texts: pa.Array) -> tuple[pa.Array, list[str]]:
        ids = encoder(texts)
        return ids, model.decode(ids)

    return with_computed_columns(
        docs, round_trip, "ids array<int>, decoded string", sanitize_text(text)
    )


def count_chunks(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Return corpus-wide ``chunk, occurrences``. Each task shuffles one row per distinct chunk."""

    def count_batch(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        chunks = model.chunks(texts)
        return chunks.vocabulary, np.bincount(chunks.codes)

    partial_counts = map_slices(
        docs.select(sanitize_text(text).alias("text")),
        count_batch,
        "chunk string, n long",
    )
    return partial_counts.groupBy("chunk").agg(F.sum("n").alias("occurrences"))


def build_frequent_chunk_table(
    docs: DataFrame, model: PieceModel, max_chunks: int, text: str = "text"
) -> pa.Table:
    """Return ``chunk, ids`` for up to ``max_chunks`` of the most frequent repeated chunks."""
    if not max_chunks:
        return arrow_schema_of("chunk string, ids array<int>").empty_table()
    frequency_bin = F.floor(16 * F.log2("occurrences"))
    is_short = F.octet_length("chunk") <= MAX_CACHED_CHUNK_BYTES
    with scratch_scope():
        counts = materialize(
            count_chunks(docs, model, text).filter(is_short & (frequency_bin > 0))
        )
        # Find the frequency cutoff from a histogram (at most 1,000 bins) to avoid sorting the table.
        cutoff_bin, cumulative_count = 0, 0
        for bin_index, bin_count in sorted(
            counts.groupBy(frequency_bin).count().collect(), reverse=True
        ):
            cumulative_count += bin_count
            if cumulative_count > max_chunks:
                cutoff_bin = bin_index
                break
        frequent_chunks = counts.filter(frequency_bin > cutoff_bin).select("chunk")
        return with_computed_columns(
            frequent_chunks,
            lambda chunks: [model.segment(chunks)],
            "ids array<int>",
            F.col("chunk"),
        ).toArrow()


def _make_encoder(
    model: PieceModel, lookup_table: pa.Table
) -> Callable[[pa.Array], pa.Array]:
    cached_chunks = lookup_table["chunk"].combine_chunks().cast(pa.large_string())
    cached_ids = lookup_table["ids"].combine_chunks().cast(pa.list_(pa.int32()))

    def encode_batch(texts: pa.Array) -> pa.Array:
        chunks = model.chunks(texts)
        lookup_idx = (
            pc.index_in(chunks.vocabulary, cached_chunks)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        cache_misses = np.flatnonzero(lookup_idx < 0)
        lookup_idx[cache_misses] = len(cached_chunks) + np.arange(len(cache_misses))
        all_ids = pa.concat_arrays(
            [cached_ids, model.segment(chunks.vocabulary.take(cache_misses))]
        )
        ordered_ids = all_ids.take(lookup_idx[chunks.codes])
        return unflatten_lists(
            ordered_ids.values, ordered_ids.offsets.to_numpy()[chunks.bounds]
        )

    return encode_batch
