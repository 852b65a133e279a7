"""Detect verbatim or edited benchmark items in a training corpus using seed-and-extend alignment.

1. Select each item's n-grams of rare words as seeds. Rarity is based on corpus unigram counts, so
   an item stays detectable no matter how often it has leaked.
2. Extract the passages around candidate seeds in one scan, and deduplicate them.
3. Join passages to items on their seeds, which also estimates the item's position in the passage.
4. Score each candidate region with word-level Smith-Waterman alignment.

The benchmark is joined as a regular DataFrame, so it can be of any size.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchment.llm.alignment import MATCH, align
from catchment.llm.arrays import is_run_start, concat_ranges
from catchment.llm.batches import (
    unflatten_lists,
    map_slices,
    to_python_values,
    with_computed_columns,
)
from catchment.llm.bloom import BloomFilter
from catchment.llm.frames import join_results, row_key, sanitize_text
from catchment.llm.words import hash_ngrams, split_normalized_words
from catchment.sources.scratch import materialize, scratch_scope


class MatchRule(NamedTuple):
    """Thresholds for selecting seeds and accepting matches.

    Seeds are the n-grams of ``seed_words`` words with a surprisal of at least ``seed_bits`` bits.
    The rarer half of an item's n-grams is always included.

    An alignment's score is its number of matching words minus half its edits. It is a match if the
    score reaches both ``min_similarity`` times the item length and ``min_words`` (capped at the
    item length), or if it reaches ``enough_words`` regardless of item length.
    """

    seed_words: int = 3
    seed_bits: float = 26.0
    min_similarity: float = 0.5
    min_words: int = 9
    enough_words: int = 13


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: MatchRule = MatchRule(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` columns, given a benchmark of ``item_id, text``.

    ``matches`` holds the best match per item as ``item_id, similarity, first_word, end_word``,
    sorted by descending similarity, then by item. Similarity is 1 for a verbatim copy. Word
    comparison ignores case and punctuation. Word indices are zero-based and end-exclusive.
    Texts and items shorter than a seed, including null or empty ones, never match. Results depend
    only on the text, so null ids, duplicate ids and duplicate rows do not affect them.
    """
    key = row_key(doc_id, text)
    texts_df = docs_df.select(key.alias("key"), sanitize_text(text).alias("text"))
    with scratch_scope() as persist_result:
        items_df = materialize(_hash_benchmark_items(benchmark_df, rule.seed_words))
        seeds_df = materialize(_select_seeds(items_df, texts_df, rule))
        (max_item_words,) = items_df.agg(F.max(F.size("query"))).first()
        occurrences_df = materialize(
            _passages(
                texts_df, seeds_df, rule.seed_words, 3 * (max_item_words or 0) // 2
            )
        )
        passages_df = materialize(
            occurrences_df.drop("key", "offset").dropDuplicates(["passage"])
        )
        matches_df = materialize(_matches(passages_df, seeds_df, items_df, rule))
        doc_matches_df = persist_result(
            _best_match_per_item(occurrences_df.join(matches_df, "passage"))
        )

    empty_array = F.array().cast(doc_matches_df.schema["matches"].dataType)
    result_df = join_results(docs_df, key, doc_matches_df).withColumn(
        "matches", F.coalesce("matches", empty_array)
    )
    return result_df.withColumn("contaminated", F.size("matches") > 0)


def _hash_benchmark_items(benchmark_df: DataFrame, seed_words: int) -> DataFrame:
    """Hash each distinct item's words and n-grams, returning ``item, item_id, query, grams``."""

    def hash_batch(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        words = split_normalized_words(texts)
        hashes = words.hashes()
        starts = words.window_starts(seed_words)
        ngrams = hash_ngrams(hashes, seed_words)[starts].view(np.int64)
        queries = unflatten_lists(hashes.view(np.int64), words.bounds)
        return queries, unflatten_lists(ngrams, starts.searchsorted(words.bounds))

    distinct_df = benchmark_df.select("item_id", "text").distinct()
    items_df = with_computed_columns(
        distinct_df,
        hash_batch,
        "query array<long>, grams array<long>",
        sanitize_text("text"),
    )
    return items_df.drop("text").withColumn("item", F.monotonically_increasing_id())


def _select_seeds(
    items_df: DataFrame, texts_df: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return ``gram, item, item_words, place`` for each item's rare n-grams."""
    item_words_df = items_df.select(
        "item", F.posexplode(F.arrays_zip("query", "grams"))
    ).selectExpr("item", "pos AS place", "col.query AS word", "col.grams AS gram")
    counts_df = materialize(
        _count_words(texts_df, BloomFilter(item_words_df.select("word")))
    )
    (total_words,) = counts_df.agg(F.sum("occurrences")).first()
    surprisal = F.log2(
        ((total_words or 0) + 1) / (F.coalesce("occurrences", F.lit(0)) + 1)
    )

    item_window = Window.partitionBy("item")
    ngram_window = item_window.orderBy("place").rowsBetween(0, rule.seed_words - 1)
    rank = F.percent_rank().over(item_window.orderBy(F.desc("bits"), "place"))
    return (
        item_words_df.join(counts_df, "word", "left")
        .withColumn("bits", F.sum(surprisal).over(ngram_window))
        .withColumn("item_words", F.count("*").over(item_window).cast("int"))
        .filter("gram IS NOT NULL")
        .withColumn("rank", rank)
        .filter((F.col("bits") >= rule.seed_bits) | (F.col("rank") <= 0.5))
        .select("gram", "item", "item_words", "place")
    )


def _count_words(texts_df: DataFrame, word_filter: BloomFilter) -> DataFrame:
    """Return corpus-wide ``word, occurrences``, counting filtered-out words under a null key."""

    def count_batch(texts: pa.Array) -> tuple[list, list]:
        words = split_normalized_words(texts)
        hashes = words.vocabulary_hashes().view(np.int64)
        indices = word_filter.may_hold(hashes)
        counts = np.bincount(words.codes, minlength=len(hashes))[indices].tolist()
        return [*hashes[indices].tolist(), None], [
            *counts,
            len(words.codes) - sum(counts),
        ]

    partial_counts_df = map_slices(
        texts_df.select("text"), count_batch, "word long, occurrences long"
    )
    return partial_counts_df.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _passages(
    texts_df: DataFrame, seeds_df: DataFrame, seed_words: int, radius: int
) -> DataFrame:
    """Extract non-overlapping passages of the words within ``radius`` of candidate seeds."""
    seed_filter = BloomFilter(seeds_df.select("gram"))

    def extract_passages(keys: pa.Array, texts: pa.Array) -> list:
        words = split_normalized_words(texts)
        hashes = words.hashes()
        ngrams = hash_ngrams(hashes, seed_words).view(np.int64)
        hits = seed_filter.may_hold(ngrams)
        hit_rows = words.bounds.searchsorted(hits, "right") - 1
        in_bounds = hits + seed_words <= words.bounds[hit_rows + 1]
        hits = hits[in_bounds]
        hit_rows = hit_rows[in_bounds]

        is_first_hit = is_run_start(hit_rows) | (np.diff(hits, prepend=0) > 2 * radius)
        rows = hit_rows[is_first_hit]
        starts = np.maximum(hits[is_first_hit] - radius, words.bounds[rows])
        lengths = (
            np.minimum(hits[np.roll(is_first_hit, -1)] + radius, words.bounds[rows + 1])
            - starts
        )
        hit_offsets = np.append(np.flatnonzero(is_first_hit), len(hits))
        passage_words = hashes[concat_ranges(starts, lengths)].view(np.int64)
        return [
            keys.take(rows),
            starts - words.bounds[rows],
            unflatten_lists(passage_words, np.append(0, np.cumsum(lengths))),
            unflatten_lists(ngrams[hits], hit_offsets),
            unflatten_lists(hits - starts[np.cumsum(is_first_hit) - 1], hit_offsets),
        ]

    schema = """key struct<id: long, hash: long>, offset int, words array<long>,
        gram array<long>, position array<int>"""
    # Use two independent hashes, because passages with colliding ids would share their matches.
    passage_id = F.struct(
        F.xxhash64("words").alias("one"), F.xxhash64(F.reverse("words")).alias("two")
    )
    return map_slices(texts_df, extract_passages, schema).withColumn(
        "passage", passage_id
    )


def _matches(
    passages_df: DataFrame, seeds_df: DataFrame, items_df: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return ``passage, item_id, similarity, first, end`` for alignments that satisfy ``rule``."""
    item_length = F.col("item_words")
    item_start = F.col("position") - F.col("place")
    padding = (item_length / 2).cast("int")
    # Bucket seeds by implied item start, one item length per bucket, and align each bucket once.
    regions_df = (
        passages_df.select("passage", F.inline(F.arrays_zip("gram", "position")))
        .join(seeds_df, "gram")
        .groupBy("passage", "item", item_length, F.floor(item_start / item_length))
        .agg(
            F.greatest(F.min(item_start) - padding, F.lit(0)).alias("start"),
            (F.max(item_start) + item_length + padding).alias("stop"),
        )
    )
    region_words = F.slice("words", F.col("start") + 1, F.col("stop") - F.col("start"))
    pairs_df = (
        regions_df.join(passages_df.select("passage", "words"), "passage")
        .select("passage", "item", item_length, "start", region_words.alias("stretch"))
        .join(items_df.drop("grams"), "item")
    )

    def align_batch(queries: pa.Array, regions: pa.Array) -> list:
        return list(
            zip(*map(align, to_python_values(queries), to_python_values(regions)))
        )

    schema = "score long, first int, end int"
    word_score = F.col("score") / MATCH
    min_score = F.greatest(
        rule.min_similarity * item_length, F.least(item_length, F.lit(rule.min_words))
    )
    return (
        with_computed_columns(
            pairs_df, align_batch, schema, F.col("query"), F.col("stretch")
        )
        .filter(word_score >= F.least(min_score, F.lit(rule.enough_words)))
        .withColumns({name: F.col("start") + F.col(name) for name in ("first", "end")})
        .select(
            "passage",
            "item_id",
            (word_score / item_length).alias("similarity"),
            "first",
            "end",
        )
    )


def _best_match_per_item(matches_df: DataFrame) -> DataFrame:
    sortable_match = F.struct(
        (-F.col("similarity")).alias("order"),
        F.struct(
            "item_id",
            "similarity",
            (F.col("offset") + F.col("first")).alias("first_word"),
            (F.col("offset") + F.col("end")).alias("end_word"),
        ).alias("match"),
    )
    return (
        matches_df.groupBy("key", "item_id")
        .agg(F.min(sortable_match).alias("best"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("best"))["match"].alias("matches"))
    )
