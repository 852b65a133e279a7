"""Near-duplicate clustering with circulant MinHash, LSH banding and exact Jaccard similarity.

1. Documents with identical shingle sets collapse into one node, so exact copies add no more work.
2. Nodes that share a band share an LSH bucket. Large buckets compare each member with a single hub.
   Only small buckets compare all pairs, so the number of candidates grows linearly.
3. Candidates are verified on their full shingle sets, and the edges form connected components.
4. If a large bucket still spans several components, an edge between two of its members may be
   missing. An exact prefix filter (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near
   Duplicate Detection", 2008) finds every such edge and skips pairs within the same component.
"""

from fractions import Fraction

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchment.llm.batches import to_python_values, with_computed_columns
from catchment.llm.frames import (
    join_results,
    broadcast_if_small,
    row_key,
    sanitize_text,
    temp_column_name,
)
from catchment.llm.minhash import CirculantMinHash, shingle_hashes, shingle_set
from catchment.operators.graph import connected_components
from catchment.sources.scratch import materialize, scratch_scope

# Maximum bucket size for all-pairs comparison. Affects the execution plan, not the result.
SMALL_BUCKET = 6

MAX_MISS_PROBABILITY = 1e-3


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    minhash: CirculantMinHash | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``. The component id is the smallest id in the connected component, and the document
    with that id is kept. Texts with no words are never linked. Neither are rows with a null id,
    which are kept with a null component. Rows that share an id are each matched on their own text.
    """
    clusters = _groups(docs, shingle_words, threshold, minhash, doc_id, text)
    clustered_docs = join_results(docs, row_key(doc_id, text), clusters.drop("repeats"))
    return clustered_docs.withColumn(
        "kept", F.col("component_id").eqNullSafe(F.col(doc_id))
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    minhash: CirculantMinHash | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, deduplicated by id and text."""
    key = row_key(doc_id, text)
    clusters = _groups(docs, shingle_words, threshold, minhash, doc_id, text)
    is_kept = F.col("component_id").eqNullSafe(F.col("key.id"))

    def filter_docs(condition: Column, how: str) -> DataFrame:
        key_col = temp_column_name()
        keys = broadcast_if_small(clusters.filter(condition).select("key")).toDF(
            key_col
        )
        return docs.join(keys, key == F.col(key_col), how)

    rank_col = temp_column_name()
    dedup_window = Window.partitionBy(key).orderBy(rank_col)
    deduplicated = (
        filter_docs(is_kept & F.col("repeats"), "left_semi")
        .withColumn(rank_col, F.xxhash64(F.to_json(F.struct("*"))))
        .withColumn(rank_col, F.row_number().over(dedup_window))
        .filter(F.col(rank_col) == 1)
    )
    return filter_docs(~is_kept | F.col("repeats"), "left_anti").union(
        deduplicated.drop(rank_col)
    )


def _groups(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    minhash: CirculantMinHash | None,
    doc_id: str,
    text: str,
) -> DataFrame:
    """Materialize ``key, n_shingles, component_id, repeats`` with one row per row key."""
    minhash = minhash or CirculantMinHash()
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1."
        )
    if minhash.miss_probability(threshold) > MAX_MISS_PROBABILITY:
        raise ValueError(
            "This threshold needs a MinHash with more bands or fewer rows."
        )
    rule = _JaccardRule(shingle_words, threshold)
    keyed_texts = docs.select(
        row_key(doc_id, text).alias("key"), sanitize_text(text).alias("text")
    )

    with scratch_scope() as materialize_result:
        sketches = materialize(_compute_sketches(keyed_texts, shingle_words, minhash))
        is_eligible = (F.col("n_shingles") > 0) & F.col("key.id").isNotNull()
        nodes = materialize(
            sketches.filter(is_eligible)
            .groupBy("digest")
            .agg(F.min(F.struct("key", "n_shingles", "buckets")).alias("first"))
            .select("digest", "first.*", F.monotonically_increasing_id().alias("node"))
        )
        assignments = _with_component(nodes, _find_components(nodes, keyed_texts, rule))
        assignments = materialize(assignments.select("digest", "key.id", "component"))
        min_ids = materialize(
            assignments.groupBy("component").agg(F.min("id").alias("component_id"))
        )

        unique_rows = sketches.groupBy("key", "n_shingles", "digest").agg(
            (F.count("*") > 1).alias("repeats")
        )
        clustered = unique_rows.filter(is_eligible).join(
            assignments.join(min_ids, "component"), "digest"
        )
        singletons = unique_rows.filter(~is_eligible).withColumn(
            "component_id", F.col("key.id")
        )
        columns = "key", "n_shingles", "component_id", "repeats"
        return materialize_result(
            clustered.select(*columns).union(singletons.select(*columns))
        )


class _JaccardRule:
    """Jaccard threshold check for shingle sets. Uses integer arithmetic for an exact boundary."""

    def __init__(self, shingle_words: int, threshold: float):
        self.shingle_words = shingle_words
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)

    def holds(self, overlap: Column, size: Column, other_size: Column) -> Column:
        union_size = size + other_size - overlap
        return (
            overlap * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )

    def confirm(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the ``node, other`` pairs whose raw (unhashed) shingle sets meet the threshold."""
        shingle_words = self.shingle_words

        def compute_overlaps(left: pa.Array, right: pa.Array) -> list:
            sizes = []
            cached_text = None
            other_shingles = set()
            for text, other_text in zip(
                to_python_values(left), to_python_values(right)
            ):
                if other_text != cached_text:
                    cached_text = other_text
                    other_shingles = shingle_set(other_text, shingle_words)
                shingles = shingle_set(text, shingle_words)
                sizes.append(
                    (len(shingles & other_shingles), len(shingles), len(other_shingles))
                )
            return list(zip(*sizes))

        text_pairs = pairs.join(texts, "node").join(
            texts.toDF("other", "other_text"), "other"
        )
        inputs = F.col("text").cast("binary"), F.col("other_text").cast("binary")
        overlaps = with_computed_columns(
            text_pairs,
            compute_overlaps,
            "overlap long, size long, other_size long",
            *inputs,
        )
        is_similar = self.holds(F.col("overlap"), F.col("size"), F.col("other_size"))
        return overlaps.filter(is_similar).select("node", "other")


def _compute_sketches(
    keyed_texts: DataFrame, shingle_words: int, minhash: CirculantMinHash
) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> tuple[list, list, list]:
        shingle_sets = shingle_hashes(texts, shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ]
        return (
            list(map(len, shingle_sets)),
            digests,
            list(minhash.buckets(shingle_sets)),
        )

    schema = "n_shingles long, digest binary, buckets array<long>"
    return with_computed_columns(keyed_texts, sketch_batch, schema, F.col("text")).drop(
        "text"
    )


def _find_components(
    nodes: DataFrame, keyed_texts: DataFrame, rule: _JaccardRule
) -> DataFrame:
    members = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    members = materialize(
        members.join(broadcast_if_small(materialize(shared_buckets)), "bucket")
    )

    candidate_nodes = materialize(
        nodes.join(members, "node", "left_semi").select("key", "node")
    )
    texts = keyed_texts.join(broadcast_if_small(candidate_nodes), "key").select(
        "node", "text"
    )
    texts = materialize(texts.dropDuplicates(["node"]))

    components = connected_components(
        rule.confirm(_bucket_candidates(members, rule), texts)
    )
    unresolved = materialize(_find_unresolved_members(members, components))
    if unresolved.isEmpty():
        return components
    new_edges = materialize(
        rule.confirm(_prefix_filter_candidates(unresolved, texts, rule), texts)
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )


def _bucket_candidates(members: DataFrame, rule: _JaccardRule) -> DataFrame:
    """Pair each member with its bucket's hub, or with every other member if the bucket is small.

    The hub is the member whose large buckets have the highest total size. Among edited copies, that
    is the one closest to the original, so most of the others meet the threshold against it.
    """
    is_large_bucket = F.col("members") > SMALL_BUCKET
    total_bucket_size = F.sum("members").over(Window.partitionBy("node"))
    hubs = (
        members.filter(is_large_bucket)
        .withColumn("company", total_bucket_size)
        .groupBy("bucket")
        .agg(F.max(F.struct("company", "node", "n_shingles")).alias("hub"))
        .select("bucket", "hub.node", "hub.n_shingles")
    )
    comparison_nodes = hubs.union(
        members.filter(~is_large_bucket).select(*hubs.columns)
    )
    size = F.col("n_shingles")
    other_size = F.col("other_size")
    return (
        members.join(comparison_nodes.toDF("bucket", "other", "other_size"), "bucket")
        .filter(
            (F.col("node") > F.col("other"))
            | is_large_bucket & (F.col("node") != F.col("other"))
        )
        .filter(rule.holds(F.least(size, other_size), size, other_size))
        .select("node", "other")
        .distinct()
    )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``node, component`` for members of large buckets that span multiple components."""
    large_bucket_members = _with_component(
        members.filter(F.col("members") > SMALL_BUCKET), components
    )
    split_buckets = large_bucket_members.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("is_so")
    )
    split_buckets = materialize(split_buckets.filter("is_so"))
    return (
        large_bucket_members.join(split_buckets, "bucket", "left_semi")
        .select("node", "component")
        .distinct()
    )


def _prefix_filter_candidates(
    unresolved: DataFrame, texts: DataFrame, rule: _JaccardRule
) -> DataFrame:
    """Return the cross-component pairs that could still meet the similarity threshold.

    With each set sorted rarest shingle first, the overlap of two sets is bounded by the number of
    shingles remaining in either (the ``left`` column), counting from their first common shingle.
    This prunes pairs that share only boilerplate.
    """
    shingle_words = rule.shingle_words
    shingle_sets = with_computed_columns(
        texts.join(broadcast_if_small(unresolved), "node"),
        lambda batch: [shingle_hashes(batch, shingle_words)],
        "shingles array<long>",
        F.col("text"),
    )
    size, remaining = F.col("size"), F.col("left")
    postings = materialize(shingle_sets.drop("text")).select(
        "node",
        "component",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = materialize(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    prefixes = materialize(
        postings.join(shared_shingles, "shingle")
        .withColumn("left", F.row_number().over(frequency_window).cast("long"))
        .filter(rule.holds(remaining, size, remaining))
        .select("shingle", "node", "component", "size", "left")
    )

    # Every cross-component pair has at least one node outside the shingle's largest component.
    largest_components = materialize(
        prefixes.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(F.max(F.struct("count", "component"))["component"].alias("largest"))
    )
    minority_prefixes = (
        prefixes.join(largest_components, "shingle")
        .filter("component <> largest")
        .toDF(
            "shingle", "other", "other_component", "other_size", "other_left", "largest"
        )
    )
    return (
        prefixes.join(materialize(minority_prefixes), "shingle")
        .filter("component = largest OR component < other_component")
        .filter(
            rule.holds(
                F.least(remaining, F.col("other_left")), size, F.col("other_size")
            )
        )
        .select("node", "other")
        .distinct()
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))
