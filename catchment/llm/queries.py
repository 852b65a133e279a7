"""Queries that run each corpus operator on a full table in a folder of ``<table>.parquet`` files.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, toxic). Results contain digests instead of
texts and token ids, so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment.llm.decontamination import find_contamination
from catchment.llm.line_frequency import remove_frequent_lines
from catchment.llm.near_duplicates import find_near_duplicates
from catchment.llm.repeated_spans import find_repeated_spans
from catchment.llm.sentence_pieces import (
    PieceModel,
    encode_and_decode,
    get_tokenizer_path,
)
from catchment.llm.sharding import assign_shards
from catchment.llm.site_templates import extract_main_text
from catchment.llm.text_measures import is_short_or_repetitive, compute_text_metrics
from catchment.llm.toxicity import ToxicityModel, score_toxicity
from catchment.llm.toxicity_training import train_toxicity_model
from catchment.llm.url_filter import ALLOW, BLOCK, classify_urls, build_site_rule

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
PIECE_MODEL_FILE = "piece_bpe_32k.model"
URL_RULES = (
    build_site_rule(ALLOW, "org"),
    build_site_rule(BLOCK, "example.org", "/es/"),
    build_site_rule(BLOCK, "example.org", "/en/1"),
    build_site_rule(ALLOW, "com", "/fr/"),
    build_site_rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load the SentencePiece model at ``path``, or the default one from the tokenizer directory."""
    return PieceModel(path or get_tokenizer_path(PIECE_MODEL_FILE))


def fit_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the folder's labels, holding out a quarter for evaluation."""
    train_labels = read_table(spark, folder, "labels").filter(~_is_held_out())
    return train_toxicity_model(read_table(spark, folder, "documents"), train_labels)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle documents into shards with equal row counts and return each one's shard and slot."""
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        (_byte_length("text") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return assign_shards(records, NUM_SHARDS).selectExpr(
        *records.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed, along with the matching rule."""
    classified = classify_urls(read_table(spark, folder, "pages"), URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using two-word shingles and a Jaccard threshold of 0.8."""
    clustered = find_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=2
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics for removing 50-byte windows found in an earlier document."""
    return find_repeated_spans(read_table(spark, folder, "documents")).select(
        "doc_id",
        _byte_length("text").alias("n_bytes"),
        (_byte_length("text") - _byte_length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(F.coalesce("kept_bytes", F.lit(b"")), 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quality metrics. Documents are kept unless short, repetitive or mostly boilerplate."""
    metrics = compute_text_metrics(
        remove_frequent_lines(read_table(spark, folder, "documents"))
    )
    return metrics.withColumn("base_failed", is_short_or_repetitive()).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "base_failed",
        (~F.col("base_failed") & ~F.col("depleted")).alias("kept"),
        F.size("removed_lines").cast("long").alias("n_frequent_lines"),
    )


def sentence_piece_round_trip(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    model = load_piece_model(model_path)
    return encode_and_decode(read_table(spark, folder, "documents"), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched item count and best match location."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "size(matches) AS n_items",
        "coalesce(get(matches, 0).similarity, 0) AS similarity",
        *(
            f"get(matches, 0).{name} AS {name}"
            for name in ("item_id", "first_word", "end_word")
        ),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored = score_toxicity(
        read_table(spark, folder, "documents"), fit_toxicity_model(spark, folder)
    )
    predicted = F.col("toxic").cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text and count the template and boilerplate blocks removed."""
    return extract_main_text(read_table(spark, folder, "pages")).select(
        *("page_id", "url", "text"),
        F.length("text").cast("long").alias("n_chars"),
        *("n_template_blocks", "n_furniture_blocks"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def _byte_length(column: str) -> Column:
    return F.coalesce(F.octet_length(column), F.lit(0)).cast("long")
