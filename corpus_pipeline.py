"""From raw documents to token ids for training: filter, de-duplicate, decontaminate, encode.

Each stage takes a Spark session, the previous stage's output, and the corpus folder containing
``labels`` and ``benchmark``. Every stage except the last returns the same columns as its input.
Null texts pass every filter and get no token ids; see each operator for other edge cases.

Usage: ``spark-submit corpus_pipeline.py CORPUS OUTPUT``. Rerun an interrupted job to resume it.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment.llm.decontamination import find_contamination
from catchment.llm.near_duplicates import drop_near_duplicates
from catchment.llm.queries import load_piece_model, read_table, fit_toxicity_model
from catchment.llm.repeated_spans import remove_repeated_spans
from catchment.llm.sentence_pieces import encode_and_decode
from catchment.llm.toxicity import score_toxicity
from catchment.session import build_session
from catchment.sources.layer import Layer, Snapshot
from catchment.sources.scratch import materialize, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus's labelled documents."""
    model = fit_toxicity_model(spark, sf_dir)
    return _drop_flagged(docs, lambda df: score_toxicity(df, model), "toxic")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (five-word shingles, similarity 0.8)."""
    return drop_near_duplicates(docs)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-byte spans found in an earlier document, and recompute ``n_chars`` if present."""
    deduped = remove_repeated_spans(docs)
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _drop_flagged(
        docs, lambda df: find_contamination(df, benchmark), "contaminated"
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, adding ``ids``, ``n_tokens`` and a ``round_trips`` flag."""
    return (
        encode_and_decode(docs, load_piece_model())
        .withColumn("n_tokens", F.size("ids").cast("long"))
        .withColumn("round_trips", F.col("decoded") == F.coalesce("text", F.lit("")))
        .drop("decoded")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_spans),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_scope() as materialize_result:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))


def publish(spark: SparkSession, corpus: str, output: str) -> Snapshot:
    """Run all stages, writing each result to a table named after it in the ``output`` layer.

    Each stage is committed atomically, and stages already published are skipped. An output is
    therefore tied to one corpus folder, whose tables must not change between runs.
    """
    layer = Layer(spark, output)
    corpus = corpus.rstrip("/")
    snapshot = layer.snapshot()
    docs = read_table(spark, corpus, "documents")
    if snapshot.notes.get("corpus", corpus) != corpus:
        raise ValueError(
            f"{output} holds the stages of another corpus, {snapshot.notes['corpus']}."
        )
    for name, stage in STAGES:
        if name not in snapshot:
            with scratch_scope(), layer.change(corpus=corpus) as snapshot:
                snapshot.replace(name, stage(spark, docs, corpus))
        docs = snapshot[name]
    return snapshot


def main(argv: Sequence[str] | None = None) -> None:
    """Publish all stages and print each stage's document count and output paths."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="the folder for the results of the stages")
    args = parser.parse_args(argv)
    snapshot = publish(build_session(), args.corpus, args.output)
    for name, _ in STAGES:
        print(name, snapshot[name].count(), *snapshot.folders(name), sep="\t")


def _drop_flagged(
    docs: DataFrame, classify: Callable[[DataFrame], DataFrame], flag_column: str
) -> DataFrame:
    """Drop the rows that ``classify`` flags in ``flag_column``.

    The input columns are packed into a struct so that ``classify`` cannot overwrite them.
    """
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return classify(packed).filter(~F.col(flag_column)).select("row.*")


if __name__ == "__main__":
    main()
