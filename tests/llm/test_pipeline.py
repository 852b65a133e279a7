"""Tests that each pipeline stage catches injected bad documents and keeps clean ones."""

import pytest

import corpus_pipeline
from catchment.llm.queries import load_piece_model, read_table
from tests.llm.corpus import TextGenerator, make_documents_with_ids
from tests.rows import collect_by_key


def test_pipeline_filters_and_cleans_injected_documents(spark, sample, tmp_path):
    generator = TextGenerator(1)
    clean = generator.text(300)
    passage = generator.text(60)
    prefix = generator.text(70)
    suffix = generator.text(70)
    benchmark_text = read_table(spark, sample.extracts, "benchmark").first().text
    injected = {
        -9: clean,
        -8: clean,
        -7: generator.edited(clean, 2),
        -6: f"{generator.text(80)}:{passage}",
        -5: f"{prefix}<{passage}>{suffix}",
        -4: f"{generator.text(50)} {benchmark_text} {generator.text(50)}",
        # Synthetic toxic text, using terms from the sample's toxic-labelled documents.
        -3: f"{generator.text(30)} you stup1d idiot {generator.text(30)} pathetic looser",
        -2: None,
    }
    docs = read_table(spark, sample.extracts, "documents")
    combined_df = docs.unionByName(
        make_documents_with_ids(spark, injected.items()), allowMissingColumns=True
    )
    combined_df.write.parquet(f"{tmp_path}/documents.parquet")
    for table in ("labels", "benchmark"):
        read_table(spark, sample.extracts, table).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )

    result = corpus_pipeline.run(spark, str(tmp_path))
    rows_by_id = collect_by_key(result.filter("doc_id < 0"), "doc_id")
    expected = {-9: clean, -6: injected[-6], -5: f"{prefix}<>{suffix}", -2: None}
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == expected
    assert rows_by_id[-5].n_chars == len(expected[-5])
    assert rows_by_id[-5].ids == load_piece_model().processor.encode(expected[-5])
    assert result.columns == [*docs.columns, "ids", "n_tokens", "round_trips"]
    assert result.filter("NOT round_trips").isEmpty()
    assert result.count() > 0.7 * docs.count()


def test_publish_resumes_from_failed_stage(spark, sample, tmp_path, monkeypatch):
    calls = []

    def first_stage(spark, docs, input_dir):
        calls.append("first")
        return docs.filter("lang = 'en'")

    def second_stage(spark, docs, input_dir):
        calls.append("second")
        if len(calls) == 2:
            raise ConnectionError
        return docs.select("lang").distinct()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(ConnectionError):
        corpus_pipeline.publish(spark, sample.extracts, str(tmp_path))
    for _ in range(2):
        stage_outputs = corpus_pipeline.publish(spark, sample.extracts, str(tmp_path))
        assert stage_outputs["second"].collect() == [("en",)]
        assert calls == ["first", "second", "second"]
    with pytest.raises(ValueError, match="another corpus"):
        corpus_pipeline.publish(spark, f"{sample.extracts}/../sf0.001", str(tmp_path))
