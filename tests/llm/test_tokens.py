"""Tests that chunked encoding matches SentencePiece and token counts from flat files are exact."""

import hashlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException

from catchment.llm.queries import (
    load_piece_model,
    read_table,
    sentence_piece_round_trip,
)
from catchment.llm.sentence_pieces import decode, encode, build_frequent_chunk_table
from catchment.llm.token_files import count_tokens, write_token_files
from catchment.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents,
    collect_sorted,
)


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.mark.parametrize("shared_chunks", [0, 20, 100_000])
def test_encode_and_decode_match_sentencepiece(spark, model, shared_chunks):
    generator = TextGenerator(1, vocabulary=200)
    parts = [" ", " ", " " * 19, "▁", "\n", "\r", ";", "the", "é", "😀", "\t", "12"]
    texts = [*EDGE_CASE_TEXTS, generator.text(3000)]
    texts += [
        "".join(generator.chance.choices(parts, k=length % 12)) for length in range(600)
    ]
    result = decode(encode(make_documents(spark, texts), model, shared_chunks), model)
    encoded_texts = [model.processor.encode(text or "") for text in texts]
    expected = [
        (ids, model.processor.decode(ids) if ids else "") for ids in encoded_texts
    ]
    assert collect_sorted(result, "ids", "decoded") == expected


def test_chunk_table_keeps_most_frequent_chunks_up_to_limit(spark, model):
    docs = make_documents(spark, ["a a a a  b  b  b c c d"])
    assert set(build_frequent_chunk_table(docs, model, 2)["chunk"].to_pylist()) == {
        "▁a",
        "▁▁b",
    }


def test_decode_ignores_null_ids(spark, model):
    df = create_small_dataframe(
        spark, [(0, None), (1, [264, None])], "doc_id long, ids array<int>"
    )
    assert collect_sorted(decode(df, model), "decoded") == ["", "a"]


def test_query_matches_reference_on_sample(spark, sample, model):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = collect_sorted(read_table(spark, sample.extracts, "documents"), "text")
    expected = [
        (
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(model.processor.decode(ids)),
        )
        for ids in model.processor.encode(texts)
    ]
    result = sentence_piece_round_trip(spark, sample.extracts)
    assert collect_sorted(result, *result.columns[1:]) == expected


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 4), (">u4", 1000)]
)
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path: Path, dtype, block_tokens
):
    # A read misaligned by one byte would mistake adjacent tokens 512 and 256 for the separator 2.
    files = {"a 1%.bin": [2, 512, 256, 2, 2, *[7] * 13, 2], "b.bin": [5, 2, 9, 9]}
    files |= {"c": [1], "d": []}
    for name, tokens in files.items():
        (tmp_path / name).write_bytes(
            np.array(tokens, dtype).tobytes() + b"\x02" * (name == "c")
        )
    rows = count_tokens(spark, str(tmp_path), 2, dtype, block_tokens).collect()
    assert sorted((row.path.rpartition("/")[2], *row[1:]) for row in rows) == [
        ("a 1%.bin", 0, 0, 0, True),
        ("a 1%.bin", 1, 1, 2, True),
        ("a 1%.bin", 2, 4, 0, True),
        ("a 1%.bin", 3, 5, 13, True),
        ("b.bin", 0, 0, 1, True),
        ("b.bin", 1, 2, 2, False),
        ("c", 0, 0, 1, False),
    ]


@pytest.mark.parametrize(
    "rows", [[], [*[(1, [5] * 70)] * 2, (None, [6]), (3, None), (4, [])]]
)
def test_written_token_counts_match_source_documents(spark, tmp_path: Path, rows):
    output_dir = str(tmp_path / "tokens")
    index_df = write_token_files(
        create_small_dataframe(spark, rows, "doc_id long, ids array<int>"),
        output_dir,
        2,
    )
    count_rows = count_tokens(spark, output_dir, 2, block_tokens=16).collect()
    token_counts = {
        (row.path.rpartition("/")[2], row.ordinal): row.n_tokens for row in count_rows
    }
    actual = [
        (row.doc_id, token_counts.pop((row.file, row.ordinal)))
        for row in index_df.collect()
    ]
    assert sorted(actual, key=str) == sorted(
        ((i, len(ids or [])) for i, ids in rows), key=str
    )
    assert not token_counts


def test_failed_write_leaves_no_visible_files(spark, tmp_path: Path):
    df = create_small_dataframe(
        spark, [(1, [5]), (2, [70_000])], "doc_id long, ids array<int>"
    )
    with pytest.raises(PythonException, match="must fit"):
        write_token_files(df, str(tmp_path), 2)
    assert count_tokens(spark, str(tmp_path), 2).isEmpty()
