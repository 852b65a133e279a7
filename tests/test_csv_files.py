"""Test the CSV reader and writer against literal bytes. The edge-case values are synthetic."""

import gzip
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from catchment.sources import csv_files
from catchment.sources.csv_files import (
    CsvFormatError,
    read_csv,
    read_numbered_lines,
    write_csv,
)
from catchment.sources.tables import create_small_dataframe

SINGLE_LINE_RECORDS = {
    b"crlf,7\r\n": ("crlf", "7"),
    b"lf,7\n": ("lf", "7"),
    b"stray\rcr,7\r\r\n": ("stray\rcr", "7\r"),
    b'"a\rb","7\r"\r\n': ("a\rb", "7\r"),
    b'"a,""b""", \\ \r\n': ('a,"b"', " \\ "),
    b'"",\r\n\r\n': (None, None),
    "#Côte,😀\x00\r\n".encode(): ("#Côte", "😀\x00"),
}
MULTILINE_RECORDS = {
    b'"a\r\nb","c\nd"\r\n': ("a\r\nb", "c\nd"),
    b'"\n\n","""\r\n"""\n': ("\n\n", '"\r\n"'),
    b'x,"\r\nid,note\r\n1,2\r\n"\r\n': ("x", "\r\nid,note\r\n1,2\r\n"),
    b"id,note\r\n": ("id", "note"),
}


def read(spark, path: Path, content: bytes) -> Counter:
    path.write_bytes(content)
    df = read_csv(spark, str(path), StructType.fromDDL("id string, note string"))
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("split_bytes", [1 << 30, 211])
@pytest.mark.parametrize(
    "records", [SINGLE_LINE_RECORDS, SINGLE_LINE_RECORDS | MULTILINE_RECORDS]
)
def test_parsed_values_are_independent_of_split_size(
    spark, tmp_path, configure, tiny_blocks, records, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    row_counts = read(
        spark, tmp_path / "a.csv", b"id,note\n" + b"".join(records) * 20 + b"last,line"
    )
    assert row_counts == dict.fromkeys(records.values(), 20) | {("last", "line"): 1}


@pytest.mark.parametrize(
    "content",
    [
        b"note,id\r\n1,2\r\n",
        b'id,note\r\n1,"2\r\n',
        b'id,note\r\n1,2"3"\r\n',
        b"id,note\r\n1,2,3",
    ],
)
def test_malformed_file_raises(spark, tmp_path, content):
    with pytest.raises(
        (CsvFormatError, PySparkException), match="columns|never closed|Malformed"
    ):
        read(spark, tmp_path / "a.csv", content)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], b""),
        (
            [("a\nb", "c\r\nd"), ("7\r", 'x,"y"')],
            b'"a\nb","c\r\nd"\r\n"7\r","x,""y"""\r\n',
        ),
        ([(None, ""), (" \\ ", "é")], ",\r\n \\ ,é\r\n".encode()),
    ],
)
def test_writes_expected_bytes(spark, tmp_path, rows, expected):
    write_csv(
        create_small_dataframe(spark, rows, "id string, note string").coalesce(1),
        str(tmp_path / "out"),
    )
    (file,) = (tmp_path / "out").glob("part-*")
    assert file.read_bytes() == b"id,note\r\n" + expected


def test_lines_are_numbered_within_each_file_across_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 50)
    for name in "ab":
        (tmp_path / name).write_bytes(
            b"".join(b"%d\r\n" % line_no for line_no in range(1, 61))
        )
    lines = sorted(read_numbered_lines(spark, str(tmp_path)).collect())
    assert lines == [
        (name, line_no, f"{line_no}\r") for name in "ab" for line_no in range(1, 61)
    ]


def test_gzip_parts_respect_record_limit_and_are_standalone_csv_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_GZIP_FILE", 2)
    rows = [("1", "a\r\nb"), ("2", None), ("3", 'é,"')]
    df = create_small_dataframe(spark, rows, "id string, note string").coalesce(1)
    write_csv(df, str(tmp_path / "out"), gzip=True)
    files = sorted((tmp_path / "out").glob("part-*"))
    assert [gzip.decompress(file.read_bytes()).decode() for file in files] == [
        'id,note\r\n1,"a\r\nb"\r\n2,\r\n',
        'id,note\r\n3,"é,"""\r\n',
    ]
    assert sorted(read_csv(spark, str(tmp_path / "out"), df.schema).collect()) == rows
