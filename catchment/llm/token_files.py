"""Flat token files: concatenated token IDs, with a separator after each document and no index.

To count tokens per document, files are split into blocks that tasks scan independently. A document
may span any number of blocks. A prefix scan over one summary row per block gives each block the
end offset of the previous document and the number of preceding documents. Each file is therefore
read once, in parallel, and no tokens are shuffled.
"""

import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catchment.llm.batches import arrow_schema_of, to_record_batch, iter_slices
from catchment.sources.files import StoragePath
from catchment.sources.scratch import materialize

BLOCK_TOKENS = 1 << 23

_BLOCKS_PER_TASK = 8
_SCANNED_BLOCK_SCHEMA = "path string, start long, file_tokens long, ends array<long>"
_MANIFEST_SCHEMA = "file string, ordinal long, doc_id long"


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``path, ordinal, first_token, n_tokens, terminated`` for each document in the files.

    ``path`` is a file, directory or glob, and ``dtype`` is the NumPy type of a token ID. Ordinals
    and token offsets are zero-based within each file, and ``n_tokens`` excludes separators. Two
    consecutive separators produce an empty document. Tokens after the last separator form a
    document with ``terminated`` set to false. An empty file has no documents, and a truncated ID at
    the end of a file is ignored.
    """
    itemsize = np.dtype(dtype).itemsize
    files_df = spark.read.format("binaryFile").load(path)
    blocks_df = (
        files_df.selectExpr("path", f"length DIV {itemsize} AS file_tokens")
        .filter("file_tokens > 0")
        .selectExpr(
            "*", f"explode(sequence(0L, file_tokens - 1, {block_tokens}L)) AS start"
        )
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, blocks_df.count() // _BLOCKS_PER_TASK
    )
    schema = arrow_schema_of(_SCANNED_BLOCK_SCHEMA)

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_path = block["path"]
            start = block["start"]
            file_tokens = block["file_tokens"]
            tokens = _read_tokens(
                file_path, dtype, start, min(block_tokens, file_tokens - start)
            )
            ends = start + np.flatnonzero(tokens == separator)
            if start + len(tokens) == file_tokens and tokens[-1] != separator:
                ends = np.append(ends, file_tokens)
            yield to_record_batch([[file_path], [start], [file_tokens], [ends]], schema)

    scanned_df = materialize(
        blocks_df.repartition(num_partitions).mapInArrow(
            scan_blocks, _SCANNED_BLOCK_SCHEMA
        )
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = scanned_df.select(
        "path",
        "start",
        F.coalesce(F.sum(F.size("ends")).over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max(F.array_max("ends")).over(preceding_window), F.lit(-1)).alias(
            "last_end"
        ),
    )
    return (
        scanned_df.join(offsets_df, ["path", "start"])
        .withColumn("previous", F.array_prepend("ends", F.col("last_end")))
        .select(
            "*",
            F.posexplode(F.arrays_zip("previous", "ends")).alias("place", "between"),
        )
        .filter("between.ends IS NOT NULL")
        .selectExpr(
            "path",
            "documents_before + place AS ordinal",
            "between.previous + 1 AS first_token",
            "between.ends - between.previous - 1 AS n_tokens",
            "between.ends < file_tokens AS terminated",
        )
    )


def write_token_files(
    encoded_df: DataFrame,
    output_dir: str,
    separator: int,
    dtype: str = "<u2",
    doc_id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Write one file per partition to a new directory; return a ``file, ordinal, doc_id`` manifest.

    A null list produces an empty document. The job fails if a token ID is null, equals the
    separator or doesn't fit in ``dtype``. Files are written under hidden temporary names and renamed
    once the job succeeds, so output from failed or duplicate task attempts stays hidden.
    """
    output_path = StoragePath(encoded_df.sparkSession, output_dir)
    output_path.make_folder()
    output_uri = output_path.uri()
    schema = arrow_schema_of(_MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        temp_name = (
            f".{uuid.uuid4().hex}_tokens-{TaskContext.get().partitionId():06d}.bin"
        )
        fs, fs_path = _resolve_filesystem(output_uri)
        docs_written = 0
        with fs.open_output_stream(f"{fs_path}/{temp_name}") as stream:
            for batch in chain([first_batch], batches):
                for (token_lists,) in iter_slices([batch["ids"]]):
                    stream.write(
                        _flatten_with_separators(
                            token_lists, separator, dtype
                        ).tobytes()
                    )
                ordinals = docs_written + np.arange(len(batch))
                docs_written += len(batch)
                yield to_record_batch(
                    [[temp_name] * len(batch), ordinals, batch["doc_id"]], schema
                )

    docs_df = encoded_df.select(
        F.col(doc_id_col).cast("long").alias("doc_id"), F.col(ids_col).alias("ids")
    )
    manifest_df = materialize(docs_df.mapInArrow(write_partition, _MANIFEST_SCHEMA))
    final_name_expr = F.substring_index("file", "_", -1)
    for temp_name, final_name in (
        manifest_df.select("file", final_name_expr).distinct().collect()
    ):
        if not (output_path / temp_name).rename(output_path / final_name):
            raise FileExistsError(f"{output_dir} already has {final_name}.")
    return manifest_df.withColumn("file", final_name_expr)


def _flatten_with_separators(
    token_lists: pa.Array, separator: int, dtype: str
) -> np.ndarray:
    ids = token_lists.flatten().to_numpy()
    cast_ids = ids.astype(dtype)
    if (cast_ids != ids).any() or (cast_ids == separator).any():
        raise ValueError(
            f"Ids must fit {dtype} and differ from the separator {separator}."
        )
    ends = np.cumsum(pc.list_value_length(token_lists).fill_null(0).to_numpy())
    return np.insert(cast_ids, ends, separator)


def _read_tokens(file_path: str, dtype: str, start: int, count: int) -> np.ndarray:
    fs, fs_path = _resolve_filesystem(file_path)
    itemsize = np.dtype(dtype).itemsize
    with fs.open_input_file(fs_path) as stream:
        return np.frombuffer(
            stream.read_at(count * itemsize, start * itemsize), dtype, count
        )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
    return FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))
