"""The POS streaming source and the ``foreachBatch`` writer shared by all streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from catchment.sources.layer import Layer
from catchment.sources.schemas import get_raw_schema
from catchment.sources.scratch import scratch_scope


def read_pos_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw POS rows from the Parquet files that arrive in a folder or its subfolders."""
    reader = spark.readStream.schema(get_raw_schema("pos_raw")).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_batch_writer(
    stream_df: DataFrame,
    layer: Layer,
    table: str,
    apply_load: Callable[[DataFrame, int], object],
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``apply_load`` with a 1-based load number.

    Progress is checkpointed in the layer's folder, so a restart resumes where the query stopped
    and may replay the last batch with the same number. If ``every`` sets a trigger interval, such
    as '5 minutes', the query runs until stopped; otherwise it ends after all available data.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            apply_load(batch_df, batch_id + 1)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{layer.folder}/checkpoints/{table}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
