"""Clean streaming POS lines into the silver layer."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from catchment.incremental.loads import apply_load_once
from catchment.incremental.pos_merge import TABLE, merge_pos_load
from catchment.sources.layer import Layer
from catchment.sources.schemas import get_raw_table_name
from catchment.sources.scratch import materialize
from catchment.streaming.till_feed import start_batch_writer

FEED = "pos_stream"


def start_silver_pos(
    feed: DataFrame, layer: Layer, every: str | None = None, bronze: Layer | None = None
) -> StreamingQuery:
    """Stream the feed into ``pos`` and its quarantine, with the same result as a full rebuild.

    Each batch is merged like a daily load. The stored table is the only state, so there is no
    watermark and no row is dropped as late. If ``bronze`` is given, the raw rows are also appended
    there, so that a later rebuild of silver includes them.
    """

    def merge_batch(batch_df: DataFrame, load_no: int) -> None:
        raw_df = materialize(batch_df)
        if bronze:
            apply_load_once(
                bronze,
                FEED,
                load_no,
                lambda change: change.append(get_raw_table_name(TABLE), raw_df),
            )
        merge_pos_load(raw_df, layer, load_no, FEED)

    return start_batch_writer(feed, layer, TABLE, merge_batch, every)
