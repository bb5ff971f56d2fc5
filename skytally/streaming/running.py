"""Helpers for starting streaming queries and awaiting their termination.

Each job takes a trigger interval, `every`, such as "5 seconds". With `TRIGGER_AVAILABLE_NOW`
it processes all available data and then stops, which suits scheduled runs.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skytally.session import session_settings
from skytally.sources.scratch import scratch_scope

TRIGGER_AVAILABLE_NOW = None

# Default trigger intervals for the collector and the live views.
COLLECT_INTERVAL = "600 seconds"
REFRESH_INTERVAL = "5 seconds"

# State keyed by country or hour stays small at any traffic volume. Each state partition commits
# a file per batch, so use far fewer partitions than for a shuffle of observations.
SMALL_STATE_PARTITIONS = 4


def start_parquet_sink(
    stream_df: DataFrame, path: str, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Append the stream to a Parquet directory. The sink's commit log makes this exactly-once."""
    return _start_query(
        stream_df.writeStream.format("parquet").option("path", path), checkpoint, every
    )


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    checkpoint: str,
    every: str | None,
    output_mode: Literal["append", "update", "complete"] = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Call `batch_handler` with each micro-batch and its ID. A crash may replay the last batch."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_handler(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        process_with_cleanup
    )
    settings = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    # A streaming query copies the session configuration when it starts.
    with session_settings(stream_df.sparkSession, settings):
        return _start_query(writer, checkpoint, every)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def _start_query(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if every is TRIGGER_AVAILABLE_NOW
        else {"processingTime": every}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
