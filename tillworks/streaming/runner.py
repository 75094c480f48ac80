"""Runner for streaming queries that write to a table with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillworks.sources.incremental import IncrementalTable


@dataclass(frozen=True)
class StreamOptions:
    """Micro-batch size and trigger options. These never affect the stream's result.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. Defaults to all available files.
        interval: Processing-time trigger interval, such as ``"1 minute"``. If set, the stream runs
            until it is stopped. By default it terminates after processing the available data.
    """

    files_per_batch: int | None = None
    interval: str | None = None


DEFAULT_STREAM_OPTIONS = StreamOptions()


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table: IncrementalTable,
    options: StreamOptions,
) -> DataFrame:
    """Call ``process_batch`` on each micro-batch and return the contents of the target ``table``.

    The checkpoint is stored alongside the table, so a stream restarted with the same target table
    resumes where it stopped.
    """
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{table.store.folder}/_checkpoints/{table.name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.store.exists(table.name):
        process_batch(stream.sparkSession.createDataFrame([], stream.schema), 0)
    return table.read()
