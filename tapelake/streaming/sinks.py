"""Sinks, triggers and query lifecycle helpers for the streaming jobs.

Each job takes a trigger interval, ``every``. If it is set, the job runs until stopped. With
``None`` it processes the available data and exits, so it can also be run from a scheduler.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapelake.execution import checkpointed
from tapelake.lake import Lake
from tapelake.sources.tables import Batch


def _configure_writer(
    writer: DataStreamWriter, lake: Lake, name: str, every: timedelta | None
) -> DataStreamWriter:
    writer = writer.option("checkpointLocation", lake.path(f"checkpoints/{name}"))
    if every is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(
        processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
    )


def for_each_batch(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    process_batch: Callable[[DataFrame, Batch], object],
    every: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch. The last batch may be replayed on restart."""
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, Batch(name, batch_id))
    )
    return _configure_writer(writer, lake, name, every).start()


def start_overwrite_sink(
    aggregated_df: DataFrame,
    lake: Lake,
    name: str,
    every: timedelta | None,
    finalize: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Overwrite the gold table ``name`` with a streaming aggregate after each micro-batch.

    Intended for aggregates with one row per period or series, whose state stays small without a
    watermark, so late data is never dropped. ``finalize`` is an optional last transformation
    that needs the complete result.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        result_df = batch_df.hint("rebalance")
        if finalize is not None:
            result_df = finalize(checkpointed(result_df))
        lake.gold(name).replace(result_df, batch=batch)

    return for_each_batch(
        aggregated_df, lake, name, write_batch, every, output_mode="complete"
    )


@dataclass(frozen=True)
class AppendOnlySink:
    """An append-only Parquet directory. Spark's file sink commits each batch exactly once."""

    name: str
    schema: str

    def start(
        self, stream_df: DataFrame, lake: Lake, every: timedelta | None
    ) -> StreamingQuery:
        """Start a query that appends ``stream_df`` to the directory."""
        writer = stream_df.writeStream.format("parquet")
        return _configure_writer(writer, lake, self.name, every).start(
            lake.path(self.name)
        )

    def read(self, lake: Lake) -> DataFrame:
        """Read the rows of all committed batches."""
        return lake.spark.read.schema(self.schema).parquet(lake.path(self.name))


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
