"""Helpers for starting and awaiting streaming queries.

Given a trigger ``interval`` such as ``"30 seconds"``, a stream runs until it is stopped.
Without one it processes the available data and terminates, which suits backfills and scheduled runs.
"""

from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import replace
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.folders import Folder
from tickloom.session import PARQUET_SETTINGS, default_settings, is_local
from tickloom.sources.layers import Lake, Layer, is_streaming_sink
from tickloom.sources.versioned import AppendTable

_POLL_INTERVAL_SECONDS = 0.25
_MIN_CLUSTER_PARTITIONS = 200

# A plain rename is atomic on a local filesystem. Spark's default manager would spawn a process for each rename.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class StreamFailure(RuntimeError):
    """Raised when one of a job's streams fails."""

    def __init__(self, name: str, cause: Exception):
        super().__init__(f"The {name} stream failed: {cause}")
        self.name = name


def append_to_layer(
    rows: DataFrame, layer: Layer, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a layer with exactly-once semantics."""
    folder = Folder(layer.spark, layer.path)
    if layer.format == "parquet" and not is_streaming_sink(folder) and folder.names():
        raise FileExistsError(
            f"{layer.path} holds rows from batch writes, which a stream's log would hide."
        )
    return append_to_folder(
        rows, replace(layer, path=layer.stream_folder(checkpoint)), checkpoint, interval
    )


def append_to_folder(
    rows: DataFrame, layer: Layer, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Stream directly to a layer's path, which must not have been written by a stream with another checkpoint."""
    writer = rows.writeStream.format(layer.format).options(
        path=layer.path, mergeSchema=True
    )
    if layer.partition_by:
        writer = writer.partitionBy(*layer.partition_by)
    return _start_query(rows.sparkSession, writer, checkpoint, interval)


def drain_to_layer(lake: Lake, name: str, rows: DataFrame) -> DataFrame:
    """Append a stream's available data to the named layer and return the layer's contents."""
    layer = lake.layer_for(name, rows)
    append_to_layer(rows, layer, lake.checkpoint(name)).awaitTermination()
    return layer.read()


def append_to_versioned_table(
    rows: DataFrame, table: AppendTable, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append each micro-batch using its batch number as the table version, so replays are idempotent."""

    def append_batch(batch_df: DataFrame, batch_no: int) -> None:
        if not table.append(batch_df, batch_no):
            # Force evaluation: stateful operators commit their state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    return for_each_batch(rows, append_batch, checkpoint, interval)


def for_each_batch(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch. After a crash, the last batch is replayed with the same number."""
    return _start_query(
        rows.sparkSession,
        rows.writeStream.foreachBatch(process_batch),
        checkpoint,
        interval,
    )


def await_streams(
    streams: Mapping[str, StreamingQuery], until: Callable[[], bool]
) -> None:
    """Block until all streams terminate or ``until`` returns True. Raises as soon as a stream fails."""
    while True:
        should_stop = until()
        active_streams = {
            name: stream for name, stream in streams.items() if stream.isActive
        }
        for name, stream in streams.items():
            if name not in active_streams and (cause := stream.exception()):
                raise StreamFailure(name, cause) from cause
        if should_stop or not active_streams:
            return
        # A failure ends the wait immediately, and the next iteration raises it with the stream's name.
        with suppress(StreamingQueryException):
            next(iter(active_streams.values())).awaitTermination(_POLL_INTERVAL_SECONDS)


def has_emitted_closed_windows(stream: StreamingQuery, delay_seconds: int) -> bool:
    """Return whether a stream has emitted every window closed by its input so far.

    A watermark update only takes effect in the next batch, so the last input is usually followed by an empty batch.
    """
    event_times = {
        name: datetime.fromisoformat(time)
        for name, time in stream.lastProgress.eventTime.items()
    }
    return (
        "max" not in event_times
        or (event_times["max"] - event_times["watermark"]).total_seconds()
        <= delay_seconds
    )


def stop_streams(streams: Mapping[str, StreamingQuery]) -> None:
    for stream in streams.values():
        stream.stop()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    settings = {
        **PARQUET_SETTINGS,
        "spark.sql.shuffle.partitions": str(_num_state_partitions(spark)),
        # One stream's broadcast may queue behind another stream's batch, which in a backfill can take hours.
        "spark.sql.broadcastTimeout": "-1",
        # Without this, all rows for a key are shuffled to one task before their session windows are merged.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }
    if is_local(spark) and Folder(spark, checkpoint).is_mounted():
        settings |= _LOCAL_CHECKPOINT_SETTINGS
    writer_with_trigger = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with default_settings(spark, settings):
        return writer_with_trigger.start(checkpointLocation=checkpoint)


def _num_state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions: one per core, since each adds a commit per batch.

    The checkpoint fixes this number permanently, so a minimum applies on clusters, which may still be scaling up.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores if is_local(spark) else max(num_cores, _MIN_CLUSTER_PARTITIONS)
