"""Micro-batch progress metrics for tuning trigger intervals and monitoring lag."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tickloom.functions.clock import timestamp_literal
from tickloom.sources.layers import Lake

PROGRESS_SCHEMA = (
    "layer STRING, batch_no BIGINT, started_at TIMESTAMP, input_rows BIGINT, duration_millis BIGINT, "
    "watermark TIMESTAMP, state_rows BIGINT, late_rows BIGINT, backlog_rows BIGINT"
)

_BATCHES_PER_FILE = 60

BacklogCallback = Callable[[str, StreamingQueryProgress], int | None]


class ProgressLog:
    """Stores one row per stream and batch in ``table``, with the watermark as of the start of the batch.

    The backlog is the number of rows available when the batch was recorded, minus those read through that batch.
    """

    def __init__(self, lake: Lake):
        self.table = lake.layer("stream_progress", PROGRESS_SCHEMA)
        self._backlogs: dict[str, int | None] = {}
        self._seen_until: dict[str, str] = {}
        self._unwritten: list[tuple] = []

    def record(
        self, streams: Mapping[str, StreamingQuery], get_backlog: BacklogCallback
    ) -> None:
        """Record metrics for the batches completed since the last call."""
        for name, stream in streams.items():
            for progress in self._new_reports(name, stream):
                self._seen_until[name] = progress.timestamp
                # An idle stream also reports progress, but does not write a batch.
                is_batch = "addBatch" in progress.durationMs
                self._backlogs[name] = get_backlog(name, progress) if is_batch else 0
                if is_batch:
                    self._add(name, progress)
        if len(self._unwritten) >= _BATCHES_PER_FILE:
            self.flush()

    def has_caught_up(self, names: Iterable[str]) -> bool:
        """Return whether every named stream had no backlog at its last progress update."""
        return all(self._backlogs.get(name) == 0 for name in names)

    def flush(self) -> None:
        """Write the buffered metrics to the table."""
        if not self._unwritten:
            return
        progress_df = self.table.spark.createDataFrame(
            self._unwritten, PROGRESS_SCHEMA.replace("TIMESTAMP", "STRING")
        )
        watermark = F.nullif(F.to_timestamp("watermark"), timestamp_literal(0))
        parsed_df = progress_df.withColumns(
            {"started_at": F.to_timestamp("started_at"), "watermark": watermark}
        )
        self.table.append(parsed_df.coalesce(1))
        self._unwritten.clear()

    def _new_reports(
        self, name: str, stream: StreamingQuery
    ) -> list[StreamingQueryProgress]:
        last_seen_timestamp = self._seen_until.get(name, "")
        last_progress = stream.lastProgress
        if last_progress is None or last_progress.timestamp == last_seen_timestamp:
            return []
        return [
            progress
            for progress in stream.recentProgress
            if progress.timestamp > last_seen_timestamp
        ]

    def _add(self, name: str, progress: StreamingQueryProgress) -> None:
        self._unwritten.append(
            (
                name,
                progress.batchId,
                progress.timestamp,
                progress.numInputRows,
                progress.durationMs["triggerExecution"],
                progress.eventTime.get("watermark"),
                sum(operator.numRowsTotal for operator in progress.stateOperators),
                sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                ),
                self._backlogs[name],
            )
        )
