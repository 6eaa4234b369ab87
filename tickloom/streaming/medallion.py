"""The main pipeline, which streams one topic into the bronze, silver and gold layers of a lake."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tickloom.defaults import VOLUME_LIMITS, WATERMARK_SECONDS
from tickloom.operators import messages
from tickloom.operators.gold import Thresholds, flag_anomalies, build_price_bars
from tickloom.sources.checkpoints import count_unprocessed_rows
from tickloom.sources.layers import Lake
from tickloom.sources.offsets import exclude_processed_messages
from tickloom.sources.topics import Topic
from tickloom.streaming.progress import ProgressLog
from tickloom.streaming.runner import (
    append_to_layer,
    has_emitted_closed_windows,
    stop_streams,
    await_streams,
)

LAYERS = ("bronze", "silver", "gold")
QUALITY_LAYERS = ("quarantine", "quality_log")


@dataclass(frozen=True)
class Medallion:
    """Streams a topic into a lake. Each layer has its own checkpoint and restarts independently.

    By default every layer reads the topic, and gold aggregates unvalidated ticks.

    :param thresholds: the volume limits. With ``None``, gold has no flag columns until restarted with thresholds.
    :param starting: the starting offsets, ``latest`` or ``earliest``. Applies only to the first run.
    :param interval: the trigger interval; ``None`` processes all available messages and stops.
    :param layers: which of ``LAYERS`` and ``QUALITY_LAYERS`` to write.
    :param validated_gold: build bars only from ticks that pass silver validation.
    :param exact_mean: see ``build_price_bars``. Changing it requires a new gold checkpoint.
    :param chained: only bronze reads the topic; silver reads from bronze and gold reads from silver.
    :param progress: the log in which ``run`` records each micro-batch.
    :param silver_fields: additional silver columns, each mapped to its source string field in the payload.
    :param gold_columns: additional gold columns, computed from a finalized bar. Like ``silver_fields``, they can
        be added at any restart and are null for existing rows.
    :param skip_stored: skip rows already written by a backfill or by a stream whose checkpoint was lost. If such
        rows exist, each batch is joined against their keys. Disable it once the streams have passed them.
    """

    topic: Topic
    lake: Lake
    thresholds: Thresholds | None = field(default_factory=VOLUME_LIMITS.copy)
    starting: str = "latest"
    interval: str | None = None
    layers: Sequence[str] = LAYERS
    delay_seconds: int = WATERMARK_SECONDS
    validated_gold: bool = False
    exact_mean: bool = True
    chained: bool = False
    progress: ProgressLog | None = None
    silver_fields: Mapping[str, str] = field(default_factory=dict)
    gold_columns: Mapping[str, Column] = field(default_factory=dict)
    skip_stored: bool = True

    def __post_init__(self) -> None:
        if unknown_layers := set(self.layers) - {*LAYERS, *QUALITY_LAYERS}:
            raise ValueError(f"Unknown layers: {sorted(unknown_layers)}")

    def run(self) -> None:
        """Run until the topic is drained or, given an interval, until a stream stops. Raises if a stream fails."""
        if self.interval:
            self._await(self.start())
            return
        # A downstream layer can be drained only after its upstream layer completes.
        pending_layers = self._in_order()
        while pending_layers:
            ready_layers = [
                name
                for name in pending_layers
                if self.upstream(name) not in pending_layers
            ]
            self._await(self.start(ready_layers))
            pending_layers = [
                name for name in pending_layers if name not in ready_layers
            ]

    def catch_up(self) -> None:
        """Run at the trigger interval until no layer has a backlog and gold has written every finalized bar."""
        if not (self.interval and self.progress) or any(
            map(self.upstream, self.layers)
        ):
            raise ValueError(
                "Catching up needs an interval, a progress log, and layers that all read the topic."
            )
        self._await(self.start(), until_caught_up=True)

    def start(self, layers: Sequence[str] | None = None) -> dict[str, StreamingQuery]:
        """Start and return concurrent streams for the given layers, by default all configured layers."""
        streams = {}
        try:
            for name in layers or self._in_order():
                layer, checkpoint = getattr(self.lake, name), self.lake.checkpoint(name)
                streams[name] = append_to_layer(
                    self._rows(name), layer, checkpoint, self.interval
                )
        except Exception:
            stop_streams(streams)
            raise
        return streams

    def lag(self) -> DataFrame:
        """Return the per-partition consumer lag of each layer that reads the topic, even if its stream is stopped."""
        lag_dfs = [
            self.topic.lag(self.lake.checkpoint(name)).select(
                F.lit(name).alias("layer"), "*"
            )
            for name in self._in_order()
            if self.upstream(name) is None
        ]
        return reduce(DataFrame.union, lag_dfs)

    def upstream(self, name: str) -> str | None:
        """Return the name of the upstream layer, or ``None`` if the given layer reads the topic."""
        dependencies = (
            {"silver": "bronze", "gold": "silver", "quarantine": "bronze"}
            if self.chained
            else {}
        )
        return {**dependencies, "quality_log": "quarantine"}.get(name)

    def _await(
        self, streams: dict[str, StreamingQuery], until_caught_up: bool = False
    ) -> None:
        def should_stop() -> bool:
            stopped = [not stream.isActive for stream in streams.values()]
            if self.progress:
                self.progress.record(streams, self._backlog)
            if until_caught_up and self.progress.has_caught_up(streams):
                return all(
                    has_emitted_closed_windows(stream, self.delay_seconds)
                    for stream in streams.values()
                )
            return any(stopped) if self.interval else all(stopped)

        try:
            await_streams(streams, until=should_stop)
        finally:
            stop_streams(streams)
            if self.progress:
                self.progress.record(streams, self._backlog)
                self.progress.flush()

    def _backlog(self, name: str, progress: StreamingQueryProgress) -> int | None:
        """Count unprocessed rows. Return ``None`` only for a Delta source, which does not list the files it read."""
        checkpoint = self.lake.checkpoint(name)
        upstream = self.upstream(name)
        if upstream is None:
            return self.topic.backlog(checkpoint, progress)
        layer = getattr(self.lake, upstream)
        if layer.format != "parquet":
            return None
        upstream_dfs = (
            layer.spark.read.schema(layer.schema).parquet(path)
            for path in layer.locations()
        )
        return sum(
            count_unprocessed_rows(df, checkpoint, progress.batchId)
            for df in upstream_dfs
        )

    def _in_order(self) -> list[str]:
        return [name for name in (*LAYERS, *QUALITY_LAYERS) if name in self.layers]

    def _rows(self, name: str) -> DataFrame:
        match name:
            case "bronze":
                return messages.to_bronze(self._not_stored(name, self._subscription))
            case "silver":
                ticks_df = messages.valid_ticks(
                    self._not_stored(name, self._raw_messages()), self.silver_fields
                )
                return messages.to_silver(ticks_df, more_columns=self.silver_fields)
            case "gold":
                bars_df = build_price_bars(
                    self._gold_ticks(),
                    delay_seconds=self.delay_seconds,
                    exact_mean=self.exact_mean,
                )
                bars_df = self._not_stored(name, bars_df, ["window_start", "ticker"])
                if self.thresholds is not None:
                    bars_df = flag_anomalies(bars_df, self.thresholds)
                return bars_df.withColumns(
                    {**self.gold_columns, self.lake.gold.stamp: F.current_timestamp()}
                )
            case "quarantine":
                parsed_df = messages.parse_ticks(
                    self._not_stored(name, self._raw_messages())
                )
                return messages.to_quarantine(messages.with_rejection_reason(parsed_df))
            case _:
                return self._not_stored(
                    name,
                    messages.to_failure_log(self.lake.quarantine.read_stream()),
                    ["log_id"],
                )

    def _not_stored(
        self, name: str, df: DataFrame, join_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Exclude rows that another writer stored in the layer, matching on ``join_keys`` or else on message ID."""
        layer = getattr(self.lake, name)
        checkpoint = self.lake.checkpoint(name)
        existing_df = layer.written_by_others(checkpoint) if self.skip_stored else None
        if existing_df is None:
            return df
        if join_keys:
            return df.join(
                existing_df,
                [df[key].eqNullSafe(existing_df[key]) for key in join_keys],
                "left_anti",
            )
        return exclude_processed_messages(df, existing_df)

    @cached_property
    def _subscription(self) -> DataFrame:
        return self.topic.subscribe(
            self.starting, self.lake.checkpoint("starting_position")
        )

    def _raw_messages(self) -> DataFrame:
        return (
            messages.from_bronze(self.lake.bronze.read_stream())
            if self.chained
            else self._subscription
        )

    def _gold_ticks(self) -> DataFrame:
        if self.chained:
            return messages.with_event_time(self.lake.silver.read_stream())
        parse = messages.valid_ticks if self.validated_gold else messages.timed_ticks
        return parse(self._raw_messages())
