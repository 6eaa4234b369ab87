"""Streaming deduplication of ticks that a producer sent more than once."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import HOUR
from tickloom.functions.clock import TIME_SCALE_FACTOR, to_scaled_time
from tickloom.operators.messages import valid_ticks
from tickloom.schemas import column_names
from tickloom.session import DISK_STATE_SETTINGS, default_settings
from tickloom.sources.layers import Lake
from tickloom.sources.versioned import AppendTable
from tickloom.streaming.runner import append_to_versioned_table

UNIQUE_TICK_SCHEMA = "ticker STRING, event_time TIMESTAMP, price DOUBLE, day_high DOUBLE, day_low DOUBLE, day_open DOUBLE, volume INT"


class TickDeduplicator:
    """Appends each tick in the micro-batch where it first appears.

    Ticks older than the watermark are evicted from state, and late arrivals are dropped. Duplicates within an
    Arrow batch are removed before the shuffle, which limits skew when a producer keeps resending one tick.
    """

    def __init__(self, lake: Lake, horizon_seconds: int = 48 * HOUR):
        self.ticks = AppendTable(
            lake.spark, lake.path("unique_ticks"), UNIQUE_TICK_SCHEMA
        )
        self._checkpoint = lake.checkpoint("unique_ticks")
        self._horizon_seconds = horizon_seconds

    def start(
        self, messages_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        def deduplicate_arrow_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from pa.table(batch).group_by(
                    batch.schema.names, use_threads=False
                ).aggregate([]).to_batches()

        # The state store compares keys as bytes, so add zero to normalize -0.0 to 0.0.
        normalized_columns = {
            name: F.col(name) + 0.0 for name in ("day_high", "day_low", "day_open")
        }
        ticks_df = (
            valid_ticks(messages_df)
            .where("event_time IS NOT NULL")
            .withColumns(normalized_columns)
        )
        deduplicated_df = (
            ticks_df.select(column_names(UNIQUE_TICK_SCHEMA))
            .mapInArrow(deduplicate_arrow_batches, UNIQUE_TICK_SCHEMA)
            .withColumn("slow_time", to_scaled_time("event_time"))
            .withWatermark(
                "slow_time", f"{self._horizon_seconds * TIME_SCALE_FACTOR} seconds"
            )
            .dropDuplicates()
        )
        # Keep state on disk: it holds every tick within the watermark delay, too much for the heap on a busy topic.
        with default_settings(messages_df.sparkSession, DISK_STATE_SETTINGS):
            return append_to_versioned_table(
                deduplicated_df, self.ticks, self._checkpoint, interval
            )
