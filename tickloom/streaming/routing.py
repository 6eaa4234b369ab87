"""Route a stream of polls to ticks and dead letters, tracking the last valid tick for each symbol.

State is stored in a table rather than in keyed streaming state, which would shuffle all polls for a
hot symbol to one task. An older poll never overwrites a newer one, and a failure is never enriched
with a tick that occurred after it.
"""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.operators import quotes
from tickloom.operators.messages import encode_ticks
from tickloom.session import run_concurrently
from tickloom.sources.layers import Lake
from tickloom.sources.topics import Topic
from tickloom.sources.versioned import AppendTable, SnapshotTable
from tickloom.streaming.runner import for_each_batch

DEAD_LETTER_ROW_SCHEMA = (
    "poll_id BIGINT, ticker STRING, failed_at TIMESTAMP, error_type STRING, error_message STRING, retry_count INT, "
    "last_price DOUBLE, last_high DOUBLE, last_low DOUBLE, last_open DOUBLE, last_time TIMESTAMP"
)


class _BaseQuoteRouter(ABC):
    """Routes each micro-batch with the batch operators, after adding each symbol's last successful poll."""

    def __init__(self, lake: Lake, name: str, fixed_labels: bool):
        self.last_good = SnapshotTable(
            lake.spark, lake.checkpoint(f"{name}_last_good"), schemas.POLL_SCHEMA
        )
        self._checkpoint = lake.checkpoint(name)
        self._fixed_labels = fixed_labels

    def start(self, polls_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        return for_each_batch(polls_df, self.route, self._checkpoint, interval)

    def route(self, polls_df: DataFrame, batch_no: int) -> None:
        combined_df = polls_df.unionByName(self.last_good.read(batch_no - 1))
        ticks_df = quotes.normalize_quotes(polls_df)
        failed_df = quotes.failed_polls(combined_df, self._fixed_labels)
        run_concurrently(
            polls_df.sparkSession,
            lambda: self._send_ticks(ticks_df, batch_no),
            lambda: self._send_failures(failed_df, batch_no),
            lambda: self.last_good.write(
                quotes.latest_good_polls(combined_df), batch_no
            ),
        )
        self.last_good.discard_superseded(batch_no - 1)

    @abstractmethod
    def _send_ticks(self, ticks_df: DataFrame, batch_no: int) -> None:
        """Write a batch's successful polls. The batch is replayed after a crash."""

    @abstractmethod
    def _send_failures(self, failed_df: DataFrame, batch_no: int) -> None:
        """Write a batch's failed polls. The batch is replayed after a crash."""


class QuoteRouter(_BaseQuoteRouter):
    """Appends ticks and dead letters to two typed tables."""

    def __init__(self, lake: Lake, fixed_labels: bool = False):
        super().__init__(lake, "routing", fixed_labels)
        self.ticks = AppendTable(
            lake.spark, lake.path("routed_ticks"), schemas.TICK_HISTORY_SCHEMA
        )
        self.dead_letters = AppendTable(
            lake.spark, lake.path("routed_dead_letters"), DEAD_LETTER_ROW_SCHEMA
        )

    def _send_ticks(self, ticks_df: DataFrame, batch_no: int) -> None:
        self.ticks.append(ticks_df, batch_no)

    def _send_failures(self, failed_df: DataFrame, batch_no: int) -> None:
        self.dead_letters.append(quotes.to_dead_letter_rows(failed_df), batch_no)


class QuotePublisher(_BaseQuoteRouter):
    """Publishes ticks and dead letters to two topics. Gaps from failures are not forward-filled with stale prices.

    With ``fixed_labels=False``, dead letters include the actual error cause and attempt count.
    """

    def __init__(
        self,
        lake: Lake,
        tick_topic: Topic,
        dead_letter_topic: Topic,
        fixed_labels: bool = True,
    ):
        super().__init__(lake, "publishing", fixed_labels)
        self.tick_topic = tick_topic
        self.dead_letter_topic = dead_letter_topic

    def _send_ticks(self, ticks_df: DataFrame, batch_no: int) -> None:
        self.tick_topic.publish(encode_ticks(ticks_df), f"{self._stream_id}-{batch_no}")

    def _send_failures(self, failed_df: DataFrame, batch_no: int) -> None:
        self.dead_letter_topic.publish(
            quotes.encode_dead_letters(failed_df), f"{self._stream_id}-{batch_no}"
        )

    @cached_property
    def _stream_id(self) -> str:
        """The query ID from the checkpoint metadata, which distinguishes a new stream from a replay."""
        return (
            self.last_good.spark.read.schema("id STRING")
            .json(f"{self._checkpoint}/metadata")
            .first()
            .id
        )
