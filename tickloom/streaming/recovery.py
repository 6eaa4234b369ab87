"""Match dead letters with ticks to determine whether each failed symbol recovered within a search window."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import DAY, MINUTE, WATERMARK_SECONDS
from tickloom.functions.clock import MICROS, timestamp_literal, is_before, period_number
from tickloom.operators.dead_letters import valid_dead_letters, match_recovery_ticks
from tickloom.operators.messages import valid_ticks
from tickloom.primitives.joins import broadcast_if_small
from tickloom.schemas import MESSAGE_ID_COLUMNS
from tickloom.sources.layers import Lake
from tickloom.sources.versioned import AppendTable
from tickloom.streaming.runner import for_each_batch
from tickloom.workspace import ScratchSpace

_MESSAGE_SCHEMA = "topic STRING, partition_no BIGINT, offset_no BIGINT, ticker STRING"
EVENT_SCHEMA = f"{_MESSAGE_SCHEMA}, event_time TIMESTAMP, price DOUBLE, is_tick BOOLEAN"
RECOVERY_SCHEMA = f"{_MESSAGE_SCHEMA}, failed_at TIMESTAMP, recovered_at TIMESTAMP, recovered_price DOUBLE"

# State after each batch: the max tick and dead-letter event times, in microseconds, and the earliest batch to retain.
_WATERMARK_STATE_SCHEMA = (
    "newest_tick BIGINT, newest_letter BIGINT, first_needed BIGINT"
)
_INITIAL_WATERMARK_STATE = Row(newest_tick=None, newest_letter=None, first_needed=0)


class RecoveryTracker:
    """Appends one result per dead letter, once both topics have advanced past its search window plus the delay.

    A stream-stream join would compare all of a symbol's pending dead letters with all of its ticks in one task.
    Instead, each batch's events are appended to ``arrivals``, partitioned by type and day, and never rewritten.
    Ticks are reread only when dead letters are finalized, and only for their symbols and time range. Batches
    entirely older than the watermark are evicted. A dead letter that arrives behind the watermark cannot be
    evaluated and is written to ``too_late``.
    """

    def __init__(
        self,
        lake: Lake,
        search_seconds: int = 5 * MINUTE,
        delay_seconds: int = WATERMARK_SECONDS,
    ):
        self.settled = AppendTable(lake.spark, lake.path("recoveries"), RECOVERY_SCHEMA)
        self.too_late = AppendTable(
            lake.spark, lake.path("unjudged_letters"), EVENT_SCHEMA
        )
        self.arrivals = AppendTable(
            lake.spark,
            lake.checkpoint("recovery_arrivals"),
            f"{EVENT_SCHEMA}, day_no BIGINT",
            ["is_tick", "day_no"],
        )
        self._marks = AppendTable(
            lake.spark, lake.checkpoint("recovery_marks"), _WATERMARK_STATE_SCHEMA
        )
        self._checkpoint = lake.checkpoint("recovery")
        self._search_seconds = search_seconds
        self._wait_micros = (search_seconds + delay_seconds) * MICROS

    def start(
        self,
        raw_dead_letters_df: DataFrame,
        raw_ticks_df: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        dead_letters_df = valid_dead_letters(raw_dead_letters_df).selectExpr(
            *MESSAGE_ID_COLUMNS,
            "ticker",
            "failed_at AS event_time",
            "double(NULL) AS price",
            "false AS is_tick",
        )
        ticks_df = valid_ticks(raw_ticks_df).where(
            "ticker IS NOT NULL AND event_time IS NOT NULL"
        )
        events_df = dead_letters_df.unionByName(
            ticks_df.withColumn("is_tick", F.lit(True)).select(dead_letters_df.columns)
        )
        return for_each_batch(events_df, self.settle, self._checkpoint, interval)

    def settle(self, batch_df: DataFrame, batch_no: int) -> None:
        """Process one micro-batch of events. Writes are versioned by batch number, so replays are idempotent."""
        prev_state = (
            self._marks.read([batch_no - 1]).first() or _INITIAL_WATERMARK_STATE
        )
        self.arrivals.append(
            batch_df.withColumn("day_no", period_number("event_time", DAY)), batch_no
        )
        events_df = self.arrivals.read([batch_no])
        new_state = self._mark(prev_state, events_df, batch_no)

        late_df = events_df.where(~F.col("is_tick") & self._is_behind(prev_state))
        if not late_df.isEmpty():
            self.too_late.append(late_df, batch_no)
        if self._horizon(new_state) != self._horizon(prev_state):
            pending_df = self.arrivals.read(
                range(prev_state.first_needed, batch_no + 1)
            ).where(~self._is_behind(prev_state))
            self._judge(pending_df, self._is_behind(new_state), batch_no)
        for table in (self.arrivals, self._marks):
            table.discard_before(prev_state.first_needed)

    def _mark(self, prev_state: Row, events_df: DataFrame, batch_no: int) -> Row:
        event_micros = F.unix_micros("event_time")
        is_tick = F.col("is_tick")
        new_state = events_df.select(
            F.greatest(
                F.max(F.when(is_tick, event_micros)), F.lit(prev_state.newest_tick)
            ).alias("newest_tick"),
            F.greatest(
                F.max(F.when(~is_tick, event_micros)), F.lit(prev_state.newest_letter)
            ).alias("newest_letter"),
        ).first()
        min_retained_batch = prev_state.first_needed
        if batch_no and (watermark := self._horizon(new_state)) != self._horizon(
            prev_state
        ):
            state_history_df = self._marks.read(range(min_retained_batch, batch_no))
            min_retained_batch += state_history_df.where(
                F.greatest("newest_tick", "newest_letter") < watermark
            ).count()
        state_values = {**new_state.asDict(), "first_needed": min_retained_batch}
        single_row_df = events_df.sparkSession.range(0, 1, numPartitions=1)
        self._marks.append(
            single_row_df.withColumns(
                {name: F.lit(state_values[name]).cast("long") for name in state_values}
            ),
            batch_no,
        )
        return new_state

    def _judge(
        self, pending_df: DataFrame, is_finalized: Column, batch_no: int
    ) -> None:
        with ScratchSpace() as scratch:
            dead_letters_df = scratch.table(
                pending_df.where(~F.col("is_tick") & is_finalized)
            )
            start_micros, end_micros = dead_letters_df.select(
                F.unix_micros(F.min("event_time")), F.unix_micros(F.max("event_time"))
            ).first()
            if start_micros is None:
                return
            end_micros += self._search_seconds * MICROS
            ticks_df = (
                pending_df.where(
                    F.col("is_tick")
                    & F.col("day_no").between(
                        start_micros // MICROS // DAY, end_micros // MICROS // DAY
                    )
                )
                .where(
                    F.col("event_time").between(
                        timestamp_literal(start_micros), timestamp_literal(end_micros)
                    )
                )
                .join(
                    broadcast_if_small(
                        dead_letters_df.select("ticker").distinct(), dead_letters_df
                    ),
                    "ticker",
                    "left_semi",
                )
            )
            self.settled.append(
                match_recovery_ticks(
                    dead_letters_df.unionByName(ticks_df), self._search_seconds
                ),
                batch_no,
            )

    def _horizon(self, state: Row) -> int | None:
        """Return the watermark before which dead letters are finalized, or ``None`` until both topics have events."""
        max_event_times = state.newest_tick, state.newest_letter
        return (
            None
            if None in max_event_times
            else min(max_event_times) - self._wait_micros
        )

    def _is_behind(self, state: Row) -> Column:
        watermark = self._horizon(state)
        return F.lit(False) if watermark is None else is_before("event_time", watermark)
