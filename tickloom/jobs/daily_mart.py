"""Incrementally loaded daily mart with one row per ticker and trade date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import utc_date
from tickloom.jobs.increments import merge_increment
from tickloom.operators.candles import clean_ticks, build_minute_bars
from tickloom.operators.gold import Thresholds, with_volume_threshold
from tickloom.primitives.joins import broadcast_if_small
from tickloom.sources.layers import DATE_PARTITION_COLUMNS, Lake
from tickloom.sources.versioned import (
    SnapshotTable,
    collect_partition_dates,
    build_date_filter,
)
from tickloom.streaming.runner import for_each_batch
from tickloom.workspace import ScratchSpace

_TICK_TYPE = "STRUCT<event_time TIMESTAMP, tick_id BIGINT, price DOUBLE>"
_MINUTE_SCHEMA = (
    f"ticker STRING, window_start TIMESTAMP, opening {_TICK_TYPE}, closing {_TICK_TYPE}, total_volume BIGINT, "
    "is_touched BOOLEAN, trade_date DATE"
)
_DAY_SCHEMA = (
    "ticker STRING, trade_date DATE, open_price DOUBLE, close_price DOUBLE, total_volume BIGINT, "
    "anomaly_minutes BIGINT, prev_close DOUBLE, close_ratio DOUBLE"
)
_CLOSE_SCHEMA = "ticker STRING, trade_date DATE, close_price DOUBLE"
_KEY_COLUMNS = ["ticker", "trade_date"]


class DailyMart:
    """Maintains daily aggregates, plus minute aggregates because a late tick can push a minute over its threshold.

    Each ticker's latest close is also stored, so a load never scans partitions before its earliest affected date.
    """

    def __init__(self, lake: Lake, thresholds: Thresholds):
        self.minutes = SnapshotTable(
            lake.spark,
            lake.path("mart_minutes"),
            _MINUTE_SCHEMA,
            DATE_PARTITION_COLUMNS,
        )
        self.days = SnapshotTable(
            lake.spark, lake.path("mart_days"), _DAY_SCHEMA, DATE_PARTITION_COLUMNS
        )
        self._last_closes = SnapshotTable(
            lake.spark, lake.checkpoint("mart_last_closes"), _CLOSE_SCHEMA
        )
        self._checkpoint = lake.checkpoint("mart")
        self._thresholds = thresholds

    def start(self, history: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query that loads new ticks, resuming from the checkpoint."""
        return for_each_batch(history, self.load, self._checkpoint, interval)

    def load(self, history: DataFrame, batch_no: int) -> None:
        """Merge a micro-batch of ticks and restate the affected daily rows. Idempotent per batch."""
        merge_increment(
            self.minutes, _aggregate_minutes(history), batch_no, _merge_minutes
        )
        if self.days.has_version(batch_no):
            return
        changed_dates = self.minutes.changed_since(batch_no - 1)
        with ScratchSpace() as scratch:
            updates = scratch.table(
                self._days_of(
                    self.minutes.read().where(build_date_filter(changed_dates))
                )
            )
            last_closes = self._last_closes.read(batch_no - 1)
            self._last_closes.write(_last_closes(last_closes, updates), batch_no)
            changed = scratch.table(
                self._restated(updates, last_closes, min(changed_dates, default=None))
            )
            existing = self.days.read().where(
                build_date_filter(collect_partition_dates(changed))
            )
            unchanged = existing.join(
                broadcast_if_small(changed.select(_KEY_COLUMNS)),
                _KEY_COLUMNS,
                "left_anti",
            )
            self.days.write(changed.unionByName(unchanged), batch_no)
        self._last_closes.discard_superseded(batch_no - 1)

    def read(self) -> DataFrame:
        return self.days.read()

    def _restated(
        self, updates: DataFrame, last_closes: DataFrame, start_date: str | None
    ) -> DataFrame:
        """Return the updated daily rows, plus stored rows whose ``prev_close`` changes as a result."""
        is_recent = F.col("trade_date") >= F.lit(start_date).cast("date")
        affected_tickers = broadcast_if_small(
            updates.select("ticker").distinct(), updates
        )
        recent = (
            self.days.read()
            .where(is_recent)
            .join(affected_tickers, "ticker", "left_semi")
        )
        # Seed the lag with prev_close from each ticker's first row on or after start_date, or else its latest close.
        active_seeds = recent.groupBy("ticker").agg(
            F.min_by("prev_close", "trade_date").alias("close_price")
        )
        inactive_seeds = last_closes.where(~is_recent).join(
            affected_tickers, "ticker", "left_semi"
        )
        seeds = active_seeds.unionByName(inactive_seeds.drop("trade_date"))
        tracking_columns = {
            "stored_close": F.col("prev_close"),
            "is_stored": F.lit(True),
        }
        stored = recent.join(updates, _KEY_COLUMNS, "left_anti").withColumns(
            tracking_columns
        )
        daily_bars = updates.unionByName(stored, allowMissingColumns=True).unionByName(
            seeds, allowMissingColumns=True
        )
        is_changed = "trade_date IS NOT NULL AND (is_stored IS NULL OR NOT prev_close <=> stored_close)"
        return (
            _with_previous_close(daily_bars)
            .where(is_changed)
            .drop("stored_close", "is_stored")
        )

    def _days_of(self, minute_bars: DataFrame) -> DataFrame:
        """Aggregate minute bars by ticker and date, keeping only groups updated by the latest load."""
        return (
            with_volume_threshold(minute_bars, self._thresholds)
            .groupBy("ticker", "trade_date")
            .agg(
                F.min_by("opening.price", "window_start").alias("open_price"),
                F.max_by("closing.price", "window_start").alias("close_price"),
                F.sum("total_volume").alias("total_volume"),
                F.count_if(F.col("total_volume") > F.col("volume_threshold")).alias(
                    "anomaly_minutes"
                ),
                F.max("is_touched").alias("is_touched"),
            )
            .where("is_touched")
            .drop("is_touched")
        )


def _aggregate_minutes(history: DataFrame) -> DataFrame:
    trade_date = utc_date("window_start").alias("trade_date")
    bars = build_minute_bars(clean_ticks(history)).withColumn("is_touched", F.lit(True))
    return bars.select(
        "ticker",
        "window_start",
        "opening",
        "closing",
        "total_volume",
        "is_touched",
        trade_date,
    )


def _merge_minutes(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    minute_bars = stored.withColumn("is_touched", F.lit(False)).unionByName(arrived)
    return minute_bars.groupBy("ticker", "window_start", "trade_date").agg(
        F.min("opening").alias("opening"),
        F.max("closing").alias("closing"),
        F.sum("total_volume").alias("total_volume"),
        F.max("is_touched").alias("is_touched"),
    )


def _last_closes(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest close for each ticker. Updates take precedence over stored rows for the same date."""
    combined = stored.withColumn("is_fresh", F.lit(False)).union(
        updates.select(*stored.columns, F.lit(True))
    )
    latest = F.max(F.struct("trade_date", "is_fresh", "close_price"))
    return (
        combined.groupBy("ticker").agg(latest.alias("last")).select("ticker", "last.*")
    )


def _with_previous_close(daily_bars: DataFrame) -> DataFrame:
    """Add ``prev_close`` and ``close_ratio``. Each window partition has one row per day, regardless of tick count."""
    prev_close = F.lag("close_price").over(
        Window.partitionBy("ticker").orderBy("trade_date")
    )
    return daily_bars.withColumns(
        {"prev_close": prev_close, "close_ratio": F.col("close_price") / prev_close}
    )
