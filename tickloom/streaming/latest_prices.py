"""A continuously updated table of the latest price for each symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.candles import clean_ticks
from tickloom.schemas import column_names
from tickloom.sources.layers import Lake
from tickloom.sources.versioned import SnapshotTable
from tickloom.streaming.runner import for_each_batch

_LATEST_TICK_SCHEMA = "event_time TIMESTAMP, tick_id BIGINT, price DOUBLE, day_high DOUBLE, day_low DOUBLE, change_from_open DOUBLE"
_SNAPSHOT_SCHEMA = f"ticker STRING, {_LATEST_TICK_SCHEMA}, tick_count BIGINT"


class LatestPrices:
    """Upserts each micro-batch by symbol, keeping the latest tick by event time regardless of arrival order.

    Batch n is always merged into the snapshot from batch n - 1, so a replayed batch is not counted twice.
    """

    def __init__(self, lake: Lake):
        self.table = SnapshotTable(
            lake.spark, lake.path("latest_prices"), _SNAPSHOT_SCHEMA
        )
        self._checkpoint = lake.checkpoint("latest_prices")

    def start(self, ticks_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        return for_each_batch(ticks_df, self.upsert, self._checkpoint, interval)

    def upsert(self, ticks_df: DataFrame, batch_no: int) -> None:
        existing_df = self.table.read(batch_no - 1)
        updates_df = clean_ticks(ticks_df).selectExpr(
            "*", "price - day_open AS change_from_open", "1L AS tick_count"
        )
        merged_df = (
            updates_df.select(existing_df.columns)
            .unionByName(existing_df)
            .groupBy("ticker")
            .agg(
                F.max(F.struct(*column_names(_LATEST_TICK_SCHEMA))).alias("newest"),
                F.sum("tick_count").alias("tick_count"),
            )
        )
        self.table.write(merged_df.select("ticker", "newest.*", "tick_count"), batch_no)
        self.table.discard_superseded(batch_no - 1)

    def read(self) -> DataFrame:
        return self.table.read().drop("tick_id")
