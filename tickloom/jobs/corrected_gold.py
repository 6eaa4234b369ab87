"""A gold table that merges late-arriving messages with no watermark cutoff."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.defaults import BAR_SECONDS
from tickloom.functions.clock import is_before, plus_seconds, utc_date
from tickloom.functions.columns import alias_columns
from tickloom.functions.prices import mean_cents, price_sums
from tickloom.jobs.increments import merge_increment
from tickloom.operators import gold
from tickloom.operators.messages import timed_ticks
from tickloom.sources.layers import DATE_PARTITION_COLUMNS, Lake
from tickloom.sources.versioned import SnapshotTable
from tickloom.streaming.runner import for_each_batch

_PRICE_SUM_COLUMNS = ("price_upper", "price_lower", "price_count")
_STORED_SCHEMA = (
    f"{schemas.GOLD_SCHEMA}, price_upper BIGINT, price_lower BIGINT, price_count BIGINT, "
    "first_arrival TIMESTAMP, last_arrival TIMESTAMP, trade_date DATE"
)


class CorrectedGold:
    """Stores exact sums with each bar so late messages can be merged without reprocessing earlier ones."""

    def __init__(self, lake: Lake, thresholds: gold.Thresholds):
        self.table = SnapshotTable(
            lake.spark,
            lake.path("corrected_gold"),
            _STORED_SCHEMA,
            DATE_PARTITION_COLUMNS,
        )
        self._checkpoint = lake.checkpoint("corrected_gold")
        self._thresholds = thresholds

    def start(
        self, messages_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that merges new messages, resuming from the checkpoint."""
        return for_each_batch(messages_df, self.merge, self._checkpoint, interval)

    def merge(self, messages_df: DataFrame, batch_no: int) -> None:
        """Upsert the bars for one batch. Merging the same batch again is a no-op."""
        merge_increment(self.table, self._bars(messages_df), batch_no, self._upsert)

    def read(self) -> DataFrame:
        return self.table.read().select(gold.GOLD_COLUMNS)

    def changes_since(self, cutoff: datetime) -> DataFrame:
        """Return all bars with the ``merge_action`` caused by messages arriving at or after the cutoff."""
        merge_action = (
            F.when(is_before("last_arrival", cutoff), "kept")
            .when(is_before("first_arrival", cutoff), "updated")
            .otherwise("inserted")
        )
        return self.table.read().select(
            *gold.GOLD_COLUMNS, merge_action.alias("merge_action")
        )

    def _bars(self, messages_df: DataFrame) -> DataFrame:
        arrival_aggs = {
            "first_arrival": F.min("broker_time"),
            "last_arrival": F.max("broker_time"),
        }
        bar_aggs = {
            **price_sums("micros"),
            **gold.range_and_volume_aggregates(),
            **arrival_aggs,
        }
        return self._finish(
            gold.group_by_bar(timed_ticks(messages_df)).agg(*alias_columns(bar_aggs))
        )

    def _upsert(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        combined_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
            updates_df.withColumn("is_new", F.lit(True))
        )
        aggregated_df = combined_df.groupBy("window_start", "ticker").agg(
            *[
                F.sum(name).alias(name)
                for name in (*_PRICE_SUM_COLUMNS, "total_volume")
            ],
            *[F.min(name).alias(name) for name in ("min_price", "first_arrival")],
            *[F.max(name).alias(name) for name in ("max_price", "last_arrival")],
            F.max("is_new").alias("is_touched"),
            F.max("is_anomaly").alias("was_anomaly"),
        )
        # A bar without new ticks keeps its anomaly flag, even if the thresholds have changed.
        anomaly_flag = F.when(F.col("is_touched"), F.col("is_anomaly")).otherwise(
            F.col("was_anomaly")
        )
        return (
            self._finish(aggregated_df)
            .withColumns(gold.anomaly_columns(anomaly_flag))
            .select(existing_df.columns)
        )

    def _finish(self, aggregated_df: DataFrame) -> DataFrame:
        bars_df = aggregated_df.withColumns(
            {
                "window_end": plus_seconds("window_start", BAR_SECONDS),
                "avg_price": mean_cents(*map(F.col, _PRICE_SUM_COLUMNS)) / 100,
                "trade_date": utc_date("window_start"),
            }
        )
        return gold.flag_anomalies(bars_df, self._thresholds)
