"""Analytics and serving tables built from the tick history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.defaults import MINUTE, WATERMARK_SECONDS
from tickloom.jobs.daily_mart import DailyMart
from tickloom.jobs.limits import limits_table, recalibrate_limits
from tickloom.operators import candles, correlation, gold, messages, trends, volume
from tickloom.plans.common import (
    RELOAD_AT,
    load_history_bars,
    load_history_ticks,
    create_landing_folder,
    create_output_lake,
)
from tickloom.sources.deliveries import land_batches_by_cutoff
from tickloom.sources.tables import read_table, stream_files, stream_table
from tickloom.streaming.latest_prices import LatestPrices
from tickloom.streaming.runner import drain_to_layer


def watchlist_ticks(
    spark: SparkSession, data_dir: str, list_name: str = "core"
) -> DataFrame:
    """Return the stored ticks for the symbols on a watchlist."""
    watchlist = read_table(spark, data_dir, "watchlists").where(
        F.col("list_name") == list_name
    )
    return messages.filter_symbols(
        read_table(spark, data_dir, "tick_history"), watchlist
    ).drop("feed", "received_at")


def ohlc_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build OHLC candles at four resolutions for zoomable charts."""
    return candles.build_candles(load_history_bars(spark, data_dir))


def daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily volume-weighted average price (VWAP) from its one-minute bars."""
    return candles.daily_vwap(load_history_bars(spark, data_dir))


def hourly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly volatility of each symbol's bar prices and flag volatile hours."""
    return candles.hourly_volatility(load_history_bars(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five gainers, losers and most traded symbols."""
    return candles.top_movers(load_history_ticks(spark, data_dir))


def bar_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's bar-to-bar price change and five-bar moving average."""
    return trends.price_trend(load_history_bars(spark, data_dir))


def trend_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes in which a symbol's short and long moving averages cross."""
    return trends.find_crossovers(load_history_bars(spark, data_dir))


def smoothed_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages over each symbol's full history."""
    return trends.exponential_moving_averages(load_history_bars(spark, data_dir))


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's typical volume by time of day, to distinguish anomalies from intraday seasonality."""
    return volume.intraday_profile(load_history_ticks(spark, data_dir))


def rolling_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with anomalous volume relative to the symbol's rolling baseline, without a manual limit."""
    return volume.find_rolling_anomalies(load_history_bars(spark, data_dir))


def clipped_volume_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's sigma-clipped volume limit alongside its manually configured limit."""
    limits = volume.sigma_clipped_limits(load_history_bars(spark, data_dir))
    with_thresholds = gold.with_volume_threshold(
        limits, read_table(spark, data_dir, "volume_thresholds")
    )
    return with_thresholds.withColumnRenamed("volume_threshold", "current_limit")


def approx_volume_limits(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Store a copy of the limits and recalibrate it to flag about 1% of each symbol's bars."""
    table = limits_table(
        create_output_lake(spark, output_root),
        read_table(spark, data_dir, "volume_thresholds"),
    )
    recalibrate_limits(table, load_history_bars(spark, data_dir))
    return table.read()


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all symbol pairs whose one-minute returns have a strong positive or negative correlation."""
    return correlation.compute_return_correlations(load_history_bars(spark, data_dir))


def comoving_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-moving symbols so that related alerts can be treated as one event."""
    return correlation.find_comoving_groups(
        load_history_ticks(spark, data_dir), return_correlations(spark, data_dir)
    )


def daily_symbol_mart(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    reload_at: datetime = RELOAD_AT,
) -> DataFrame:
    """Build a daily per-symbol mart in two incremental loads, where the second restates the affected days."""
    lake = create_output_lake(spark, output_root)
    landing_dir = create_landing_folder(lake)
    mart = DailyMart(lake, read_table(spark, data_dir, "volume_thresholds"))
    for _ in land_batches_by_cutoff(
        read_table(spark, data_dir, "tick_history"),
        "received_at",
        reload_at,
        landing_dir,
    ):
        mart.start(
            stream_files(spark, landing_dir, schemas.TICK_HISTORY_SCHEMA)
        ).awaitTermination()
    return mart.read()


def latest_price_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    restart_at: datetime = RELOAD_AT,
) -> DataFrame:
    """Upsert each symbol's latest price into a dashboard table across a stream restart."""
    lake = create_output_lake(spark, output_root)
    landing_dir = create_landing_folder(lake)
    latest_prices = LatestPrices(lake)
    for _ in land_batches_by_cutoff(
        read_table(spark, data_dir, "tick_history"),
        "received_at",
        restart_at,
        landing_dir,
    ):
        latest_prices.start(
            stream_files(spark, landing_dir, schemas.TICK_HISTORY_SCHEMA)
        ).awaitTermination()
    return latest_prices.read()


def sliding_vwap_stream(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Stream each symbol's VWAP over a five-minute window that slides every minute."""
    ticks = candles.clean_ticks(stream_table(spark, data_dir, "tick_history"))
    windows = candles.sliding_vwap(ticks, 5 * MINUTE, MINUTE, WATERMARK_SECONDS)
    return drain_to_layer(
        create_output_lake(spark, output_root), "sliding_vwap", windows
    )
