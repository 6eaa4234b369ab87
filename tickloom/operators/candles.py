"""Minute, hourly and daily aggregates of cleaned tick history: candles, average prices, volatility and rankings.

Ticks are pre-aggregated before any shuffle, so later stages process at most one row per symbol and minute,
regardless of the tick count.
"""

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.defaults import DAY, HOUR, MINUTE
from tickloom.functions.clock import (
    MICROS,
    minutes_between,
    period_number,
    period_start,
    utc_date,
)
from tickloom.functions.columns import explode_structs, struct_of
from tickloom.functions.prices import avg_cents, price_micros
from tickloom.primitives.sequences import Sequences

TICK_ORDER = ["event_time", "tick_id"]
CANDLE_MINUTES = (1, 5, 60, 1440)


def clean_ticks(history: DataFrame) -> DataFrame:
    """Keep ticks with a symbol, an event time and a plausible price. Replace null and negative volumes with 0."""
    valid_ticks = history.where(
        "ticker IS NOT NULL AND event_time IS NOT NULL AND price > 0 AND price < 1e12"
    )
    return valid_ticks.withColumn("volume", F.greatest("volume", F.lit(0)))


def _intraday_sort_key() -> Column:
    """Encode ``TICK_ORDER`` within a UTC day as one number. Unlike a struct, this avoids a sort-based aggregation."""
    micros = F.pmod(F.unix_micros("event_time"), F.lit(DAY * MICROS)).cast(
        "decimal(11, 0)"
    )
    return micros * F.lit(Decimal(10**20)) + F.col("tick_id")


def _boundary_tick(agg_func: Callable[[str, str], Column]) -> Column:
    return struct_of(
        **{name: agg_func(name, "place") for name in (*TICK_ORDER, "price")}
    )


def build_minute_bars(ticks: DataFrame) -> DataFrame:
    """Aggregate cleaned ticks to one bar per symbol and minute. Spark prunes aggregates that are unused downstream."""
    return (
        ticks.withColumns(
            {"micros": price_micros("price"), "place": _intraday_sort_key()}
        )
        .groupBy("ticker", period_start("event_time", MINUTE).alias("window_start"))
        .agg(
            _boundary_tick(F.min_by).alias("opening"),
            _boundary_tick(F.max_by).alias("closing"),
            F.min_by("price", "place").alias("open_price"),
            F.max_by("price", "place").alias("close_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            avg_cents("micros").alias("avg_cents"),
            F.sum("volume").alias("total_volume"),
            F.count("*").alias("tick_count"),
        )
    )


def bars_by_symbol(
    bars: DataFrame, *columns: str, max_steps: int | None = None
) -> Sequences:
    """Return the given bar columns as one time-ordered sequence per symbol."""
    projected = bars.select("ticker", "window_start", *columns)
    return Sequences.by_time(
        projected, ["ticker"], ["window_start"], max_steps=max_steps
    )


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``log_return`` relative to the previous minute's close; null if that minute has no bar."""
    by_symbol = Sequences.by_time(bars, ["ticker"], ["window_start"], look_back=MINUTE)
    window = by_symbol.window
    is_previous_adjacent = (
        minutes_between(F.lag("window_start").over(window), "window_start") == 1
    )
    log_return = F.ln(F.col("close_price") / F.lag("close_price").over(window))
    return by_symbol.extend(log_return=F.when(is_previous_adjacent, log_return)).table()


def build_candles(bars: DataFrame, widths: Sequence[int] = CANDLE_MINUTES) -> DataFrame:
    """Roll up minute bars into OHLCV candles for each window width, given in minutes."""
    windows = [
        struct_of(
            width_minutes=F.lit(width),
            window_start=period_start("minute", width * MINUTE),
        )
        for width in widths
    ]
    exploded = bars.withColumnRenamed("window_start", "minute").select(
        "*", explode_structs(*windows)
    )
    return exploded.groupBy("width_minutes", "ticker", "window_start").agg(
        F.min_by("open_price", "minute").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "minute").alias("close_price"),
        F.sum("total_volume").alias("total_volume"),
        F.sum("tick_count").alias("tick_count"),
    )


def daily_vwap(bars: DataFrame) -> DataFrame:
    """Compute the volume-weighted average bar price (VWAP) per symbol and day; null on a day without volume."""
    volume = F.sum("total_volume")
    vwap_cents = (
        F.sum(F.col("avg_cents").cast("double") * F.col("total_volume")) / volume
    )
    # Clamp so that floating-point error cannot push the VWAP outside the input price range.
    clamped_cents = F.least(
        F.greatest(vwap_cents, F.min("avg_cents")), F.max("avg_cents")
    )
    return bars.groupBy("ticker", utc_date("window_start").alias("trade_date")).agg(
        F.count("*").alias("bar_count"),
        volume.alias("total_volume"),
        F.when(volume > 0, clamped_cents / 100).alias("vwap"),
    )


def sliding_vwap(
    ticks: DataFrame, width_seconds: int, slide_seconds: int, delay_seconds: int
) -> DataFrame:
    """Compute each symbol's VWAP over sliding windows of batch or streaming ticks."""
    windows = (
        ticks.withWatermark("event_time", f"{delay_seconds} seconds")
        .groupBy(
            F.window(
                "event_time", f"{width_seconds} seconds", f"{slide_seconds} seconds"
            ),
            "ticker",
        )
        .agg(
            F.count("*").alias("tick_count"),
            F.sum("volume").alias("total_volume"),
            F.try_divide(
                F.sum(F.col("price") * F.col("volume")), F.sum("volume")
            ).alias("vwap"),
        )
    )
    return windows.selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "ticker",
        "tick_count",
        "total_volume",
        "vwap",
    )


def hourly_volatility(bars: DataFrame, threshold: float = 0.002) -> DataFrame:
    """Compute hourly bar price statistics per symbol, flagging a stddev above ``threshold`` times the mean."""
    price_range = F.max("avg_cents") - F.min("avg_cents")
    # Merging partial aggregates can yield a nonzero stddev from rounding error even when all prices are equal.
    stddev = F.stddev_samp("avg_cents") * F.sign(price_range)
    hourly_stats = bars.groupBy(
        "ticker", period_start("window_start", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("bar_count"),
        (F.avg("avg_cents") / 100).alias("mean_price"),
        (price_range / 100).alias("price_range"),
        (stddev / 100).alias("price_stddev"),
    )
    return hourly_stats.withColumn(
        "is_volatile", F.col("price_stddev") > threshold * F.col("mean_price")
    )


def top_movers(ticks: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank each day's top gainers, losers and most traded symbols, among those with ticks in at least two minutes."""
    minute_no = period_number("event_time", MINUTE)
    keyed_ticks = ticks.withColumn("place", _intraday_sort_key())
    daily_stats = keyed_ticks.groupBy(
        utc_date("event_time").alias("trade_date"), "ticker"
    ).agg(
        (F.max_by("price", "place") / F.min_by("price", "place")).alias("price_ratio"),
        F.sum("volume").alias("total_volume"),
        (F.min(minute_no) < F.max(minute_no)).alias("competes"),
    )
    leaderboards = explode_structs(
        struct_of(
            board=F.lit("gainers"),
            by_price=F.negative("price_ratio"),
            by_volume=F.lit(0),
        ),
        struct_of(board=F.lit("losers"), by_price="price_ratio", by_volume=F.lit(0)),
        struct_of(
            board=F.lit("most_traded"),
            by_price=F.lit(0.0),
            by_volume=F.negative("total_volume"),
        ),
    )
    rank_window = Window.partitionBy("trade_date", "board").orderBy(
        "by_price", "by_volume", "ticker"
    )
    return (
        daily_stats.where("competes")
        .select("*", leaderboards)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("trade_date", "board", "place", "ticker", "price_ratio", "total_volume")
    )
