"""Moving averages over each symbol's minute bars. Overnight gaps and missing minutes are skipped, not filled."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import minutes_between
from tickloom.functions.columns import alias_columns
from tickloom.functions.prices import price_micros
from tickloom.operators.candles import bars_by_symbol
from tickloom.primitives.cuts import SEGMENT_COLUMN
from tickloom.workspace import materialize

SMOOTHING_SPANS = {"fast_avg": 12, "slow_avg": 26}

# Exponent limits for doubles: scaling a price by e^600 does not overflow, and e^-746 underflows to zero.
_MAX_SAFE_EXPONENT = 600
_UNDERFLOW_EXPONENT = 746


def price_trend(bars: DataFrame, window_size: int = 5) -> DataFrame:
    """Compute the price change from each symbol's previous bar and the moving average over ``window_size`` bars."""
    by_symbol = bars_by_symbol(bars, "avg_cents").borrow(before=max(window_size - 1, 1))
    window = by_symbol.window
    cents = F.col("avg_cents")
    trend = by_symbol.extend(
        avg_price=cents / 100,
        price_change=(cents - F.lag(cents).over(window)) / 100,
        minutes_since=minutes_between(
            F.lag("window_start").over(window), "window_start"
        ),
        moving_avg=F.avg(cents).over(window.rowsBetween(1 - window_size, 0)) / 100,
    )
    return trend.table().drop("avg_cents")


def find_crossovers(
    bars: DataFrame, short_period: int = 5, long_period: int = 20
) -> DataFrame:
    """Find the bars where the short moving average of the close price crosses the long one.

    The averages are compared exactly, because floating-point error would cause spurious crossovers on a flat price.
    """
    closes = bars.withColumn(
        "close_micros", price_micros("close_price").cast("decimal(18, 0)")
    )
    by_symbol = bars_by_symbol(closes, "close_micros").borrow(before=long_period - 1)
    window = by_symbol.window
    rolling_sums = by_symbol.extend(
        short_sum=F.sum("close_micros").over(window.rowsBetween(1 - short_period, 0)),
        long_sum=F.sum("close_micros").over(window.rowsBetween(1 - long_period, 0)),
        is_warm=F.isnotnull(F.lag("window_start", long_period - 1).over(window)),
    )
    scaled_diff = F.col("short_sum") * long_period - F.col("long_sum") * short_period
    with_side = rolling_sums.extend(side=F.sign(scaled_diff)).where(
        "is_warm AND side != 0"
    )
    return with_side.compare(
        "side", keep=F.col("side") != F.col("last_side"), last_side=-1
    ).select(
        "ticker",
        "window_start",
        F.when(F.col("side") > 0, "up").otherwise("down").alias("direction"),
        (F.col("close_micros") / 1e6).alias("close_price"),
        (F.col("short_sum") / (short_period * 1e6)).alias("short_avg"),
        (F.col("long_sum") / (long_period * 1e6)).alias("long_avg"),
    )


def exponential_moving_averages(
    bars: DataFrame, spans: Mapping[str, int] = SMOOTHING_SPANS
) -> DataFrame:
    """Compute exponential moving averages (EMAs) of the close price, one column per span, seeded with the first close.

    With ``decay = 1 - 2 / (span + 1)``, the EMA at step n of a segment is ``decay^n`` times the
    segment's initial EMA, plus ``decay^n`` times a running sum of ``(1 - decay) * close / decay^step``.
    This closed form avoids iterating the recurrence. Segment length is capped so the powers fit in a double.
    """
    if min(spans.values()) < 2:
        raise ValueError("A smoothing span must cover at least two bars.")
    decays = {name: 1 - 2 / (span + 1) for name, span in spans.items()}
    max_segment_length = int(_MAX_SAFE_EXPONENT / -math.log(min(decays.values())))
    close = F.col("close_price")
    weights = {name: F.pow(decay, "step") for name, decay in decays.items()}

    by_symbol = bars_by_symbol(bars, "close_price", max_steps=max_segment_length)
    running_window = by_symbol.window.rowsBetween(Window.unboundedPreceding, 0)
    partial_columns = {
        name: weights[name]
        * F.sum((1 - decay) * close / weights[name]).over(running_window)
        for name, decay in decays.items()
    }
    partial_emas = materialize(
        by_symbol.extend(step=F.row_number().over(by_symbol.window))
        .extend(**partial_columns)
        .rows
    )

    is_first = F.col("bars_before") + F.col("step") == 1
    averages = {
        name: F.when(is_first, close).otherwise(
            F.col(name) + weights[name] * F.col(f"{name}_carried")
        )
        for name in decays
    }
    initial_emas = _segment_initial_averages(partial_emas, decays, max_segment_length)
    return partial_emas.join(initial_emas, ["ticker", SEGMENT_COLUMN]).select(
        "ticker", "window_start", close, *alias_columns(averages)
    )


def _segment_initial_averages(
    partial_emas: DataFrame, decays: Mapping[str, float], max_segment_length: int
) -> DataFrame:
    """Compute each segment's initial EMAs by folding over one summary row per preceding segment.

    The lookback ends where the decay weight underflows to zero in double precision.
    """
    segments = partial_emas.groupBy("ticker", SEGMENT_COLUMN).agg(
        F.max("step").alias("bars"),
        F.min_by("close_price", "step").alias("first_close"),
        *[F.max_by(name, "step").alias(name) for name in decays],
    )
    by_symbol = Window.partitionBy("ticker")
    with_offsets = segments.withColumn(
        "bars_before",
        F.sum("bars").over(by_symbol.orderBy(SEGMENT_COLUMN)) - F.col("bars"),
    )
    lookback_bars = max_segment_length + math.ceil(
        _UNDERFLOW_EXPONENT / -math.log(max(decays.values()))
    )
    lookback_window = by_symbol.orderBy("bars_before").rangeBetween(-lookback_bars, -1)
    with_preceding = with_offsets.withColumn(
        "earlier",
        F.collect_list(F.struct("bars", "first_close", *decays)).over(lookback_window),
    )

    def compute_initial_ema(name: str) -> Column:
        seed = F.coalesce(F.get("earlier", 0).first_close, "first_close")
        ema = F.aggregate(
            "earlier",
            seed,
            lambda acc, segment: acc * F.pow(decays[name], segment.bars)
            + segment[name],
        )
        return ema.alias(f"{name}_carried")

    return with_preceding.select(
        "ticker", SEGMENT_COLUMN, "bars_before", *map(compute_initial_ema, decays)
    )
