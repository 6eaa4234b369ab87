"""Per-symbol volume statistics: intraday profiles, rolling anomaly detection and volume limits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import minute_of_day, utc_date
from tickloom.functions.columns import (
    explode_structs,
    coalesce_zero,
    int_divide,
    struct_of,
)
from tickloom.operators.candles import bars_by_symbol
from tickloom.primitives.chains import chain_lengths
from tickloom.primitives.joins import broadcast_if_small
from tickloom.primitives.sequences import Sequences
from tickloom.workspace import ScratchSpace, materialize

MIN_BARS_FOR_LIMIT = 30

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def _decimal_volume() -> Column:
    """Cast volume to decimal for summing moments, since squared volumes exceed double precision."""
    return F.col("total_volume").cast("decimal(18, 0)")


def _variance_numerator(count: Column, total: Column, sum_of_squares: Column) -> Column:
    """Return ``count * (count - 1)`` times the sample variance, without rounding."""
    return count * sum_of_squares - total * total


def _sample_stddev(count: Column, variance_numerator: Column) -> Column:
    return F.sqrt(F.try_divide(variance_numerator.cast("double"), count * (count - 1)))


def intraday_profile(ticks: DataFrame, slot_minutes: int = 15) -> DataFrame:
    """Compute each symbol's median volume, total volume and volume share per UTC time-of-day slot.

    Ticks are pre-aggregated, so the median processes one value per day and the share one row per slot,
    regardless of a symbol's tick count.
    """
    minute = minute_of_day("event_time")
    slot_minute = (minute - minute % slot_minutes).alias("slot_minute")
    slots = ticks.groupBy("ticker", slot_minute, utc_date("event_time")).agg(
        F.sum("volume").alias("volume")
    )
    profile = slots.groupBy("ticker", "slot_minute").agg(
        F.count("*").alias("day_count"),
        F.median("volume").alias("median_volume"),
        F.sum("volume").alias("total_volume"),
    )
    symbol_volume = F.sum("total_volume").over(Window.partitionBy("ticker"))
    return profile.withColumn(
        "volume_share", F.try_divide("total_volume", symbol_volume)
    )


def find_rolling_anomalies(
    bars: DataFrame, lookback: int = 30, min_bars: int = 10, sigmas: int = 3
) -> DataFrame:
    """Return bars whose volume is more than ``sigmas`` standard deviations above the mean of the symbol's prior bars."""
    count, total, variance_numerator, excess = map(
        F.col, ("baseline_bars", "total", "scatter", "excess")
    )
    bar_stats = _with_baseline_sums(bars, lookback).withColumns(
        {
            "excess": count * _decimal_volume() - total,
            "scatter": _variance_numerator(count, total, F.col("squares")),
        }
    )
    # Compare squared z-scores in integer arithmetic so rounding never flags a bar exactly at the threshold.
    is_anomaly = (
        (excess > 0)
        & (variance_numerator > 0)
        & (excess * excess * (count - 1) > sigmas**2 * count * variance_numerator)
    )
    stddev = _sample_stddev(count, variance_numerator)
    return bar_stats.where((count >= min_bars) & is_anomaly).select(
        "ticker",
        "window_start",
        "total_volume",
        "baseline_bars",
        (total.cast("double") / count).alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        (excess.cast("double") / count / stddev).alias("z_score"),
    )


def _with_baseline_sums(bars: DataFrame, lookback: int) -> DataFrame:
    """Add the count (``baseline_bars``), sum (``total``) and sum of squares (``squares``) of preceding bar volumes.

    Each rolling sum is the difference of two cumulative sums, so its cost does not grow with ``lookback``.
    """
    by_symbol = bars_by_symbol(bars, "total_volume").borrow(before=lookback)
    window = by_symbol.window
    volume = _decimal_volume()
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative = by_symbol.extend(
        baseline_bars=F.least(F.count(volume).over(preceding_window), F.lit(lookback)),
        total=F.sum(volume).over(preceding_window),
        squares=F.sum(volume * volume).over(preceding_window),
    )
    rolling_sums = {
        name: F.col(name) - coalesce_zero(F.lag(name, lookback).over(window))
        for name in ("total", "squares")
    }
    return cumulative.extend(**rolling_sums).table()


def percentile_limits(
    bars: DataFrame, quantile: float = 0.99, min_bars: int = MIN_BARS_FOR_LIMIT
) -> DataFrame:
    """Return each symbol's ``bar_count`` and approximate volume quantile (``new_limit``, null below ``min_bars``)."""
    limit = F.when(
        F.count("*") >= min_bars,
        F.percentile_approx("total_volume", quantile, _PERCENTILE_ACCURACY),
    )
    return bars.groupBy("ticker").agg(
        limit.alias("new_limit"), F.count("*").alias("bar_count")
    )


def merge_limits(thresholds: DataFrame, limits: DataFrame) -> DataFrame:
    """Return the thresholds table with the result of ``percentile_limits`` upserted by symbol."""
    action = (
        F.when(F.isnull("new_limit"), "kept")
        .when(F.isnull("volume_threshold"), "inserted")
        .otherwise("updated")
    )
    joined = thresholds.select("ticker", "volume_threshold").join(
        limits, "ticker", "full"
    )
    merged = joined.select(
        "ticker",
        F.coalesce("new_limit", "volume_threshold").alias("volume_threshold"),
        action.alias("merge_action"),
        coalesce_zero("bar_count").alias("bar_count"),
    )
    return merged.where("volume_threshold IS NOT NULL")


def sigma_clipped_limits(
    bars: DataFrame, sigmas: int = 3, min_bars: int = MIN_BARS_FOR_LIMIT
) -> DataFrame:
    """Compute each symbol's limit by iteratively clipping volumes above the mean plus ``sigmas`` standard deviations.

    Clipping only removes the largest volumes, so the remainder is always all volumes up to some cutoff v.
    One cumulative pass over the sorted volumes gives the limit for every v. Clipping converges at the largest
    v that is within its own limit. Each larger v points to the largest volume within its limit, and the
    iteration count is the length of that pointer chain, starting from the maximum volume.
    """
    volume = F.col("total_volume")
    with ScratchSpace() as scratch:
        candidate_limits = scratch.table(_cumulative_limits(bars, sigmas))
        converged = F.max(
            F.when(volume <= F.col("own_limit"), F.struct(volume, "own_limit", "kept"))
        )
        final_limits = candidate_limits.groupBy("ticker").agg(
            F.max("kept").alias("bar_count"),
            converged.own_limit.alias("clipped_limit"),
            (F.max("kept") - converged.kept).alias("clipped_bars"),
            converged.total_volume.alias("end_volume"),
            F.max(volume).alias("node"),
        )
        final_limits = scratch.table(final_limits.where(F.col("bar_count") >= min_bars))
        outliers = candidate_limits.join(
            broadcast_if_small(final_limits.select("ticker", "end_volume")), "ticker"
        )
        pointers = _link_outliers(
            scratch.table(outliers.where("total_volume > end_volume"))
        )
        with_hops = final_limits.join(
            chain_lengths(pointers, "ticker"), ["ticker", "node"], "left"
        )
        rounds = coalesce_zero("hops").alias("clip_rounds")
        return materialize(
            with_hops.select(
                "ticker", "bar_count", "clipped_limit", "clipped_bars", rounds
            )
        )


def _link_outliers(outliers: DataFrame) -> DataFrame:
    """Link each outlier (``node``) to the largest outlier within its limit (``next``), if there is one.

    Volumes and limits are sorted together, and a running maximum forward-fills the last volume onto each limit.
    """
    volume_entry = struct_of(place="total_volume", is_limit=F.lit(False))
    limit_entry = struct_of(place=F.floor("own_limit"), is_limit=F.lit(True))
    entries = outliers.select(
        "ticker",
        F.col("total_volume").alias("node"),
        explode_structs(volume_entry, limit_entry),
    )
    sorted_entries = Sequences.by_sample(
        entries, ["ticker"], ["place", "is_limit", "node"]
    )
    forward_filled = sorted_entries.running(
        next=(F.max, F.when(~F.col("is_limit"), F.col("node")))
    ).table()
    return forward_filled.where("is_limit").select("ticker", "node", "next")


def _cumulative_limits(bars: DataFrame, sigmas: int) -> DataFrame:
    """For each symbol and distinct volume, compute the count (``kept``) and limit (``own_limit``) of bars up to it."""
    volume_counts = materialize(
        bars.groupBy("ticker", "total_volume").agg(F.count("*").alias("copies"))
    )
    volume = _decimal_volume()
    frequency = F.col("copies")
    cumulative = Sequences.by_sample(
        volume_counts, ["ticker"], ["total_volume"]
    ).running(
        kept=(F.sum, frequency),
        total=(F.sum, frequency * volume),
        squares=(F.sum, frequency * volume * volume),
    )
    count, total = F.col("kept"), F.col("total")
    total_long = total.cast("long")
    mean = int_divide(total_long, count) + (total_long % count) / count
    stddev = coalesce_zero(
        _sample_stddev(count, _variance_numerator(count, total, F.col("squares")))
    )
    return cumulative.table().select(
        "ticker", "total_volume", "kept", (mean + sigmas * stddev).alias("own_limit")
    )
