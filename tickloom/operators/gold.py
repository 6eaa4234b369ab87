"""Gold bars: price and volume per symbol and minute, flagged when the volume exceeds a threshold.

Bar aggregation does not validate its input. The pipeline passes unvalidated ticks by default, so ticks rejected
by the silver layer are still included. A bar's min and max prices come from the ticks' session low and high.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.defaults import BAR_SECONDS, VOLUME_LIMIT, WATERMARK_SECONDS
from tickloom.functions.clock import period_start, plus_seconds
from tickloom.functions.columns import alias_columns, is_true, struct_of
from tickloom.functions.prices import avg_cents, price_micros
from tickloom.operators.messages import has_valid_price, first_n_rows
from tickloom.primitives.sequences import Sequences

GOLD_COLUMNS = schemas.column_names(schemas.GOLD_SCHEMA)

Thresholds = DataFrame | Mapping[str, int]


def range_and_volume_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions for a bar's min price, max price and total volume."""
    return {
        "min_price": F.min("day_low"),
        "max_price": F.max("day_high"),
        "total_volume": F.sum("volume"),
    }


def group_by_bar(ticks: DataFrame, width_seconds: int = BAR_SECONDS) -> GroupedData:
    """Group batch ticks by ``window_start`` and symbol, adding the exact price as ``micros``."""
    return _with_micros(ticks).groupBy(
        period_start("event_time", width_seconds).alias("window_start"), "ticker"
    )


def _with_micros(ticks: DataFrame) -> DataFrame:
    return ticks.where("event_time IS NOT NULL").withColumn(
        "micros", price_micros("price")
    )


def build_price_bars(
    ticks: DataFrame,
    width_seconds: int = BAR_SECONDS,
    delay_seconds: int = WATERMARK_SECONDS,
    exact_mean: bool = True,
    more_measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate ticks into one bar per symbol and non-empty window.

    On a stream, a bar is finalized once the latest event time across all symbols is ``delay_seconds`` past its end,
    and ticks that arrive after that are dropped. ``exact_mean=False`` uses a rounded floating-point mean.
    """
    avg_price = avg_cents("micros") / 100 if exact_mean else F.round(F.avg("price"), 2)
    measures = {
        "avg_price": avg_price,
        **range_and_volume_aggregates(),
        **(more_measures or {}),
    }
    if ticks.isStreaming:
        watermarked = _with_micros(ticks).withWatermark(
            "event_time", f"{delay_seconds} seconds"
        )
        grouped = watermarked.groupBy(
            F.window("event_time", f"{width_seconds} seconds"), "ticker"
        )
        bounds = {"window_start": "window.start", "window_end": "window.end"}
    else:
        grouped = group_by_bar(ticks, width_seconds)
        bounds = {
            "window_start": "window_start",
            "window_end": plus_seconds("window_start", width_seconds),
        }
    return grouped.agg(*alias_columns(measures)).select(
        *alias_columns(bounds), "ticker", *measures
    )


def with_volume_threshold(
    df: DataFrame, thresholds: Thresholds, default: int = VOLUME_LIMIT
) -> DataFrame:
    """Add each symbol's ``volume_threshold`` from a mapping or from a table with one row per symbol.

    Spark broadcasts the table only if its files are under ``spark.sql.autoBroadcastJoinThreshold``.
    """
    if isinstance(thresholds, DataFrame):
        df = df.join(thresholds.select("ticker", "volume_threshold"), "ticker", "left")
        symbol_threshold = F.col("volume_threshold")
    else:
        threshold_map = F.map_from_arrays(
            F.lit(list(thresholds)), F.lit(list(thresholds.values()))
        )
        symbol_threshold = F.try_element_at(
            threshold_map.cast("map<string, bigint>"), "ticker"
        )
    return df.withColumn(
        "volume_threshold", F.coalesce(symbol_threshold, F.lit(default))
    )


def anomaly_columns(is_anomaly: Column) -> dict[str, Column]:
    """Return the anomaly flag and a reason column holding the total volume of flagged bars."""
    return {
        "is_anomaly": is_anomaly,
        "anomaly_reason": F.when(is_anomaly, F.col("total_volume").cast("string")),
    }


def flag_anomalies(
    bars: DataFrame, thresholds: Thresholds, default: int = VOLUME_LIMIT
) -> DataFrame:
    """Add ``is_anomaly`` (volume strictly above the threshold; null if volume is null) and ``anomaly_reason``."""
    flags = anomaly_columns(F.col("total_volume") > F.col("volume_threshold"))
    return with_volume_threshold(bars, thresholds, default).select(
        *bars.columns, *alias_columns(flags)
    )


def build_gold_bars(
    ticks: DataFrame, thresholds: Thresholds, delay_seconds: int = WATERMARK_SECONDS
) -> DataFrame:
    """Build one-minute bars with anomaly flags, matching the gold table schema."""
    return flag_anomalies(
        build_price_bars(ticks, delay_seconds=delay_seconds), thresholds
    )


def earliest_bars(bars: DataFrame, count: int = 20) -> DataFrame:
    """Return the earliest ``count`` bars with row numbers, breaking ties by symbol."""
    return first_n_rows(bars, ["window_start", "ticker"], count, "bar_no")


def validation_drift(ticks: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Compare raw and validated measures for bars that contain rejected ticks, using a single aggregation."""
    is_valid = is_true(has_valid_price())
    measures = {
        "rejected_ticks": F.count_if(~is_valid),
        "raw_avg_price": avg_cents("micros") / 100,
        "valid_avg_price": avg_cents(F.when(is_valid, F.col("micros"))) / 100,
        "raw_min_price": F.min("day_low"),
        "valid_min_price": F.min(F.when(is_valid, F.col("day_low"))),
        "raw_volume": F.sum("volume"),
        "valid_volume": F.sum(F.when(is_valid, F.col("volume"))),
    }
    bars = group_by_bar(ticks).agg(*alias_columns(measures)).where("rejected_ticks > 0")
    raw_anomaly = F.col("raw_volume") > F.col("volume_threshold")
    valid_anomaly = F.col("valid_volume") > F.col("volume_threshold")
    return with_volume_threshold(bars, thresholds).select(
        "window_start",
        "ticker",
        *measures,
        raw_anomaly.alias("raw_anomaly"),
        valid_anomaly.alias("valid_anomaly"),
        (is_true(raw_anomaly) != is_true(valid_anomaly)).alias("flag_changed"),
    )


def find_anomaly_episodes(
    bars: DataFrame, width_seconds: int = BAR_SECONDS
) -> DataFrame:
    """Find each symbol's runs of anomalous bars in adjacent windows, with the bar prices just before and after."""
    by_symbol = Sequences.by_time(
        bars.where("ticker IS NOT NULL"),
        ["ticker"],
        ["window_start"],
        width_seconds,
        look_back=width_seconds,
        look_ahead=width_seconds,
    )
    window = by_symbol.window
    is_previous_adjacent = F.lag("window_end").over(window) == F.col("window_start")
    is_next_adjacent = F.lead("window_start").over(window) == F.col("window_end")
    with_adjacent_prices = by_symbol.extend(
        price_before=F.when(is_previous_adjacent, F.lag("avg_price").over(window)),
        price_after=F.when(is_next_adjacent, F.lead("avg_price").over(window)),
    )
    episodes = with_adjacent_prices.where("is_anomaly").runs(
        track=["window_start", "window_end", "price_before", "price_after"],
        continues=lambda before, after: after.window_start == before.window_end,
        volume=(F.sum, "total_volume"),
        peak=(
            F.min,
            struct_of(negated_volume=F.negative("total_volume"), start="window_start"),
        ),
    )
    return episodes.selectExpr(
        "ticker",
        "first_window_start AS episode_start",
        "last_window_end AS episode_end",
        "row_count AS bar_count",
        "volume AS total_volume",
        "peak.start AS peak_start",
        "-peak.negated_volume AS peak_volume",
        "first_price_before AS price_before",
        "last_price_after AS price_after",
    )
