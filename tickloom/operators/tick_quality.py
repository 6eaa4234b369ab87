"""Data quality checks on stored ticks, for issues that the positive-price rule does not catch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import HOUR, MINUTE
from tickloom.functions.clock import MICROS, micros_between, period_start, utc_date
from tickloom.functions.columns import bitset_bit_mask, is_true, bitset_word_index
from tickloom.operators.candles import TICK_ORDER, clean_ticks
from tickloom.primitives.sequences import Sequences


def quality_rules() -> dict[str, Column]:
    """Map each rule name to a predicate that is true on violation. A tick may violate several rules."""
    price = F.col("price")
    low = F.col("day_low")
    high = F.col("day_high")
    is_valid_price = is_true((price > 0) & (price < float("inf")))
    is_valid_range = is_true((low <= high) & ~F.isnan(high))
    return {
        "bad_price": ~is_valid_price,
        "bad_ticker": ~is_true(F.col("ticker").rlike(r"^[A-Z.]++\z")),
        "missing_time": F.isnull("event_time"),
        "future_time": micros_between("received_at", "event_time") > MICROS,
        "bad_volume": ~is_true(F.col("volume") >= 0),
        "bad_range": ~is_valid_range,
        "outside_range": is_valid_price & is_valid_range & ~price.between(low, high),
    }


def build_scorecard(history: DataFrame) -> DataFrame:
    """Count rows, duplicates and violations of each of the ``quality_rules`` per vendor and received date.

    Distinct IDs are counted exactly with a bitset of 64-bit words, so adjacent IDs are shuffled as a single row.
    """
    rules = quality_rules()
    bitset_words = history.groupBy(
        "feed",
        utc_date("received_at").alias("received_date"),
        bitset_word_index("tick_id"),
    ).agg(
        F.count("*").alias("row_count"),
        F.bit_or(bitset_bit_mask("tick_id")).alias("ids"),
        *[F.count_if(rule).alias(name) for name, rule in rules.items()],
    )
    return bitset_words.groupBy("feed", "received_date").agg(
        F.sum("row_count").alias("row_count"),
        F.sum(F.col("row_count") - F.bit_count("ids")).alias("repeated_rows"),
        *[F.sum(name).alias(name) for name in rules],
    )


def delay_quantiles(history: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute median and tail latency per vendor and received hour, with a rank error of at most ``1 / accuracy``."""
    delay = micros_between("event_time", "received_at")
    quantiles = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return (
        history.where("event_time IS NOT NULL")
        .groupBy("feed", period_start("received_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("tick_count"),
            quantiles[0].alias("p50_micros"),
            quantiles[1].alias("p95_micros"),
            quantiles[2].alias("p99_micros"),
            F.max(delay).alias("max_micros"),
        )
    )


def _deduplicated_tick_sequences(history: DataFrame, keys: list[str]) -> Sequences:
    """Return an ordered, deduplicated sequence of valid ticks for each key."""
    ticks = clean_ticks(history).select(*keys, *TICK_ORDER, "price")
    return Sequences.by_sample(ticks, keys, TICK_ORDER, source=history).distinct()


def find_price_spikes(
    history: DataFrame, radius: int = 5, min_ticks: int = 5, tolerance: float = 0.1
) -> DataFrame:
    """Find ticks whose relative deviation from the rolling median exceeds ``tolerance``.

    The window covers the tick itself and ``radius`` ticks on either side.
    """
    offsets = {
        f"near_{offset + radius}": offset
        for offset in range(-radius, radius + 1)
        if offset
    }
    price_columns = ["price", *offsets]
    # The median lies between the min and max, so windows with a narrow price range can skip the sort.
    has_wide_range = F.greatest(*price_columns) - F.least(
        *price_columns
    ) > tolerance * F.least(*price_columns)
    candidates = _deduplicated_tick_sequences(history, ["ticker"]).compare(
        "price", keep=has_wide_range, **offsets
    )

    with_sorted_prices = candidates.withColumn(
        "prices", F.sort_array(F.array_compact(F.array(*price_columns)))
    )
    size = F.size("prices")
    price = F.col("price")
    median = F.col("local_median")
    lower_middle = F.get("prices", F.shiftright(size - 1, 1))
    upper_middle = F.get("prices", F.shiftright(size, 1))
    return (
        with_sorted_prices.withColumn("local_median", (lower_middle + upper_middle) / 2)
        .where((size >= min_ticks) & (F.abs(price - median) > tolerance * median))
        .select(
            "tick_id",
            "ticker",
            "event_time",
            price,
            median,
            (price / median).alias("price_ratio"),
        )
    )


def find_stale_prices(
    history: DataFrame,
    min_ticks: int = 5,
    min_seconds: int = MINUTE,
    max_gap_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Find runs of consecutive ticks in which a vendor's price for a symbol did not change."""

    def continues_run(prev: Column, curr: Column) -> Column:
        gap = micros_between(prev.event_time, curr.event_time)
        return (curr.price == prev.price) & (gap <= max_gap_seconds * MICROS)

    duration = micros_between("first_event_time", "last_event_time")
    runs = _deduplicated_tick_sequences(history, ["ticker", "feed"]).runs(
        track=[*TICK_ORDER, "price"],
        continues=continues_run,
        keep=(F.col("row_count") >= min_ticks) & (duration >= min_seconds * MICROS),
    )
    return runs.selectExpr(
        "first_tick_id",
        "ticker",
        "feed",
        "first_price AS price",
        "first_event_time AS run_start",
        "last_event_time AS run_end",
        "row_count AS tick_count",
    )
