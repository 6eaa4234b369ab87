"""Analysis of late and out-of-order ticks and their effect on streaming data loss and latency."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import BAR_SECONDS, WATERMARK_SECONDS
from tickloom.functions.clock import (
    micros_between,
    period_start,
    plus_seconds,
    utc_date,
)
from tickloom.functions.columns import explode_structs, struct_of
from tickloom.operators.messages import timed_ticks, with_text
from tickloom.primitives.joins import broadcast_if_small
from tickloom.primitives.sequences import Sequences
from tickloom.schemas import MESSAGE_ID_COLUMNS, PARTITION_COLUMNS
from tickloom.workspace import materialize

CANDIDATE_DELAYS = (0, 30, 120, 300, 900, 3600)

_ARRIVAL_ORDER = ["broker_time", *MESSAGE_ID_COLUMNS]


def lateness_profile(
    messages: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count dropped ticks and affected bars per watermark delay, assuming the watermark advances after every message.

    A tick is dropped if it arrives after the tick that closed its window. The closing ticks form a lookup
    table with one row per minute, which avoids sorting the ticks themselves.
    """
    delays = sorted(set(delays))
    ticks = materialize(
        timed_ticks(messages).select(*_ARRIVAL_ORDER, "ticker", "event_time")
    )
    closing_ticks = broadcast_if_small(
        materialize(_find_window_closing_ticks(ticks, delays))
    )
    windowed_ticks = ticks.withColumn(
        "window_start", period_start("event_time", BAR_SECONDS)
    )
    return _count_dropped_ticks(
        windowed_ticks.join(closing_ticks, "window_start"), delays
    )


def window_close_delays(
    messages: DataFrame, delay_seconds: int = WATERMARK_SECONDS
) -> DataFrame:
    """Compute the earliest time each minute's bars could be emitted, and the latency from the window end.

    Only a later tick advances the watermark, so a trading session's last windows stay open until the next session.
    """
    closed_at = F.get("closers", 0).broker_time
    return _find_window_closing_ticks(timed_ticks(messages), [delay_seconds]).select(
        "window_start",
        "tick_count",
        closed_at.alias("closed_at"),
        micros_between(plus_seconds("window_start", BAR_SECONDS), closed_at).alias(
            "wait_micros"
        ),
    )


def _find_window_closing_ticks(ticks: DataFrame, delays: Sequence[int]) -> DataFrame:
    """Return each window's ``tick_count`` and ``closers``: the tick that closes it for each delay, or null.

    The closing tick is the first to arrive with an event time at or after the deadline (window end plus delay).
    Event time is bucketed so that every deadline is the start of a bucket. A running minimum of arrival order
    over the buckets, newest first, then resolves all deadlines in one pass.
    """
    bucket_start = period_start("event_time", math.gcd(BAR_SECONDS, *delays)).alias(
        "at"
    )
    buckets = materialize(
        ticks.groupBy(bucket_start).agg(
            F.count("*").alias("ticks"),
            F.min(F.struct(*_ARRIVAL_ORDER)).alias("closer"),
        )
    )
    deadlines = explode_structs(
        *[
            struct_of(
                delay=F.lit(delay), at=plus_seconds("window_start", BAR_SECONDS + delay)
            )
            for delay in delays
        ]
    )
    timeline = (
        buckets.groupBy(period_start("at", BAR_SECONDS).alias("window_start"))
        .agg(F.sum("ticks").alias("tick_count"))
        .select("*", deadlines)
        .unionByName(buckets, allowMissingColumns=True)
        .withColumn("countdown", -F.unix_seconds("at"))
    )
    resolved = (
        Sequences.by_number(timeline, [], ["countdown", "delay"])
        .running(closer=(F.min, "closer"))
        .table()
    )
    closing_ticks = F.array(
        *[F.min(F.when(F.col("delay") == delay, F.col("closer"))) for delay in delays]
    )
    return (
        resolved.where("delay IS NOT NULL")
        .groupBy("window_start", "tick_count")
        .agg(closing_ticks.alias("closers"))
    )


def _count_dropped_ticks(ticks: DataFrame, delays: Sequence[int]) -> DataFrame:
    """Count ticks that arrived after their window closed. ``closers`` must be ordered by ascending delay."""
    is_dropped = [
        F.get("closers", index) < F.struct(*_ARRIVAL_ORDER)
        for index in range(len(delays))
    ]
    # Ticks that are on time for every delay collapse into one group per date, so only late bars are shuffled.
    late_bar_key = [
        F.when(is_dropped[0], F.col(name)) for name in ("ticker", "window_start")
    ]
    bars = ticks.groupBy(
        utc_date("broker_time").alias("broker_date"), *late_bar_key
    ).agg(
        F.count("*").alias("ticks"),
        F.array(*map(F.count_if, is_dropped)).alias("losses"),
    )
    per_delay = explode_structs(
        *[
            struct_of(delay_seconds=F.lit(delay), lost=F.get("losses", index))
            for index, delay in enumerate(delays)
        ]
    )
    return (
        bars.select("broker_date", "ticks", per_delay)
        .groupBy("broker_date", "delay_seconds")
        .agg(
            F.sum("ticks").alias("tick_count"),
            F.sum("lost").alias("lost_ticks"),
            F.count_if(F.col("lost") > 0).alias("bars_affected"),
        )
    )


def audit_key_order(messages: DataFrame) -> DataFrame:
    """Count out-of-order ticks and ticks whose symbol differs from the message key, per partition and key.

    Keying by symbol should let a consumer rely on offset order for each key. This reports where that fails.
    """
    keys = [*PARTITION_COLUMNS, "ticker_key"]
    is_miskeyed = (~F.equal_null("ticker", "ticker_key")).alias("is_miskeyed")
    ticks = materialize(
        with_text(timed_ticks(messages)).select(
            *keys, "offset_no", "event_time", is_miskeyed
        )
    )
    with_max_event_time = (
        Sequences.by_number(ticks, keys, ["offset_no"])
        .running(newest=(F.max, "event_time"))
        .table()
    )
    lateness_micros = micros_between("event_time", "newest")
    return with_max_event_time.groupBy(*keys).agg(
        F.count("*").alias("tick_count"),
        F.count_if(lateness_micros > 0).alias("overtaken_ticks"),
        F.max(lateness_micros).alias("max_behind_micros"),
        F.count_if("is_miskeyed").alias("miskeyed_ticks"),
    )
