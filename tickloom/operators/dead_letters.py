"""Dead-letter topic analysis: failure summaries, outages, and the gaps in tick coverage they explain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.defaults import MINUTE, WATERMARK_SECONDS, ZERO_PRICE_ERROR
from tickloom.functions.clock import (
    TIME_SCALE_FACTOR,
    micros_between,
    minutes_between,
    parse_iso_timestamp,
    period_start,
    plus_seconds,
    to_scaled_time,
    utc_date,
)
from tickloom.functions.columns import prevent_inlining, decode_utf8
from tickloom.operators.messages import payload_text, with_payload
from tickloom.primitives.sequences import Sequences
from tickloom.schemas import MESSAGE_ID_COLUMNS


def decode_dead_letters(messages: DataFrame) -> DataFrame:
    """Parse each dead letter into a typed row. Malformed payloads produce nulls."""
    return with_payload(
        messages, f"STRUCT<{schemas.DEAD_LETTER_PAYLOAD_SCHEMA}>"
    ).select(
        *MESSAGE_ID_COLUMNS,
        "broker_time",
        decode_utf8("msg_key").alias("ticker_key"),
        payload_text("ticker").alias("ticker"),
        prevent_inlining(parse_iso_timestamp("payload.timestamp")).alias("failed_at"),
        payload_text("error").alias("error_type"),
        payload_text("error_message").alias("error_message"),
        "payload.retry_count",
        payload_text("source").alias("source_tag"),
        F.col("payload.last_known_price").alias("last_tick"),
        parse_iso_timestamp("payload.last_known_price.timestamp").alias("last_time"),
        utc_date("broker_time").alias("broker_date"),
    )


def valid_dead_letters(messages: DataFrame) -> DataFrame:
    """Decode dead letters and keep those with a symbol and a failure time."""
    return decode_dead_letters(messages).where(
        "ticker IS NOT NULL AND failed_at IS NOT NULL"
    )


def summarize_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Aggregate decoded dead letters by day, symbol and error type, with the maximum age of the last known price."""
    return dead_letters.groupBy("broker_date", "ticker", "error_type").agg(
        F.count("*").alias("letter_count"),
        F.sum("retry_count").alias("total_retries"),
        F.count_if(F.isnull("last_tick")).alias("without_last_tick"),
        F.max(micros_between("last_time", "failed_at")).alias("max_stale_micros"),
    )


def outage_sessions(
    dead_letters: DataFrame,
    gap_seconds: int = MINUTE,
    delay_seconds: int = WATERMARK_SECONDS,
) -> DataFrame:
    """Sessionize each symbol's dead letters into outages, separated by gaps longer than ``gap_seconds``."""
    return (
        dead_letters.withColumn("slow_time", to_scaled_time("failed_at"))
        .withWatermark("slow_time", f"{delay_seconds * TIME_SCALE_FACTOR} seconds")
        .groupBy(
            "ticker",
            F.session_window("slow_time", f"{gap_seconds * TIME_SCALE_FACTOR} seconds"),
        )
        .agg(
            F.min("failed_at").alias("first_failure"),
            F.max("failed_at").alias("last_failure"),
            F.count("*").alias("letter_count"),
            F.count_if(F.col("error_type") == ZERO_PRICE_ERROR).alias(
                "zero_price_count"
            ),
        )
        .drop("session_window")
    )


def match_recovery_ticks(events: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Match each dead letter to its symbol's next tick, if there is one within ``tolerance_seconds``.

    ``events`` is the union of dead letters and ticks, distinguished by ``is_tick``. A running minimum per
    symbol in descending time order finds the next tick without joining dead letters to ticks.
    """
    newest_first = Sequences.by_sample(
        events.withColumn("countdown", -F.unix_micros("event_time")),
        ["ticker"],
        ["countdown", "is_tick", "partition_no", "offset_no"],
    )
    with_next_tick = newest_first.running(
        next_tick=(F.min, F.when(F.col("is_tick"), F.struct("event_time", "price")))
    )
    next_tick = F.col("next_tick")
    recovery_tick = F.when(
        next_tick.event_time <= plus_seconds("event_time", tolerance_seconds), next_tick
    )
    dead_letters = with_next_tick.table().where("NOT is_tick")
    return dead_letters.select(
        *MESSAGE_ID_COLUMNS,
        "ticker",
        F.col("event_time").alias("failed_at"),
        recovery_tick.event_time.alias("recovered_at"),
        recovery_tick.price.alias("recovered_price"),
    )


def _minute_coverage(ticks: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Aggregate ticks and dead letters by symbol and minute, marking minutes that have a tick as ``covered``."""
    failure_events = dead_letters.selectExpr(
        "ticker", "failed_at AS event_time", "failed_at", "last_time"
    )
    return (
        failure_events.unionByName(
            ticks.select("ticker", "event_time"), allowMissingColumns=True
        )
        .where("ticker IS NOT NULL AND event_time IS NOT NULL")
        .groupBy("ticker", period_start("event_time", MINUTE).alias("minute"))
        .agg(
            F.bool_or(F.isnull("failed_at")).alias("covered"),
            F.count("failed_at").alias("letters"),
            F.max("failed_at").alias("last_failure"),
            F.max("last_time").alias("last_known_time"),
        )
    )


def build_repoll_queue(ticks: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Return the minutes to re-poll from the vendor: those in which a symbol has failed polls and no ticks."""
    uncovered = _minute_coverage(ticks, dead_letters).where("NOT covered")
    return uncovered.selectExpr(
        "ticker",
        "minute AS window_start",
        "letters AS letter_count",
        "last_failure",
        "last_known_time",
    )


def find_coverage_gaps(
    ticks: DataFrame, dead_letters: DataFrame, max_gap_minutes: int = 60
) -> DataFrame:
    """Find runs of minutes in which a symbol has no ticks, and count the dead letters in each gap.

    Gaps longer than ``max_gap_minutes`` are treated as market closures and excluded.
    """
    coverage = _minute_coverage(ticks, dead_letters)
    by_symbol = Sequences.by_time(
        coverage, ["ticker"], ["minute"], look_back=(max_gap_minutes + 1) * MINUTE
    )
    running_window = by_symbol.window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = by_symbol.window.rowsBetween(Window.unboundedPreceding, -1)
    is_covered = F.col("covered")
    running_count = F.col("letters_so_far")
    with_last_covered = by_symbol.extend(
        letters_so_far=F.sum("letters").over(running_window)
    ).extend(
        last_covered=F.max(F.when(is_covered, F.col("minute"))).over(preceding_window),
        letters_then=F.max(F.when(is_covered, running_count)).over(preceding_window),
    )
    return (
        with_last_covered.table()
        .where(is_covered)
        .select(
            "ticker",
            plus_seconds("last_covered", MINUTE).alias("gap_start"),
            F.col("minute").alias("gap_end"),
            (minutes_between("last_covered", "minute") - 1).alias("missing_minutes"),
            (running_count - F.col("letters") - F.col("letters_then")).alias(
                "letter_count"
            ),
        )
        .where(F.col("missing_minutes").between(1, max_gap_minutes))
        .withColumn("is_silent", F.col("letter_count") == 0)
    )
