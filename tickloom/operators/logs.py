"""Metrics derived from logs: data quality alarms and poller retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import (
    ALARM_SECONDS,
    FAILURE_MARKER,
    MAX_ATTEMPTS,
    WATERMARK_SECONDS,
)
from tickloom.functions.clock import period_number, utc_date
from tickloom.primitives.sequences import Sequences
from tickloom.workspace import materialize

# "<date> <time> - <LEVEL> - <ticker>: attempt <n> of 3 failed (<cause>)"
_FAILED_CALL_PATTERN = (
    r"(?U)^\S++ \S++ - \S++ - (\S+): "
    rf"attempt ([1-{MAX_ATTEMPTS}]) of {MAX_ATTEMPTS} failed \(([A-Za-z]++)\)"
)


def _alarm_state(threshold: int) -> Column:
    return (
        F.when(F.col("failure_count") > threshold, "ALARM")
        .otherwise("OK")
        .alias("alarm_state")
    )


def failure_metric(logs: DataFrame, marker: str = FAILURE_MARKER) -> DataFrame:
    """Emit a metric record with value 1 for each log line containing the marker."""
    failures = logs.where(F.col("message").contains(marker))
    return failures.selectExpr("log_time AS metric_time", "log_stream", "1L AS value")


def period_range(logs: DataFrame, period_seconds: int = ALARM_SECONDS) -> range:
    """Return the range of period numbers from the earliest log line to the latest, inclusive."""
    period = period_number("log_time", period_seconds)
    first_period, last_period = logs.select(F.min(period), F.max(period)).first()
    return range(0) if first_period is None else range(first_period, last_period + 1)


def alarm_states(
    metric: DataFrame,
    periods: range,
    period_seconds: int = ALARM_SECONDS,
    threshold: int = 0,
) -> DataFrame:
    """Compute the alarm state for each period in ``periods``. Periods with no data are OK."""
    period_no = F.col("period_no")
    zero_fill = metric.sparkSession.range(periods.start, periods.stop).selectExpr(
        "id AS period_no", "0L AS value"
    )
    observed = metric.select(
        period_number("metric_time", period_seconds).alias("period_no"), "value"
    )
    return (
        zero_fill.unionByName(
            observed.where(period_no.between(periods.start, periods.stop - 1))
        )
        .groupBy(period_no)
        .agg(F.sum("value").alias("failure_count"))
        .select(
            F.timestamp_seconds(period_no * period_seconds).alias("period_start"),
            F.timestamp_seconds((period_no + 1) * period_seconds).alias("period_end"),
            "failure_count",
            _alarm_state(threshold),
        )
    )


def streaming_alarm_states(
    logs: DataFrame,
    marker: str = FAILURE_MARKER,
    period_seconds: int = ALARM_SECONDS,
    threshold: int = 0,
    delay_seconds: int = WATERMARK_SECONDS,
) -> DataFrame:
    """Compute the alarm state for each non-empty window of a log stream. Any line can advance the watermark."""
    return (
        logs.withWatermark("log_time", f"{delay_seconds} seconds")
        .groupBy(F.window("log_time", f"{period_seconds} seconds"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("message").contains(marker)).alias("failure_count"),
        )
        .selectExpr(
            "window.start AS period_start",
            "window.end AS period_end",
            "line_count",
            "failure_count",
        )
        .select("*", _alarm_state(threshold))
    )


def group_incidents(
    logs: DataFrame, marker: str = FAILURE_MARKER, period_seconds: int = ALARM_SECONDS
) -> DataFrame:
    """Group consecutive periods with failures into incidents, so each incident alerts once rather than per period."""
    grouped_logs = logs.groupBy(
        period_number("log_time", period_seconds).alias("period_no"), "log_stream"
    )
    counts = materialize(
        grouped_logs.agg(
            F.count_if(F.col("message").contains(marker)).alias("failures")
        )
    )
    failures = counts.where("failures > 0")
    failed_periods = failures.groupBy("period_no").agg(
        F.sum("failures").alias("failures")
    )
    runs = Sequences.by_number(failed_periods, [], ["period_no"]).runs(
        track=["period_no"],
        continues=lambda prev, curr: curr.period_no == prev.period_no + 1,
        failure_count=(F.sum, "failures"),
    )
    first_period = F.col("first_period_no")
    last_period = F.col("last_period_no")
    incident_periods = runs.withColumn(
        "period_no", F.explode(F.sequence(first_period, last_period))
    ).join(failures, "period_no")
    latest_log_period = counts.select(F.max("period_no")).scalar()
    return (
        incident_periods.groupBy(
            first_period, last_period, "row_count", "failure_count"
        )
        .agg(F.count_distinct("log_stream").alias("stream_count"))
        .select(
            F.timestamp_seconds(first_period * period_seconds).alias("alarm_start"),
            F.timestamp_seconds((last_period + 1) * period_seconds).alias("alarm_end"),
            F.col("row_count").alias("period_count"),
            "failure_count",
            "stream_count",
            (last_period == latest_log_period).alias("is_open"),
        )
    )


def summarize_retries(logs: DataFrame) -> DataFrame:
    """Count failed vendor calls per day and cause, split into retried and final attempts. Duplicate lines count once."""
    message = F.col("message")
    failed_calls = logs.where(
        message.contains(": attempt ") & message.rlike(_FAILED_CALL_PATTERN)
    ).select(
        "log_id",
        utc_date("log_time").alias("log_date"),
        F.regexp_extract(message, _FAILED_CALL_PATTERN, 1).alias("ticker"),
        (F.regexp_extract(message, _FAILED_CALL_PATTERN, 2) == str(MAX_ATTEMPTS)).alias(
            "was_last"
        ),
        F.regexp_extract(message, _FAILED_CALL_PATTERN, 3).alias("cause"),
    )
    return (
        failed_calls.distinct()
        .groupBy("log_date", "cause")
        .agg(
            F.count("*").alias("failed_calls"),
            F.count_if(~F.col("was_last")).alias("retried_calls"),
            F.count_if("was_last").alias("given_up"),
            F.count_distinct("ticker").alias("ticker_count"),
        )
    )
