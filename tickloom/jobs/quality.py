"""Quarantine invalid messages and evaluate the data quality alarm."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import utc_date
from tickloom.operators import logs, messages
from tickloom.sources.layers import Lake
from tickloom.sources.versioned import SnapshotTable
from tickloom.workspace import cached

METRIC_SCHEMA = "metric_time TIMESTAMP, log_stream STRING, value BIGINT"
ALARM_STATE_SCHEMA = "period_start TIMESTAMP, period_end TIMESTAMP, failure_count BIGINT, alarm_state STRING"


def validate_into_silver(raw_messages: DataFrame, lake: Lake) -> None:
    """Append valid messages to silver, quarantine the rest, and log one failure line per rejected message."""
    validated = messages.with_rejection_reason(messages.parse_ticks(raw_messages))
    # Cache so that messages are parsed once for all writes. Only rejected messages keep their payload in the cache.
    pruned = validated.withColumn(
        "msg_value", F.when(F.isnotnull("reason"), F.col("msg_value"))
    ).drop("payload")
    with cached(pruned):
        rejected = messages.to_quarantine(pruned)
        lake.silver.append(
            messages.to_silver(messages.with_event_time(pruned.where("reason IS NULL")))
        )
        lake.quarantine.append(rejected)
        lake.quality_log.append(messages.to_failure_log(rejected))


def evaluate_alarm(
    log_lines: DataFrame, lake: Lake, monitored_times: DataFrame | None = None
) -> DataFrame:
    """Write the log's failure metric and the alarm state of each period, and return the states.

    A failure-only log does not cover the healthy periods before and after its entries. ``monitored_times`` is a
    single-column DataFrame of additional timestamps that the periods must cover. Subsequent runs rewrite only the
    month partitions that changed.
    """
    metric_table = SnapshotTable(
        lake.spark,
        lake.path("failure_metric"),
        f"{METRIC_SCHEMA}, month DATE",
        ["month"],
    )
    state_table = SnapshotTable(
        lake.spark,
        lake.path("alarm_states"),
        f"{ALARM_STATE_SCHEMA}, month DATE",
        ["month"],
    )
    timestamps = (
        log_lines.select("log_time")
        if monitored_times is None
        else log_lines.select("log_time").union(monitored_times)
    )
    metric_table.write_changed_dates(
        logs.failure_metric(log_lines).withColumn(
            "month", _month_partition("metric_time")
        )
    )
    alarm_states = logs.alarm_states(metric_table.read(), logs.period_range(timestamps))
    state_table.write_changed_dates(
        alarm_states.withColumn("month", _month_partition("period_start"))
    )
    return state_table.read().drop("month")


def _month_partition(time_column: str) -> Column:
    """Truncate a timestamp to its UTC month. With only 288 periods a day, daily partitions would create small files."""
    return F.trunc(utc_date(time_column), "month")
