"""Data quality queries: message quarantine, log-based alarms and checks on stored ticks."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.quality import evaluate_alarm, validate_into_silver
from tickloom.operators import logs, tick_quality
from tickloom.plans.common import (
    create_output_lake,
    read_stored_messages,
    open_stored_topic,
)
from tickloom.sources.tables import read_table, stream_table
from tickloom.streaming.medallion import QUALITY_LAYERS, Medallion
from tickloom.streaming.runner import drain_to_layer


def silver_quarantine(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Quarantine messages that fail silver validation, with a reason, and log each so that the alarm can fire."""
    lake = create_output_lake(spark, output_root)
    validate_into_silver(read_stored_messages(spark, data_dir), lake)
    return lake.quarantine.read()


def quality_alarm_job(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Derive a failure metric from tagged log lines and return the alarm state for each five-minute period."""
    return evaluate_alarm(
        read_table(spark, data_dir, "log_lines"), create_output_lake(spark, output_root)
    )


def quality_alarm_stream(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Stream the log and emit the alarm state for each completed period."""
    states = logs.streaming_alarm_states(stream_table(spark, data_dir, "log_lines"))
    return drain_to_layer(
        create_output_lake(spark, output_root), "alarm_states", states
    )


def rejection_alarm_job(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Stream rejected messages into the quarantine table and the quality log, then evaluate the alarm on that log."""
    lake = create_output_lake(spark, output_root)
    Medallion(
        open_stored_topic(spark, data_dir),
        lake,
        starting="earliest",
        layers=QUALITY_LAYERS,
    ).run()
    return evaluate_alarm(
        lake.quality_log.read(),
        lake,
        read_stored_messages(spark, data_dir).select("broker_time"),
    )


def alarm_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the times the alarm fired and cleared, so that each incident produces one notification."""
    return logs.group_incidents(read_table(spark, data_dir, "log_lines"))


def retry_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed vendor calls in the poller log as retries and terminal failures by day and cause."""
    return logs.summarize_retries(read_table(spark, data_dir, "log_lines"))


def tick_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vendor's daily ticks on the price validation rule and on the quality issues that rule misses."""
    return tick_quality.build_scorecard(read_table(spark, data_dir, "tick_history"))


def price_spike_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find erroneous prices, such as misplaced decimal points, that pass validation because they are positive."""
    return tick_quality.find_price_spikes(read_table(spark, data_dir, "tick_history"))


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale price runs, in which a vendor repeatedly sent the same price for a symbol."""
    return tick_quality.find_stale_prices(read_table(spark, data_dir, "tick_history"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's hourly median and tail latency from tick event time to arrival."""
    return tick_quality.delay_quantiles(read_table(spark, data_dir, "tick_history"))
