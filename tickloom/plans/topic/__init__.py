"""Batch queries on the stored topics: parsed ticks, gold bars and topic audits."""

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.operators import gold, lateness, messages, topic_audit
from tickloom.plans.common import read_stored_messages, load_topic_bars
from tickloom.sources.tables import read_ticks_and_dead_letters, read_table


def parse_tick_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into a typed tick with event time and trade date. Malformed payloads produce nulls."""
    ticks_df = messages.with_event_time(
        messages.parse_ticks(read_stored_messages(spark, data_dir))
    )
    return ticks_df.select(
        *schemas.MESSAGE_ID_COLUMNS, *messages.TICK_COLUMNS, "event_time", "trade_date"
    )


def first_messages(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the first ``count`` messages in the topic to verify that data is arriving."""
    return messages.first_messages(read_table(spark, data_dir, "tick_messages"), count)


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's log position, key, price and time from the earliest offset, as a new consumer would."""
    return messages.decode_messages(read_stored_messages(spark, data_dir))


def gold_bars_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute gold bars from all stored messages, flagging unusual volume per symbol."""
    return load_topic_bars(spark, data_dir)


def earliest_bars(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the first ``count`` gold bars in time order."""
    return gold.earliest_bars(load_topic_bars(spark, data_dir), count)


def gold_validation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gold bars that include ticks rejected by silver and report how validation would change them."""
    ticks_df = messages.timed_ticks(read_stored_messages(spark, data_dir))
    return gold.validation_drift(
        ticks_df, read_table(spark, data_dir, "volume_thresholds")
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive anomalous minutes into episodes, with the price before and after each."""
    return gold.find_anomaly_episodes(load_topic_bars(spark, data_dir))


def partition_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the key distribution per partition and identify keys that span multiple partitions."""
    return topic_audit.partition_profile(read_table(spark, data_dir, "tick_messages"))


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_percent: int = 10
) -> DataFrame:
    """Find the hot keys in each partition as candidates for load balancing."""
    return topic_audit.find_hot_keys(
        read_table(spark, data_dir, "tick_messages"), min_percent
    )


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbols and payloads per hour, per day and overall to detect coverage gaps or bulk resends."""
    return topic_audit.estimate_active_symbols(
        read_table(spark, data_dir, "tick_messages")
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the tick and dead-letter topics to check for message loss."""
    return topic_audit.find_offset_gaps(read_ticks_and_dead_letters(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload fields and types per day to detect data that the fixed tick schema drops."""
    return topic_audit.schema_drift(read_stored_messages(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily message counts with silver and gold, including date shifts and duplicates."""
    return topic_audit.reconcile_layers(read_stored_messages(spark, data_dir))


def tick_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the worst-case tick and bar loss for each watermark delay, to help tune the gold watermark."""
    return lateness.lateness_profile(read_stored_messages(spark, data_dir))


def bar_closing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each one-minute window waits for the watermark, which is gold's latency even with no lag."""
    return lateness.window_close_delays(read_stored_messages(spark, data_dir))


def key_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each key's ticks are in time order within their partition and that their symbol matches the key."""
    return lateness.audit_key_order(read_stored_messages(spark, data_dir))
