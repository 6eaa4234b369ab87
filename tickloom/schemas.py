"""Schemas as Spark DDL strings. Every timestamp is a UTC instant."""

PARTITION_COLUMNS = ["topic", "partition_no"]
MESSAGE_ID_COLUMNS = [*PARTITION_COLUMNS, "offset_no"]

# Input tables.
ENVELOPE_SCHEMA = "topic STRING, partition_no BIGINT, offset_no BIGINT, msg_key BINARY, msg_value BINARY, broker_time TIMESTAMP"
POLL_SCHEMA = (
    "poll_id BIGINT, ticker STRING, fetched_at TIMESTAMP, feed STRING, c DOUBLE, h DOUBLE, l DOUBLE, o DOUBLE, "
    "error_type STRING, error_message STRING, attempts INT"
)
TICK_HISTORY_SCHEMA = (
    "tick_id BIGINT, ticker STRING, event_time TIMESTAMP, price DOUBLE, day_high DOUBLE, day_low DOUBLE, "
    "day_open DOUBLE, volume INT, feed STRING, received_at TIMESTAMP"
)
CONSUMER_OFFSET_SCHEMA = (
    "snapshot_time TIMESTAMP, group_id STRING, topic STRING, partition_no BIGINT, current_offset BIGINT, "
    "consumer_id STRING"
)
LOG_LINE_SCHEMA = "log_id BIGINT, log_time TIMESTAMP, log_stream STRING, message STRING"
VOLUME_THRESHOLD_SCHEMA = "ticker STRING, volume_threshold BIGINT"
WATCHLIST_SCHEMA = "list_name STRING, ticker STRING"

# JSON payloads of the tick and dead-letter topics.
TICK_PAYLOAD_SCHEMA = "ticker STRING, price DOUBLE, high DOUBLE, low DOUBLE, open DOUBLE, volume INT, timestamp STRING"
DEAD_LETTER_PAYLOAD_SCHEMA = (
    "ticker STRING, timestamp STRING, error STRING, error_message STRING, retry_count INT, source STRING, "
    f"last_known_price STRUCT<{TICK_PAYLOAD_SCHEMA}, source STRING>"
)

# Data lake layers.
TICK_SCHEMA = "ticker STRING, price DOUBLE, day_high DOUBLE, day_low DOUBLE, day_open DOUBLE, volume INT, time_text STRING"
BRONZE_SCHEMA = (
    "ticker_key STRING, raw_value STRING, topic STRING, partition_no BIGINT, offset_no BIGINT, "
    "kafka_timestamp TIMESTAMP, ingestion_time TIMESTAMP, trade_date DATE"
)
SILVER_LINEAGE_SCHEMA = (
    "topic STRING, partition_no BIGINT, offset_no BIGINT, replayed BOOLEAN"
)
SILVER_SCHEMA = (
    f"{TICK_SCHEMA}, processed_time TIMESTAMP, {SILVER_LINEAGE_SCHEMA}, trade_date DATE"
)
GOLD_SCHEMA = (
    "window_start TIMESTAMP, window_end TIMESTAMP, ticker STRING, avg_price DOUBLE, min_price DOUBLE, "
    "max_price DOUBLE, total_volume BIGINT, is_anomaly BOOLEAN, anomaly_reason STRING"
)
QUARANTINE_SCHEMA = (
    "topic STRING, partition_no BIGINT, offset_no BIGINT, broker_time TIMESTAMP, ticker_key STRING, "
    "raw_value STRING, reason STRING"
)
DECODED_MESSAGE_SCHEMA = "topic STRING, partition_no BIGINT, offset_no BIGINT, ticker_key STRING, price DOUBLE, time_text STRING"


def column_names(flat_schema: str) -> list[str]:
    """Return the column names of a DDL schema that has no nested types."""
    return [field.split()[0] for field in flat_schema.split(",")]
