"""Row-level conversions between raw messages and typed ticks, for both batch and streaming DataFrames."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.defaults import FAILURE_MARKER
from tickloom.functions.clock import is_before, parse_iso_timestamp, utc_date
from tickloom.functions.columns import (
    prevent_inlining,
    coalesce_zero,
    struct_of,
    decode_utf8,
)
from tickloom.functions.payloads import (
    to_json_bytes,
    parse_json_documents,
    number_field,
    extract_single_object,
    text_field,
)
from tickloom.schemas import MESSAGE_ID_COLUMNS, column_names

TICK_COLUMNS = column_names(schemas.TICK_SCHEMA)


def has_valid_price() -> Column:
    """Check for a positive price, silver's only validation rule. NaN passes, as Spark orders it above every number."""
    return F.col("price") > 0


def with_text(messages: DataFrame) -> DataFrame:
    """Decode each message's key and payload into the string columns ``ticker_key`` and ``raw_value``."""
    return messages.withColumns(
        {"ticker_key": decode_utf8("msg_key"), "raw_value": decode_utf8("msg_value")}
    )


def to_bronze(messages: DataFrame, clock: Column | None = None) -> DataFrame:
    """Decode messages into bronze rows with broker metadata, broker date and ingestion time (default: current time)."""
    enriched = with_text(messages).withColumns(
        {
            "kafka_timestamp": F.col("broker_time"),
            "ingestion_time": F.current_timestamp() if clock is None else clock,
            "trade_date": utc_date("broker_time"),
        }
    )
    return enriched.select(column_names(schemas.BRONZE_SCHEMA))


def from_bronze(bronze: DataFrame) -> DataFrame:
    """Convert bronze rows back to the raw message schema."""
    return bronze.selectExpr(
        *MESSAGE_ID_COLUMNS,
        "binary(ticker_key) AS msg_key",
        "binary(raw_value) AS msg_value",
        "kafka_timestamp AS broker_time",
    )


def payload_json() -> Column:
    return F.col("msg_value").cast("string")


def with_payload(
    messages: DataFrame, object_type: str, json_text: Column | None = None
) -> DataFrame:
    """Parse the message value, or ``json_text``, into ``payload``, which is null unless it is exactly one JSON object.

    A missing or mistyped field becomes null without affecting the others, so malformed messages cannot fail the job.
    """
    json_text = payload_json() if json_text is None else json_text
    parsed = messages.withColumn(
        "payload", prevent_inlining(parse_json_documents(json_text, object_type))
    )
    return parsed.withColumn("payload", extract_single_object("payload", json_text))


def payload_text(name: str) -> Column:
    """Extract a string field from the ``payload`` column."""
    return text_field(F.col("payload"), name, payload_json())


def payload_number(name: str) -> Column:
    """Extract a floating-point field from the ``payload`` column."""
    return number_field(F.col("payload"), name, payload_json())


def parse_ticks(
    messages: DataFrame,
    more_text: Mapping[str, str] | None = None,
    schema: str = schemas.TICK_PAYLOAD_SCHEMA,
) -> DataFrame:
    """Parse each message and add the seven tick columns, without validating them.

    ``more_text`` maps additional output columns to string fields in the payload. Pass a ``schema``
    with wider types if needed, e.g. for 64-bit volumes.
    """
    more_text = more_text or {}
    fields = ", ".join([schema, *(f"`{name}` STRING" for name in more_text.values())])
    return with_payload(messages, f"STRUCT<{fields}>").withColumns(
        {
            "ticker": payload_text("ticker"),
            "price": payload_number("price"),
            "day_high": payload_number("high"),
            "day_low": payload_number("low"),
            "day_open": payload_number("open"),
            "volume": F.col("payload.volume"),
            "time_text": payload_text("timestamp"),
            **{column: payload_text(name) for column, name in more_text.items()},
        }
    )


def with_event_time(df: DataFrame) -> DataFrame:
    """Parse ``time_text`` into ``event_time`` and use its date part as ``trade_date``, ignoring any UTC offset."""
    parsed = df.withColumn(
        "event_time", prevent_inlining(parse_iso_timestamp("time_text"))
    )
    local_date = F.substring("time_text", 1, 10).try_cast("date")
    return parsed.withColumn(
        "trade_date", F.when(F.isnotnull("event_time"), local_date)
    )


def timed_ticks(messages: DataFrame) -> DataFrame:
    """Return the parsed ticks that have a valid timestamp, regardless of price."""
    return with_event_time(parse_ticks(messages)).where("event_time IS NOT NULL")


def valid_ticks(
    messages: DataFrame, more_text: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the parsed ticks that pass silver validation. Ticks with an unparseable timestamp get a null date."""
    return with_event_time(parse_ticks(messages, more_text).where(has_valid_price()))


def to_silver(
    ticks: DataFrame,
    clock: Column | None = None,
    replayed: bool = False,
    more_columns: Iterable[str] = (),
) -> DataFrame:
    """Project valid ticks onto the silver schema. Rows keep their source message ID so repairs can locate them."""
    audit_columns = {
        "processed_time": F.current_timestamp() if clock is None else clock,
        "replayed": F.lit(replayed),
    }
    return ticks.withColumns(audit_columns).select(
        *column_names(schemas.SILVER_SCHEMA), *more_columns
    )


def with_rejection_reason(parsed: DataFrame) -> DataFrame:
    """Add ``reason``: why the parsed message fails silver validation, or null if it passes."""
    reason = (
        F.when(has_valid_price(), None)
        .when(coalesce_zero(F.length("msg_value")) == 0, "no_payload")
        .when(F.isnull("payload"), "not_an_object")
        .when(F.isnull("price"), "price_missing")
        .otherwise("price_not_positive")
    )
    return parsed.withColumn("reason", reason)


def to_quarantine(validated: DataFrame) -> DataFrame:
    """Convert messages with a rejection reason to quarantine rows, keeping the full message as text."""
    return with_text(validated.where("reason IS NOT NULL")).select(
        column_names(schemas.QUARANTINE_SCHEMA)
    )


def to_failure_log(quarantined: DataFrame, marker: str = FAILURE_MARKER) -> DataFrame:
    """Emit one log line per rejected message, with the marker that the data quality alarm counts.

    Lines use the broker timestamp, so a replay attributes failures to the period in which they originally occurred.
    """
    log_message = F.format_string(
        "%s reason=%s topic=%s partition=%d offset=%d",
        F.lit(marker),
        "reason",
        *MESSAGE_ID_COLUMNS,
    )
    return quarantined.select(
        F.xxhash64(*MESSAGE_ID_COLUMNS).alias("log_id"),
        F.col("broker_time").alias("log_time"),
        F.lit("silver").alias("log_stream"),
        log_message.alias("message"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Return each message's position, key, price and time, for manual inspection of a topic."""
    return with_text(parse_ticks(messages)).select(
        column_names(schemas.DECODED_MESSAGE_SCHEMA)
    )


def encode_messages(
    df: DataFrame, payload: Column, sent_at: str, sequence_no: str, key: str = "ticker"
) -> DataFrame:
    """Serialize rows as messages with a UTF-8 key, a JSON payload, and a send time and sequence number for ordering."""
    return df.select(
        F.col(key).cast("binary").alias("msg_key"),
        to_json_bytes(payload).alias("msg_value"),
        F.col(sent_at).alias("sent_at"),
        F.col(sequence_no).alias("sequence_no"),
    )


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Serialize rows in the tick history schema as outgoing messages, keyed by symbol."""
    payload = struct_of(
        ticker="ticker",
        price="price",
        high="day_high",
        low="day_low",
        open="day_open",
        volume="volume",
        timestamp="event_time",
        source="feed",
    )
    return encode_messages(ticks, payload, sent_at="received_at", sequence_no="tick_id")


def first_n_rows(
    df: DataFrame, order_by: list[str], count: int, row_number_col: str
) -> DataFrame:
    """Return the first ``count`` rows in sort order, numbered from 1. Each task keeps only its local top N."""
    top_rows = df.orderBy(*order_by).limit(count)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(row_number_col), "*"
    )


def first_messages(messages: DataFrame, count: int = 10) -> DataFrame:
    """Return the earliest ``count`` messages by broker time, decoded as text.

    A first pass reads only the timestamps to find a cutoff, so the main scan can skip all later payloads.
    """
    earliest_times = messages.select("broker_time").orderBy("broker_time").limit(count)
    cutoff_micros = earliest_times.select(
        coalesce_zero(F.unix_micros(F.max("broker_time")))
    ).first()[0]
    candidates = messages.where(is_before("broker_time", cutoff_micros + 1))
    earliest = first_n_rows(
        candidates,
        ["broker_time", "partition_no", "offset_no", "topic"],
        count,
        "message_no",
    )
    return with_text(earliest).select(
        "message_no", *MESSAGE_ID_COLUMNS, "broker_time", "ticker_key", "raw_value"
    )


def filter_symbols(
    df: DataFrame, symbols: DataFrame | Iterable[str] | str
) -> DataFrame:
    """Filter rows by a single symbol, an iterable of symbols, or a DataFrame with a ``ticker`` column."""
    if isinstance(symbols, DataFrame):
        return df.join(symbols.select("ticker"), "ticker", "left_semi").select(
            df.columns
        )
    return df.where(
        F.col("ticker").isin([symbols] if isinstance(symbols, str) else list(symbols))
    )
