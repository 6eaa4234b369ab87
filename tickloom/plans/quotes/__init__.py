"""Pipelines that publish polled quotes to the tick and dead-letter topics and analyze poll failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.defaults import DEAD_LETTER_TOPIC, TICK_TOPIC
from tickloom.jobs.publishing import build_quote_messages, publish_quotes
from tickloom.operators import dead_letters, messages, quotes
from tickloom.plans.common import (
    create_landing_folder,
    create_output_lake,
    read_stored_messages,
    stream_stored_messages,
)
from tickloom.primitives.sequences import Sequences
from tickloom.sources.deliveries import land_daily_batches
from tickloom.sources.layers import Lake
from tickloom.sources.tables import read_table, stream_files
from tickloom.sources.topics import FileTopic, with_send_numbers
from tickloom.streaming.medallion import Medallion
from tickloom.streaming.recovery import RecoveryTracker
from tickloom.streaming.routing import QuoteRouter
from tickloom.streaming.runner import drain_to_layer


def _publish_polls(
    spark: SparkSession, data_dir: str, lake: Lake
) -> tuple[FileTopic, FileTopic]:
    tick_topic, dead_letter_topic = (
        FileTopic(spark, lake.path(f"topics/{name}"), name)
        for name in (TICK_TOPIC, DEAD_LETTER_TOPIC)
    )
    publish_quotes(
        read_table(spark, data_dir, "quote_polls"), tick_topic, dead_letter_topic
    )
    return tick_topic, dead_letter_topic


def quote_publish_job(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish each poll as a tick or as a dead letter with the last valid tick, and return both topics decoded."""
    tick_topic, dead_letter_topic = _publish_polls(
        spark, data_dir, create_output_lake(spark, output_root)
    )
    parsed_df = messages.parse_ticks(
        messages.with_text(tick_topic.read()), {"source_tag": "source"}
    )
    ticks_df = messages.with_event_time(parsed_df).select(
        "topic",
        "ticker_key",
        "ticker",
        "event_time",
        "price",
        "day_high",
        "day_low",
        "day_open",
        "volume",
        "source_tag",
    )
    dead_letters_df = dead_letters.decode_dead_letters(
        dead_letter_topic.read()
    ).selectExpr(
        "topic",
        "ticker_key",
        "ticker",
        "failed_at AS event_time",
        "source_tag",
        "error_type",
        "error_message",
        "retry_count",
        "last_tick.price AS last_price",
        "last_time",
    )
    return ticks_df.unionByName(dead_letters_df, allowMissingColumns=True)


def quotes_to_gold_job(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: publish polls, stream them into bronze and silver, and aggregate gold bars."""
    lake = create_output_lake(spark, output_root)
    tick_topic, _ = _publish_polls(spark, data_dir, lake)
    Medallion(
        tick_topic,
        lake,
        read_table(spark, data_dir, "volume_thresholds"),
        starting="earliest",
    ).run()
    return lake.gold.read()


def symbol_send_order(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write an outbox for parallel producers and rank messages per key to show they are sent in event-time order."""
    ticks_df, dead_letters_df = build_quote_messages(
        read_table(spark, data_dir, "quote_polls")
    )
    messages_df = ticks_df.withColumn("topic", F.lit(TICK_TOPIC)).union(
        dead_letters_df.withColumn("topic", F.lit(DEAD_LETTER_TOPIC))
    )
    numbered_df = with_send_numbers(messages_df)
    outbox = create_output_lake(spark, output_root).layer_for("outbox", numbered_df)
    outbox.append(numbered_df)
    stored_df = messages.with_event_time(
        messages.parse_ticks(messages.with_text(outbox.read()))
    )
    sent_df = stored_df.selectExpr(
        "sequence_no AS poll_id",
        "topic",
        "ticker_key",
        "event_time",
        "sender_no",
        "send_no",
    )
    sequences = Sequences.by_sample(
        sent_df, ["topic", "ticker_key"], ["send_no"], messages.with_text(outbox.read())
    )
    return sequences.running(key_position=(F.sum, F.lit(1))).table()


def republish_tick_history(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write historical ticks to an outbox as keyed JSON messages for replay through a topic's ``publish``."""
    history_df = read_table(spark, data_dir, "tick_history")
    encoded_df = messages.encode_ticks(history_df).withColumn(
        "topic", F.lit(TICK_TOPIC)
    )
    outbox = create_output_lake(spark, output_root).layer_for("outbox", encoded_df)
    outbox.append(encoded_df)
    return messages.with_text(outbox.read()).selectExpr(
        "sequence_no AS tick_id", "topic", "ticker_key", "raw_value"
    )


def normalized_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert successful polls to typed ticks that can be appended to the tick history, bypassing the topic."""
    ticks_df = quotes.normalize_quotes(read_table(spark, data_dir, "quote_polls"))
    return quotes.shift_tick_ids(ticks_df, read_table(spark, data_dir, "tick_history"))


def last_good_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's route, along with the symbol's previous published quote and its age."""
    return quotes.route_quotes(read_table(spark, data_dir, "quote_polls"))


def dead_letters_with_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one dead letter per failed poll with its root cause, attempts and the last valid tick."""
    return quotes.to_dead_letter_rows(
        quotes.failed_polls(read_table(spark, data_dir, "quote_polls"))
    )


def dead_letters_stream(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Route a stream of polls, restarting the query for each daily batch, and return the dead letters."""
    lake = create_output_lake(spark, output_root)
    landing_dir = create_landing_folder(lake)
    router = QuoteRouter(lake)
    for _ in land_daily_batches(
        read_table(spark, data_dir, "quote_polls"), "fetched_at", landing_dir
    ):
        router.start(
            stream_files(spark, landing_dir, schemas.POLL_SCHEMA)
        ).awaitTermination()
    return router.dead_letters.rows()


def poll_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate successes, failures, retries and backoff time by vendor and hour."""
    return quotes.poll_health(read_table(spark, data_dir, "quote_polls"))


def poll_outage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive failed polls per symbol, with the published prices before and after each run."""
    return quotes.find_outages(read_table(spark, data_dir, "quote_polls"))


def dead_letter_triage(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Store decoded dead letters for investigation and summarize them by day, symbol and cause."""
    dead_letters_df = dead_letters.decode_dead_letters(
        read_stored_messages(spark, data_dir, "dead_letter_messages")
    )
    table = create_output_lake(spark, output_root).layer_for(
        "dead_letters", dead_letters_df, ("broker_date",)
    )
    table.append(dead_letters_df)
    return dead_letters.summarize_dead_letters(table.read())


def outage_sessions_stream(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Sessionize the dead-letter stream into outages per symbol, emitting each session after it closes."""
    dead_letters_df = dead_letters.valid_dead_letters(
        stream_stored_messages(spark, data_dir, "dead_letter_messages")
    )
    return drain_to_layer(
        create_output_lake(spark, output_root),
        "outages",
        dead_letters.outage_sessions(dead_letters_df),
    )


def dead_letter_recovery_stream(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Match the dead-letter and tick streams to check whether each failed symbol recovered within five minutes."""
    tracker = RecoveryTracker(create_output_lake(spark, output_root))
    dead_letters_df = stream_stored_messages(spark, data_dir, "dead_letter_messages")
    ticks_df = stream_stored_messages(spark, data_dir)
    tracker.start(dead_letters_df, ticks_df).awaitTermination()
    return tracker.settled.rows()


def _load_ticks_and_dead_letters(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    ticks_df = messages.valid_ticks(read_stored_messages(spark, data_dir))
    return ticks_df, dead_letters.decode_dead_letters(
        read_table(spark, data_dir, "dead_letter_messages")
    )


def missing_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes with no valid tick for a symbol, distinguishing recorded failures from silent data loss."""
    return dead_letters.find_coverage_gaps(
        *_load_ticks_and_dead_letters(spark, data_dir)
    )


def dead_letter_repoll_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dead-letter reprocessing queue: each symbol and minute with failed polls and no tick."""
    return dead_letters.build_repoll_queue(
        *_load_ticks_and_dead_letters(spark, data_dir)
    )
