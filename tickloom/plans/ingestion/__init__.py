"""Streaming ingestion of the tick topic into the lake, in one run or in batches separated by restarts."""

import math
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.functions.clock import is_before
from tickloom.jobs.audit import audit_delivery
from tickloom.jobs.storage import daily_totals
from tickloom.operators import gold, messages
from tickloom.plans.common import (
    RESTART_AT,
    create_landing_topic,
    create_output_lake,
    open_stored_topic,
)
from tickloom.sources.deliveries import (
    land_batches,
    land_batches_by_cutoff,
    land_daily_batches,
    land_backlog,
)
from tickloom.sources.offsets import get_log_end_offsets, with_current_offset
from tickloom.sources.tables import read_table
from tickloom.streaming.dedup import TickDeduplicator
from tickloom.streaming.medallion import Medallion
from tickloom.streaming.progress import ProgressLog
from tickloom.streaming.runner import append_to_layer

JOIN_AT = datetime(2025, 3, 11, tzinfo=UTC)


def medallion_stream_job(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    restart_at: datetime = RESTART_AT,
) -> DataFrame:
    """Stream the topic into bronze, silver and gold across a restart, and return daily totals per layer."""
    lake = create_output_lake(spark, output_root)
    topic = create_landing_topic(lake)
    job = Medallion(
        topic,
        lake,
        read_table(spark, data_dir, "volume_thresholds"),
        starting="earliest",
    )
    for _ in land_batches_by_cutoff(
        read_table(spark, data_dir, "tick_messages"),
        "broker_time",
        restart_at,
        topic.path,
    ):
        job.run()
    return daily_totals(lake)


def bronze_ingest_stream(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Archive every raw message with its broker metadata, for audit and replay."""
    lake = create_output_lake(spark, output_root)
    Medallion(
        open_stored_topic(spark, data_dir), lake, starting="earliest", layers=["bronze"]
    ).run()
    return lake.bronze.read()


def silver_ingest_stream(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Parse the topic's messages and write ticks with a positive price to the silver table."""
    lake = create_output_lake(spark, output_root)
    Medallion(
        open_stored_topic(spark, data_dir), lake, starting="earliest", layers=["silver"]
    ).run()
    return lake.silver.read().drop(*schemas.column_names(schemas.SILVER_LINEAGE_SCHEMA))


def gold_bars_stream(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Stream the topic into finalized one-minute bars. The latest windows stay open and are not written."""
    lake = create_output_lake(spark, output_root)
    thresholds = read_table(spark, data_dir, "volume_thresholds")
    Medallion(
        open_stored_topic(spark, data_dir),
        lake,
        thresholds,
        starting="earliest",
        layers=["gold"],
    ).run()
    return lake.gold.read()


def chained_layers_stream(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Stream bronze into silver and silver into gold, so that bars include only validated ticks."""
    lake = create_output_lake(spark, output_root)
    thresholds = read_table(spark, data_dir, "volume_thresholds")
    Medallion(
        open_stored_topic(spark, data_dir),
        lake,
        thresholds,
        starting="earliest",
        chained=True,
    ).run()
    return lake.gold.read()


def gold_late_ticks_stream(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Stream bars with daily restarts. Late ticks count until the watermark closes their window, then are dropped."""
    lake = create_output_lake(spark, output_root)
    topic = create_landing_topic(lake)
    thresholds = read_table(spark, data_dir, "volume_thresholds")
    table = lake.layer("gold", f"{schemas.GOLD_SCHEMA}, tick_count BIGINT")
    for _ in land_daily_batches(
        read_table(spark, data_dir, "tick_messages"), "broker_time", topic.path
    ):
        ticks = messages.timed_ticks(topic.subscribe())
        bars = gold.flag_anomalies(
            gold.build_price_bars(ticks, more_measures={"tick_count": F.count("*")}),
            thresholds,
        )
        append_to_layer(bars, table, lake.checkpoint("gold")).awaitTermination()
    return table.read()


def exactly_once_audit(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    restart_at: datetime = RESTART_AT,
) -> DataFrame:
    """Stream the topic across a restart, then reconcile offsets to check for lost or duplicated messages."""
    lake = create_output_lake(spark, output_root)
    topic = create_landing_topic(lake)
    tick_messages = read_table(spark, data_dir, "tick_messages")
    job = Medallion(
        topic, lake, starting="earliest", layers=["bronze", "silver", "quarantine"]
    )
    for _ in land_batches_by_cutoff(
        tick_messages, "broker_time", restart_at, topic.path
    ):
        job.run()
    return audit_delivery(tick_messages, lake)


def dedup_ticks_stream(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    restart_at: datetime = RESTART_AT,
) -> DataFrame:
    """Deduplicate the tick stream, including across a restart."""
    lake = create_output_lake(spark, output_root)
    topic = create_landing_topic(lake)
    job = TickDeduplicator(lake)
    for _ in land_batches_by_cutoff(
        read_table(spark, data_dir, "tick_messages"),
        "broker_time",
        restart_at,
        topic.path,
    ):
        job.start(topic.subscribe()).awaitTermination()
    return job.ticks.rows()


def subscribe_from_latest_stream(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    starting: str = "latest",
    join_at: datetime = JOIN_AT,
    restart_at: datetime = RESTART_AT,
) -> DataFrame:
    """Subscribe to a live topic at its latest offsets, then restart without skipping messages sent during downtime."""
    lake = create_output_lake(spark, output_root)
    topic = create_landing_topic(lake)
    table = lake.layer(
        "received",
        "topic STRING, partition_no BIGINT, offset_no BIGINT, ticker_key STRING, broker_time TIMESTAMP",
    )

    def start_consumer(trigger_interval: str | None = None) -> StreamingQuery:
        subscription = topic.subscribe(starting, lake.checkpoint("starting_position"))
        received = messages.with_text(subscription).select(
            schemas.column_names(table.schema)
        )
        return append_to_layer(
            received, table, lake.checkpoint("received"), trigger_interval
        )

    tick_messages = read_table(spark, data_dir, "tick_messages")
    with_start_offsets = with_current_offset(
        tick_messages,
        get_log_end_offsets(tick_messages.where(is_before("broker_time", join_at))),
    )
    # Three batches: before the consumer subscribes, while it runs, and while it is stopped.
    phase = F.when(F.col("offset_no") < F.col("current_offset"), 0).when(
        is_before("broker_time", restart_at), 1
    )
    batch_iter = land_batches(
        with_start_offsets, phase.otherwise(2), topic.path, count=3
    )
    next(batch_iter)
    query = start_consumer(trigger_interval="100 milliseconds")
    try:
        next(batch_iter)
        query.processAllAvailable()
    finally:
        query.stop()
    for _ in batch_iter:
        start_consumer().awaitTermination()
    return table.read()


def paced_stream_progress(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    interval: str = "30 seconds",
    batches: int = 2,
) -> DataFrame:
    """Consume the topic in rate-limited micro-batches, recording row count, duration, watermark and backlog for each."""
    lake = create_output_lake(spark, output_root)
    landing_topic = create_landing_topic(lake)
    land_backlog(
        read_table(spark, data_dir, "tick_messages"),
        "broker_time",
        batches,
        landing_topic.path,
    )
    progress = ProgressLog(lake)
    if file_count := len(landing_topic.read().inputFiles()):
        topic = replace(landing_topic, files_per_batch=math.ceil(file_count / batches))
        thresholds = read_table(spark, data_dir, "volume_thresholds")
        Medallion(
            topic, lake, thresholds, "earliest", interval, progress=progress
        ).catch_up()
    return progress.table.read()
