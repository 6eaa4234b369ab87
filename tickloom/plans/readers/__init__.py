"""Consumer group lag, stall detection and restarts for the tick and dead-letter topics."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.reader_group import ConsumerGroup
from tickloom.operators import consumers
from tickloom.plans.common import create_output_lake
from tickloom.sources.tables import read_ticks_and_dead_letters, read_table


def consumer_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lag per consumer group and partition, and whether a consumer is assigned."""
    return consumers.lag_report(
        read_table(spark, data_dir, "consumer_offsets"),
        read_ticks_and_dead_letters(spark, data_dir),
    )


def consumer_lag_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute messages consumed, messages produced and the change in lag between consecutive snapshots."""
    return consumers.lag_change(
        consumer_lag_report(spark, data_dir),
        read_table(spark, data_dir, "consumer_offsets"),
    )


def consumer_backlog_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's backlog by actual message count, size in bytes and age."""
    return consumers.backlog_age(
        consumer_lag_report(spark, data_dir),
        read_ticks_and_dead_letters(spark, data_dir),
    )


def consumer_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a group had a backlog but made no progress, distinguishing stopped from stuck consumers."""
    return consumers.find_stalls(consumer_lag_report(spark, data_dir))


def consumer_position_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offsets that were rewound or exceed the log end offset, causing a group to reprocess or skip messages."""
    return consumers.find_offset_anomalies(consumer_lag_report(spark, data_dir))


def consumer_resume_job(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    group_id: str = "spot-check",
) -> DataFrame:
    """Resume a stopped consumer group from its committed offsets, decode its backlog and commit the new offsets."""
    group = ConsumerGroup(create_output_lake(spark, output_root), group_id)
    return group.resume(
        read_table(spark, data_dir, "tick_messages"),
        read_table(spark, data_dir, "consumer_offsets"),
    )
