"""Consumer group monitoring: committed offsets, lag and progress per partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.defaults import MINUTE
from tickloom.functions.clock import micros_between, period_start, plus_seconds
from tickloom.functions.columns import (
    alias_columns,
    is_true,
    explode_structs,
    coalesce_zero,
    int_divide,
    struct_of,
)
from tickloom.primitives.joins import broadcast_if_small
from tickloom.primitives.sequences import Sequences
from tickloom.schemas import PARTITION_COLUMNS
from tickloom.workspace import materialize

_CONSUMER_KEY = ["group_id", *PARTITION_COLUMNS]
_SNAPSHOT_KEY = ["snapshot_time", *_CONSUMER_KEY]
_OFFSETS_PER_BLOCK = 1024


def latest_committed_offsets(snapshots: DataFrame, group_id: str) -> DataFrame:
    """Return a group's committed offset from its latest snapshot of each partition; null if it has committed none."""
    latest_offset = F.max_by("current_offset", "snapshot_time").alias("current_offset")
    return (
        snapshots.where(F.col("group_id") == group_id)
        .groupBy(*PARTITION_COLUMNS)
        .agg(latest_offset)
    )


def lag_report(snapshots: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute lag per group, snapshot and partition: the log end offset at that time minus the committed offset."""
    snapshot_events = snapshots.distinct().selectExpr(
        "*", "snapshot_time AS at", "true AS is_reading"
    )
    timeline = snapshot_events.unionByName(
        _log_end_offsets(snapshots, messages), allowMissingColumns=True
    )
    by_partition = Sequences.by_time(
        timeline, PARTITION_COLUMNS, ["at", "is_reading"], step_seconds=1
    )
    with_end_offsets = (
        by_partition.running(log_end_offset=(F.max, "end_offset"))
        .table()
        .where("is_reading")
    )
    lag = F.col("log_end_offset") - F.col("current_offset")
    return with_end_offsets.select(
        *_SNAPSHOT_KEY,
        "current_offset",
        "log_end_offset",
        lag.alias("offset_lag"),
        F.sum(lag)
        .over(Window.partitionBy("snapshot_time", "group_id"))
        .alias("group_lag"),
        "consumer_id",
        F.isnotnull("consumer_id").alias("is_active"),
    )


def _log_end_offsets(snapshots: DataFrame, messages: DataFrame) -> DataFrame:
    """Pre-aggregate messages, before any shuffle, to one end offset per partition and minute or snapshot.

    Each message is bucketed to the next snapshot in its minute, or else to the end of that minute. This
    does not change the log end offset at any snapshot time.
    """
    times = (
        snapshots.select("snapshot_time")
        .distinct()
        .withColumn("minute", period_start("snapshot_time", MINUTE))
    )
    minute_window = Window.partitionBy("minute").orderBy("snapshot_time")
    intervals = times.withColumn(
        "previous_time", F.lag("snapshot_time").over(minute_window)
    )
    arrival_time = F.col("broker_time")
    arrival_minute = period_start("broker_time", MINUTE)
    join_condition = [
        arrival_minute == F.col("minute"),
        arrival_time <= F.col("snapshot_time"),
        ~is_true(arrival_time <= F.col("previous_time")),
    ]
    return (
        messages.join(
            broadcast_if_small(intervals, bounded_by=snapshots), join_condition, "left"
        )
        .groupBy(
            *PARTITION_COLUMNS,
            F.coalesce("snapshot_time", plus_seconds(arrival_minute, MINUTE)).alias(
                "at"
            ),
        )
        .agg(
            (F.max("offset_no") + 1).alias("end_offset"),
            F.lit(False).alias("is_reading"),
        )
    )


def lag_change(report: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute consumed, produced and lag deltas between consecutive snapshots, per partition with group totals."""
    times = Sequences.by_time(
        snapshots.select("snapshot_time").distinct(),
        [],
        ["snapshot_time"],
        step_seconds=1,
    )
    adjacent_times = times.compare(
        "snapshot_time", keep=F.lit(True), previous_time=-1, next_time=1
    )
    # Each report row is the "after" of its own snapshot and the "before" of the next one.
    comparisons = explode_structs(
        struct_of(
            is_after=F.lit(True),
            compared_at=F.when(F.isnotnull("previous_time"), F.col("snapshot_time")),
        ),
        struct_of(is_after=F.lit(False), compared_at="next_time"),
    )
    exploded = (
        report.join(adjacent_times, "snapshot_time")
        .select("*", comparisons)
        .where("compared_at IS NOT NULL")
    )
    is_after = F.col("is_after")

    def value_before(name: str) -> Column:
        return F.max(F.when(~is_after, F.col(name)))

    def value_after(name: str) -> Column:
        return F.max(F.when(is_after, F.col(name)))

    metrics = {
        "consumed": value_after("current_offset") - value_before("current_offset"),
        "produced": value_after("log_end_offset") - value_before("log_end_offset"),
        "lag_before": value_before("offset_lag"),
        "lag_after": value_after("offset_lag"),
        "lag_change": value_after("offset_lag") - value_before("offset_lag"),
    }
    partition_metrics = exploded.groupBy(
        F.col("compared_at").alias("snapshot_time"), *_CONSUMER_KEY
    ).agg(*alias_columns(metrics), is_true(value_after("is_active")).alias("is_active"))
    return partition_metrics.groupingSets(
        [_SNAPSHOT_KEY, ["snapshot_time", "group_id"]], *_SNAPSHOT_KEY
    ).agg(
        *[F.sum(name).alias(name) for name in metrics],
        F.max("is_active").alias("is_active"),
    )


def backlog_age(report: DataFrame, messages: DataFrame) -> DataFrame:
    """For each positive lag, compute the actual backlog in messages and bytes, and the age of the next message.

    The backlog is the total at or after the committed offset, minus the total at or after the log end offset.
    Both come from one reverse cumulative sum per partition, which avoids joining messages to snapshots.
    """
    signed_bounds = explode_structs(
        struct_of(sign=F.lit(1), offset_no="current_offset"),
        struct_of(sign=F.lit(-1), offset_no="log_end_offset"),
    )
    bounds = materialize(
        report.where("offset_lag > 0").select(*_SNAPSHOT_KEY, signed_bounds)
    )
    timeline = bounds.unionByName(
        _aggregate_offset_blocks(bounds, messages), allowMissingColumns=True
    )
    with_sort_key = timeline.withColumn("countdown", F.negative("offset_no"))
    sign = F.col("sign")
    running_totals = Sequences.by_number(
        with_sort_key, PARTITION_COLUMNS, ["countdown", "sign"]
    ).running(
        messages_on=(F.sum, "message_count"),
        bytes_on=(F.sum, "byte_count"),
        next_message=(
            F.min,
            F.when(F.isnull(sign), F.struct("offset_no", "broker_time")),
        ),
    )
    next_unconsumed = F.when(sign == 1, F.col("next_message"))
    return (
        running_totals.table()
        .where(F.isnotnull(sign))
        .groupBy(*_SNAPSHOT_KEY)
        .agg(
            F.sum(sign * F.col("messages_on")).alias("backlog_messages"),
            F.sum(sign * F.col("bytes_on")).alias("backlog_bytes"),
            F.max(next_unconsumed.offset_no).alias("next_offset"),
            F.max(micros_between(next_unconsumed.broker_time, "snapshot_time")).alias(
                "wait_micros"
            ),
        )
    )


def _aggregate_offset_blocks(bounds: DataFrame, messages: DataFrame) -> DataFrame:
    """Pre-aggregate messages, before any shuffle, to one row per offset block, splitting blocks at each bound."""
    block_key = [*PARTITION_COLUMNS, "block_no"]
    offset = F.col("offset_no")
    block_no = int_divide(offset, _OFFSETS_PER_BLOCK).alias("block_no")
    offset_ranges = (
        bounds.select(*PARTITION_COLUMNS, block_no, offset.alias("cut"))
        .distinct()
        .withColumn(
            "next_cut",
            F.lead("cut").over(Window.partitionBy(*block_key).orderBy("cut")),
        )
        .withColumnsRenamed({name: f"cut_{name}" for name in block_key})
    )
    same_block = [F.col(name) == F.col(f"cut_{name}") for name in block_key]
    join_condition = [
        *same_block,
        offset >= F.col("cut"),
        ~is_true(offset >= F.col("next_cut")),
    ]
    return (
        messages.select(
            *PARTITION_COLUMNS,
            block_no,
            offset,
            "broker_time",
            coalesce_zero(F.length("msg_value")).alias("byte_count"),
        )
        .join(
            broadcast_if_small(offset_ranges, bounded_by=bounds), join_condition, "left"
        )
        .groupBy(*block_key, "cut")
        .agg(
            F.min(offset).alias("offset_no"),
            F.min_by("broker_time", offset).alias("broker_time"),
            F.count("*").alias("message_count"),
            F.sum("byte_count").alias("byte_count"),
        )
        .drop("block_no", "cut")
    )


def find_stalls(report: DataFrame, min_snapshots: int = 3) -> DataFrame:
    """Find runs of snapshots in which a group's committed offset for a partition is unchanged despite positive lag."""

    def is_stalled(before: Column, after: Column) -> Column:
        return (
            (after.current_offset == before.current_offset)
            & (before.offset_lag > 0)
            & (after.offset_lag > 0)
        )

    snapshot_count = F.col("row_count")
    active_count = F.col("attached")
    stalls = Sequences.by_time(
        report, _CONSUMER_KEY, ["snapshot_time"], step_seconds=1
    ).runs(
        track=["snapshot_time", "current_offset", "offset_lag"],
        continues=is_stalled,
        keep=(snapshot_count >= min_snapshots) & (F.col("max_lag") > 0),
        max_lag=(F.max, "offset_lag"),
        attached=(F.sum, F.col("is_active").cast("long")),
    )
    cause = (
        F.when(active_count == 0, "stopped")
        .when(active_count == snapshot_count, "stuck")
        .otherwise("mixed")
    )
    return stalls.withColumn("cause", cause).selectExpr(
        *_CONSUMER_KEY,
        "first_snapshot_time AS first_snapshot",
        "last_snapshot_time AS last_snapshot",
        "row_count AS snapshot_count",
        "first_current_offset AS current_offset",
        "max_lag",
        "cause",
    )


def find_offset_anomalies(report: DataFrame) -> DataFrame:
    """Find committed offsets that were rewound (reprocessing messages) or exceed the log end (skipping messages)."""
    rewound = F.greatest(F.col("previous_offset") - F.col("current_offset"), F.lit(0))
    skipped = F.greatest(F.negative("offset_lag"), F.lit(0))
    committed = report.where("current_offset IS NOT NULL")
    return (
        Sequences.by_time(committed, _CONSUMER_KEY, ["snapshot_time"], step_seconds=1)
        .compare(
            "current_offset", keep=(rewound > 0) | (skipped > 0), previous_offset=-1
        )
        .select(
            *_SNAPSHOT_KEY,
            "current_offset",
            rewound.alias("rewound_offsets"),
            skipped.alias("skipped_offsets"),
        )
    )
