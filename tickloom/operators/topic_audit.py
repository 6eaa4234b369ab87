"""Audits of a topic's message keys, offsets and payloads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.defaults import DAY, HOUR
from tickloom.functions.clock import period_start, utc_date
from tickloom.functions.columns import (
    is_true,
    explode_structs,
    coalesce_zero,
    int_divide,
    struct_of,
)
from tickloom.functions.payloads import tag_strings, type_code, type_name, untag_string
from tickloom.operators.messages import (
    has_valid_price,
    parse_ticks,
    payload_json,
    with_event_time,
    with_payload,
    with_text,
)
from tickloom.primitives.joins import broadcast_if_small
from tickloom.primitives.sequences import Sequences
from tickloom.schemas import PARTITION_COLUMNS
from tickloom.workspace import materialize

_OFFSETS_PER_BLOCK = 256

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def _count_messages_by_key(messages: DataFrame) -> DataFrame:
    """Count messages per partition and key, and add each partition's total."""
    key_counts = (
        with_text(messages)
        .groupBy(*PARTITION_COLUMNS, "ticker_key")
        .agg(F.count("*").alias("message_count"))
    )
    totals = key_counts.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("message_count").alias("partition_messages")
    )
    return key_counts.join(totals, PARTITION_COLUMNS)


def partition_profile(messages: DataFrame) -> DataFrame:
    """Compute each key's share of each partition, and flag keys that span partitions and so lose their ordering."""
    key_partitions = F.count("*").over(Window.partitionBy("topic", "ticker_key"))
    profile = _count_messages_by_key(messages).select(
        *PARTITION_COLUMNS,
        "ticker_key",
        "message_count",
        (F.col("message_count") / F.col("partition_messages")).alias("partition_share"),
        key_partitions.alias("key_partitions"),
    )
    return profile.withColumn(
        "is_split", (F.col("key_partitions") > 1) & F.isnotnull("ticker_key")
    )


def find_hot_keys(messages: DataFrame, min_percent: int = 10) -> DataFrame:
    """Find keys with at least ``min_percent`` of a partition's messages. Counts are exact, via partial aggregation."""
    # A separate null-key filter would be pushed down to one side of the join, causing the log to be scanned twice.
    keyed_count = F.when(F.isnotnull("ticker_key"), F.col("message_count"))
    hot_keys = _count_messages_by_key(messages).where(
        keyed_count * 100 >= F.col("partition_messages") * min_percent
    )
    return hot_keys.selectExpr(
        *PARTITION_COLUMNS,
        "ticker_key",
        "message_count AS estimated_count",
        "partition_messages",
    )


def estimate_active_symbols(messages: DataFrame) -> DataFrame:
    """Estimate distinct key and payload counts per hour, per day and overall.

    Only the hourly HyperLogLog sketches are built from the messages; coarser grains merge those sketches.
    """

    def build_sketch(column: str) -> Column:
        # Hash first so that empty values are counted; the sketch would otherwise skip them.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _SKETCH_BITS
        )

    hourly = messages.groupBy(
        period_start("broker_time", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("message_count"),
        build_sketch("msg_key").alias("keys"),
        build_sketch("msg_value").alias("payloads"),
    )
    estimates = [
        coalesce_zero(F.sum("message_count")).alias("message_count"),
        F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("distinct_keys"),
        F.hll_sketch_estimate(F.hll_union_agg("payloads")).alias("distinct_payloads"),
    ]
    grains = explode_structs(
        struct_of(grain=F.lit("hour"), period_start="hour_start"),
        struct_of(grain=F.lit("day"), period_start=period_start("hour_start", DAY)),
    )
    periods = (
        hourly.select("*", grains).groupBy("grain", "period_start").agg(*estimates)
    )
    return periods.unionByName(
        hourly.select(F.lit("all").alias("grain"), *estimates), allowMissingColumns=True
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find gaps in each partition's offsets, with the timestamps of the messages before and after each gap.

    Per-block counts identify the offset blocks that contain a gap, and only those blocks are sorted.
    Gaps between blocks are derived from each block's first and last message.
    """
    block_keys = [*PARTITION_COLUMNS, "block_no"]
    offset = F.col("offset_no")
    bucketed = messages.select(
        *PARTITION_COLUMNS,
        int_divide(offset, _OFFSETS_PER_BLOCK).alias("block_no"),
        offset,
        "broker_time",
    )
    blocks = materialize(
        bucketed.groupBy(*block_keys).agg(
            struct_of(
                offset_no=F.min(offset), broker_time=F.min_by("broker_time", offset)
            ).alias("first"),
            struct_of(
                offset_no=F.max(offset), broker_time=F.max_by("broker_time", offset)
            ).alias("last"),
            (F.count("*") <= F.max(offset) - F.min(offset)).alias("has_hole"),
        )
    )
    before, after = F.col("before"), F.col("after")
    missing_count = after.offset_no - before.offset_no - 1
    gaps_within_blocks = (
        bucketed.join(
            broadcast_if_small(blocks.where("has_hole").select(block_keys)),
            block_keys,
            "left_semi",
        )
        .withColumn("after", F.struct(offset, "broker_time"))
        .withColumn(
            "before", F.lag(after).over(Window.partitionBy(*block_keys).orderBy(offset))
        )
        .where(missing_count > 0)
    )
    by_partition = Sequences.by_number(
        blocks.withColumnRenamed("first", "after"), PARTITION_COLUMNS, ["block_no"]
    )
    gaps_between_blocks = by_partition.compare(
        "last", keep=missing_count > 0, before=-1
    )
    return gaps_within_blocks.unionByName(
        gaps_between_blocks, allowMissingColumns=True
    ).select(
        *PARTITION_COLUMNS,
        (before.offset_no + 1).alias("first_missing"),
        (after.offset_no - 1).alias("last_missing"),
        missing_count.alias("missing_count"),
        before.broker_time.alias("time_before"),
        after.broker_time.alias("time_after"),
    )


def schema_drift(
    messages: DataFrame, declared_schema: str = schemas.TICK_PAYLOAD_SCHEMA
) -> DataFrame:
    """Report the top-level payload fields observed each day, with their JSON types.

    Messages are first counted by shape (field names and types), so only the few distinct shapes are exploded.
    """
    shapes = (
        with_payload(messages, "MAP<STRING, STRING>", tag_strings(payload_json()))
        .where("payload IS NOT NULL")
        .groupBy(
            utc_date("broker_time").alias("broker_date"),
            F.map_keys("payload").alias("names"),
            F.transform(F.map_values("payload"), type_code).alias("types"),
        )
        .agg(F.count("*").alias("shape_count"))
    )
    # If a JSON object has duplicate keys, use the last occurrence.
    position_from_end = F.array_position(F.reverse("names"), F.col("name")).cast("int")
    json_type = type_name(F.element_at("types", -position_from_end))
    return (
        shapes.withColumn("name", F.explode(F.array_distinct("names")))
        .groupBy(
            "broker_date",
            untag_string("name").alias("field_name"),
            json_type.alias("json_type"),
        )
        .agg(F.sum("shape_count").alias("message_count"))
        .withColumn(
            "is_declared",
            F.col("field_name").isin(schemas.column_names(declared_schema)),
        )
    )


def reconcile_layers(messages: DataFrame) -> DataFrame:
    """Count, per broker date, the messages that reach each layer, have a different trade date, or are duplicates."""
    with_broker_date = messages.withColumn("broker_date", utc_date("broker_time"))
    is_valid = is_true(has_valid_price())
    counts = (
        with_event_time(parse_ticks(with_broker_date))
        .groupBy("broker_date")
        .agg(
            F.count("*").alias("bronze_count"),
            F.count_if(is_valid).alias("silver_count"),
            F.count_if(~is_valid).alias("rejected_count"),
            F.count_if(is_valid & F.isnull("trade_date")).alias("undated_count"),
            F.count_if(is_valid & (F.col("trade_date") != F.col("broker_date"))).alias(
                "other_date_count"
            ),
            F.count("event_time").alias("gold_input_count"),
            F.count_if(~is_valid & F.isnotnull("event_time")).alias("gold_only_count"),
            F.count("msg_value").alias("payload_count"),
        )
    )
    # Deduplicate on a SHA-256 digest to avoid shuffling the full payloads.
    original_counts = (
        with_broker_date.where("msg_value IS NOT NULL")
        .groupBy(*PARTITION_COLUMNS, "msg_key", F.unhex(F.sha2("msg_value", 256)))
        .agg(F.min_by("broker_date", "offset_no").alias("broker_date"))
        .groupBy("broker_date")
        .agg(F.count("*").alias("original_count"))
    )
    return (
        counts.join(original_counts, "broker_date", "left")
        .withColumn(
            "resent_count", F.col("payload_count") - coalesce_zero("original_count")
        )
        .drop("payload_count", "original_count")
    )
