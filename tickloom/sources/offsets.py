"""Consumer offset tracking: the next offset to read, per topic and partition."""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickloom.functions.columns import bitset_bit_mask, coalesce_zero, bitset_word_index
from tickloom.primitives.joins import broadcast_if_small
from tickloom.schemas import PARTITION_COLUMNS
from tickloom.workspace import materialize

POSITION_SCHEMA = "topic STRING, partition_no BIGINT, current_offset BIGINT"

# Limits on the number of partition offsets and predicate terms in the filter pushed down to the scan.
_MAX_PUSHDOWN_PARTITIONS = 10_000
_MAX_PUSHDOWN_TERMS = 64


def get_log_end_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's log end offset: its highest message offset plus one."""
    return messages.groupBy(*PARTITION_COLUMNS).agg(
        (F.max("offset_no") + 1).alias("current_offset")
    )


def advance_offsets(offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the offsets after consuming ``messages``. Partitions with no messages keep their offset."""
    combined_offsets = get_log_end_offsets(messages).unionByName(offsets)
    return combined_offsets.groupBy(*PARTITION_COLUMNS).agg(
        F.max("current_offset").alias("current_offset")
    )


def with_current_offset(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add the ``current_offset`` of each message's partition, or null if the partition has none."""
    return messages.join(
        broadcast_if_small(offsets.select(*PARTITION_COLUMNS, "current_offset")),
        PARTITION_COLUMNS,
        "left",
    )


def filter_from_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep messages at or after their partition's current offset. Partitions without one are read in full."""
    candidates = with_current_offset(
        messages.where(_build_pushdown_filter(offsets)), offsets
    )
    return candidates.where(
        "current_offset IS NULL OR offset_no >= current_offset"
    ).drop("current_offset")


def exclude_processed_messages(
    messages: DataFrame, processed_ids: DataFrame
) -> DataFrame:
    """Drop messages listed in ``processed_ids``. The IDs are packed into bitsets for the join, 64 offsets per row."""
    word_index = bitset_word_index("offset_no")
    bitsets = processed_ids.groupBy(
        *PARTITION_COLUMNS, word_index.alias("word_no")
    ).agg(F.bit_or(bitset_bit_mask("offset_no")).alias("taken"))
    lookup_df = broadcast_if_small(materialize(bitsets))
    joined_df = messages.withColumn("word_no", word_index).join(
        lookup_df, [*PARTITION_COLUMNS, "word_no"], "left"
    )
    return joined_df.where(
        coalesce_zero("taken").bitwiseAND(bitset_bit_mask("offset_no")) == 0
    ).select(messages.columns)


def _build_pushdown_filter(offsets: DataFrame) -> Column:
    """Build a pushdown filter that lets a scan skip consumed data. It never excludes an unread message.

    Consecutive partitions may share a predicate, which then uses their minimum offset.
    """
    known_offsets = offsets.select(*PARTITION_COLUMNS, "current_offset").dropna()
    highest_offsets = sorted(
        known_offsets.orderBy(F.desc("current_offset")).take(_MAX_PUSHDOWN_PARTITIONS)
    )
    partition_groups: list[list[Row]] = []
    for row in highest_offsets:
        is_consecutive = (
            partition_groups
            and (row.topic, row.partition_no - 1) == partition_groups[-1][-1][:2]
        )
        if is_consecutive and len(partition_groups[-1]) < math.ceil(
            len(highest_offsets) / _MAX_PUSHDOWN_TERMS
        ):
            partition_groups[-1].append(row)
        else:
            partition_groups.append([row])
    predicates = [
        (F.col("topic") != group[0].topic)
        | ~F.col("partition_no").between(group[0].partition_no, group[-1].partition_no)
        | (F.col("offset_no") >= min(row.current_offset for row in group))
        for group in partition_groups[:_MAX_PUSHDOWN_TERMS]
    ]
    return reduce(operator.and_, predicates, F.lit(True))
