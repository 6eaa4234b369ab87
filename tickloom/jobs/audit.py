"""Audit exactly-once delivery of messages to the lake's layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import (
    alias_columns,
    bitset_bit_mask,
    coalesce_zero,
    bitset_word_index,
)
from tickloom.schemas import MESSAGE_ID_COLUMNS, PARTITION_COLUMNS
from tickloom.sources.layers import Lake


def audit_delivery(messages_df: DataFrame, lake: Lake) -> DataFrame:
    """Count the messages in each topic partition and how many are missing from or duplicated in the lake.

    Each message should appear once in bronze and once in "validated", the union of silver and quarantine.
    Offsets are compared exactly using bitsets, which pack up to 64 offsets into each shuffled row.
    """
    validated_df = (
        lake.silver.read()
        .select(MESSAGE_ID_COLUMNS)
        .union(lake.quarantine.read().select(MESSAGE_ID_COLUMNS))
    )
    ids_df = (
        messages_df.selectExpr(*MESSAGE_ID_COLUMNS, "'topic' AS place")
        .union(lake.bronze.read().selectExpr(*MESSAGE_ID_COLUMNS, "'bronze'"))
        .union(validated_df.selectExpr("*", "'validated'"))
    )
    bitset_aggs, error_aggs = {}, {}
    for source in ("topic", "bronze", "validated"):
        mask = F.when(F.col("place") == source, bitset_bit_mask("offset_no"))
        bitset_aggs |= {
            f"{source}_bits": coalesce_zero(F.bit_or(mask)),
            f"{source}_rows": F.count(mask),
        }
    for source in ("bronze", "validated"):
        bits = F.col(f"{source}_bits")
        error_aggs[f"{source}_missing"] = F.sum(
            F.bit_count(F.col("topic_bits").bitwiseAND(F.bitwise_not(bits)))
        )
        error_aggs[f"{source}_repeats"] = F.sum(
            F.col(f"{source}_rows") - F.bit_count(bits)
        )
    bitsets_df = ids_df.groupBy(*PARTITION_COLUMNS, bitset_word_index("offset_no")).agg(
        *alias_columns(bitset_aggs)
    )
    return bitsets_df.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("topic_rows").alias("message_count"), *alias_columns(error_aggs)
    )
