"""Compute boundaries that split the ordered rows of large keys into segments that each fit in one task.

This is range partitioning with explicit boundaries. Unlike ``repartitionByRange``, which resamples
in each branch of a plan, it assigns a row to the same segment across branches and recomputations.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickloom.functions.columns import is_true

SEGMENT_ROWS_SETTING = "spark.tickloom.segmentRows"
SEGMENT_COLUMN = "_segment"

_DEFAULT_SEGMENT_ROWS = 250_000
_MAX_BOUNDARIES = 65_536
_SAMPLES_PER_SEGMENT = 16
_SEGMENTS_PER_CORE = 4
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class SegmentBoundary(NamedTuple):
    """The hash of the key being split and the JSON-encoded start position of a segment."""

    key_hash: int
    position: str


def get_segment_rows(df: DataFrame) -> int:
    """Return the target number of rows of a single key to sort in one task."""
    return int(
        df.sparkSession.conf.get(SEGMENT_ROWS_SETTING, str(_DEFAULT_SEGMENT_ROWS))
    )


def sample_boundaries(df: DataFrame, sort_key: Column) -> list[SegmentBoundary]:
    """Return boundaries for any large keys, ascending by ``sort_key``, a struct whose first field is ``key_hash``.

    Sampling only affects boundary placement. The count is capped near ``_MAX_BOUNDARIES`` regardless of table size.
    """
    total_rows = df.count()
    target_rows = get_segment_rows(df)
    if total_rows <= target_rows:
        return []
    balanced_size = total_rows // (
        _SEGMENTS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    segment_size = max(
        min(target_rows, balanced_size),
        target_rows // 10,
        total_rows // _MAX_BOUNDARIES,
        1,
    )
    samples_per_segment = min(_SAMPLES_PER_SEGMENT, segment_size)
    boundaries_df = (
        df.sample(samples_per_segment / segment_size, seed=0)
        .select(sort_key.alias("position"))
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("position.key_hash").orderBy("position")
            ),
        )
        .where(F.col("place") % samples_per_segment == 0)
        .select(
            "position.key_hash", "place", F.to_json("position", _JSON_TIMESTAMP_OPTIONS)
        )
    )
    return [
        SegmentBoundary(key_hash, position_json)
        for key_hash, _, position_json in sorted(boundaries_df.collect())
    ]


def assign_segments(
    df: DataFrame, sort_key: Column, boundaries: Sequence[SegmentBoundary]
) -> DataFrame:
    """Set each row's segment to the number of boundaries less than or equal to its sort key.

    Uses a binary search with one projection per step which, unlike a lambda, supports whole-stage codegen.
    Each step determines one bit of the segment number by comparing with the midpoint of the remaining range.
    """
    segmented_df = df.withColumns({"_position": sort_key, SEGMENT_COLUMN: F.lit(0)})
    array_type = ArrayType(segmented_df.schema["_position"].dataType)
    segment = F.col(SEGMENT_COLUMN)
    for bit in reversed(range(len(boundaries).bit_length())):
        stride = 1 << bit
        midpoints_json = ",".join(
            boundary.position for boundary in boundaries[stride - 1 :: 2 * stride]
        )
        midpoint = F.get(
            F.from_json(
                F.lit(f"[{midpoints_json}]"), array_type, _JSON_TIMESTAMP_OPTIONS
            ),
            segment,
        )
        segmented_df = segmented_df.withColumn(
            SEGMENT_COLUMN,
            segment * 2 + is_true(midpoint <= F.col("_position")).cast("int"),
        )
    return segmented_df.drop("_position")
