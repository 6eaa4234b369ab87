"""Replay a stored table into a landing folder, one batch at a time.

Which records a stream treats as late depends on how its input arrives. Replaying history in deterministic
batches makes a backfill reproducible and shows how a job behaves across stops and restarts.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import DAY
from tickloom.folders import Folder, staged_parts, write_parquet
from tickloom.functions.clock import is_before, period_number
from tickloom.functions.columns import is_true
from tickloom.primitives.joins import broadcast_if_small
from tickloom.schemas import PARTITION_COLUMNS
from tickloom.workspace import materialize


def land_batches(
    df: DataFrame, batch_expr: Column, landing_path: str, count: int | None = None
) -> Iterator[int]:
    """Land batches in ascending order of the integer ``batch_expr``, yielding each batch number once it has landed.

    If ``count`` is given, batches are numbered from 0 and the numbers of empty batches are yielded too.
    """
    landing_folder = Folder(df.sparkSession, landing_path)
    with staged_parts(df, batch_expr, landing_folder) as staged_batches:
        for batch_no in sorted({*staged_batches, *range(count or 0)}):
            if batch_no in staged_batches:
                staged_batches[batch_no].move_to(
                    landing_folder / f"delivery={batch_no}"
                )
            yield batch_no


def land_batches_by_cutoff(
    df: DataFrame, time_col: str, cutoff: datetime, landing_path: str
) -> Iterator[int]:
    """Land two batches: the rows before the cutoff, then the remaining rows."""
    return land_batches(df, (~is_before(time_col, cutoff)).cast("int"), landing_path)


def land_daily_batches(
    df: DataFrame, time_col: str, landing_path: str
) -> Iterator[int]:
    """Land one batch for each UTC date that has rows, oldest first."""
    return land_batches(df, period_number(time_col, DAY), landing_path)


def land_batches_by_offset(
    messages: DataFrame, cutoffs: Sequence[datetime], landing_path: str
) -> Iterator[int]:
    """Land one batch per cutoff, up to each partition's highest broker offset before that cutoff, then the rest."""
    max_offset_exprs = [
        F.max(F.when(is_before("broker_time", cutoff), F.col("offset_no")))
        for cutoff in cutoffs
    ]
    cutoff_offsets = materialize(
        messages.groupBy(*PARTITION_COLUMNS).agg(
            F.array(*max_offset_exprs).alias("ends")
        )
    )
    past_cutoff_flags = [
        (~is_true(F.col("offset_no") <= F.col("ends")[i])).cast("int")
        for i in range(len(cutoffs))
    ]
    batched_df = (
        messages.join(broadcast_if_small(cutoff_offsets), PARTITION_COLUMNS)
        .withColumn("part_no", sum(past_cutoff_flags))
        .drop("ends")
    )
    return land_batches(
        batched_df, F.col("part_no"), landing_path, count=len(cutoffs) + 1
    )


def land_backlog(
    df: DataFrame, time_col: str, num_intervals: int, landing_path: str
) -> None:
    """Write a backlog in equal time intervals, oldest first, since streams read files in modification time order."""
    min_micros, max_micros = df.select(
        F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
    ).first()
    if min_micros is None:
        return
    interval_micros = (max_micros - min_micros) // num_intervals + 1
    for start in range(min_micros, max_micros + 1, interval_micros):
        write_parquet(
            df.where(
                ~is_before(time_col, start)
                & is_before(time_col, start + interval_micros)
            ),
            landing_path,
        )
