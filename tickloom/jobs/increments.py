"""Incremental loads, run as one streaming micro-batch each.

The streaming checkpoint tracks which offsets or files have been loaded, so each row is processed
exactly once regardless of its arrival time or timestamps.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.sources.versioned import (
    SnapshotTable,
    collect_partition_dates,
    build_date_filter,
)
from tickloom.workspace import ScratchSpace


def merge_increment(
    table: SnapshotTable,
    updates: DataFrame,
    batch_no: int,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Merge a batch into a table with the same schema, skipping batches that are already committed.

    Only the affected ``trade_date`` partitions are read and rewritten.
    """
    if table.has_version(batch_no):
        return
    with ScratchSpace() as scratch:
        if batch_no:
            updates = scratch.table(updates)
            updates = merge_fn(
                table.read().where(build_date_filter(collect_partition_dates(updates))),
                updates,
            )
        # Rebalance after the aggregation, or every task would write a small file to every date partition.
        table.write(updates.hint("rebalance", "trade_date"), batch_no)
