"""A consumer group that processes its backlog and commits its offsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.consumers import latest_committed_offsets
from tickloom.operators.messages import decode_messages
from tickloom.schemas import DECODED_MESSAGE_SCHEMA, column_names
from tickloom.sources.layers import Lake
from tickloom.sources.offsets import (
    POSITION_SCHEMA,
    advance_offsets,
    filter_from_offsets,
)
from tickloom.sources.versioned import AppendTable, SnapshotTable


class ConsumerGroup:
    """Stores a consumer group's decoded messages and offsets, writing one version of each table per run."""

    def __init__(self, lake: Lake, group_id: str):
        self.group_id = group_id
        self.decoded = AppendTable(
            lake.spark, lake.path(f"readers/{group_id}/decoded"), DECODED_MESSAGE_SCHEMA
        )
        self.positions = SnapshotTable(
            lake.spark, lake.path(f"readers/{group_id}/positions"), POSITION_SCHEMA
        )

    def resume(self, messages: DataFrame, offset_snapshots: DataFrame) -> DataFrame:
        """Decode, store and return the messages that the group has not consumed yet.

        The first run starts from the group's offsets in ``offset_snapshots``; later runs use the stored offsets.
        Offsets are derived from the stored messages, so a crash between the two writes causes no loss or duplicates.
        """
        version_no = self.positions.next_version()
        start_offsets = (
            self.positions.read()
            if version_no
            else latest_committed_offsets(offset_snapshots, self.group_id)
        )
        self.decoded.append(
            decode_messages(filter_from_offsets(messages, start_offsets)), version_no
        )
        consumed = (
            self.decoded.read()
            .where(F.col("version_no") == version_no)
            .select(column_names(DECODED_MESSAGE_SCHEMA))
        )
        self.positions.write(advance_offsets(start_offsets, consumed), version_no)
        return consumed
