"""Maintain the volume threshold table and recalibrate it from historical bars."""

from pyspark.sql import DataFrame

from tickloom import schemas
from tickloom.operators.volume import merge_limits, percentile_limits
from tickloom.sources.layers import Lake
from tickloom.sources.versioned import SnapshotTable


def limits_table(lake: Lake, initial_thresholds: DataFrame) -> SnapshotTable:
    """Return the lake's volume threshold table. ``initial_thresholds`` only seeds version 0."""
    schema = f"{schemas.VOLUME_THRESHOLD_SCHEMA}, merge_action STRING, bar_count BIGINT"
    table = SnapshotTable(lake.spark, lake.path("volume_limits"), schema)
    table.write(
        initial_thresholds.selectExpr(
            "*", "string(NULL) AS merge_action", "bigint(NULL) AS bar_count"
        ),
        version_no=0,
    )
    return table


def recalibrate_limits(
    table: SnapshotTable, bars: DataFrame, anomaly_rate: float = 0.01
) -> None:
    """Upsert thresholds that flag about ``anomaly_rate`` of each ticker's bars. Previous versions remain readable."""
    table.write(merge_limits(table.read(), percentile_limits(bars, 1 - anomaly_rate)))
