"""Maintenance for Parquet layers: file statistics, write history, compaction and export."""

import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import TARGET_FILE_BYTES
from tickloom.folders import Folder, staged_parts, write_parquet
from tickloom.functions.clock import utc_date
from tickloom.functions.columns import is_true, coalesce_zero
from tickloom.primitives.sequences import Sequences
from tickloom.schemas import MESSAGE_ID_COLUMNS
from tickloom.sources.layers import (
    COMPACTED_ROWS,
    COMPACTION_DONE,
    COMPACTIONS,
    REPLACED_FILES,
    Lake,
    Layer,
    relative_file_path,
)
from tickloom.sources.tables import create_empty_df
from tickloom.sources.versioned import AppendTable

# Sort compacted files by each layer's common filter columns.
COMPACTION_ORDER = {
    "bronze": MESSAGE_ID_COLUMNS,
    "silver": ("ticker", "time_text"),
    "gold": ("ticker", "window_start"),
}


def data_files(layer: Layer) -> DataFrame:
    """List the ``path`` and ``length`` of the active data files, including empty ones, without opening them."""
    reader = layer.spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    listings = [files.select("path", "length") for files in layer.scans(reader)]
    return reduce(
        DataFrame.unionByName,
        listings,
        create_empty_df(layer.spark, "path STRING, length BIGINT"),
    )


def layer_stats(layers: Mapping[str, Layer]) -> DataFrame:
    """Return row, partition, file and byte counts per layer. A low average file size means compaction is needed."""
    totals = reduce(
        DataFrame.unionByName,
        [_layer_totals(name, layer) for name, layer in layers.items()],
    )
    return totals.withColumn(
        "avg_file_bytes", F.try_divide("total_bytes", "file_count")
    )


def _layer_totals(name: str, layer: Layer) -> DataFrame:
    partitions = layer.read().groupBy(*layer.partition_by).count().select("count")
    partition_count = F.count("count") if layer.partition_by else F.lit(0).cast("long")
    return partitions.unionByName(data_files(layer), allowMissingColumns=True).select(
        F.lit(name).alias("layer"),
        coalesce_zero(F.sum("count")).alias("row_count"),
        partition_count.alias("partition_count"),
        F.count("length").alias("file_count"),
        coalesce_zero(F.sum("length")).alias("total_bytes"),
    )


def stored_rows(lake: Lake, as_of: datetime | None = None) -> DataFrame:
    """Union the bronze, silver and gold rows, optionally as of an earlier timestamp.

    The result has the columns ``layer``, ``trade_date``, ``ticker``, ``volume`` and ``flags``.
    """

    def read_layer(layer: Layer) -> DataFrame:
        return layer.as_of_time(as_of) if as_of else layer.read()

    bronze = read_layer(lake.bronze).selectExpr(
        "'bronze' AS layer", "trade_date", "ticker_key AS ticker"
    )
    silver = read_layer(lake.silver).selectExpr(
        "'silver' AS layer", "trade_date", "ticker", "volume"
    )
    gold = read_layer(lake.gold).select(
        F.lit("gold").alias("layer"),
        utc_date("window_start").alias("trade_date"),
        "ticker",
        F.col("total_volume").alias("volume"),
        is_true(F.col("is_anomaly")).cast("int").alias("flags"),
    )
    return bronze.unionByName(silver, allowMissingColumns=True).unionByName(
        gold, allowMissingColumns=True
    )


def daily_totals(lake: Lake) -> DataFrame:
    """Return the row count, distinct ticker count, total volume and anomaly count per layer and date."""
    return (
        stored_rows(lake)
        .groupBy("layer", "trade_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("ticker").alias("ticker_count"),
            F.sum("volume").alias("total_volume"),
            F.sum("flags").alias("anomaly_count"),
        )
    )


def write_history(table: AppendTable, time_column: str) -> DataFrame:
    """Return one row per non-empty write with its timestamp, ``time_column`` range, and row, file and byte counts."""
    df = table.read().select(
        "version_no",
        "written_at",
        time_column,
        "_metadata.file_path",
        "_metadata.file_size",
    )
    file_stats = df.groupBy("version_no", "file_path", "file_size").agg(
        F.count("*").alias("rows"),
        F.min(time_column).alias("first_time"),
        F.max(time_column).alias("last_time"),
        F.max("written_at").alias("written_at"),
    )
    writes = file_stats.groupBy("version_no").agg(
        F.sum("rows").alias("row_count"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.max("written_at").alias("written_at"),
        F.count("*").alias("file_count"),
        F.sum("file_size").alias("total_bytes"),
    )
    return (
        Sequences.by_number(writes, [], ["version_no"])
        .running(table_rows=(F.sum, "row_count"))
        .table()
    )


def layer_history(layer: Layer) -> DataFrame:
    """Return one row per non-empty micro-batch or backfill written to a layer, with its row, file and byte counts."""
    layer = layer.with_stamp()
    reader = layer.spark.read.schema(layer.schema)
    scans = [reader.parquet(path) for path in layer.locations()] or [reader.parquet()]
    written_at = F.col(layer.stamp).alias("written_at")
    metadata_dfs = [
        scan.select(written_at, "_metadata.file_path", "_metadata.file_size")
        for scan in scans
    ]
    file_stats = (
        reduce(DataFrame.union, metadata_dfs)
        .groupBy("written_at", "file_path", "file_size")
        .count()
    )
    writes = file_stats.groupBy(
        "written_at", F.unix_seconds("written_at").alias("second")
    ).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("file_count"),
        F.sum("file_size").alias("total_bytes"),
    )
    ordered_writes = Sequences.by_number(writes, [], ["second", "written_at"])
    return (
        ordered_writes.running(
            version_no=(F.sum, F.lit(1)), table_rows=(F.sum, "row_count")
        )
        .table()
        .drop("second")
    )


def as_of_version(layer: Layer, version_no: int) -> DataFrame:
    """Read a layer as of a version listed by ``layer_history`` (time travel)."""
    writes = layer_history(layer).where(F.col("version_no") <= version_no)
    return layer.as_of_time(
        writes.select(coalesce_zero(F.unix_micros(F.max("written_at")))).first()[0]
    )


def compact(
    layer: Layer, sort_by: Sequence[str], target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact files smaller than half of ``target_bytes`` into files of about ``target_bytes``.

    Output is range-partitioned on ``sort_by`` to enable data skipping with file statistics. Readers switch to the
    compacted files once the completion marker is written. Concurrent streaming appends are safe, and the original
    files are left in place for downstream streams.
    """
    candidates = data_files(layer).where(F.col("length") < target_bytes / 2)
    file_sizes = {relative_file_path(path): size for path, size in candidates.collect()}
    if len(file_sizes) < 2:
        return
    small_files = {
        folder: [path for path in paths if relative_file_path(path) in file_sizes]
        for folder, paths in layer.files().items()
    }
    sort_keys = [*layer.partition_by, *sort_by]
    repartitioned = layer.read_evolved(small_files).repartitionByRange(
        math.ceil(sum(file_sizes.values()) / target_bytes), *sort_keys
    )
    compaction_dir = (Folder(layer.spark, layer.path) / COMPACTIONS).new_child(
        uuid.uuid4().hex
    )
    write_parquet(
        repartitioned.sortWithinPartitions(*sort_keys),
        (compaction_dir / COMPACTED_ROWS).path,
        layer.partition_by,
    )
    replaced_files = layer.spark.createDataFrame(pa.table({"name": list(file_sizes)}))
    write_parquet(replaced_files.coalesce(1), (compaction_dir / REPLACED_FILES).path)
    compaction_dir.mark(COMPACTION_DONE)


def export_parquet(layer: Layer, target_path: str) -> Layer:
    """Export committed rows to a new, plain Parquet directory that is readable without a metadata log or checkpoint."""
    write_parquet(layer.read_evolved(), target_path, mode="errorifexists")
    return replace(layer, path=target_path, partition_by=(), format="parquet")


def append_in_parts(layer: Layer, df: DataFrame, part_no: Column) -> None:
    """Append to an unpartitioned layer, writing separate files for each value of the integer expression ``part_no``.

    This reproduces the file layout of a stream that writes one micro-batch per part.
    """
    layer_dir = Folder(layer.spark, layer.path)
    rebalanced = df.withColumn("part_no", part_no).hint("rebalance", "part_no")
    with staged_parts(rebalanced, F.col("part_no"), layer_dir) as parts:
        for part_id, part_dir in parts.items():
            for name in part_dir.names():
                (part_dir / name).move_to(layer_dir / f"{part_id}-{name}")
