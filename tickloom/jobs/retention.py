"""Archive the data quality log and enforce its retention period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.defaults import LOG_RETENTION_SECONDS
from tickloom.functions.clock import timestamp_literal, plus_seconds, utc_date
from tickloom.functions.columns import coalesce_zero
from tickloom.sources.layers import Lake
from tickloom.sources.versioned import (
    SnapshotTable,
    collect_partition_dates,
    build_date_filter,
)
from tickloom.workspace import ScratchSpace, materialize


class LogArchive:
    """Stores log lines partitioned by date, so a purge rewrites only the partition that contains the cutoff."""

    def __init__(self, lake: Lake):
        schema = f"{schemas.LOG_LINE_SCHEMA}, log_date DATE"
        self.table = SnapshotTable(
            lake.spark, lake.path("log_archive"), schema, ["log_date"]
        )

    def store(self, log_lines: DataFrame) -> None:
        """Idempotently insert log lines that are not yet archived, merging late arrivals into their date partitions.

        Duplicates within a single load are preserved.
        """
        lines = log_lines.select(
            *schemas.column_names(schemas.LOG_LINE_SCHEMA),
            utc_date("log_time").alias("log_date"),
        )
        if not self.table.versions():
            self.table.write(lines)
            return
        with ScratchSpace() as scratch:
            new_lines = scratch.table(lines.exceptAll(self._on_dates_of(lines)))
            if not new_lines.isEmpty():
                self.table.write(
                    self._on_dates_of(new_lines)
                    .unionByName(new_lines)
                    .hint("rebalance", "log_date")
                )

    def purge(self, retention_seconds: int = LOG_RETENTION_SECONDS) -> DataFrame:
        """Delete lines more than ``retention_seconds`` older than the latest line, and return a summary per date."""
        stats_before = materialize(self._dates())
        latest_micros = stats_before.select(F.unix_micros(F.max("newest"))).first()[0]
        if latest_micros is not None:
            self._remove_before(
                plus_seconds(timestamp_literal(latest_micros), -retention_seconds),
                stats_before,
            )
        stats_after = self._dates().selectExpr(
            "log_date", "lines AS kept", "oldest AS oldest_kept"
        )
        return stats_before.join(stats_after, "log_date", "left").select(
            "log_date",
            coalesce_zero("kept").alias("kept_count"),
            (F.col("lines") - coalesce_zero("kept")).alias("purged_count"),
            "oldest_kept",
        )

    def _remove_before(self, cutoff: Column, partition_stats: DataFrame) -> None:
        if affected_dates := collect_partition_dates(
            partition_stats.where(F.col("oldest") < cutoff), "log_date"
        ):
            boundary_partition = self.table.read().where(
                build_date_filter([max(affected_dates)], "log_date")
            )
            self.table.write(
                boundary_partition.where(F.col("log_time") >= cutoff),
                emptied=affected_dates,
            )
            self.table.discard_superseded()

    def _on_dates_of(self, lines: DataFrame) -> DataFrame:
        return self.table.read().where(
            build_date_filter(collect_partition_dates(lines, "log_date"), "log_date")
        )

    def _dates(self) -> DataFrame:
        lines_by_date = self.table.read().groupBy("log_date")
        return lines_by_date.agg(
            F.count("*").alias("lines"),
            F.min("log_time").alias("oldest"),
            F.max("log_time").alias("newest"),
        )
