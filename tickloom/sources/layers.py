"""Append-only tables, and the data lake that organizes them into bronze, silver and gold layers."""

import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.folders import Folder
from tickloom.functions.clock import timestamp_literal
from tickloom.session import PARQUET_SETTINGS, default_settings
from tickloom.sources.tables import create_empty_df

# Compaction folder layout. Each compaction has its data, the names of the files it replaces, and a commit marker.
COMPACTIONS = "_compactions"
COMPACTED_ROWS = "rows"
REPLACED_FILES = "replaced"
COMPACTION_DONE = "_done"

# Spark's file sink commit log, and the output folder for a layer's streams after the first.
STREAM_LOG = "_spark_metadata"
LATER_STREAMS = "_streams"
# Marker files written to the destination root at the start and end of a lake migration.
MOVE_BEGUN = "_move_begun"
MOVE_DONE = "_move_done"
_WRITE_TARGET_PREFIX = "writes-to-"

DATE_PARTITION_COLUMNS = ("trade_date",)


def is_streaming_sink(folder: Folder) -> bool:
    """Return whether this Parquet folder is a streaming file sink, identified by its commit log."""
    return (folder / STREAM_LOG).exists()


def relative_file_path(path: str) -> str:
    """Return the file name with its partition folder, which is unique in a layer and stays valid if the lake moves."""
    folder, _, name = path.rpartition("/")
    partition = folder.rpartition("/")[2]
    return unquote(f"{partition}/{name}") if "=" in partition else name


@dataclass(frozen=True)
class Layer:
    """A table stored in a folder. Writes may add columns beyond ``schema``, which are null for older rows.

    Readers of a streaming Parquet sink see only the files that the stream committed.
    Batch appends to such a layer therefore go to its ``_backfill`` subfolder, a stream with a new checkpoint
    gets its own subfolder, and ``read`` returns their union.

    ``stamp`` optionally names the column that holds each row's write timestamp.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    stamp: str | None = None

    def append(self, df: DataFrame) -> None:
        target = (
            self._backfill_path
            if is_streaming_sink(Folder(self.spark, self.path))
            else self.path
        )
        with default_settings(df.sparkSession, PARQUET_SETTINGS):
            df.write.save(
                target,
                self.format,
                "append",
                list(self.partition_by) or None,
                mergeSchema=True,
            )

    def read(self) -> DataFrame:
        """Read all committed rows, selecting only the declared columns."""
        return self._combine(self.scans(self._reader())).select(self._empty().columns)

    def read_evolved(
        self, files: Mapping[str, Collection[str]] | None = None
    ) -> DataFrame:
        """Read with schema merging to include columns added by any write. This opens every file's footer."""
        return self._combine(
            self.scans(
                self.spark.read.format(self.format).option("mergeSchema", True), files
            )
        )

    def read_stream(self) -> DataFrame:
        """Stream the rows appended to this layer by streaming or batch writes."""
        reader = self.spark.readStream.format(self.format)
        if self.format == "delta":
            return reader.load(self.path)
        folders = [Folder(self.spark, path).make().path for path in self.folders()]
        return reduce(
            DataFrame.unionByName, map(reader.schema(self.schema).load, folders)
        )

    def stream_folder(self, checkpoint: str) -> str:
        """Return a stream's output path, which is chosen and recorded in its checkpoint before the first run.

        A new checkpoint restarts batch IDs at 0, and an existing sink would skip the IDs it has already committed.
        """
        checkpoint_folder = Folder(self.spark, checkpoint)
        if not checkpoint_folder.names() and is_streaming_sink(
            Folder(self.spark, self.path)
        ):
            checkpoint_folder.mark(_WRITE_TARGET_PREFIX + uuid.uuid4().hex)
        sink_ids = [
            name.removeprefix(_WRITE_TARGET_PREFIX)
            for name in checkpoint_folder.names()
            if name.startswith(_WRITE_TARGET_PREFIX)
        ]
        return f"{self.path}/{LATER_STREAMS}/{sink_ids[0]}" if sink_ids else self.path

    def written_by_others(self, checkpoint: str) -> DataFrame | None:
        """Return the rows not written by the stream with this checkpoint, or None if no other location has data."""
        other_paths = set(self.locations()) - {self.stream_folder(checkpoint)}
        return (
            self._combine(map(self._reader().load, other_paths))
            if other_paths
            else None
        )

    def as_of_time(self, timestamp: datetime | int) -> DataFrame:
        """Return the rows written at or before ``timestamp``."""
        return (
            self.with_stamp()
            .read()
            .where(F.col(self.stamp) <= timestamp_literal(timestamp))
        )

    def with_stamp(self) -> "Layer":
        """Return this layer with its write timestamp column included in the declared schema."""
        if self.stamp is None:
            raise ValueError(
                f"The rows of {self.path} do not say when they were written."
            )
        is_declared = self.stamp in self._empty().columns
        return (
            self
            if is_declared
            else replace(self, schema=f"{self.schema}, {self.stamp} TIMESTAMP")
        )

    def folders(self) -> list[str]:
        """List the folders that writers may append to."""
        streams_folder = Folder(self.spark, self.path) / LATER_STREAMS
        return [
            self.path,
            self._backfill_path,
            *((streams_folder / name).path for name in streams_folder.names()),
        ]

    def locations(self) -> list[str]:
        """List the folders that contain data. The list is empty before the first write."""
        return [path for path in self.folders() if Folder(self.spark, path).names()]

    def files(self) -> dict[str, list[str]]:
        """Return the active data files by base folder, excluding those replaced by compaction."""
        compactions = self.compactions()
        manifests = self.spark.read.schema("name STRING").parquet(
            *((compaction / REPLACED_FILES).path for compaction in compactions)
        )
        replaced_files = set(manifests.toArrow()["name"].to_pylist())
        folders = [
            *self.locations(),
            *((compaction / COMPACTED_ROWS).path for compaction in compactions),
        ]
        return {
            folder: [
                unquote(uri)
                for uri in self._reader().load(folder).inputFiles()
                if relative_file_path(uri) not in replaced_files
            ]
            for folder in folders
        }

    def scans(
        self,
        reader: DataFrameReader,
        files: Mapping[str, Collection[str]] | None = None,
    ) -> list[DataFrame]:
        """Load one DataFrame per data folder with ``reader``, optionally restricted to ``files``."""
        if files is None and not self.compactions():
            return [reader.load(path) for path in self.locations()]
        files_by_folder = self.files() if files is None else files
        return [
            reader.option("basePath", folder).load(list(paths))
            for folder, paths in files_by_folder.items()
            if paths
        ]

    def compactions(self) -> list[Folder]:
        """List the folders of completed compactions."""
        folder = Folder(self.spark, self.path) / COMPACTIONS
        return [folder / name for name, _ in folder.matching(f"*/{COMPACTION_DONE}")]

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format(self.format)
        return reader if self.format == "delta" else reader.schema(self.schema)

    @property
    def _backfill_path(self) -> str:
        return f"{self.path}/_backfill/rows"

    def _empty(self) -> DataFrame:
        return create_empty_df(self.spark, self.schema)

    def _combine(self, dfs: Iterable[DataFrame]) -> DataFrame:
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            dfs,
            self._empty(),
        )


@dataclass(frozen=True)
class Lake:
    """The layout of tables and streaming checkpoints under a root path."""

    spark: SparkSession
    root: str
    format: str = "parquet"
    checkpoints: str = "checkpoints"

    @cached_property
    def _folder(self) -> Folder:
        folder = Folder(self.spark, self.root)
        if (folder / MOVE_BEGUN).exists() and not (folder / MOVE_DONE).exists():
            raise OSError(
                f"{self.root} holds an unfinished copy of a lake. Run its migration again."
            )
        return folder

    def path(self, name: str) -> str:
        return (self._folder / name).path

    def checkpoint(self, name: str) -> str:
        return self.path(f"{self.checkpoints}/{name}")

    def layer(
        self,
        name: str,
        schema: str,
        partition_by: tuple[str, ...] = (),
        stamp: str | None = None,
    ) -> Layer:
        return Layer(
            self.spark, self.path(name), schema, partition_by, self.format, stamp
        )

    def layer_for(
        self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> Layer:
        """Return a layer whose schema is derived from ``df``."""
        return self.layer(name, df.schema.toNullable().toDDL(), partition_by)

    @property
    def bronze(self) -> Layer:
        """All raw messages, partitioned by the date the broker received them."""
        return self.layer(
            "bronze", schemas.BRONZE_SCHEMA, DATE_PARTITION_COLUMNS, "ingestion_time"
        )

    @property
    def silver(self) -> Layer:
        """Ticks with a positive price, partitioned by the date in the tick payload."""
        return self.layer(
            "silver", schemas.SILVER_SCHEMA, DATE_PARTITION_COLUMNS, "processed_time"
        )

    @property
    def gold(self) -> Layer:
        """Finalized bars with their volume anomaly flag."""
        return self.layer("gold", schemas.GOLD_SCHEMA, stamp="written_at")

    @property
    def quarantine(self) -> Layer:
        """Messages rejected by the silver layer."""
        return self.layer("quarantine", schemas.QUARANTINE_SCHEMA)

    @property
    def quality_log(self) -> Layer:
        """One failure log line per rejected message, used by the data quality alarm."""
        return self.layer("quality_log", schemas.LOG_LINE_SCHEMA)
