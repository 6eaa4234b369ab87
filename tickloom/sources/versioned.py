"""Parquet tables that store each write in its own ``version_no=<n>`` folder.

Each version is committed at most once. This makes repeated loads and replayed micro-batches idempotent, and
time travel only requires reading a subset of the folders. A table supports one writer at a time.

Each write goes to a new ``attempt`` folder and is committed by a sibling marker file that names it. No atomic
rename is needed, so tables also work on object stores, and partial writes left by a crash are never read.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.folders import Folder, OwnedFolder, staged_parts, write_parquet
from tickloom.functions.clock import timestamp_literal
from tickloom.sources.tables import create_empty_df
from tickloom.workspace import ScratchSpace

_COMMIT_MARKER_PREFIX = "_committed-"


class _VersionedTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self._own: dict[int, OwnedFolder] = {}

    def versions(self) -> list[int]:
        return list(self._committed())

    def latest_version(self) -> int | None:
        return max(self.versions(), default=None)

    def has_version(self, version_no: int) -> bool:
        return bool(self._committed(version_no))

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def _committed(self, version_no: int | None = None) -> dict[int, Folder]:
        """Map committed versions to their data folders, oldest first. Lists only ``version_no`` if given."""
        markers = self.folder.matching(
            f"version_no={'*' if version_no is None else version_no}/{_COMMIT_MARKER_PREFIX}*"
        )
        attempts = sorted(
            (
                int(dir_name.partition("=")[2]),
                marker.removeprefix(_COMMIT_MARKER_PREFIX),
            )
            for dir_name, marker in markers
        )
        return {
            version: self._version_folder(version) / f"attempt={attempt_id}"
            for version, attempt_id in attempts
        }

    def _version_folder(self, version_no: int) -> Folder:
        return self.folder / f"version_no={version_no}"

    def _declared_columns(self) -> list[str]:
        return create_empty_df(self.spark, self.schema).columns

    def _scan(self, folders: Iterable[Folder], schema: str) -> DataFrame:
        empty_df = create_empty_df(self.spark, schema)
        paths = [folder.path for folder in folders]
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*paths).select(empty_df.columns) if paths else empty_df

    def _commit(self, version_no: int, write_data: Callable[[Folder], object]) -> bool:
        """Call ``write_data`` to create the data folder, then commit it. Return False if already committed."""
        if self.has_version(version_no):
            return False
        version_folder = self._version_folder(version_no)
        attempt_id = f"a{uuid.uuid4().hex}"
        if not version_folder.exists():
            self._own[version_no] = self.folder.new_child(f"version_no={version_no}")
        try:
            write_data(version_folder / f"attempt={attempt_id}")
        except Exception:
            self._discard(version_no)
            raise
        version_folder.mark(_COMMIT_MARKER_PREFIX + attempt_id)
        return True

    def _discard(self, version_no: int) -> None:
        """Delete a version if this instance created its folder."""
        if version_no in self._own:
            self._own.pop(version_no).discard()


class AppendTable(_VersionedTable):
    """An append-only versioned table. Reads include each row's ``version_no`` and ``written_at`` timestamp.

    ``written_at`` is the current timestamp unless the write supplies its own ``clock``.
    """

    def append(
        self, df: DataFrame, version_no: int | None = None, clock: Column | None = None
    ) -> bool:
        """Write one version, by default the next. Return False if it is already committed."""
        version_no = self.next_version() if version_no is None else version_no
        output_df = df.select(*self._declared_columns(), _written_at_column(clock))
        return self._commit(
            version_no,
            lambda target: write_parquet(output_df, target.path, self.partition_by),
        )

    def append_each(
        self,
        df: DataFrame,
        part_no: Column,
        first_version: int = 0,
        clock: Column | None = None,
    ) -> None:
        """Write one version per value of an integer expression, in ascending order, scanning the input once."""
        output_df = df.select(
            *self._declared_columns(),
            _written_at_column(clock),
            part_no.alias("part_no"),
        )
        with staged_parts(
            output_df, F.col("part_no"), self.folder, self.partition_by
        ) as parts:
            for version_no, staged_folder in enumerate(parts.values(), first_version):
                self._commit(version_no, staged_folder.move_to)

    def read(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read the given versions, or all versions by default."""
        listings = (
            [self._committed()] if versions is None else map(self._committed, versions)
        )
        folders = [folder for listing in listings for folder in listing.values()]
        return self._scan(
            folders, f"{self.schema}, written_at TIMESTAMP, version_no BIGINT"
        )

    def discard_before(self, version_no: int) -> None:
        """Delete the versions before ``version_no`` that this instance wrote."""
        for expired_version in [
            version for version in self._own if version < version_no
        ]:
            self._discard(expired_version)

    def rows(self) -> DataFrame:
        """Return all rows without the ``version_no`` and ``written_at`` metadata columns."""
        return self.read().drop("version_no", "written_at")

    def as_of_version(self, version_no: int) -> DataFrame:
        """Return the table as of the given version, inclusive."""
        return self.read().where(F.col("version_no") <= version_no)

    def as_of_time(self, timestamp: datetime) -> DataFrame:
        """Return the rows with ``written_at`` at or before the given timestamp."""
        return self.read().where(F.col("written_at") <= timestamp_literal(timestamp))


class SnapshotTable(_VersionedTable):
    """A table in which each version overwrites the partitions it contains, or the whole table if unpartitioned."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        if len(partition_by) > 1:
            raise ValueError("A snapshot table has at most one partition column.")
        super().__init__(spark, path, schema, partition_by)

    def write(
        self, df: DataFrame, version_no: int | None = None, emptied: Iterable[str] = ()
    ) -> bool:
        """Write one version, by default the next. Return False if it is already committed.

        The partitions listed in ``emptied`` are overwritten even if ``df`` has no rows for them.
        """

        def write_data(target: Folder) -> None:
            write_parquet(
                df.select(self._declared_columns()), target.path, self.partition_by
            )
            for value in emptied:
                (target / f"{self.partition_by[0]}={value}").make()

        return self._commit(
            self.next_version() if version_no is None else version_no, write_data
        )

    def write_changed_dates(self, df: DataFrame) -> None:
        """Overwrite only the date partitions in ``df`` whose rows differ from the stored data."""
        if not self.versions():
            self.write(df, 0)
            return
        (column,) = self.partition_by
        with ScratchSpace() as scratch:
            new_df = scratch.table(df.select(self._declared_columns()))
            old_df = self.read().where(
                build_date_filter(collect_partition_dates(new_df, column), column)
            )
            if changed_dates := collect_partition_dates(
                new_df.exceptAll(old_df).union(old_df.exceptAll(new_df)), column
            ):
                self.write(new_df.where(build_date_filter(changed_dates, column)))

    def read(self, version_no: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of the given version."""
        if (
            version_no is not None
            and not self.partition_by
            and (exact_match := self._committed(version_no))
        ):
            return self._scan(exact_match.values(), self.schema)
        return self._scan(
            {
                partition: folder / partition
                for _, folder, partition in self._copies(version_no)
            }.values(),
            self.schema,
        )

    def changed_since(self, version_no: int) -> list[str]:
        """Return the values of the partitions overwritten after the given version."""
        changed_partitions = {
            partition
            for version, _, partition in self._copies(None)
            if version > version_no
        }
        return sorted(dir_name.partition("=")[2] for dir_name in changed_partitions)

    def superseded(self) -> list[str]:
        """Return the paths of folders that are only needed to read earlier versions."""
        replaced = self._replaced(None)
        return [
            (folder / partition if partition else self._version_folder(version)).path
            for version, folder, partition in replaced
        ]

    def discard_superseded(self, version_no: int | None = None) -> None:
        """Delete data written by this instance that is superseded as of the given version, by default the latest.

        Files from other runs are never deleted; ``superseded`` lists them for storage lifecycle policies.
        """
        for version, folder, partition in self._replaced(version_no):
            if not partition:
                self._discard(version)
            elif version in self._own:
                (
                    self._own[version] / folder.path.rpartition("/")[2] / partition
                ).discard()

    def _copies(self, max_version: int | None) -> list[tuple[int, Folder, str]]:
        """List (version, data folder, partition name) entries, oldest first. The name is empty if unpartitioned."""
        return [
            (version, folder, partition)
            for version, folder in self._committed().items()
            if max_version is None or version <= max_version
            for partition in (folder.names() if self.partition_by else [""])
        ]

    def _replaced(self, max_version: int | None) -> list[tuple[int, Folder, str]]:
        entries = self._copies(max_version)
        latest_versions = {partition: version for version, _, partition in entries}
        return [
            (version, folder, partition)
            for version, folder, partition in entries
            if version != latest_versions[partition]
        ]


def collect_partition_dates(df: DataFrame, column: str = "trade_date") -> list[str]:
    """Collect the distinct dates of a partition column as strings, with null as the empty string."""
    return [
        row[0]
        for row in df.select(column)
        .distinct()
        .select(_date_as_string(column))
        .collect()
    ]


def build_date_filter(dates: Iterable[object], column: str = "trade_date") -> Column:
    """Build a partition-pruning filter for the given dates."""
    return _date_as_string(column).isin([str(date) for date in dates])


def _date_as_string(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _written_at_column(clock: Column | None) -> Column:
    return (F.current_timestamp() if clock is None else clock).alias("written_at")
