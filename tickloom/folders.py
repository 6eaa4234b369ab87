"""Folder operations and Parquet writes on any Hadoop file system. Existing data is never overwritten."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from tickloom.session import PARQUET_SETTINGS, default_settings


class Folder:
    """Path wrapper providing file system operations that Spark's readers and writers do not expose."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._location)

    def is_mounted(self) -> bool:
        """Return whether the path is on a locally mounted file system rather than HDFS or an object store."""
        return self._file_system.getUri().getScheme() == "file"

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._location)
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def numbered(self, key: str) -> list[int]:
        """Return the numbers of entries named ``<key>=<number>``, in ascending order."""
        prefix = f"{key}="
        return sorted(
            int(name.removeprefix(prefix))
            for name in self.names()
            if name.startswith(prefix)
        )

    def matching(self, pattern: str) -> list[list[str]]:
        """Return the entries matching a glob pattern, each as path components relative to this folder."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        statuses = (
            self._file_system.globStatus(
                Folder(self.spark, f"{escaped_path}/{pattern}")._location
            )
            or []
        )
        return [
            status.getPath().toString().split("/")[-pattern.count("/") - 1 :]
            for status in statuses
        ]

    def mark(self, name: str) -> None:
        """Create an empty marker file, which becomes visible atomically on every file system."""
        self._file_system.createNewFile((self / name)._location)

    def add_text(self, name: str, text: str) -> None:
        """Write a small text file atomically."""
        with self.staging() as staging_dir:
            with closing(
                self._file_system.create((staging_dir / name)._location)
            ) as output:
                output.write(text.encode())
            (staging_dir / name).move_to(self / name)

    def copy_missing_to(self, target: Folder) -> None:
        """Copy this small file or folder tree, skipping files already in the target. Each file is copied atomically."""
        if not self.is_file():
            for (name,) in self.matching("*"):
                (self / name).copy_missing_to(target / name)
        elif not target.exists():
            with Folder(
                self.spark, target.path.rpartition("/")[0]
            ).staging() as staging_dir:
                copy_args = (
                    self._file_system,
                    self._location,
                    staging_dir._file_system,
                    (staging_dir / "copy")._location,
                )
                self.spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
                    *copy_args, False, self._file_system.getConf()
                )
                (staging_dir / "copy").move_to(target)

    def make(self) -> Folder:
        self._file_system.mkdirs(self._location)
        return self

    def new_child(self, name: str) -> OwnedFolder:
        """Create a subfolder, raising ``FileExistsError`` if it already exists."""
        child = OwnedFolder(self.spark, f"{self.path}/{name}")
        if child.exists():
            raise FileExistsError(child.path)
        child.make()
        return child

    def temporary_child(self, name: str) -> OwnedFolder:
        """Create a subfolder that is deleted when the application exits."""
        child = self.new_child(name)
        self._file_system.deleteOnExit(child._location)
        return child

    @contextmanager
    def staging(self) -> Iterator[OwnedFolder]:
        """Yield a new hidden staging folder, deleting it and any remaining contents on exit."""
        staging_dir = self.new_child(f"_staging-{uuid.uuid4().hex}")
        try:
            yield staging_dir
        finally:
            staging_dir.discard()


class OwnedFolder(Folder):
    """A folder created by the current run. Only these folders can be moved or deleted."""

    def __truediv__(self, name: str) -> OwnedFolder:
        return OwnedFolder(self.spark, f"{self.path}/{name}")

    def move_to(self, target: Folder) -> OwnedFolder:
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"Could not move {self.path} to {target.path}")
        return OwnedFolder(self.spark, target.path)

    def discard(self) -> None:
        self._file_system.delete(self._location, True)


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "append"
) -> None:
    with default_settings(rows.sparkSession, PARQUET_SETTINGS):
        rows.write.parquet(path, mode=mode, partitionBy=list(partition_by) or None)


@contextmanager
def staged_parts(
    rows: DataFrame, part_no: Column, parent: Folder, partition_by: Sequence[str] = ()
) -> Iterator[dict[int, OwnedFolder]]:
    """Stage rows partitioned by an integer expression in one pass, and yield the folders by ascending part number."""
    with parent.staging() as staging_dir:
        write_parquet(
            rows.withColumn("part_no", part_no),
            staging_dir.path,
            ["part_no", *partition_by],
        )
        yield {
            number: staging_dir / f"part_no={number}"
            for number in staging_dir.numbered("part_no")
        }
