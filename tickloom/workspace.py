"""Intermediate results, written to the cluster's shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tickloom.folders import Folder, OwnedFolder, write_parquet
from tickloom.session import SHUFFLE_CLEANUP_SETTINGS, default_settings, is_local


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out: it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the application ends, and return its path."""
    return _create_temp_folder(spark).path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, so that several steps can reuse it.

    The result is written to a scratch table, from which each step reads only the rows and columns it needs.
    """
    return _write_and_reload(rows, _create_temp_folder(rows.sparkSession))


class ScratchSpace:
    """Manages a job's intermediate tables and deletes them when the ``with`` block exits.

    The job's result must not depend on these tables, so call ``materialize`` as the last step.
    """

    def __init__(self) -> None:
        self._folders: list[OwnedFolder] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._folders:
            self._folders.pop().discard()

    def table(self, rows: DataFrame) -> DataFrame:
        folder = _create_temp_folder(rows.sparkSession)
        self._folders.append(folder)
        return _write_and_reload(rows, folder)

    def only_table(self, rows: DataFrame) -> DataFrame:
        """Write a scratch table, then delete all earlier ones. ``rows`` may safely depend on the earlier tables."""
        materialized_df = self.table(rows)
        while len(self._folders) > 1:
            self._folders.pop(0).discard()
        return materialized_df


def _create_temp_folder(spark: SparkSession) -> OwnedFolder:
    return Folder(spark, get_shared_root(spark)).temporary_child(
        f"tickloom-{uuid.uuid4().hex}"
    )


def _write_and_reload(rows: DataFrame, folder: OwnedFolder) -> DataFrame:
    with default_settings(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        write_parquet(rows, folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
