"""Migrate a stopped pipeline's lake to a new root, where streaming can resume from the same position."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.folders import Folder
from tickloom.session import run_concurrently
from tickloom.sources.layers import (
    LATER_STREAMS,
    MOVE_BEGUN,
    MOVE_DONE,
    STREAM_LOG,
    Layer,
    is_streaming_sink,
)
from tickloom.streaming.medallion import Medallion
from tickloom.streaming.runner import append_to_folder

# Metadata log entry that Spark's file sink writes for a batch with no output files.
_EMPTY_BATCH = "v1"


class MigrationError(RuntimeError):
    """Raised when a copied layer does not match its source."""


def migrate(pipeline: Medallion, new_root: str) -> Medallion:
    """Copy the layers and checkpoints, validate the copied layers, and return a pipeline that uses ``new_root``.

    The source lake is not modified. Calling this again resumes an interrupted copy, and the target lake rejects
    reads and streaming writes until the completion marker is written. Checkpoints of layers that read an upstream
    layer rather than the topic are not copied, because they reference files in the source lake. Those layers
    replay their input and skip rows they already contain.
    """
    source_lake = pipeline.lake
    spark = pipeline.lake.spark
    target = Folder(spark, new_root)
    if not (target / MOVE_DONE).exists():
        if target.names() and not (target / MOVE_BEGUN).exists():
            raise FileExistsError(
                f"{new_root} holds something other than an unfinished copy."
            )
        target.mark(MOVE_BEGUN)
        run_concurrently(
            spark,
            *(
                partial(_copy_layer, getattr(source_lake, name), (target / name).path)
                for name in pipeline.layers
            ),
        )
        for name in [
            "starting_position",
            *(name for name in pipeline.layers if pipeline.upstream(name) is None),
        ]:
            Folder(spark, source_lake.checkpoint(name)).copy_missing_to(
                target / source_lake.checkpoints / name
            )
        target.mark(MOVE_DONE)
    return replace(pipeline, lake=replace(source_lake, root=new_root))


def _copy_layer(layer: Layer, path: str) -> None:
    """Copy each of the layer's directories atomically with a separate streaming query, then validate the copy."""
    spark = layer.spark
    source_df = layer.read_evolved()
    schema = source_df.select(
        *source_df.drop(*layer.partition_by).columns, *layer.partition_by
    ).schema
    for index, source in enumerate(Folder(spark, folder) for folder in layer.folders()):
        if not (is_streaming_sink(source) or source.names()):
            continue
        subpath = (
            source.path.removeprefix(layer.path)
            if is_streaming_sink(source)
            else f"/{LATER_STREAMS}/copied-{index}"
        )
        target = Folder(spark, path + subpath)
        stream_df = spark.readStream.schema(schema).parquet(source.path)
        append_to_folder(
            stream_df, replace(layer, path=target.path), f"{path}/_copying/{index}"
        ).awaitTermination()
        _continue_numbering(source / STREAM_LOG, target / STREAM_LOG)
    if _fingerprint(replace(layer, path=path).read_evolved()) != _fingerprint(
        source_df
    ):
        raise MigrationError(
            f"{path} differs from {layer.path}. Was its stream still running?"
        )


def _continue_numbering(source_log: Folder, target_log: Folder) -> None:
    """Pad the target sink's metadata log with the batch IDs that the streaming checkpoint expects.

    All copied files belong to batch 0, so later batches are empty and each ``.compact`` file is a copy of batch 0.
    """
    for name in source_log.names():
        if name.endswith(".compact") and (target_log / "0").exists():
            (target_log / "0").copy_missing_to(target_log / name)
        elif not (target_log / name).exists():
            target_log.add_text(name, _EMPTY_BATCH)


def _fingerprint(rows: DataFrame) -> tuple:
    """Return the schema, row count and sum of row hashes, independent of row and column order."""
    row_hash = F.xxhash64(*sorted(rows.columns)).cast("decimal(38, 0)")
    return sorted(rows.dtypes), *rows.select(F.count("*"), F.sum(row_hash)).first()
