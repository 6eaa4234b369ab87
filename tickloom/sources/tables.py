"""Batch and streaming readers for the input tables in a data folder, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.folders import Folder

SCHEMAS = {
    "tick_messages": schemas.ENVELOPE_SCHEMA,
    "dead_letter_messages": schemas.ENVELOPE_SCHEMA,
    "quote_polls": schemas.POLL_SCHEMA,
    "tick_history": schemas.TICK_HISTORY_SCHEMA,
    "consumer_offsets": schemas.CONSUMER_OFFSET_SCHEMA,
    "log_lines": schemas.LOG_LINE_SCHEMA,
    "volume_thresholds": schemas.VOLUME_THRESHOLD_SCHEMA,
    "watchlists": schemas.WATCHLIST_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_ticks_and_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tick and dead-letter messages into one DataFrame."""
    paths = [
        table_path(data_dir, name) for name in ("tick_messages", "dead_letter_messages")
    ]
    return (
        spark.read.schema(schemas.ENVELOPE_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(*paths)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_files(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or every Parquet file that arrives in a folder or its subfolders."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Folder(spark, path).is_file():
        # The file source rejects a single file's path, but accepts a glob that matches only that file.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return reader.parquet(path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from unions and joins."""
    return spark.read.schema(schema).parquet().where("false")
