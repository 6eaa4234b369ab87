"""Input and output helpers shared by the named queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.folders import Folder
from tickloom.operators import candles, gold, messages
from tickloom.sources.layers import Lake
from tickloom.sources.tables import read_table, table_path
from tickloom.sources.topics import FileTopic
from tickloom.workspace import create_scratch_folder

# Default cutoffs at which two-phase queries split the topic and the tick history, respectively.
RESTART_AT = datetime(2025, 3, 12, tzinfo=UTC)
RELOAD_AT = datetime(2025, 3, 5, tzinfo=UTC)


def create_output_lake(spark: SparkSession, output_root: str | None) -> Lake:
    """Create an empty output lake. Without a root, use scratch space that lasts for the application's lifetime."""
    if output_root and Folder(spark, output_root).names():
        raise FileExistsError(
            f"A named query builds its tables from the start, but {output_root} is not empty."
        )
    return Lake(spark, output_root or create_scratch_folder(spark))


def create_landing_folder(lake: Lake) -> str:
    return Folder(lake.spark, lake.path("landing")).make().path


def create_landing_topic(lake: Lake) -> FileTopic:
    """Create an empty topic to replay message batches into."""
    return FileTopic(lake.spark, create_landing_folder(lake))


def open_stored_topic(
    spark: SparkSession, data_dir: str, table: str = "tick_messages"
) -> FileTopic:
    path = table_path(data_dir, table)
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"There is no input table at {path}")
    return FileTopic(spark, path)


def read_stored_messages(
    spark: SparkSession, data_dir: str, table: str = "tick_messages"
) -> DataFrame:
    return open_stored_topic(spark, data_dir, table).read()


def stream_stored_messages(
    spark: SparkSession, data_dir: str, table: str = "tick_messages"
) -> DataFrame:
    """Read a stored topic as a stream, with all messages available at once."""
    return open_stored_topic(spark, data_dir, table).subscribe()


def load_topic_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold bars from all stored messages."""
    ticks = messages.timed_ticks(read_stored_messages(spark, data_dir))
    return gold.build_gold_bars(ticks, read_table(spark, data_dir, "volume_thresholds"))


def load_history_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return candles.clean_ticks(read_table(spark, data_dir, "tick_history"))


def load_history_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return candles.build_minute_bars(load_history_ticks(spark, data_dir))
