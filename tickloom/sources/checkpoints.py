"""Read-only access to a streaming query's progress through its checkpoint. The query need not be running."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.folders import Folder
from tickloom.sources.offsets import POSITION_SCHEMA
from tickloom.sources.tables import create_empty_df


def get_last_committed_batch(spark: SparkSession, checkpoint: str) -> int | None:
    return max(map(int, (Folder(spark, checkpoint) / "commits").names()), default=None)


def get_processed_files(
    spark: SparkSession, checkpoint: str, batch_id: int | None
) -> DataFrame:
    """Return the ``path`` of each file that a file stream processed up to and including ``batch_id``."""
    if batch_id is None:
        return create_empty_df(spark, "path STRING")
    source_log = spark.read.json(
        f"{checkpoint}/sources", "path STRING, batchId BIGINT", recursiveFileLookup=True
    )
    return source_log.where(source_log.batchId <= batch_id).select("path").distinct()


def is_same_file(left: Column, right: Column) -> Column:
    """Compare normalized file URIs, since Spark reports the same file as either ``file:/a`` or ``file:///a``."""
    return F.regexp_replace(left, ":/+", ":/") == F.regexp_replace(right, ":/+", ":/")


def count_unprocessed_rows(source_df: DataFrame, checkpoint: str, batch_id: int) -> int:
    """Count the rows in source files that a stream had not processed as of ``batch_id``, scanning only those files."""
    spark = source_df.sparkSession
    unprocessed_files = set(source_df.inputFiles()).difference(
        get_processed_files(spark, checkpoint, batch_id).toArrow()["path"].to_pylist()
    )
    return (
        spark.read.schema(source_df.schema).parquet(*unprocessed_files).count()
        if unprocessed_files
        else 0
    )


def read_committed_kafka_offsets(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the end offsets of a Kafka stream's last committed batch."""
    batch_id = get_last_committed_batch(spark, checkpoint)
    if batch_id is None:
        return create_empty_df(spark, POSITION_SCHEMA)
    lines = spark.read.text(f"{checkpoint}/offsets/{batch_id}").where(
        "value NOT LIKE '%batchWatermarkMs%'"
    )
    topics = lines.select(
        F.explode(F.from_json("value", "MAP<STRING, MAP<STRING, BIGINT>>")).alias(
            "topic", "ends"
        )
    )
    offsets = topics.select(
        "topic", F.explode("ends").alias("partition_no", "current_offset")
    )
    return offsets.withColumn("partition_no", F.col("partition_no").cast("long"))
