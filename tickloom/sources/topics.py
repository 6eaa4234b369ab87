"""Message topics backed by Kafka, or by a folder of Parquet files with the same envelope schema.

Both return ``schemas.ENVELOPE_SCHEMA`` rows and both publish the outgoing messages from ``operators.messages``.
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tickloom import defaults, schemas
from tickloom.folders import Folder, write_parquet
from tickloom.functions.columns import is_true
from tickloom.primitives.sequences import Sequences
from tickloom.schemas import PARTITION_COLUMNS
from tickloom.sources.checkpoints import (
    read_committed_kafka_offsets,
    get_last_committed_batch,
    is_same_file,
    get_processed_files,
    count_unprocessed_rows,
)
from tickloom.sources.offsets import (
    POSITION_SCHEMA,
    filter_from_offsets,
    get_log_end_offsets,
    with_current_offset,
)
from tickloom.sources.tables import create_empty_df, stream_files

STARTING_OFFSETS = ("earliest", "latest")
NUM_PRODUCERS = 16
_SEND_ORDER_COLUMNS = ["sent_at", "sequence_no"]


def _validate_starting_offsets(starting: str) -> None:
    if starting not in STARTING_OFFSETS:
        raise ValueError(
            f"starting must be one of {STARTING_OFFSETS}, not {starting!r}"
        )


def _read_offsets(folder: Folder) -> DataFrame:
    return folder.spark.read.schema(POSITION_SCHEMA).parquet(folder.path)


def _compute_partition_lag(offset_ranges: DataFrame, is_processed: Column) -> DataFrame:
    """Compute per-partition lag from offset ranges, each with a ``messages`` count and a ``last`` offset."""
    current_offset = F.max(F.when(is_processed, F.col("last"))) + 1
    log_end_offset = F.max("last") + 1
    return offset_ranges.groupBy(*PARTITION_COLUMNS).agg(
        current_offset.alias("current_offset"),
        log_end_offset.alias("log_end_offset"),
        (log_end_offset - current_offset).alias("offset_lag"),
        F.sum(F.when(is_processed, 0).otherwise(F.col("messages"))).alias(
            "backlog_messages"
        ),
    )


@dataclass(frozen=True)
class FileTopic:
    """Messages stored as Parquet: an archived topic, or a landing folder that a single producer appends to."""

    spark: SparkSession
    path: str
    name: str = defaults.TICK_TOPIC
    partitions: int = defaults.TOPIC_PARTITIONS
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        if not self._folder.exists():
            return create_empty_df(self.spark, schemas.ENVELOPE_SCHEMA)
        return (
            self.spark.read.schema(schemas.ENVELOPE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def subscribe(
        self, starting: str = "earliest", checkpoint: str | None = None
    ) -> DataFrame:
        """Stream the topic.

        ``latest`` skips the messages already in each partition on the first run. The starting offsets are saved
        under ``checkpoint``, so a restart never skips messages that arrived while the consumer was stopped.
        """
        _validate_starting_offsets(starting)
        if starting == "latest" and checkpoint is None:
            raise ValueError(
                "Starting at the latest position needs a checkpoint folder to remember it in."
            )
        if not self._folder.exists():
            self._folder.make()
        messages = stream_files(
            self.spark, self.path, schemas.ENVELOPE_SCHEMA, self.files_per_batch
        )
        if checkpoint is None:
            return messages
        offsets_folder = self._settled_start(starting, Folder(self.spark, checkpoint))
        return (
            filter_from_offsets(messages, _read_offsets(offsets_folder))
            if offsets_folder.names()
            else messages
        )

    def backlog(self, checkpoint: str, progress: StreamingQueryProgress) -> int:
        """Count the landed messages that the stream with this checkpoint had not processed as of the given batch."""
        return count_unprocessed_rows(self.read(), checkpoint, progress.batchId)

    def lag(self, checkpoint: str) -> DataFrame:
        """Return the consumer lag per partition, based on the batches committed in ``checkpoint``."""
        messages = self.read().withColumn("file", F.input_file_name())
        file_stats = messages.groupBy(*PARTITION_COLUMNS, "file").agg(
            F.max("offset_no").alias("last"), F.count("*").alias("messages")
        )
        processed_files = get_processed_files(
            self.spark, checkpoint, get_last_committed_batch(self.spark, checkpoint)
        )
        return _compute_partition_lag(
            file_stats.join(
                processed_files,
                is_same_file(file_stats["file"], processed_files["path"]),
                "left",
            ),
            F.isnotnull("path"),
        )

    def publish(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Append messages atomically and without a shuffle. Republishing the same ``batch_id`` is a no-op."""
        target = self._folder / f"batch-{batch_id or uuid.uuid4().hex}"
        if not target.exists():
            with self._folder.staging() as staging_folder:
                write_parquet(self.addressed(messages), staging_folder.path)
                staging_folder.move_to(target)

    def addressed(self, messages: DataFrame) -> DataFrame:
        """Convert outgoing messages to the envelope schema, assigning the topic, partition and offset.

        A key always maps to the same partition. Offsets may have gaps, so the producer's ``sequence_no`` is used as
        the offset. It must be unique and increase across publishes, like an ingestion sequence number.
        """
        return messages.select(
            F.lit(self.name).alias("topic"),
            F.pmod(F.xxhash64("msg_key"), F.lit(self.partitions)).alias("partition_no"),
            F.col("sequence_no").alias("offset_no"),
            "msg_key",
            "msg_value",
            F.col("sent_at").alias("broker_time"),
        )

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _settled_start(self, starting: str, checkpoint: Folder) -> Folder:
        """Return the starting offsets folder, writing it on the first run. It is empty for ``earliest``."""
        offsets_folder = checkpoint / "positions"
        if not offsets_folder.exists():
            with checkpoint.staging() as staging_folder:
                if starting == "latest":
                    write_parquet(get_log_end_offsets(self.read()), staging_folder.path)
                staging_folder.move_to(offsets_folder)
        return offsets_folder


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

    spark: SparkSession
    bootstrap_servers: str
    name: str = defaults.TICK_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)
    senders: int = NUM_PRODUCERS

    def connector_options(self, **extra_options: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **extra_options,
            **self.options,
        }

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.load(
                format="kafka", **self.connector_options(subscribe=self.name)
            )
        )

    def subscribe(
        self, starting: str = "earliest", checkpoint: str | None = None
    ) -> DataFrame:
        """Stream the topic. The connector saves the starting offsets in each query's own checkpoint."""
        _validate_starting_offsets(starting)
        options = self.connector_options(subscribe=self.name, startingOffsets=starting)
        return from_kafka(self.spark.readStream.load(format="kafka", **options))

    def backlog(self, checkpoint: str, progress: StreamingQueryProgress) -> int:
        """Return the total lag between a batch's end offsets and the latest broker offsets it reported."""
        (source,) = progress.sources
        end_offsets, latest_offsets = (
            json.loads(offsets_json)[self.name]
            for offsets_json in (source.endOffset, source.latestOffset)
        )
        return sum(
            latest - end_offsets.get(partition, 0)
            for partition, latest in latest_offsets.items()
        )

    def lag(self, checkpoint: str) -> DataFrame:
        """Return the consumer lag per partition, based on the batches committed in ``checkpoint``."""
        messages = with_current_offset(
            self.read(), read_committed_kafka_offsets(self.spark, checkpoint)
        )
        is_processed = is_true(F.col("offset_no") < F.col("current_offset"))
        return _compute_partition_lag(
            messages.withColumns({"last": F.col("offset_no"), "messages": F.lit(1)}),
            is_processed,
        )

    def publish(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Publish messages with at-least-once delivery. The connector cannot deduplicate on ``batch_id``."""
        sorted_df = partition_and_sort_by_producer(messages, self.senders)
        to_kafka(sorted_df).write.save(
            format="kafka", **self.connector_options(topic=self.name)
        )


Topic = FileTopic | KafkaTopic


def open_topic(
    spark: SparkSession,
    uri: str,
    name: str = defaults.TICK_TOPIC,
    batch_size: int | None = None,
) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port/topic``, or a ``FileTopic`` for any other URI or path.

    ``batch_size`` limits each micro-batch: in offsets for a Kafka topic, or in files for a file topic.
    """
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme == "kafka":
        options = {"maxOffsetsPerTrigger": str(batch_size)} if batch_size else {}
        return KafkaTopic(
            spark, parsed_uri.netloc, parsed_uri.path.strip("/") or name, options
        )
    return FileTopic(spark, uri, name, files_per_batch=batch_size)


def partition_and_sort_by_producer(
    messages: DataFrame, num_producers: int = NUM_PRODUCERS
) -> DataFrame:
    """Create one partition per producer, sorted oldest first. Kafka preserves per-key order only within a producer."""
    return messages.repartitionById(
        num_producers, _producer_index(num_producers)
    ).sortWithinPartitions(*_SEND_ORDER_COLUMNS)


def with_send_numbers(
    messages: DataFrame, num_producers: int = NUM_PRODUCERS
) -> DataFrame:
    """Add the producer index (``sender_no``) and send order (``send_no``) used by ``partition_and_sort_by_producer``.

    Unlike publishing, numbering does not require all of a hot key's messages to be in one task.
    """
    assigned_df = messages.withColumn(
        "sender_no", _producer_index(num_producers).cast("long")
    )
    return (
        Sequences.by_sample(assigned_df, ["sender_no"], _SEND_ORDER_COLUMNS)
        .running(send_no=(F.sum, F.lit(1)))
        .table()
    )


def _producer_index(num_producers: int) -> Column:
    return F.pmod(F.hash("msg_key"), F.lit(num_producers))


def from_kafka(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the envelope schema."""
    return records.select(
        "topic",
        F.col("partition").cast("long").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("broker_time"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Map outgoing messages to the ``key`` and ``value`` columns that the Kafka connector expects."""
    return messages.selectExpr("msg_key AS key", "msg_value AS value")
