"""Table maintenance: backfills, time travel, schema evolution, exports, compaction and retention."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.defaults import DAY, HOUR, TARGET_FILE_BYTES
from tickloom.functions.clock import (
    is_before,
    period_number,
    period_start,
    plus_seconds,
    utc_date,
)
from tickloom.functions.columns import is_true
from tickloom.jobs import storage
from tickloom.jobs.backfill import backfill_silver, replay_bronze
from tickloom.jobs.catalog import register_layer
from tickloom.jobs.corrected_gold import CorrectedGold
from tickloom.jobs.retention import LogArchive
from tickloom.operators import gold, messages
from tickloom.operators.messages import TICK_COLUMNS
from tickloom.plans.common import (
    RESTART_AT,
    create_landing_topic,
    create_output_lake,
    read_stored_messages,
    load_topic_bars,
)
from tickloom.sources.deliveries import land_batches_by_cutoff, land_daily_batches
from tickloom.sources.layers import DATE_PARTITION_COLUMNS
from tickloom.sources.tables import read_table
from tickloom.sources.versioned import AppendTable, build_date_filter
from tickloom.streaming.runner import append_to_versioned_table
from tickloom.workspace import cached

OUTAGE_DATES = (date(2025, 3, 11), date(2025, 3, 12))
AS_OF_TIME = datetime(2025, 3, 12, 22, 55, tzinfo=UTC)

_DATED_TICK_SCHEMA = f"{schemas.TICK_SCHEMA}, trade_date DATE"

_ROWS_BY_LAYER_SQL = """
    SELECT 'silver' AS layer, trade_date, ticker, count(*) AS row_count, sum(volume) AS total_volume
    FROM IDENTIFIER(:silver)
    GROUP BY ALL
    UNION ALL
    SELECT 'gold', date_from_unix_date(int(floor(unix_seconds(window_start) / 86400))), ticker,
           count(*), sum(total_volume)
    FROM IDENTIFIER(:gold)
    GROUP BY ALL
"""


def bronze_replay_backfill(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    missed_dates: tuple[date, ...] = OUTAGE_DATES,
) -> DataFrame:
    """Backfill missing dates in silver by replaying them from bronze."""
    lake = create_output_lake(spark, output_root)
    lake.bronze.append(messages.to_bronze(read_table(spark, data_dir, "tick_messages")))
    lake.silver.append(
        messages.to_silver(
            replay_bronze(lake.bronze.read().where(~build_date_filter(missed_dates)))
        )
    )
    backfill_silver(lake, missed_dates)
    return lake.silver.read().select(
        *schemas.MESSAGE_ID_COLUMNS, *TICK_COLUMNS, "trade_date", "replayed"
    )


def bronze_write_history(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Stream the topic into a versioned bronze table in daily batches and return its write history for auditing."""
    lake = create_output_lake(spark, output_root)
    topic = create_landing_topic(lake)
    bronze = AppendTable(
        spark, lake.path("bronze"), schemas.BRONZE_SCHEMA, DATE_PARTITION_COLUMNS
    )
    bronze_df = messages.to_bronze(topic.subscribe())
    for _ in land_daily_batches(
        read_table(spark, data_dir, "tick_messages"), "broker_time", topic.path
    ):
        append_to_versioned_table(
            bronze_df, bronze, lake.checkpoint("bronze")
        ).awaitTermination()
    return storage.write_history(bronze, "kafka_timestamp").selectExpr(
        "version_no AS batch_no",
        "row_count",
        "table_rows",
        "first_time AS first_broker_time",
        "last_time AS last_broker_time",
        "written_at",
        "file_count",
        "total_bytes",
    )


def silver_as_of_version(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    version_no: int = 5,
) -> DataFrame:
    """Write one silver version per 12 hours of broker time and read the table as of ``version_no``."""
    silver = AppendTable(
        spark,
        create_output_lake(spark, output_root).path("silver"),
        _DATED_TICK_SCHEMA,
        DATE_PARTITION_COLUMNS,
    )
    ticks_df = messages.valid_ticks(read_stored_messages(spark, data_dir))
    silver.append_each(ticks_df, period_number("broker_time", 12 * HOUR))
    return silver.as_of_version(version_no).select(
        "version_no", *TICK_COLUMNS, "trade_date"
    )


def silver_as_of_time(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    moment: datetime = AS_OF_TIME,
) -> DataFrame:
    """Write silver at the end of each day and summarize the snapshot as of ``moment`` by trade date and symbol."""
    path = create_output_lake(spark, output_root).path("silver")
    silver = AppendTable(
        spark,
        path,
        f"{_DATED_TICK_SCHEMA}, event_time TIMESTAMP",
        DATE_PARTITION_COLUMNS,
    )
    ticks_df = messages.valid_ticks(read_stored_messages(spark, data_dir))
    next_midnight = plus_seconds(period_start("broker_time", DAY), DAY)
    silver.append_each(ticks_df, period_number("broker_time", DAY), clock=next_midnight)
    snapshot_df = silver.as_of_time(moment)
    return snapshot_df.groupBy("trade_date", "ticker").agg(
        F.count("*").alias("tick_count"),
        F.sum("volume").alias("total_volume"),
        F.max("event_time").alias("last_event_time"),
        F.max("written_at").alias("last_write_time"),
    )


def silver_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    widen_at: datetime = RESTART_AT,
) -> DataFrame:
    """Add vendor and currency columns to a live silver table without rewriting it. They are null for older rows."""
    lake = create_output_lake(spark, output_root)
    messages_df = read_stored_messages(spark, data_dir)
    new_columns = {"source_tag": "source", "currency": "currency"}
    old_schema_df = messages.valid_ticks(
        messages_df.where(is_before("broker_time", widen_at))
    )
    new_schema_df = messages.valid_ticks(
        messages_df.where(~is_before("broker_time", widen_at)), new_columns
    )
    lake.layer("silver", _DATED_TICK_SCHEMA, DATE_PARTITION_COLUMNS).append(
        old_schema_df.select(*TICK_COLUMNS, "trade_date")
    )
    evolved_silver = lake.layer(
        "silver",
        f"{_DATED_TICK_SCHEMA}, source_tag STRING, currency STRING",
        DATE_PARTITION_COLUMNS,
    )
    evolved_silver.append(
        new_schema_df.select(*TICK_COLUMNS, "trade_date", *new_columns)
    )
    return evolved_silver.read_evolved()


def silver_export(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Export silver as plain Parquet for external tools and summarize the export by trade date and symbol."""
    lake = create_output_lake(spark, output_root)
    lake.silver.append(
        messages.to_silver(messages.valid_ticks(read_stored_messages(spark, data_dir)))
    )
    exported_df = storage.export_parquet(lake.silver, lake.path("silver_export")).read()
    return exported_df.groupBy("trade_date", "ticker").agg(
        F.count("*").alias("row_count"),
        F.min("price").alias("lowest_price"),
        F.max("price").alias("highest_price"),
        F.sum("volume").alias("total_volume"),
    )


def gold_compaction(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write gold in hourly batches to simulate a stream, then compact the resulting small files."""
    lake = create_output_lake(spark, output_root)
    storage.append_in_parts(
        lake.gold, load_topic_bars(spark, data_dir), period_number("window_start", HOUR)
    )
    files_before = storage.data_files(lake.gold).count()
    storage.compact(lake.gold, storage.COMPACTION_ORDER["gold"], target_bytes)
    file_counts = {
        "files_before": files_before,
        "files_after": storage.data_files(lake.gold).count(),
    }
    return lake.gold.read().withColumns(
        {name: F.lit(count).cast("long") for name, count in file_counts.items()}
    )


def gold_late_merge(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    merge_at: datetime = RESTART_AT,
) -> DataFrame:
    """Upsert late-arriving data into gold, replacing the affected bars and inserting new ones."""
    lake = create_output_lake(spark, output_root)
    topic = create_landing_topic(lake)
    gold_table = CorrectedGold(lake, read_table(spark, data_dir, "volume_thresholds"))
    for _ in land_batches_by_cutoff(
        read_stored_messages(spark, data_dir), "broker_time", merge_at, topic.path
    ):
        gold_table.start(topic.subscribe()).awaitTermination()
    return gold_table.changes_since(merge_at)


@contextmanager
def _build_silver_and_gold(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the silver and gold DataFrames, caching the ticks so the topic is parsed only once."""
    parsed_df = messages.with_event_time(
        messages.parse_ticks(read_stored_messages(spark, data_dir))
    )
    with cached(
        parsed_df.select(
            *schemas.MESSAGE_ID_COLUMNS, *TICK_COLUMNS, "event_time", "trade_date"
        )
    ) as ticks_df:
        bars_df = gold.build_gold_bars(
            ticks_df, read_table(spark, data_dir, "volume_thresholds")
        )
        yield messages.to_silver(ticks_df.where(messages.has_valid_price())), bars_df


def layer_file_stats(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write all three layers and report their row counts, file counts and sizes to detect small-file problems."""
    lake = create_output_lake(spark, output_root)
    lake.bronze.append(messages.to_bronze(read_table(spark, data_dir, "tick_messages")))
    with _build_silver_and_gold(spark, data_dir) as (silver_df, bars_df):
        lake.silver.append(silver_df)
        lake.gold.append(bars_df)
    return storage.layer_stats(
        {"bronze": lake.bronze, "silver": lake.silver, "gold": lake.gold}
    )


def layer_catalog_job(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    first_until: date = RESTART_AT.date(),
    prefix: str | None = None,
) -> DataFrame:
    """Register silver and gold in the catalog, append later dates, refresh the tables and query row counts with SQL.

    The tables are named ``<prefix>_silver`` and ``<prefix>_gold``. By default, each run generates a unique prefix.
    """
    lake = create_output_lake(spark, output_root)
    prefix = prefix or f"lake_{uuid.uuid4().hex[:12]}"
    table_names = {"silver": f"{prefix}_silver", "gold": f"{prefix}_gold"}
    in_first_batch = is_true(F.col("trade_date") < first_until)
    with _build_silver_and_gold(spark, data_dir) as (silver_df, bars_df):
        dated_bars_df = bars_df.withColumn("trade_date", utc_date("window_start"))
        for batch_filter in (in_first_batch, ~in_first_batch):
            lake.silver.append(silver_df.where(batch_filter))
            lake.gold.append(dated_bars_df.where(batch_filter).drop("trade_date"))
            register_layer(lake.silver, table_names["silver"])
            register_layer(lake.gold, table_names["gold"])
    return spark.sql(_ROWS_BY_LAYER_SQL, args=table_names)


def log_retention_purge(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Store the quality log, enforce its 30-day retention and report what was removed."""
    archive = LogArchive(create_output_lake(spark, output_root))
    archive.store(read_table(spark, data_dir, "log_lines"))
    return archive.purge()
