"""Operations on the streaming lake: maintenance, consumer lag, time travel, migration and checkpoint loss."""

from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.defaults import TARGET_FILE_BYTES
from tickloom.functions.clock import timestamp_literal, is_before
from tickloom.functions.columns import coalesce_zero
from tickloom.jobs import storage
from tickloom.jobs.migration import migrate
from tickloom.plans.common import (
    RESTART_AT,
    create_landing_topic,
    create_output_lake,
    read_stored_messages,
    open_stored_topic,
)
from tickloom.sources.deliveries import (
    land_batches,
    land_daily_batches,
    land_batches_by_offset,
)
from tickloom.sources.layers import Lake
from tickloom.sources.tables import create_empty_df, read_table
from tickloom.streaming.medallion import LAYERS, Medallion
from tickloom.workspace import materialize

COMPACT_AT = MEASURE_AT = datetime(2025, 3, 14, tzinfo=UTC)
STOP_AT = {
    "gold": datetime(2025, 3, 11, tzinfo=UTC),
    "silver": datetime(2025, 3, 12, tzinfo=UTC),
    "bronze": datetime(2025, 3, 13, tzinfo=UTC),
}

_LAYER_STATE_SCHEMA = (
    "layer STRING, delivery_date DATE, table_rows BIGINT, added_rows BIGINT, ticker_count BIGINT, "
    "total_volume BIGINT, version_no BIGINT, written_at TIMESTAMP"
)


def _create_medallion_job(
    spark: SparkSession, data_dir: str, output_root: str | None
) -> Medallion:
    """Create a three-layer pipeline on a new lake, reading an initially empty topic from its earliest offsets."""
    lake = create_output_lake(spark, output_root)
    return Medallion(
        create_landing_topic(lake),
        lake,
        read_table(spark, data_dir, "volume_thresholds"),
        starting="earliest",
    )


def live_lake_upkeep_job(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    widen_at: datetime = RESTART_AT,
    compact_at: datetime = COMPACT_AT,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Stream through schema evolution and small-file compaction, then return each silver and gold row once."""
    evolved_job = replace(
        _create_medallion_job(spark, data_dir, output_root),
        silver_fields={"source_tag": "source"},
    )
    lake = evolved_job.lake
    initial_job = replace(evolved_job, silver_fields={}, thresholds=None)
    phase = (
        F.when(is_before("broker_time", widen_at), 0)
        .when(is_before("broker_time", compact_at), 1)
        .otherwise(2)
    )
    for phase_no in land_batches(
        read_stored_messages(spark, data_dir), phase, evolved_job.topic.path, count=3
    ):
        if phase_no == 2:
            for name in ("silver", "gold"):
                storage.compact(
                    getattr(lake, name), storage.COMPACTION_ORDER[name], target_bytes
                )
        (evolved_job if phase_no else initial_job).run()
    silver = replace(
        lake.silver, schema=f"{schemas.SILVER_SCHEMA}, source_tag STRING"
    ).read()
    ticks = silver.selectExpr(
        "'silver' AS layer",
        "ticker",
        "time_text",
        "timestamp(NULL) AS window_start",
        "price",
        "volume",
        "source_tag",
    )
    bars = lake.gold.read().selectExpr(
        "'gold' AS layer",
        "ticker",
        "window_start",
        "avg_price AS price",
        "total_volume AS volume",
        "is_anomaly",
        "anomaly_reason",
    )
    return ticks.unionByName(bars, allowMissingColumns=True)


def ingest_lag_job(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    measure_at: datetime = MEASURE_AT,
) -> DataFrame:
    """Stop the layers one after another, and report each one's lag per partition before and after they catch up."""
    job = _create_medallion_job(spark, data_dir, output_root)
    cutoffs = [*STOP_AT.values(), measure_at]
    batch_iter = land_batches_by_offset(
        read_stored_messages(spark, data_dir), cutoffs, job.topic.path
    )
    for name in STOP_AT:
        next(batch_iter)
        replace(job, layers=[name]).run()
    next(batch_iter)
    stopped_lag = materialize(job.lag().select(F.lit("stopped").alias("stage"), "*"))
    for _ in batch_iter:
        job.run()
    return stopped_lag.union(job.lag().select(F.lit("resumed"), "*"))


def lake_history_job(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Stream the topic in daily batches, then report each layer's state and latest write as of each batch's end."""
    job = _create_medallion_job(spark, data_dir, output_root)
    drained_at = {}
    for epoch_day in land_daily_batches(
        read_stored_messages(spark, data_dir), "broker_time", job.topic.path
    ):
        job.run()
        drained_at[epoch_day] = datetime.now(UTC)
    histories = [
        storage.layer_history(getattr(job.lake, name)).withColumn("layer", F.lit(name))
        for name in LAYERS
    ]
    writes = materialize(reduce(DataFrame.unionByName, histories))
    states = [
        _layer_state_as_of(job.lake, writes, as_of).withColumn(
            "delivery_date", F.date_from_unix_date(F.lit(epoch_day))
        )
        for epoch_day, as_of in drained_at.items()
    ]
    empty_df = create_empty_df(spark, _LAYER_STATE_SCHEMA)
    previous_row_count = coalesce_zero(
        F.lag("table_rows").over(Window.partitionBy("layer").orderBy("delivery_date"))
    )
    all_states = reduce(DataFrame.unionByName, states, empty_df.drop("added_rows"))
    return all_states.withColumn(
        "added_rows", F.col("table_rows") - previous_row_count
    ).select(empty_df.columns)


def _layer_state_as_of(lake: Lake, writes: DataFrame, as_of: datetime) -> DataFrame:
    """Return one summary row per layer as of the given timestamp, including empty layers."""
    all_layers = lake.spark.range(1).select(
        F.explode(F.lit(list(LAYERS))).alias("layer")
    )
    earlier_writes = writes.where(
        F.col("written_at") <= timestamp_literal(as_of)
    ).select("layer", "version_no", "written_at")
    snapshot = storage.stored_rows(lake, as_of).withColumn("is_row", F.lit(True))
    combined = snapshot.unionByName(earlier_writes, allowMissingColumns=True)
    combined = combined.unionByName(all_layers, allowMissingColumns=True)
    return combined.groupBy("layer").agg(
        F.count("is_row").alias("table_rows"),
        F.count_distinct("ticker").alias("ticker_count"),
        F.sum("volume").alias("total_volume"),
        F.max("version_no").alias("version_no"),
        F.max("written_at").alias("written_at"),
    )


def lake_migration_job(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    old_root: str | None = None,
    new_root: str | None = None,
    move_at: datetime = RESTART_AT,
) -> DataFrame:
    """Migrate a lake to a new root, resume streaming there, and return each root's totals by layer, date and symbol."""
    job = _create_medallion_job(spark, data_dir, output_root)
    old_job = replace(
        job, lake=create_output_lake(spark, old_root or job.lake.path("old"))
    )
    is_post_migration = (~is_before("broker_time", move_at)).cast("int")
    batch_iter = land_batches(
        read_stored_messages(spark, data_dir),
        is_post_migration,
        job.topic.path,
        count=2,
    )
    next(batch_iter)
    old_job.run()
    new_job = migrate(old_job, new_root or job.lake.path("new"))
    for _ in batch_iter:
        new_job.run()
    old_rows, new_rows = (
        storage.stored_rows(pipeline.lake) for pipeline in (old_job, new_job)
    )
    combined = old_rows.withColumn("lake_root", F.lit("old")).union(
        new_rows.withColumn("lake_root", F.lit("new"))
    )
    totals = F.count("*").alias("row_count"), F.sum("volume").alias("total_volume")
    return combined.groupBy("lake_root", "layer", "trade_date", "ticker").agg(*totals)


def checkpoint_reset_job(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    reset_at: datetime = RESTART_AT,
) -> DataFrame:
    """Restart the job on its existing lake with fresh checkpoints, and count the retained and added rows."""
    job = _create_medallion_job(spark, data_dir, output_root)
    pre_reset_messages = read_stored_messages(spark, data_dir).where(
        is_before("broker_time", reset_at)
    )
    for _ in land_batches(pre_reset_messages, F.lit(0), job.topic.path):
        job.run()
    keys = "layer", "trade_date", "ticker"
    pre_reset_counts = materialize(
        storage.stored_rows(job.lake).groupBy(*keys).agg(F.count("*").alias("kept"))
    )
    replace(
        job,
        topic=open_stored_topic(spark, data_dir),
        lake=replace(job.lake, checkpoints="fresh_checkpoints"),
    ).run()
    retained_count = coalesce_zero(F.sum("kept"))
    added_count = F.count_if(F.isnull("kept")) - retained_count
    grouped = (
        storage.stored_rows(job.lake)
        .unionByName(pre_reset_counts, allowMissingColumns=True)
        .groupBy(*keys)
    )
    return grouped.agg(
        retained_count.alias("kept_rows"),
        added_count.alias("added_rows"),
        F.sum("volume").alias("total_volume"),
    )
