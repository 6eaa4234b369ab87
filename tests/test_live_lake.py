"""Tests for streaming lake operations: consumer lag, history, migration and checkpoint loss. All data is synthetic."""

from dataclasses import replace
from itertools import count
from pathlib import Path

import pytest

from tests.comparison import rows, values
from tests.samples import at, make_df, land_file, make_message, make_tick_json
from tickloom import schemas
from tickloom.folders import Folder
from tickloom.jobs import migration, storage
from tickloom.jobs.backfill import backfill_silver
from tickloom.jobs.catalog import register_layer
from tickloom.jobs.migration import MigrationError, migrate
from tickloom.plans.definitions import duckdb_sql
from tickloom.plans.live_lake import lake_history_job
from tickloom.sources.layers import Lake
from tickloom.sources.topics import FileTopic, KafkaTopic
from tickloom.streaming.medallion import LAYERS, QUALITY_LAYERS, Medallion


@pytest.fixture
def job(spark, lake, tmp_path) -> Medallion:
    return Medallion(
        FileTopic(spark, str(tmp_path / "a topic")), lake, starting="earliest"
    )


def send(job: Medallion, *minutes: int, price: float = 10.0) -> None:
    """Write one file per tick to the topic, using the tick's minute as its offset and volume."""
    for minute in minutes:
        tick = make_tick_json(time=at(minutes=minute), price=price, volume=minute)
        land_file(job.topic.path, schemas.ENVELOPE_SCHEMA, [make_message(minute, tick)])


def test_layer_lag_uses_only_committed_batches(job):
    send(job, 1, 5)
    replace(job, layers=["bronze", "silver"]).run()
    send(job, 9)
    for marker in Path(job.lake.checkpoint("silver"), "commits").iterdir():
        marker.unlink()
    assert rows(job.lag().drop("topic", "partition_no")) == [
        ("bronze", 6, 10, 4, 1),
        ("gold", None, 10, None, 3),
        ("silver", None, 10, None, 3),
    ]


def test_kafka_lag_uses_checkpoint_offsets(spark, tmp_path, monkeypatch):
    # Write a fake checkpoint in the format used by Spark's Kafka source.
    offset_log = 'v1\n{"batchWatermarkMs":0,"conf":{"a":"1"}}\n{"stock_prices":{"0":4}}'
    for subdir, content in (("offsets", offset_log), ("commits", "v1")):
        Folder(spark, str(tmp_path / subdir)).add_text("0", content)
    messages_df = make_df(
        spark,
        schemas.ENVELOPE_SCHEMA,
        [
            make_message(3, None),
            make_message(7, None),
            make_message(2, None, partition=1),
        ],
    )
    monkeypatch.setattr(KafkaTopic, "read", lambda _: messages_df)
    lag_df = KafkaTopic(spark, "one.invalid:9092").lag(str(tmp_path))
    assert rows(lag_df.drop("topic")) == [(0, 4, 8, 4, 1), (1, None, 3, None, 1)]


@pytest.mark.parametrize("chained", [False, True])
def test_checkpoint_reset_adds_only_missing_rows_to_each_layer(job, chained):
    job = replace(job, layers=LAYERS + QUALITY_LAYERS, chained=chained)
    send(job, 0, price=0)
    for checkpoints, minutes in (
        ("first", (1, 5)),
        ("second", (9,)),
        ("second", (13,)),
        ("third", ()),
    ):
        send(job, *minutes)
        replace(job, lake=replace(job.lake, checkpoints=checkpoints)).run()
    assert values(job.lake.bronze.read(), "offset_no") == [0, 1, 5, 9, 13]
    assert values(job.lake.silver.read(), "offset_no") == [1, 5, 9, 13]
    assert values(job.lake.gold.read(), "total_volume") == (
        [1, 5, 9] if chained else [0, 1, 5, 9]
    )
    assert (
        job.lake.quarantine.read().count() == job.lake.quality_log.read().count() == 1
    )


@pytest.mark.parametrize("chained", [False, True])
def test_migrated_lake_resumes_streaming_without_source_lake(
    spark, job, tmp_path, chained
):
    # Run twelve batches so the metadata logs are compacted once before the migration and again after it.
    job = replace(
        job,
        topic=replace(job.topic, files_per_batch=1),
        silver_fields={"feed": "source"},
        chained=chained,
    )
    send(job, *range(12))
    replace(job, delay_seconds=600).run()
    send(job, 12)
    replace(job, layers=["bronze"]).run()
    backfill_silver(job.lake, [at(0).date()], job.silver_fields)
    migrated_job = migrate(job, str(tmp_path / "new root"))
    for path in filter(Path.is_file, Path(job.lake.root).rglob("*")):
        path.write_bytes(b"corrupted on purpose")
    send(job, *range(13, 22))
    replace(migrated_job, delay_seconds=600).run()
    assert values(
        spark.read.parquet(migrated_job.lake.bronze.path), "offset_no"
    ) == list(range(22))
    silver_df = migrated_job.lake.silver.read_evolved().select("offset_no", "feed")
    assert rows(silver_df) == [(offset, "vendor") for offset in range(22)]
    assert values(migrated_job.lake.gold.read(), "total_volume") == list(range(11))


@pytest.mark.parametrize("failing_step", ["_continue_numbering", "copy_missing_to"])
def test_interrupted_migration_rejects_reads_until_completed(
    spark, job, tmp_path, monkeypatch, failing_step
):
    send(job, 1, 5)
    job.run()
    new_root = str(tmp_path / "new")
    patch_target = migration if failing_step.startswith("_") else Folder
    call_counter = count()
    original_step = getattr(patch_target, failing_step)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            patch_target,
            failing_step,
            lambda *args: original_step(*args) if next(call_counter) < 2 else 1 / 0,
        )
        migrate(job, new_root)
    with pytest.raises(OSError, match="unfinished"):
        Lake(spark, new_root).silver.read()
    migrated_job = migrate(job, new_root)
    send(job, 9)
    migrated_job.run()
    assert migrate(job, new_root).lake == migrated_job.lake
    assert values(migrated_job.lake.silver.read(), "offset_no") == [1, 5, 9]
    assert values(migrated_job.lake.gold.read(), "total_volume") == [1, 5]


def test_migration_fails_when_target_differs_from_source(job, tmp_path, monkeypatch):
    send(job, 1)
    replace(job, layers=["bronze"]).run()
    original_append = migration.append_to_folder
    monkeypatch.setattr(
        migration,
        "append_to_folder",
        lambda stream_df, *args: original_append(
            stream_df.where("offset_no < 0"), *args
        ),
    )
    with pytest.raises(MigrationError):
        migrate(job, str(tmp_path / "new"))


def test_registered_table_reads_compacted_files_instead_of_small_files(spark, job):
    job = replace(job, layers=["silver"])
    for minute in range(3):
        if minute == 2:
            small_files = list(
                Path(job.lake.silver.path).glob("trade_date=*/*.parquet")
            )
            storage.compact(job.lake.silver, ["ticker"])
        send(job, minute)
        job.run()
    for path in small_files:
        path.write_bytes(b"corrupted on purpose")
    register_layer(job.lake.silver, "compacted_silver")
    assert values(spark.table("compacted_silver"), "offset_no") == [0, 1, 2]
