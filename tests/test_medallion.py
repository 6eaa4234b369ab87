"""Tests for the medallion pipeline on synthetic messages: watermarks, restarts, starting offsets and failures."""

import os
import time
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, to_sorted_records, rows, values
from tests.samples import (
    at,
    make_df,
    land_file,
    make_message,
    make_messages_df,
    make_tick_json,
)
from tickloom import schemas
from tickloom.operators import messages
from tickloom.plans import ingestion
from tickloom.sources.tables import read_table
from tickloom.sources.topics import FileTopic
from tickloom.streaming.medallion import LAYERS, QUALITY_LAYERS, Medallion
from tickloom.streaming.progress import ProgressLog
from tickloom.streaming.runner import StreamFailure


class FakeTopic:
    """File-backed test topic that appends messages at increasing offsets."""

    def __init__(self, spark, path: Path):
        self.topic = FileTopic(spark, str(path))
        self.sent = 0

    def send(self, *payloads: str | None) -> None:
        land_file(
            self.topic.path,
            schemas.ENVELOPE_SCHEMA,
            [make_message(*entry) for entry in enumerate(payloads, self.sent)],
        )
        self.sent += len(payloads)


@pytest.fixture
def feed(spark, tmp_path) -> FakeTopic:
    return FakeTopic(spark, tmp_path / "topic")


def test_late_ticks_are_aggregated_until_watermark_closes_window(feed, lake):
    # Volumes are powers of two, so a total shows which ticks were counted.
    batches = [
        [("A", at(10), 1), ("A", None, 512), ("B", at(150), 2)],
        [("A", at(20), 4), ("B", at(180), 8)],
        [("A", at(30), 16), ("NEW", at(40), 32), ("B", at(600), 64)],
    ]
    for ticks in batches:
        feed.send(
            *(
                make_tick_json(ticker, event_time, volume=volume)
                for ticker, event_time, volume in ticks
            )
        )
        Medallion(feed.topic, lake, starting="earliest", layers=["gold"]).run()
    bars_df = lake.gold.read().select("window_start", "ticker", "total_volume")
    assert rows(bars_df) == [(at(0), "A", 5), (at(120), "B", 2), (at(180), "B", 8)]


@pytest.mark.parametrize("chained", [False, True])
def test_batch_written_but_not_checkpointed_is_not_duplicated(feed, lake, chained):
    job = Medallion(
        feed.topic,
        lake,
        starting="earliest",
        layers=LAYERS + QUALITY_LAYERS,
        chained=chained,
    )
    feed.send(
        make_tick_json(volume=1),
        make_tick_json(price=0, volume=2),
        make_tick_json(time="soon", volume=4),
        "plain text",
    )
    job.run()
    for layer_name in job.layers:
        # Delete the last commit marker to simulate a crash immediately after the write.
        commits_dir = Path(lake.checkpoint(layer_name)) / "commits"
        for marker in commits_dir.glob(
            f"*{max(int(path.name) for path in commits_dir.glob('[0-9]*'))}*"
        ):
            marker.unlink()
    feed.send(
        make_tick_json(time=at(5), volume=8), make_tick_json(time=at(days=1), volume=16)
    )
    job.run()
    job.run()

    assert values(lake.bronze.read(), "offset_no") == [0, 1, 2, 3, 4, 5]
    expected_silver = [
        (1, date(2024, 1, 2)),
        (4, None),
        (8, date(2024, 1, 2)),
        (16, date(2024, 1, 3)),
    ]
    assert rows(lake.silver.read().select("volume", "trade_date")) == expected_silver
    assert values(lake.gold.read(), "total_volume") == [1 + 8 if chained else 1 + 2 + 8]
    assert values(lake.quarantine.read(), "reason") == [
        "not_an_object",
        "price_not_positive",
    ]
    assert (
        lake.quality_log.read()
        .where("message LIKE 'DATA_QUALITY_FAILURE reason=%'")
        .count()
        == 2
    )
    assert (Path(lake.silver.path) / "trade_date=2024-01-03").is_dir()


def test_validated_gold_excludes_rejected_ticks(feed, lake):
    feed.send(
        make_tick_json(volume=1),
        make_tick_json(price=-1, volume=2),
        make_tick_json(time=at(minutes=3)),
    )
    Medallion(
        feed.topic,
        lake,
        {"AAA": 0},
        starting="earliest",
        layers=["gold"],
        validated_gold=True,
    ).run()
    assert rows(
        lake.gold.read().select("avg_price", "total_volume", "anomaly_reason")
    ) == [(10.0, 1, "1")]


@pytest.mark.parametrize("restarting", ["latest", "earliest"])
@pytest.mark.parametrize(
    "starting, expected", [("latest", [2]), ("earliest", [0, 1, 2])]
)
def test_starting_offsets_apply_only_to_first_run(
    feed, lake, starting, restarting, expected
):
    feed.send(make_tick_json(), make_tick_json())
    Medallion(feed.topic, lake, starting=starting, layers=["bronze"]).run()
    feed.send(make_tick_json())
    Medallion(feed.topic, lake, starting=restarting, layers=["bronze"]).run()
    assert values(lake.bronze.read(), "offset_no") == expected


def test_stream_rejects_layer_with_existing_batch_writes(spark, feed, lake):
    lake.bronze.append(messages.to_bronze(make_messages_df(spark, make_tick_json())))
    with pytest.raises(FileExistsError, match="batch"):
        Medallion(feed.topic, lake).run()
    assert lake.bronze.read().count() == 1


def test_layer_failure_stops_all_streams(spark, feed, lake):
    failing_thresholds_df = make_df(spark, "ticker STRING", [("AAA",)]).repartition(1)
    failing_thresholds_df = failing_thresholds_df.withColumn(
        "volume_threshold", F.raise_error("made-up outage").cast("long")
    )
    feed.send(make_tick_json(), make_tick_json(time=at(minutes=3)))
    with pytest.raises(StreamFailure, match="made-up outage") as exc_info:
        Medallion(
            feed.topic,
            lake,
            failing_thresholds_df,
            starting="earliest",
            interval="1 second",
        ).run()
    assert exc_info.value.name == "gold"
    assert not spark.streams.active


def test_rejects_unknown_layer_and_starting_offset(feed, lake):
    with pytest.raises(ValueError, match="platinum"):
        Medallion(feed.topic, lake, layers=["platinum"])
    with pytest.raises(ValueError, match="yesterday"):
        Medallion(feed.topic, lake, starting="yesterday").run()


def test_streaming_bronze_and_silver_match_batch_results(spark, awkward_dir):
    messages_df = read_table(spark, awkward_dir, "tick_messages")
    bronze_df = ingestion.bronze_ingest_stream(spark, awkward_dir).where(
        "ingestion_time IS NOT NULL"
    )
    assert_same_rows(messages.from_bronze(bronze_df), messages_df)
    silver_df = ingestion.silver_ingest_stream(spark, awkward_dir).where(
        "processed_time IS NOT NULL"
    )
    columns = [*messages.TICK_COLUMNS, "trade_date"]
    assert_same_rows(
        silver_df.select(columns), messages.valid_ticks(messages_df).select(columns)
    )


def test_paced_progress_counts_all_messages_in_each_layer(spark, awkward_dir):
    message_count = read_table(spark, awkward_dir, "tick_messages").count()
    progress = to_sorted_records(
        ingestion.paced_stream_progress(
            spark, awkward_dir, interval="200 milliseconds", batches=3
        )
    )
    for layer in LAYERS:
        batches = [batch for batch in progress if batch["layer"] == layer]
        assert sum(batch["input_rows"] for batch in batches) == message_count
        assert batches[0]["backlog_rows"] > batches[-1]["backlog_rows"] == 0
        assert (batches[-1]["watermark"] is not None) == (layer == "gold")


def test_paced_run_writes_same_gold_as_unthrottled_run(spark, lake, awkward_dir):
    ingestion.paced_stream_progress(spark, awkward_dir, lake.root, interval="2 seconds")
    assert_same_rows(lake.gold.read(), ingestion.gold_bars_stream(spark, awkward_dir))


def test_catch_up_terminates_on_empty_topic(feed, lake):
    Medallion(
        feed.topic, lake, interval="1 second", progress=ProgressLog(lake)
    ).catch_up()
    assert ProgressLog(lake).table.read().isEmpty()


@pytest.mark.parametrize("chained", [False, True])
def test_backlog_counts_unread_rows_after_restart(feed, lake, chained):
    job = Medallion(
        feed.topic,
        lake,
        starting="earliest",
        layers=["bronze", "silver"],
        chained=chained,
    )
    feed.send(*[make_tick_json()] * 7)
    job.run()
    for mtime_offset, message_count in enumerate((1, 2, 4)):
        feed.send(*[make_tick_json()] * message_count)
        os.utime(
            max(Path(feed.topic.path).iterdir()), (time.time() + mtime_offset,) * 2
        )
    replace(
        job, topic=replace(feed.topic, files_per_batch=1), progress=ProgressLog(lake)
    ).run()
    progress_df = (
        ProgressLog(lake)
        .table.read()
        .select("batch_no", "input_rows", "backlog_rows", "layer")
    )
    expected_per_file = [(1, 1, 6), (2, 2, 4), (3, 4, 0)]
    assert (
        rows(progress_df.where("layer = 'bronze'").drop("layer")) == expected_per_file
    )
    assert rows(progress_df.where("layer = 'silver'").drop("layer")) == (
        [(1, 7, 0)] if chained else expected_per_file
    )


def test_streaming_gold_drops_windows_ending_before_unix_epoch(feed, lake):
    feed.send(
        make_tick_json(time="1969-12-31T23:58:00"),
        make_tick_json(time="1970-01-01T00:00:00"),
        make_tick_json(),
    )
    Medallion(feed.topic, lake, starting="earliest", layers=["gold"]).run()
    assert values(lake.gold.read(), "window_start") == [datetime(1970, 1, 1)]
