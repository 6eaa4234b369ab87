"""Tests for load, backfill and maintenance jobs, including reruns. All data is synthetic."""

import random
from datetime import date
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, to_sorted_records, rows, values
from tests.samples import (
    START,
    at,
    make_df,
    land_file,
    make_message,
    make_messages_df,
    make_stored_tick,
    make_tick_json,
    write_tables,
)
from tickloom import schemas
from tickloom.folders import Folder
from tickloom.jobs import storage
from tickloom.jobs.audit import audit_delivery
from tickloom.jobs.backfill import backfill_silver
from tickloom.jobs.catalog import register_layer
from tickloom.jobs.corrected_gold import CorrectedGold
from tickloom.jobs.daily_mart import DailyMart
from tickloom.jobs.quality import evaluate_alarm, validate_into_silver
from tickloom.jobs.retention import LogArchive
from tickloom.operators import messages
from tickloom.plans import quality, tables
from tickloom.plans.definitions import duckdb_sql
from tickloom.sources.layers import Lake
from tickloom.sources.tables import read_table, stream_files
from tickloom.sources.topics import FileTopic
from tickloom.streaming.medallion import Medallion


def file_sizes(directory: Path | str) -> list[int]:
    return [path.stat().st_size for path in Path(directory).rglob("*.parquet")]


@pytest.fixture
def repaired_lake(spark, lake, tmp_path) -> Lake:
    """Return a lake whose streamed silver is backfilled for day two, which has late, resent and undated ticks."""
    missed_ticks = [
        make_tick_json(time=at(days=1)),
        make_tick_json(),
        make_tick_json(time=None),
        make_tick_json(price=0),
    ]
    records = [
        make_message(0, make_tick_json()),
        *(
            make_message(offset, tick, at(days=1))
            for offset, tick in enumerate(missed_ticks, 1)
        ),
    ]
    lake.bronze.append(
        messages.to_bronze(make_df(spark, schemas.ENVELOPE_SCHEMA, records))
    )
    land_file(tmp_path / "topic", schemas.ENVELOPE_SCHEMA, records[:1])
    Medallion(
        FileTopic(spark, str(tmp_path / "topic")),
        lake,
        starting="earliest",
        layers=["silver"],
    ).run()
    backfill_silver(lake, [date(2024, 1, 3)])
    return lake


def test_backfill_adds_only_rows_missing_from_silver(repaired_lake):
    backfill_silver(repaired_lake, [date(2024, 1, 2), date(2024, 1, 3)])
    silver_df = repaired_lake.silver.read().select("offset_no", "replayed")
    assert rows(silver_df) == [(0, False), (1, True), (2, True), (3, True)]


def test_sql_and_export_include_streamed_and_backfilled_rows_but_skip_uncommitted_files(
    spark, repaired_lake, tmp_path
):
    committed_file = next(
        Path(repaired_lake.silver.path).glob("trade_date=*/*.parquet")
    )
    committed_file.with_name("left-by-a-lost-task.parquet").write_bytes(
        committed_file.read_bytes()
    )
    for _ in range(2):
        register_layer(repaired_lake.silver, "repaired_silver")
    assert values(spark.table("repaired_silver"), "offset_no") == [0, 1, 2, 3]
    storage.export_parquet(repaired_lake.silver, str(tmp_path / "export"))
    assert_same_rows(pq.read_table(tmp_path / "export"), repaired_lake.silver.read())


def test_register_layer_discovers_new_partitions_and_columns(spark, lake):
    writer_layer = lake.layer("found", "n BIGINT, day DATE", ("day",))
    reader_layer = lake.layer("found", "n BIGINT")
    writer_layer.append(make_df(spark, "n BIGINT, day DATE", [(1, START.date())]))
    register_layer(reader_layer, "found")
    writer_layer.append(
        make_df(spark, "n BIGINT, day DATE, note STRING", [(2, None, "new")])
    )
    register_layer(reader_layer, "found")
    assert rows(spark.sql("SELECT n, note, day FROM found")) == [
        (1, None, START.date()),
        (2, "new", None),
    ]
    assert spark.sql("SHOW PARTITIONS found").count() == 2


def test_register_layer_rejects_unrelated_tables_and_invalid_names(spark, lake):
    spark.range(1).write.saveAsTable("someone_elses")
    for table_name in ("someone_elses", "not a name"):
        with pytest.raises(ValueError, match=table_name):
            register_layer(lake.gold, table_name)
    assert spark.table("someone_elses").count() == 1


def test_delivery_is_exactly_once_after_outage_backfill_and_restart(
    spark, lake, tmp_path
):
    topic = FileTopic(spark, str(tmp_path / "topic"))

    def publish_and_run(offsets: range, day: int, layers: list[str]) -> None:
        records = [
            make_message(offset, make_tick_json(time=at(days=day)), at(days=day))
            for offset in offsets
        ]
        land_file(topic.path, schemas.ENVELOPE_SCHEMA, records)
        Medallion(topic, lake, starting="earliest", layers=layers, chained=True).run()

    publish_and_run(range(2), 0, ["bronze", "silver", "gold"])
    publish_and_run(range(2, 140, 2), 1, ["bronze"])
    backfill_silver(lake, [date(2024, 1, 3)])
    publish_and_run(range(3, 9, 2), 2, ["bronze", "silver", "gold"])
    assert rows(audit_delivery(topic.read(), lake)) == [
        ("stock_prices", 0, 74, 0, 0, 0, 0)
    ]
    assert values(lake.gold.read(), "total_volume") == [2, 69]


def test_late_messages_are_merged_into_bars_once_regardless_of_arrival_time(
    spark, lake, tmp_path
):
    topic = FileTopic(spark, str(tmp_path / "topic"))
    initial_batch = [
        make_message(0, make_tick_json(None, at(0), 10.0, 6)),
        make_message(1, make_tick_json("KEPT", at(0), 1.0, 6)),
    ]
    late_batch = [
        make_message(2, make_tick_json(None, at(1), 10.01, 5), at(days=3)),
        make_message(3, make_tick_json(time=at(60)), at(days=3)),
    ]
    backdated_batch = [
        make_message(4, make_tick_json(time=at(60), volume=2), at(-1, days=3))
    ]
    for threshold, batch in (
        (5, initial_batch),
        (7, late_batch),
        (7, backdated_batch),
        (7, []),
    ):
        land_file(topic.path, schemas.ENVELOPE_SCHEMA, batch)
        CorrectedGold(lake, {"KEPT": threshold}).start(
            topic.subscribe()
        ).awaitTermination()
    corrected_gold = CorrectedGold(lake, {})
    corrected_gold.merge(
        make_df(spark, schemas.ENVELOPE_SCHEMA, late_batch), batch_no=1
    )
    bars_df = corrected_gold.changes_since(at(days=1)).select(
        "ticker", "avg_price", "total_volume", "is_anomaly", "merge_action"
    )
    assert rows(bars_df) == [
        (None, 10.01, 11, False, "updated"),
        ("AAA", 10.0, 3, False, "inserted"),
        ("KEPT", 1.0, 6, True, "kept"),
    ]


def test_mart_rewrites_only_changed_day_and_next_trading_day(spark, lake, tmp_path):
    ticks = [
        make_stored_tick(day, at(days=day), 10.0 + day, volume=3)
        for day in (0, 2, 5, 6)
    ]
    backdated_tick = make_stored_tick(
        9, at(30, days=2), 30.0, volume=3, received_at=at(days=3)
    )
    for batch in (ticks, [backdated_tick], []):
        land_file(tmp_path / "history", schemas.TICK_HISTORY_SCHEMA, batch)
        mart = DailyMart(lake, {"AAA": 5})
        mart.start(
            stream_files(spark, str(tmp_path / "history"), schemas.TICK_HISTORY_SCHEMA)
        ).awaitTermination()
    mart.load(make_df(spark, schemas.TICK_HISTORY_SCHEMA, [backdated_tick]), batch_no=1)
    assert rows(
        mart.read().select(
            "trade_date", "close_price", "total_volume", "anomaly_minutes", "prev_close"
        )
    ) == [
        (date(2024, 1, 2), 10.0, 3, 0, None),
        (date(2024, 1, 4), 30.0, 6, 1, 10.0),
        (date(2024, 1, 7), 15.0, 3, 0, 30.0),
        (date(2024, 1, 8), 16.0, 3, 0, 15.0),
    ]
    assert mart.days.changed_since(0) == ["2024-01-04", "2024-01-07"]


def test_mart_prunes_partitions_before_first_changed_date(spark, lake):
    mart = DailyMart(lake, {})
    mart.load(
        make_df(spark, schemas.TICK_HISTORY_SCHEMA, [make_stored_tick(1, at(0), 11.0)]),
        0,
    )
    for path in Path(mart.days.folder.path).rglob("*.parquet"):
        path.write_bytes(b"corrupted on purpose")
    mart.load(
        make_df(
            spark, schemas.TICK_HISTORY_SCHEMA, [make_stored_tick(2, at(days=40), 22.0)]
        ),
        1,
    )
    assert rows(
        mart.read()
        .where("trade_date > '2024-02-01'")
        .select("prev_close", "close_ratio")
    ) == [(11.0, 2.0)]


def test_out_of_order_incremental_mart_loads_match_full_load(spark, lake, tmp_path):
    rng = random.Random(3)
    ticks = [
        make_stored_tick(
            tick_id,
            at(tick_id, days=rng.randrange(9)),
            float(tick_id),
            ticker=rng.choice("ABCDE"),
        )
        for tick_id in rng.sample(range(1, 41), 40)
    ]
    full_mart = DailyMart(Lake(spark, str(tmp_path / "whole")), {})
    incremental_mart = DailyMart(lake, {})
    full_mart.load(make_df(spark, schemas.TICK_HISTORY_SCHEMA, ticks), 0)
    for batch_no, batch in enumerate(
        (ticks[:25], ticks[25:27], ticks[27:30], ticks[30:])
    ):
        incremental_mart.load(
            make_df(spark, schemas.TICK_HISTORY_SCHEMA, batch), batch_no
        )
    assert_same_rows(incremental_mart.read(), full_mart.read())


def test_log_archive_merges_late_lines_into_date_partition_idempotently(spark, lake):
    initial_lines = [(1, at(1), "checker", "twice")] * 2 + [
        (2, at(days=1), "checker", None)
    ]
    late_lines = [(3, at(2), "checker", "late")]
    for lines in (initial_lines, late_lines, initial_lines + late_lines):
        LogArchive(lake).store(make_df(spark, schemas.LOG_LINE_SCHEMA, lines))
    assert values(LogArchive(lake).table.read(), "log_id") == [1, 1, 2, 3]
    assert LogArchive(lake).table.changed_since(0) == ["2024-01-02"]


@pytest.mark.parametrize(
    ("price", "states"), [(10.0, ["OK", "OK", "OK"]), (0.0, ["OK", "ALARM", "OK"])]
)
def test_rejection_alarm_covers_entire_topic_and_clears(spark, tmp_path, price, states):
    price_by_minute = {0: 10.0, 5: price, 10: 10.0}
    records = [
        make_message(
            minute, make_tick_json(price=price_by_minute[minute]), at(minutes=minute)
        )
        for minute in price_by_minute
    ]
    periods_df = quality.rejection_alarm_job(
        spark, write_tables(tmp_path, tick_messages=records)
    )
    assert [period["alarm_state"] for period in to_sorted_records(periods_df)] == states


def test_alarm_rerun_writes_only_changed_month_partitions(spark, lake):
    lines = [
        (log_id, at(days=day), "checker", "DATA_QUALITY_FAILURE")
        for log_id, day in enumerate((29, 30, 31))
    ]
    for line_count in (2, 3, 3):
        states_df = evaluate_alarm(
            make_df(spark, schemas.LOG_LINE_SCHEMA, lines[:line_count]), lake
        )
    assert states_df.where("alarm_state = 'ALARM'").count() == 3
    written_partitions = sorted(
        path.name for path in Path(lake.path("alarm_states")).rglob("month=*")
    )
    assert written_partitions == [
        "month=2024-01-01",
        "month=2024-02-01",
        "month=2024-02-01",
    ]


def test_purge_retains_line_at_cutoff_and_deletes_older_lines(spark, lake):
    timestamps = [at(days=-1), at(days=-1), at(-0.000001), at(0), at(days=30)]
    archive = LogArchive(lake)
    archive.store(
        make_df(
            spark,
            schemas.LOG_LINE_SCHEMA,
            [(0, timestamp, "checker", None) for timestamp in timestamps],
        )
    )
    assert rows(archive.purge()) == [
        (date(2024, 1, 1), 0, 2, None),
        (date(2024, 1, 2), 1, 1, at(0)),
        (date(2024, 2, 1), 1, 0, at(days=30)),
    ]
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in Path(lake.root).rglob("*.parquet")
        )
        == 2
    )
    assert values(LogArchive(lake).purge(), "purged_count") == [0, 0]


def test_validation_routes_messages_to_silver_or_quarantine_and_logs_rejections(
    spark, lake
):
    validate_into_silver(
        make_messages_df(
            spark,
            make_tick_json(),
            make_tick_json(price=-1),
            None,
            make_tick_json(time=None),
        ),
        lake,
    )
    assert values(lake.silver.read(), "offset_no") == [0, 3]
    assert rows(lake.quarantine.read().select("offset_no", "raw_value")) == [
        (1, make_tick_json(price=-1)),
        (2, None),
    ]
    assert values(lake.quality_log.read(), "message") == [
        "DATA_QUALITY_FAILURE reason=no_payload topic=stock_prices partition=0 offset=2",
        "DATA_QUALITY_FAILURE reason=price_not_positive topic=stock_prices partition=0 offset=1",
    ]


def test_audit_detects_missing_and_duplicate_messages(spark, lake):
    def make_topic_df(*offsets: int):
        return make_df(
            spark,
            schemas.ENVELOPE_SCHEMA,
            [
                make_message(offset, make_tick_json(price=offset % 2))
                for offset in offsets
            ],
        )

    lake.bronze.append(messages.to_bronze(make_topic_df(0, 63, 63, 63, 2**40)))
    validate_into_silver(make_topic_df(0, 0, 63), lake)
    assert rows(audit_delivery(make_topic_df(0, 63, 64, 2**40), lake)) == [
        ("stock_prices", 0, 4, 1, 2, 2, 1)
    ]


def test_compaction_respects_target_file_size(spark, lake):
    layer = lake.layer("numbers", "id BIGINT")
    layer.append(spark.range(0, 800, numPartitions=8))
    storage.compact(layer, ["id"], sum(file_sizes(layer.path)) // 2 + 1)
    assert len(layer.read().inputFiles()) == 2
    assert values(layer.read(), "id") == list(range(800))


def test_repeated_compaction_of_streaming_layer_preserves_history(
    spark, tmp_path, monkeypatch
):
    lake = Lake(spark, str(tmp_path / "a lake"))
    topic = FileTopic(spark, str(tmp_path / "topic"))
    for offset in range(4):
        land_file(
            topic.path,
            schemas.ENVELOPE_SCHEMA,
            [make_message(offset, make_tick_json(time=at(minutes=5 * offset)))],
        )
        extra_columns = (
            {"price_range": F.col("max_price") - F.col("min_price")}
            if offset > 1
            else {}
        )
        Medallion(
            topic,
            lake,
            starting="earliest",
            layers=["silver", "gold"],
            gold_columns=extra_columns,
        ).run()
        if offset in (1, 2):
            storage.compact(lake.silver, ["ticker"])
    # A compaction that fails before writing its commit marker must not be visible to readers.
    monkeypatch.setattr(Folder, "mark", lambda *_: None)
    storage.compact(lake.silver, ["ticker"])

    assert values(lake.silver.read(), "offset_no") == [0, 1, 2, 3]
    assert (
        len(lake.silver.read().inputFiles())
        == storage.data_files(lake.silver).count()
        == 2
    )
    assert values(lake.gold.read_evolved(), "price_range") == [None, 2.0, 2.0]
    history = to_sorted_records(storage.layer_history(lake.silver))
    assert [(commit["version_no"], commit["table_rows"]) for commit in history] == [
        (n, n) for n in (1, 2, 3, 4)
    ]
    assert values(lake.silver.as_of_time(history[1]["written_at"]), "offset_no") == [
        0,
        1,
    ]
    assert (
        lake.gold.as_of_time(
            to_sorted_records(storage.layer_history(lake.gold))[0]["written_at"]
        ).count()
        == 1
    )


def test_layer_stats_match_files_on_disk(spark, lake, awkward_dir):
    stats_df = tables.layer_file_stats(spark, awkward_dir, lake.root)
    expected = []
    for layer_name in ("bronze", "silver", "gold"):
        layer_dir, sizes = Path(lake.path(layer_name)), file_sizes(
            lake.path(layer_name)
        )
        row_count = sum(
            pq.read_metadata(path).num_rows for path in layer_dir.rglob("*.parquet")
        )
        partition_count = len(list(layer_dir.glob("trade_date=*")))
        expected.append(
            (
                layer_name,
                row_count,
                partition_count,
                len(sizes),
                sum(sizes),
                sum(sizes) / len(sizes),
            )
        )
    assert_same_rows(stats_df, expected)


def test_write_history_lists_each_batch(spark, lake, awkward_dir):
    broker_times = values(
        read_table(spark, awkward_dir, "tick_messages"), "broker_time"
    )
    daily_batches = [
        [ts for ts in broker_times if ts.date() == day]
        for day in sorted({ts.date() for ts in broker_times})
    ]
    history = to_sorted_records(
        tables.bronze_write_history(spark, awkward_dir, lake.root)
    )

    assert [commit["batch_no"] for commit in history] == list(range(len(daily_batches)))
    assert [commit["table_rows"] for commit in history] == list(
        accumulate(map(len, daily_batches))
    )
    assert [commit["written_at"] for commit in history] == sorted(
        commit["written_at"] for commit in history
    )
    for commit, timestamps in zip(history, daily_batches):
        sizes = file_sizes(lake.path(f"bronze/version_no={commit['batch_no']}"))
        assert (commit["first_broker_time"], commit["last_broker_time"]) == (
            timestamps[0],
            timestamps[-1],
        )
        assert (commit["row_count"], commit["file_count"], commit["total_bytes"]) == (
            len(timestamps),
            len(sizes),
            sum(sizes),
        )
