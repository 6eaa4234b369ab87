"""End-to-end CLI tests, from publishing synthetic quote polls to running SQL on the output layers."""

import pytest

from tests.comparison import rows, values
from tests.samples import at, make_poll, make_stored_tick, write_tables
from tickloom.cli import main
from tickloom.jobs.corrected_gold import CorrectedGold
from tickloom.jobs.daily_mart import DailyMart
from tickloom.plans import named_queries
from tickloom.sources.tables import table_path
from tickloom.streaming.progress import ProgressLog


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "data",
        quote_polls=[
            make_poll(1, 10.0),
            make_poll(2, 0.0),
            make_poll(3, -1.0),
            make_poll(4, 12.0),
            make_poll(5, 13.0, at(minutes=10)),
        ],
        tick_history=[make_stored_tick(1, at(0), volume=7)],
        volume_thresholds=[("AAA", -1)],
    )


def test_pipeline_and_maintenance_commands(spark, lake, data_dir, tmp_path, capsys):
    topic_args = ["--topic", str(tmp_path / "ticks")]
    lake_args = ["--lake", lake.root]
    limits_args = ["--limits", table_path(data_dir, "volume_thresholds")]
    dead_letter_args = ["--dead-letter-topic", str(tmp_path / "letters")]
    main(
        [
            "publish",
            table_path(data_dir, "quote_polls"),
            *topic_args,
            *dead_letter_args,
            *lake_args,
        ]
    )
    layers = ["bronze", "gold", "quarantine", "quality_log"]
    main(
        [
            "ingest",
            *topic_args,
            *lake_args,
            *limits_args,
            "--starting",
            "earliest",
            "--record-progress",
            "--layers",
            *layers,
        ]
    )
    main(["backfill", *lake_args, "2024-01-02"])
    main(["correct", *topic_args, *lake_args, *limits_args])
    main(["compact", *lake_args, "gold"])
    main(["register", *lake_args])
    main(["export", *lake_args, "silver", str(tmp_path / "export")])
    main(
        [
            "sql",
            *lake_args,
            "SELECT count(*) AS messages FROM bronze",
            "--save",
            str(tmp_path / "answer"),
        ]
    )

    assert len(lake.gold.read().inputFiles()) == 1
    assert rows(lake.gold.read().select("avg_price", "is_anomaly")) == [(7.0, True)]
    assert values(spark.read.parquet(str(tmp_path / "export")), "price") == [
        10.0,
        12.0,
        13.0,
    ]
    assert values(spark.read.parquet(str(tmp_path / "answer")), "messages") == [4]
    assert CorrectedGold(lake, {}).read().count() == 2
    caught_up_df = (
        ProgressLog(lake).table.read().where("input_rows = 4 AND backlog_rows = 0")
    )
    assert values(caught_up_df, "layer") == ["bronze", "gold", "quarantine"]
    report_commands = {
        "ALARM": ["alarm"],
        "silver": ["stats"],
        "offset_lag": ["lag", *topic_args],
        "table_rows": ["history", "gold"],
        "0 rows": [
            "sql",
            "SELECT count(*) || ' rows' FROM bronze",
            "--as-of",
            "2020-01-01",
        ],
        "bronze_missing": ["audit", *topic_args],
        "-1.0": ["consume", *topic_args, "--group", "checkers"],
        "2024-01-02": ["archive", lake.quality_log.path],
    }
    for expected_output, command in report_commands.items():
        main([*command, *lake_args])
        assert expected_output in capsys.readouterr().out
    main(["migrate", *topic_args, *lake_args, str(tmp_path / "moved")])
    assert spark.read.parquet(str(tmp_path / "moved" / "bronze")).count() == 4


def test_mart_command_loads_daily_mart(lake, data_dir):
    main(
        [
            "mart",
            table_path(data_dir, "tick_history"),
            "--lake",
            lake.root,
            "--batch-size",
            "1",
        ]
    )
    assert values(DailyMart(lake, {}).read(), "total_volume") == [7]


def test_named_queries_can_be_listed_and_run(spark, lake, data_dir, capsys):
    main(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(named_queries())
    main(["query", "dead_letters_with_cause", data_dir])
    assert "ZeroPrice" in capsys.readouterr().out
    main(["query", "republish_tick_history", data_dir, "--output-root", lake.root])
    assert spark.read.parquet(lake.path("outbox")).count() == 1
    with pytest.raises(SystemExit, match="writes no tables"):
        main(["query", "daily_vwap", data_dir, "--output-root", lake.root])
