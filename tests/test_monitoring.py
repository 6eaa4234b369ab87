"""Tests for consumer lag and the data quality alarm, using small synthetic cases that can be verified by hand."""

from tests.comparison import rows
from tests.samples import at, make_df, make_message
from tickloom import schemas
from tickloom.jobs.quality import evaluate_alarm
from tickloom.operators import consumers, logs
from tickloom.plans.definitions import duckdb_sql


def test_lag_grows_while_consumer_group_is_inactive(spark):
    # Per partition: (log end offset at snapshot 1, committed offset at snapshot 2, log end offset at snapshot 2).
    offsets = {0: (630, 640, 674), 1: (315, 320, 337), 2: (630, 640, 674)}
    message_rows, offset_rows = [], []
    for partition, (initial_end, committed_offset, final_end) in offsets.items():
        message_rows += [
            make_message(offset, "xy", at(0), partition=partition)
            for offset in range(initial_end)
        ]
        message_rows += [
            make_message(offset, "xy", at(20), partition=partition)
            for offset in range(initial_end, final_end)
        ]
        offset_rows += [
            (at(10), "checkers", "stock_prices", partition, initial_end, "reader-1"),
            (at(30), "checkers", "stock_prices", partition, committed_offset, None),
        ]
    snapshots_df = make_df(spark, schemas.CONSUMER_OFFSET_SCHEMA, offset_rows)
    messages_df = make_df(spark, schemas.ENVELOPE_SCHEMA, message_rows)
    report_df = consumers.lag_report(snapshots_df, messages_df)

    totals_df = report_df.select("snapshot_time", "group_lag", "is_active").distinct()
    assert rows(totals_df) == [(at(10), 0, True), (at(30), 85, False)]
    lag_change_df = consumers.lag_change(report_df, snapshots_df).select(
        "partition_no", "consumed", "produced", "lag_change"
    )
    assert rows(lag_change_df) == [
        (None, 25, 110, 85),
        (0, 10, 44, 34),
        (1, 5, 22, 17),
        (2, 10, 44, 34),
    ]
    backlog_df = consumers.backlog_age(report_df, messages_df).where("partition_no = 1")
    assert rows(backlog_df.select(backlog_df.columns[-4:])) == [
        (17, 34, 320, 10_000_000)
    ]


def test_alarm_counts_failure_lines_and_treats_missing_data_as_ok(spark, lake):
    text_by_second = {
        0: "DATA_QUALITY_FAILURE",
        299: "first line\nNO_DATA_QUALITY_FAILURES",
        300: "data_quality_failure",
        900: "DATA_QUALITY_FAILURE DATA_QUALITY_FAILURE",
    }
    log_df = make_df(
        spark,
        schemas.LOG_LINE_SCHEMA,
        [
            (second, at(second), "checker", text)
            for second, text in text_by_second.items()
        ],
    )
    states_df = evaluate_alarm(log_df, lake).drop("period_end")
    assert rows(states_df) == [
        (at(0), 2, "ALARM"),
        (at(300), 0, "OK"),
        (at(600), 0, "OK"),
        (at(900), 1, "ALARM"),
    ]
    higher_threshold_df = logs.alarm_states(
        logs.failure_metric(log_df), logs.period_range(log_df), threshold=1
    )
    assert rows(
        higher_threshold_df.where("alarm_state = 'ALARM'").select("period_start")
    ) == [(at(0),)]
    assert rows(logs.group_incidents(log_df)) == [
        (at(0), at(300), 1, 2, 1, False),
        (at(900), at(1200), 1, 1, 1, True),
    ]
