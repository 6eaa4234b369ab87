"""Tests for the auxiliary streaming jobs across restarts and replayed micro-batches. All input is synthetic."""

import math
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_same_rows, rows, values
from tests.samples import (
    at,
    make_df,
    land_file,
    make_dead_letter_json,
    make_message,
    make_poll,
    make_stored_tick,
    make_tick_json,
)
from tickloom import schemas
from tickloom.operators import dead_letters, logs
from tickloom.sources.layers import Lake
from tickloom.sources.tables import stream_files
from tickloom.sources.topics import FileTopic
from tickloom.streaming.dedup import TickDeduplicator
from tickloom.streaming.latest_prices import LatestPrices
from tickloom.streaming.recovery import EVENT_SCHEMA, RecoveryTracker
from tickloom.streaming.routing import QuotePublisher, QuoteRouter
from tickloom.streaming.runner import drain_to_layer, for_each_batch


def land_and_read_stream(spark, landing_dir, schema: str, new_rows: list):
    """Write the rows to the landing directory and return a stream over all of its files."""
    land_file(landing_dir, schema, new_rows)
    return stream_files(spark, str(landing_dir), schema)


def test_deduplicates_within_watermark_across_restarts(spark, lake, tmp_path):
    null_ticker_nan_price = make_tick_json(None, at(days=2), math.nan, volume=2)
    tz_offset_duplicate = make_tick_json(
        time=f"{at(days=2, minutes=60).isoformat()}+01:00", volume=1
    )
    batches = [
        [
            make_tick_json(time=at(days=2), volume=1),
            null_ticker_nan_price,
            null_ticker_nan_price,
        ],
        [
            tz_offset_duplicate,
            null_ticker_nan_price,
            make_tick_json(time=at(0), volume=4),
            make_tick_json(time=at(1), volume=8),
        ],
    ]
    for payloads in batches:
        stream_df = land_and_read_stream(
            spark,
            tmp_path / "topic",
            schemas.ENVELOPE_SCHEMA,
            [make_message(0, payload) for payload in payloads],
        )
        TickDeduplicator(lake).start(stream_df).awaitTermination()
    assert values(TickDeduplicator(lake).ticks.rows(), "volume") == [1, 2, 8]


@pytest.mark.parametrize(
    "written", [False, True], ids=["before_writing", "after_writing"]
)
def test_deduplication_recovers_from_mid_batch_crash(
    spark, lake, tmp_path, monkeypatch, written
):
    def crash(batch_df, batch_no):
        if written:
            TickDeduplicator(lake).ticks.append(batch_df, batch_no)
        raise OSError("made-up crash")

    def run_batch(job: TickDeduplicator, *volumes: int) -> None:
        message_rows = [
            make_message(0, make_tick_json(volume=volume)) for volume in volumes
        ]
        job.start(
            land_and_read_stream(
                spark, tmp_path / "topic", schemas.ENVELOPE_SCHEMA, message_rows
            )
        ).awaitTermination()

    failing_job = TickDeduplicator(lake)
    monkeypatch.setattr(failing_job.ticks, "append", crash)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_batch(failing_job, 1, 2, 2)
    run_batch(TickDeduplicator(lake), 2, 3)
    assert values(TickDeduplicator(lake).ticks.rows(), "volume") == [1, 2, 3]


def test_router_persists_last_valid_tick_across_restarts(spark, lake, tmp_path):
    batches = [
        [
            make_poll(1, 0.0),
            make_poll(2, 195.5),
            make_poll(3, None, ticker="BBB", error="Timeout", attempts=3),
        ],
        [
            make_poll(6, 0.0),
            make_poll(5, -1.0),
            make_poll(4, None, error="Timeout", attempts=3),
            make_poll(7, None),
        ],
        [make_poll(8, 0.0), make_poll(9, 77.0, time=at(0))],
    ]
    for polls in batches:
        QuoteRouter(lake).start(
            land_and_read_stream(spark, tmp_path / "polls", schemas.POLL_SCHEMA, polls)
        ).awaitTermination()
    router = QuoteRouter(lake)
    router.route(make_df(spark, schemas.POLL_SCHEMA, batches[2]), batch_no=2)

    assert values(router.ticks.rows(), "tick_id") == [2, 5, 7, 9]
    assert rows(
        router.dead_letters.rows().select(
            "poll_id", "error_type", "last_price", "last_time"
        )
    ) == [
        (1, "ZeroPrice", None, None),
        (3, "Timeout", None, None),
        (4, "Timeout", 195.5, at(2)),
        (6, "ZeroPrice", -1.0, at(5)),
        (8, "ZeroPrice", None, at(7)),
    ]


def test_publisher_skips_replayed_batches_but_not_new_streams(spark, lake, tmp_path):
    tick_topic = FileTopic(spark, str(tmp_path / "ticks"))
    dead_letter_topic = FileTopic(spark, str(tmp_path / "letters"))

    def publish(
        state_lake: Lake, landing_dir: str, polls: list[dict]
    ) -> QuotePublisher:
        publisher = QuotePublisher(state_lake, tick_topic, dead_letter_topic)
        publisher.start(
            land_and_read_stream(
                spark, tmp_path / landing_dir, schemas.POLL_SCHEMA, polls
            )
        ).awaitTermination()
        return publisher

    second_batch = [make_poll(2, 0.0), make_poll(3, 11.0)]
    publish(lake, "polls", [make_poll(1, 10.0)])
    publish(lake, "polls", second_batch).route(
        make_df(spark, schemas.POLL_SCHEMA, second_batch), batch_no=1
    )
    publish(
        Lake(spark, str(tmp_path / "new_lake")), "other_polls", [make_poll(4, 12.0)]
    )

    assert rows(tick_topic.read().select("offset_no", "broker_time")) == [
        (1, at(1)),
        (3, at(3)),
        (4, at(4)),
    ]
    assert values(
        dead_letters.decode_dead_letters(dead_letter_topic.read()), "last_tick.price"
    ) == [10.0]


def test_latest_prices_upsert_ignores_stale_ticks_and_replayed_batches(spark, lake):
    batches = [
        [
            make_stored_tick(1, at(10), 11.0),
            make_stored_tick(2, at(10), 12.0, day_open=None),
        ],
        [
            make_stored_tick(3, at(5), 13.0),
            make_stored_tick(4, at(20), 0.0),
            make_stored_tick(5, at(1), 10.5, ticker="BBB"),
        ],
    ]
    for batch_no in (0, 1, 1):
        LatestPrices(lake).upsert(
            make_df(spark, schemas.TICK_HISTORY_SCHEMA, batches[batch_no]), batch_no
        )
    latest_df = (
        LatestPrices(lake)
        .read()
        .select("ticker", "price", "change_from_open", "tick_count")
    )
    assert rows(latest_df) == [("AAA", 12.0, None, 3), ("BBB", 10.5, 0.5, 1)]


def test_dead_letters_are_finalized_once_both_topic_watermarks_advance(
    spark, lake, tmp_path
):
    def run_batch(
        failures_by_offset: dict[int, tuple], ticks: list[tuple]
    ) -> RecoveryTracker:
        dead_letter_rows = [
            make_message(offset, make_dead_letter_json(*failure))
            for offset, failure in failures_by_offset.items()
        ]
        tracker = RecoveryTracker(lake)
        tracker.start(
            land_and_read_stream(
                spark, tmp_path / "letters", schemas.ENVELOPE_SCHEMA, dead_letter_rows
            ),
            land_and_read_stream(
                spark,
                tmp_path / "ticks",
                schemas.ENVELOPE_SCHEMA,
                [make_message(0, make_tick_json(*tick)) for tick in ticks],
            ),
        ).awaitTermination()
        return tracker

    initial_tracker = run_batch(
        {0: ("AAA", at(0)), 1: ("BBB", at(0))},
        [("AAA", at(0), 1.0), ("AAA", at(300), 3.0)],
    )
    assert initial_tracker.settled.rows().isEmpty()
    run_batch(
        {2: ("AAA", at(3600))},
        [("AAA", at(300), 2.0), ("BBB", at(301), 4.0), ("BBB", at(3600), 5.0)],
    )
    tracker = run_batch({3: ("AAA", at(10))}, [])

    outcomes_df = tracker.settled.rows().select(
        "offset_no", "recovered_at", "recovered_price"
    )
    assert rows(outcomes_df) == [(0, at(300), 2.0), (1, None, None)]
    assert values(tracker.too_late.rows(), "offset_no") == [3]


def test_buffered_ticks_are_written_once_and_evicted_by_watermark(spark, lake):
    def make_events_df(day: int, is_tick: bool, count: int):
        return make_df(
            spark,
            EVENT_SCHEMA,
            [
                ("topic", 0, day, "AAA", at(n, days=day), 1.0, is_tick)
                for n in range(count)
            ],
        )

    tracker = RecoveryTracker(lake)
    tracker.settle(make_events_df(0, False, 1), 0)
    for day in range(3):
        tracker.settle(make_events_df(day, True, 100), day + 1)
    assert rows(tracker.arrivals.read().groupBy("version_no").count()) == [
        (0, 1),
        (1, 100),
        (2, 100),
        (3, 100),
    ]
    for batch_no in (4, 4, 5):
        tracker.settle(make_events_df(2, False, 1), batch_no)
    assert rows(tracker.settled.rows().select("offset_no", "recovered_at")) == [
        (0, at(1))
    ]
    assert tracker.arrivals.versions() == [3, 4, 5]


def test_deduplication_watermark_has_microsecond_precision(spark, lake, tmp_path):
    batches = [
        [at(0.123456, days=2), datetime(1970, 1, 1)],
        [at(0.123456), at(0.123457)],
    ]
    for times in batches:
        message_rows = [make_message(0, make_tick_json(time=time)) for time in times]
        stream_df = land_and_read_stream(
            spark, tmp_path / "topic", schemas.ENVELOPE_SCHEMA, message_rows
        )
        TickDeduplicator(lake).start(stream_df).awaitTermination()
    retained_times = values(TickDeduplicator(lake).ticks.rows(), "event_time")
    assert retained_times == [datetime(1970, 1, 1), at(0.123457), at(0.123456, days=2)]


def test_outage_session_closes_exactly_three_minutes_after_last_dead_letter(
    spark, lake, tmp_path
):
    failures = {"OVER": at(0.123456), "OPEN": at(0.123457), "LAST": at(180.123456)}
    dead_letter_rows = [
        make_message(0, make_dead_letter_json(*failure)) for failure in failures.items()
    ]
    valid_df = dead_letters.valid_dead_letters(
        land_and_read_stream(
            spark, tmp_path / "letters", schemas.ENVELOPE_SCHEMA, dead_letter_rows
        )
    )
    assert values(
        drain_to_layer(lake, "outages", dead_letters.outage_sessions(valid_df)),
        "ticker",
    ) == ["OVER"]


def test_open_outage_session_is_extended_after_restart(spark, lake, tmp_path):
    for seconds in ([0, 60], [120, 181], [1000]):
        dead_letter_rows = [
            make_message(second, make_dead_letter_json(time=at(second)))
            for second in seconds
        ]
        valid_df = dead_letters.valid_dead_letters(
            land_and_read_stream(
                spark, tmp_path / "letters", schemas.ENVELOPE_SCHEMA, dead_letter_rows
            )
        )
        outages_df = drain_to_layer(
            lake, "outages", dead_letters.outage_sessions(valid_df)
        )
    assert_same_rows(
        outages_df, [("AAA", at(0), at(120), 3, 3), ("AAA", at(181), at(181), 1, 1)]
    )


def test_alarm_is_emitted_once(spark, lake, tmp_path):
    batches = [
        [(0, at(0), "checker", "DATA_QUALITY_FAILURE")],
        [(1, at(minutes=7), "checker", None)],
        [],
    ]
    for lines in batches:
        log_df = land_and_read_stream(
            spark, tmp_path / "log", schemas.LOG_LINE_SCHEMA, lines
        )
        states_df = drain_to_layer(lake, "alarms", logs.streaming_alarm_states(log_df))
    assert rows(states_df) == [(at(0), at(300), 1, 1, "ALARM")]


def test_for_each_batch_disables_broadcast_timeout(spark, lake, tmp_path):
    timeouts = []

    def record_timeout(batch_df, batch_no):
        timeouts.append(batch_df.sparkSession.conf.get("spark.sql.broadcastTimeout"))

    polls_df = land_and_read_stream(
        spark, tmp_path / "polls", schemas.POLL_SCHEMA, [make_poll(1, 10.0)]
    )
    for_each_batch(
        polls_df, record_timeout, lake.checkpoint("probe")
    ).awaitTermination()
    assert timeouts == ["-1"]
