"""Tests for message parsing, validation and encoding. Payloads are synthetic, and many are intentionally malformed."""

import json
import math
from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward_tables import BROKEN_PAYLOADS
from tests.comparison import assert_same_rows, to_sorted_records, values
from tests.samples import (
    START,
    at,
    make_df,
    make_message,
    make_messages_df,
    make_poll,
    make_stored_tick,
    make_tick_json,
    write_tables,
)
from tickloom import schemas
from tickloom.functions.clock import timestamp_literal
from tickloom.operators import messages
from tickloom.operators.topic_audit import schema_drift
from tickloom.plans.quotes import normalized_quotes, republish_tick_history
from tickloom.sources.tables import read_table


def assert_parsed(
    spark, expected: dict[str | bytes | None, tuple], *columns: str
) -> None:
    parsed_df = messages.with_event_time(
        messages.parse_ticks(make_messages_df(spark, *expected))
    )
    expected_rows = [
        (offset, *fields) for offset, fields in enumerate(expected.values())
    ]
    assert_same_rows(parsed_df.select("offset_no", *columns), expected_rows)


def test_payloads_other_than_single_json_object_parse_to_nulls(spark):
    all_null = (None,) * len(messages.TICK_COLUMNS)
    assert_parsed(
        spark,
        dict.fromkeys([*BROKEN_PAYLOADS, b"\xff\xfe{"], all_null),
        *messages.TICK_COLUMNS,
    )


def test_type_mismatch_nulls_only_affected_field(spark):
    expected = {
        make_tick_json(price=2): ("AAA", 2.0, 1),
        make_tick_json(price="1.5"): ("AAA", None, 1),
        make_tick_json(price=math.nan): ("AAA", math.nan, 1),
        make_tick_json(price="Infinity"): ("AAA", math.inf, 1),
        make_tick_json(price={"bid": [1, {}]}): ("AAA", None, 1),
        make_tick_json(price=""): ("AAA", None, 1),
        make_tick_json(volume="5"): ("AAA", 10.0, None),
        make_tick_json(volume=2.0): ("AAA", 10.0, None),
        make_tick_json(volume=2**31): ("AAA", 10.0, None),
        make_tick_json(volume=2**31 - 1): ("AAA", 10.0, 2**31 - 1),
        make_tick_json(ticker=7): ("7", 10.0, 1),
        make_tick_json(ticker=True): (None, 10.0, 1),
        make_tick_json(ticker="true"): ("true", 10.0, 1),
        make_tick_json(ticker=["AAA"]): (None, 10.0, 1),
        make_tick_json(ticker=" ａ "): (" ａ ", 10.0, 1),
        '{"ticker": "AAA", "Price": 1.5, "auction": {"price": 9}}': ("AAA", None, None),
        json.dumps(json.loads(make_tick_json(note="x" * 50_000)), indent=2): (
            "AAA",
            10.0,
            1,
        ),
    }
    assert_parsed(spark, expected, "ticker", "price", "volume")


def test_parser_handles_trailing_content_nested_keys_and_ambiguous_literals(spark):
    expected = {
        '{"ticker":"A","price":1.5},null] junk': (None, None),
        '{"ticker":"A","price":1.5},{"ticker":"B"}] junk': (None, None),
        '{"ticker":true,"x":{"ticker":"true"}}': (None, None),
        '{"x":{"ticker":true},"ticker":"true"}': ("true", None),
        '{"ticker":"[A]","note":"\\"ticker\\": 1"}': ("[A]", None),
        '{"ticker":"+INF","price":"+INF"}': ("+INF", None),
        '{"price":"Infinity","x":{"price":"+INF"}}': (None, math.inf),
        '{"ticker":1.50,"price":"-Infinity"}': ("1.50", -math.inf),
        '{"ticker": 1e3,"price":1e999}': ("1e3", math.inf),
        '{"ticker":"1.50","price":NaN}': ("1.50", math.nan),
    }
    assert_parsed(spark, expected, "ticker", "price")


def test_normalized_quote_ids_do_not_collide_with_history(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        quote_polls=[make_poll(3, 10.0), make_poll(5, 11.0)],
        tick_history=[make_stored_tick(5, at(0))],
    )
    assert values(normalized_quotes(spark, data_dir), "tick_id") == [6, 8]


def test_duplicate_json_key_uses_last_value(spark):
    assert_parsed(spark, {'{"price": 1.5, "price": 3.5}': (3.5,)}, "price")
    drift_df = schema_drift(make_messages_df(spark, '{"price": 1.5, "price": "3.5"}'))
    assert_same_rows(drift_df, [(START.date(), "price", "string", 1, True)])


def test_utc_offset_applies_to_event_time_but_not_trade_date(spark):
    expected = {
        "2024-01-02T09:30:00.000001": (
            datetime(2024, 1, 2, 9, 30, 0, 1),
            date(2024, 1, 2),
        ),
        "2024-01-02 09:30:00Z": (START, date(2024, 1, 2)),
        "2024-01-02T09:30": (START, date(2024, 1, 2)),
        "2024-01-02T10:30+01:00": (START, date(2024, 1, 2)),
        "2024-01-02T01:00:00+05:30": (datetime(2024, 1, 1, 19, 30), date(2024, 1, 2)),
        **dict.fromkeys(
            [
                "2024-02-30T09:30:00",
                "2024-01-02T25:00:00",
                "2024",
                "09:30:00",
                "soon",
                None,
            ],
            (None, None),
        ),
    }
    assert_parsed(
        spark,
        {
            make_tick_json(time=raw_time): fields
            for raw_time, fields in expected.items()
        },
        "event_time",
        "trade_date",
    )


def test_bigint_schema_preserves_large_volumes(spark):
    bigint_schema = schemas.TICK_PAYLOAD_SCHEMA.replace("volume INT", "volume BIGINT")
    assert values(
        messages.parse_ticks(
            make_messages_df(spark, make_tick_json(volume=2**40)), schema=bigint_schema
        ),
        "volume",
    ) == [2**40]


def test_each_message_is_valid_or_has_rejection_reason(spark):
    expected = {
        None: "no_payload",
        "": "no_payload",
        " ": "not_an_object",
        "[]": "not_an_object",
        "{}": "price_missing",
        make_tick_json(price="1.5"): "price_missing",
        make_tick_json(price=0): "price_not_positive",
        make_tick_json(price=-math.inf): "price_not_positive",
        make_tick_json(price=math.nan): None,
        make_tick_json(ticker=None, time="soon", volume=-1): None,
    }
    messages_df = make_messages_df(spark, *expected)
    validated_df = messages.with_rejection_reason(messages.parse_ticks(messages_df))
    assert_same_rows(
        validated_df.select("offset_no", "reason"), list(enumerate(expected.values()))
    )
    assert values(messages.valid_ticks(messages_df), "offset_no") == [8, 9]


def test_bronze_keeps_all_messages_and_derives_trade_date_from_broker_time(spark):
    end_of_day = datetime(2024, 1, 5, 23, 59, 59, 999_999)
    records = [
        make_message(0, make_tick_json(), end_of_day, key=None),
        make_message(1, "", key=""),
        make_message(2, b"\xff", key=" a"),
    ]
    bronze_df = messages.to_bronze(
        make_df(spark, schemas.ENVELOPE_SCHEMA, records),
        clock=timestamp_literal(at(days=9)),
    )
    assert_same_rows(
        bronze_df.select(
            "offset_no", "ticker_key", "raw_value", "ingestion_time", "trade_date"
        ),
        [
            (0, None, make_tick_json(), at(days=9), date(2024, 1, 5)),
            (1, "", "", at(days=9), START.date()),
            (2, " a", "\N{REPLACEMENT CHARACTER}", at(days=9), START.date()),
        ],
    )


def test_filter_symbols_matches_exactly_by_string_list_or_dataframe(spark):
    ticks_df = make_df(
        spark,
        "ticker STRING",
        [("AAA",), ("AAA",), ("aaa",), ("AAA ",), ("BBB",), (None,)],
    )
    watchlist_df = make_df(
        spark,
        schemas.WATCHLIST_SCHEMA,
        [("core", "AAA"), ("core", "AAA"), ("core", "IDLE")],
    )
    for symbols in ("AAA", ["AAA", "IDLE"], watchlist_df):
        assert values(messages.filter_symbols(ticks_df, symbols), "ticker") == [
            "AAA",
            "AAA",
        ]


ANY_TICK = st.tuples(
    st.none() | st.datetimes(datetime(1971, 1, 1), datetime(2200, 1, 1)),
    st.none() | st.floats(),
    st.none() | st.integers(-(2**31), 2**31 - 1),
    st.none() | st.text() | st.sampled_from(["true", "{x}", "[", 'a"b']),
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(ANY_TICK, min_size=10, max_size=30))
def test_encode_parse_round_trip(spark, ticks):
    history_df = make_df(
        spark,
        schemas.TICK_HISTORY_SCHEMA,
        [make_stored_tick(tick_id, *tick) for tick_id, tick in enumerate(ticks)],
    )
    parsed_df = messages.with_event_time(
        messages.parse_ticks(messages.encode_ticks(history_df))
    )
    expected = [(tick_id, *tick) for tick_id, tick in enumerate(ticks)]
    assert_same_rows(
        parsed_df.select("sequence_no", "event_time", "price", "volume", "ticker"),
        expected,
    )


def test_republished_history_round_trips_through_standard_json_parser(
    spark, awkward_dir
):
    decoded_rows = []
    for record in to_sorted_records(republish_tick_history(spark, awkward_dir)):
        tick = json.loads(record["raw_value"])
        assert list(tick) == [
            "ticker",
            "price",
            "high",
            "low",
            "open",
            "volume",
            "timestamp",
            "source",
        ]
        assert (record["topic"], record["ticker_key"]) == (
            "stock_prices",
            tick["ticker"],
        )
        prices = [
            None if tick[field] is None else float(tick[field])
            for field in ("price", "high", "low", "open")
        ]
        event_time = tick["timestamp"] and datetime.fromisoformat(tick["timestamp"])
        decoded_rows.append(
            (
                record["tick_id"],
                tick["ticker"],
                event_time,
                *prices,
                tick["volume"],
                tick["source"],
            )
        )
    assert_same_rows(
        read_table(spark, awkward_dir, "tick_history").drop("received_at"), decoded_rows
    )
