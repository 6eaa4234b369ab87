"""Generate a small synthetic feed that covers the edge cases allowed in the input tables.

Timestamps are coarse-grained, so ties and exact boundary values are common. The data is skewed, with
one symbol holding about half of all rows, and many payloads are deliberately corrupted.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.samples import (
    make_dead_letter_json,
    make_message,
    make_poll,
    make_stored_tick,
    make_tick_json,
    write_tables,
)

SYMBOLS = ["HOT"] * 6 + ["AAA", "AAA", "B.B", "aaa", "ＡＡ", "", None]
BAD_PRICES = [None, 0.0, -3.005, math.nan, math.inf, 1e12]
BROKEN_PAYLOADS = [
    None,
    "",
    "{}",
    "plain text",
    "[]",
    "7",
    f"[{make_tick_json()}]",
    make_tick_json()[:-9],
    make_tick_json() + " trailing",
    make_tick_json() + make_tick_json(),
    make_tick_json().replace('"', "'"),
]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    ticks = _generate_messages(
        rng, ["stock_prices"] * 9 + ["mirror"], 700, _tick_payload
    )
    dead_letters = _generate_messages(
        rng, ["stock_prices_dead_letter"], 150, _dead_letter_payload
    )
    return write_tables(
        data_dir,
        tick_messages=ticks,
        dead_letter_messages=dead_letters,
        quote_polls=_generate_polls(rng),
        tick_history=_generate_tick_history(rng),
        consumer_offsets=_generate_offset_snapshots(rng, ticks + dead_letters),
        log_lines=_generate_log_lines(rng),
        volume_thresholds=[("HOT", 300), ("AAA", 100), ("B.B", -1), ("IDLE", 5)],
        watchlists=[
            ("core", "HOT"),
            ("core", "HOT"),
            ("core", "aaa"),
            ("core", "IDLE"),
            ("Core", "AAA"),
        ],
    )


def _random_time_near_midnight(
    rng: random.Random, days: list[int], minutes: int = 12
) -> datetime:
    return datetime(2025, 3, rng.choice(days)) + timedelta(
        seconds=30 * rng.randint(-2 * minutes, 2 * minutes)
    )


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.12
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _with_duplicates(rng: random.Random, rows: list) -> list:
    rows_with_duplicates = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * 20
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _generate_messages(
    rng: random.Random, topics: list[str], num_messages: int, make_payload
) -> list[tuple]:
    rows, next_offsets = [], {}
    for time in sorted(
        _random_time_near_midnight(rng, [11, 12, 13]) for _ in range(num_messages)
    ):
        topic = rng.choice(topics)
        partition = rng.choice([0, 0, 0, 1])
        key = rng.choice(SYMBOLS)
        payload = make_payload(
            rng,
            key,
            time
            - timedelta(
                seconds=_maybe_edge_case(rng, 0, [-30, 120, 180, 86_400, 172_800])
            ),
        )
        if rows and rng.random() < 0.08:
            topic, partition, _, key, payload, _ = rng.choice(rows)
        offset = next_offsets.get(
            (topic, partition), partition * 2**33
        ) + _maybe_edge_case(rng, 0, [1, 5, 255, 3000])
        next_offsets[topic, partition] = offset + 1
        arrival_time = time + timedelta(seconds=_maybe_edge_case(rng, 0, [-60, 90]))
        rows.append(make_message(offset, payload, arrival_time, key, partition, topic))
    return rows


def _tick_payload(rng: random.Random, ticker: str | None, time: datetime) -> str | None:
    time_with_offset = (
        f"{time + timedelta(hours=5, minutes=30):%Y-%m-%dT%H:%M:%S}+05:30"
    )
    edge_case_times = [None, "unknown", "2025-02-30T10:00:00", f"{time:%Y-%m-%d}"]
    edge_case_times += [f"{time}", f"{time.isoformat()}.250Z", time_with_offset]
    extra_fields = [
        {"currency": "XTS"},
        {"Price": 1.5},
        {"low": None},
        {"high": math.nan},
    ]
    extra_fields += [{"auction": {"price": 9}, "a.b": [1]}]
    payload = make_tick_json(
        _maybe_edge_case(rng, ticker, [7, True, "true", {"a": 1}, "[x]"], 0.05),
        _maybe_edge_case(rng, time, edge_case_times),
        _maybe_edge_case(
            rng,
            rng.choice([10.0, 10.01, 10.02, 0.1235]),
            [*BAD_PRICES, "1.5", "NaN", 2],
            0.2,
        ),
        _maybe_edge_case(
            rng, rng.choice([0, 100, 200, 300]), [None, 2.0, 2**31 - 1, 2**31, -5]
        ),
        **_maybe_edge_case(rng, {}, extra_fields, 0.2),
    )
    return _maybe_edge_case(rng, payload, BROKEN_PAYLOADS, 0.08)


def _dead_letter_payload(
    rng: random.Random, ticker: str | None, time: datetime
) -> str | None:
    last_tick = _maybe_edge_case(
        rng,
        make_tick_json(ticker, time - timedelta(seconds=45)),
        [None, "{}", "5", "[]"],
        0.3,
    )
    payload = make_dead_letter_json(
        ticker,
        _maybe_edge_case(rng, time, [None]),
        rng.choice(["ZeroPrice", "Timeout", None]),
        last_tick,
    )
    return _maybe_edge_case(rng, payload, [None, "", payload[:-20]])


def _generate_polls(rng: random.Random) -> list[dict]:
    return [
        make_poll(
            poll_id,
            _maybe_edge_case(
                rng,
                rng.choice([10.0, 10.01, 10.02]),
                [0.0, 0.0, -0.0, None, -1.005],
                0.4,
            ),
            _random_time_near_midnight(rng, [17, 18], minutes=5),
            rng.choice([symbol for symbol in SYMBOLS if symbol is not None]),
            _maybe_edge_case(rng, None, ["Timeout", ""]),
            rng.randint(1, 4),
        )
        for poll_id in rng.sample(range(-50, 250), 300)
    ]


def _generate_tick_history(rng: random.Random) -> list[dict]:
    rows = []
    for tick_id in rng.sample(range(-100, 2**40), 2500):
        time = _random_time_near_midnight(rng, [3, 5, 6], minutes=20)
        ticker = rng.choice(SYMBOLS)
        price_delta = math.sin((time.day * 1440 + time.minute) / 3) + math.sin(
            time.minute**2
        )
        price = {
            "HOT": 50 + price_delta,
            "AAA": 20 + price_delta / 2 + rng.random() / 9,
            "B.B": 30 - price_delta,
        }.get(ticker, 7.0)
        rows.append(
            make_stored_tick(
                tick_id,
                _maybe_edge_case(rng, time, [None], 0.02),
                _maybe_edge_case(
                    rng, round(price, 2), BAD_PRICES + [700.0] * (ticker == "aaa"), 0.08
                ),
                _maybe_edge_case(
                    rng,
                    0 if ticker == "" else int(rng.paretovariate(1.2) * 20),
                    [None, -1],
                    0.05,
                ),
                ticker,
                day_high=_maybe_edge_case(rng, 51.0, [None, math.nan, 1.0]),
                day_open=_maybe_edge_case(rng, 10.0, [None]),
                feed=_maybe_edge_case(rng, "vendor", ["other", None]),
                received_at=time
                + timedelta(seconds=_maybe_edge_case(rng, 0, [-2, -1, 600, 200_000])),
            )
        )
    return _with_duplicates(rng, rows)


def _generate_offset_snapshots(
    rng: random.Random, messages: list[tuple]
) -> list[tuple]:
    snapshot_times = sorted(
        {_random_time_near_midnight(rng, [11, 12, 13], minutes=14) for _ in range(18)}
    )
    rows = []
    for consumer_group in ("spot-check", "writer"):
        for topic, partition in [
            *sorted({row[:2] for row in messages}),
            ("stock_prices", 9),
        ]:
            offsets = [
                row[2] + step
                for row in messages
                if row[:2] == (topic, partition)
                for step in (0, 1)
            ]
            consumer_offset = None
            for time in rng.sample(snapshot_times[:2], 1) + [
                time for time in snapshot_times[2:] if rng.random() < 0.9
            ]:
                consumer_offset = _maybe_edge_case(
                    rng,
                    consumer_offset,
                    [None, 0, *rng.sample(offsets, min(len(offsets), 6))],
                    0.3,
                )
                rows.append(
                    (
                        time,
                        consumer_group,
                        topic,
                        partition,
                        consumer_offset,
                        _maybe_edge_case(rng, "reader-1", [None], 0.4),
                    )
                )
    return _with_duplicates(rng, rows)


def _generate_log_lines(rng: random.Random) -> list[tuple]:
    prefix = "2025-03-01 00:00:00,000 - WARNING - "
    messages = [
        None,
        "",
        "all is well",
        "data_quality_failure",
        "first line\nDATA_QUALITY_FAILURES DATA_QUALITY_FAILURE",
    ]
    attempts = ("A: attempt 1", "a:b: attempt 3", "A: attempt 4")
    messages += [
        f"{prefix}{attempt} of 3 failed (Timeout), waiting" for attempt in attempts
    ]
    messages += [
        f"{prefix}ＡＡ: attempt 2 of 3 failed (Refused)",
        f" {prefix}A: attempt 1 of 3 failed (Refused)",
    ]
    rows = []
    for log_id in range(200):
        time = _random_time_near_midnight(rng, [1, 2, 31], minutes=40)
        rows.append(
            (log_id, time, rng.choice(["one", "One", "two"]), rng.choice(messages))
        )
    return _with_duplicates(rng, rows)
