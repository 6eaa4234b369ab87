"""Tests for gold bar aggregation, using synthetic ticks."""

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, values
from tests.samples import at, make_df, make_messages_df, make_tick_json
from tickloom import schemas
from tickloom.functions.prices import avg_cents, price_micros
from tickloom.operators import gold
from tickloom.operators.messages import timed_ticks, valid_ticks

MIXED_TICKS = [
    make_tick_json("AAA", at(0), 100.0, 1_500_000, high=101, low=99),
    make_tick_json("AAA", at(59.999999), 102.0, 1_500_000, high=103, low=98),
    make_tick_json("AAA", at(60), 110.0, 3_000_001, high=111, low=109),
    make_tick_json("BBB", at(5), 400.0, 10, high=401, low=399),
    make_tick_json("BBB", at(10), 0, 20, high=0, low=0),
    make_tick_json("BBB", at(15), -100.0, 30, high=402, low=398),
    make_tick_json("BBB", at(20), None, 40, high=405, low=397),
    make_tick_json("UNLISTED", at(25), 50.0, 1_000_001, high=51, low=49),
    make_tick_json("QUIET", at(30), 170.0, None, high=171, low=169),
    make_tick_json(None, at(35), 5.0, 7, high=6, low=4),
    make_tick_json("UNDATED", "nope", 185.0, 1),
]


@pytest.mark.parametrize("as_table", [False, True])
def test_gold_bars_include_unvalidated_ticks_and_flag_volume_above_threshold(
    spark, as_table
):
    threshold_map = {"AAA": 3_000_000, "BBB": 2**40}
    thresholds = (
        make_df(spark, schemas.VOLUME_THRESHOLD_SCHEMA, list(threshold_map.items()))
        if as_table
        else threshold_map
    )
    assert_same_rows(
        gold.build_gold_bars(
            timed_ticks(make_messages_df(spark, *MIXED_TICKS)), thresholds
        ),
        [
            (at(0), at(60), "AAA", 101.0, 98.0, 103.0, 3_000_000, False, None),
            (at(60), at(120), "AAA", 110.0, 109.0, 111.0, 3_000_001, True, "3000001"),
            (at(0), at(60), "BBB", 100.0, 0.0, 405.0, 100, False, None),
            (at(0), at(60), "UNLISTED", 50.0, 49.0, 51.0, 1_000_001, True, "1000001"),
            (at(0), at(60), "QUIET", 170.0, 169.0, 171.0, None, None, None),
            (at(0), at(60), None, 5.0, 4.0, 6.0, 7, False, None),
        ],
    )


def test_bars_from_valid_ticks_with_custom_window_and_default_threshold(spark):
    bars_df = gold.build_price_bars(
        valid_ticks(make_messages_df(spark, *MIXED_TICKS[:7])), width_seconds=300
    )
    assert_same_rows(
        gold.flag_anomalies(bars_df, {}, default=10),
        [
            (at(0), at(300), "AAA", 104.0, 98.0, 111.0, 6_000_001, True, "6000001"),
            (at(0), at(300), "BBB", 400.0, 399.0, 401.0, 10, False, None),
        ],
    )


def test_nan_propagates_only_to_floating_point_mean(spark):
    ticks_df = timed_ticks(
        make_messages_df(
            spark,
            make_tick_json(price=10.0),
            make_tick_json(price=math.nan),
            make_tick_json(price=1e12),
        )
    )
    assert values(gold.build_price_bars(ticks_df), "avg_price") == [10.0]
    assert math.isnan(
        gold.build_price_bars(ticks_df, exact_mean=False).first().avg_price
    )


PRICES = st.integers(-20_000, 20_000).map(
    lambda thousandths: thousandths / 1000
) | st.floats(-9e11, 9e11)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(PRICES, min_size=1, max_size=6), min_size=10, max_size=20))
@example([[10.0, 10.01], [-10.0, -10.01], [1.005], [0.004999], [0.0049995]])
@example([[9.9e11] * 40 + [0.01], [9e11, -9e11, 0.015]])
def test_avg_cents_matches_decimal_arithmetic(spark, price_groups):
    def compute_mean_cents(prices: list[float]) -> int:
        total = sum(
            Decimal(repr(price)).quantize(Decimal("1e-6"), ROUND_HALF_UP)
            for price in prices
        )
        return int((100 * total / len(prices)).quantize(Decimal(1), ROUND_HALF_UP))

    rows = [
        (bar_id, price)
        for bar_id, prices in enumerate(price_groups)
        for price in prices
    ]
    means_df = (
        make_df(spark, "bar INT, price DOUBLE", rows)
        .groupBy("bar")
        .agg(avg_cents(price_micros("price")))
    )
    assert_same_rows(means_df, list(enumerate(map(compute_mean_cents, price_groups))))
