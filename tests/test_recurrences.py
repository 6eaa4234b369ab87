"""Tests comparing the cumulative-sum EMA and sigma clipping with their iterative definitions, on synthetic bars."""

import random
import statistics
from itertools import accumulate

from tests.comparison import assert_same_rows
from tests.samples import at, make_bars_df, make_stored_tick
from tickloom.operators.trends import exponential_moving_averages
from tickloom.operators.volume import sigma_clipped_limits


def test_ema_matches_reference_across_full_segments_and_extreme_prices(spark):
    rng = random.Random(4)
    closes = [
        scale * rng.uniform(1, 2)
        for scale in (100, 4e11, 1e-4, 100)
        for _ in range(3000)
    ]

    def compute_ema(span: int) -> list[float]:
        alpha = 2 / (span + 1)
        return list(
            accumulate(closes, lambda ema, close: alpha * close + (1 - alpha) * ema)
        )

    times = [at(minutes=minute) for minute in range(len(closes))]
    bars_df = make_bars_df(
        spark, [make_stored_tick(0, time, close) for time, close in zip(times, closes)]
    )
    assert_same_rows(
        exponential_moving_averages(bars_df).drop("ticker"),
        list(zip(times, closes, compute_ema(12), compute_ema(26))),
    )


def test_sigma_clipping_iterates_until_convergence(spark):
    volumes_by_ticker = {
        "BURSTS": [10, 11, 12] * 10 + [3**power for power in range(3, 20)],
        "FLAT": [2**31 - 1] * 30,
        "TIED": [0] * 60 + [500] * 2,
    }
    expected = []
    for ticker, volumes in volumes_by_ticker.items():
        inliers, iterations = volumes, 0
        while max(inliers) > (
            limit := statistics.mean(inliers) + 3 * statistics.stdev(inliers)
        ):
            inliers, iterations = [
                volume for volume in inliers if volume <= limit
            ], iterations + 1
        expected.append(
            (ticker, len(volumes), limit, len(volumes) - len(inliers), iterations)
        )
    assert max(row[-1] for row in expected) > 15

    ticks = [
        make_stored_tick(0, at(minutes=minute), volume=volume, ticker=ticker)
        for ticker, volumes in {**volumes_by_ticker, "THIN": [1] * 29}.items()
        for minute, volume in enumerate(volumes)
    ]
    assert_same_rows(sigma_clipped_limits(make_bars_df(spark, ticks)), expected)
