"""Test approximate aggregates against exact Python results and correlations against NumPy. All data is synthetic."""

from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np

from tests.comparison import assert_same_rows, to_sorted_records, rows
from tests.samples import at, make_bars_df, make_stored_tick
from tickloom.jobs.limits import limits_table, recalibrate_limits
from tickloom.operators import correlation, topic_audit
from tickloom.plans import analytics, quality, topic
from tickloom.plans.common import load_history_bars
from tickloom.sources.tables import read_table


def is_near_quantile(
    estimate: int, values: list[int], quantile: float, rank_error: float = 0.005
) -> bool:
    min_rank = np.mean(np.array(values) < estimate)
    max_rank = np.mean(np.array(values) <= estimate)
    return (
        estimate in values
        and max_rank >= quantile - rank_error
        and min_rank <= quantile + rank_error
    )


def test_approx_distinct_counts_are_within_tolerance_at_every_grain(spark, awkward_dir):
    messages_by_period = defaultdict(list)
    for message in to_sorted_records(read_table(spark, awkward_dir, "tick_messages")):
        hour = message["broker_time"].replace(minute=0, second=0)
        for period in (("hour", hour), ("day", hour.replace(hour=0)), ("all", None)):
            messages_by_period[period].append(message)
    estimates = rows(topic.approx_active_symbols(spark, awkward_dir))
    assert len(estimates) == len(messages_by_period)
    for grain, start, message_count, *distinct_counts in estimates:
        assert message_count == len(messages_by_period[grain, start])
        for estimate, column in zip(distinct_counts, ("msg_key", "msg_value")):
            exact_count = len(
                {message[column] for message in messages_by_period[grain, start]}
                - {None}
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_distinct_counts_are_within_tolerance_when_sketches_are_full(spark):
    messages_df = spark.range(300_000).selectExpr(
        "binary(string(id % 1000)) AS msg_key",
        "binary(string(id % 200000)) AS msg_value",
        "timestamp_seconds(id) AS broker_time",
    )
    overall = (
        topic_audit.estimate_active_symbols(messages_df).where("grain = 'all'").first()
    )
    assert abs(overall.distinct_keys - 1000) <= 50
    assert abs(overall.distinct_payloads - 200_000) <= 10_000


def test_approx_delay_quantiles_are_within_tolerance(spark, awkward_dir):
    delays = defaultdict(list)
    for tick in to_sorted_records(
        read_table(spark, awkward_dir, "tick_history").where("event_time IS NOT NULL")
    ):
        hour = tick["received_at"].replace(minute=0, second=0)
        delays[tick["feed"], hour].append(
            (tick["received_at"] - tick["event_time"]) // timedelta(microseconds=1)
        )
    estimates = rows(quality.approx_delay_quantiles(spark, awkward_dir))
    assert len(estimates) == len(delays)
    for feed, hour, tick_count, *quantiles, max_delay in estimates:
        exact_delays = delays[feed, hour]
        assert (tick_count, max_delay) == (len(exact_delays), max(exact_delays))
        assert all(
            is_near_quantile(estimate, exact_delays, q)
            for estimate, q in zip(quantiles, (0.5, 0.95, 0.99))
        )


def test_recalibrated_limits_approximate_p99_volume(spark, lake, awkward_dir):
    bars = load_history_bars(spark, awkward_dir)
    thresholds = read_table(spark, awkward_dir, "volume_thresholds")
    existing_limits = dict(rows(thresholds))
    volumes = defaultdict(list)
    for ticker, volume in rows(bars.select("ticker", "total_volume")):
        volumes[ticker].append(volume)
    limits = rows(analytics.approx_volume_limits(spark, awkward_dir, lake.root))

    assert [row[0] for row in limits] == sorted(
        {
            *existing_limits,
            *(symbol for symbol in volumes if len(volumes[symbol]) >= 30),
        }
    )
    for ticker, limit, action, bar_count in limits:
        assert bar_count == len(volumes[ticker])
        if bar_count < 30:
            assert (action, limit) == ("kept", existing_limits[ticker])
        else:
            assert action == ("updated" if ticker in existing_limits else "inserted")
            assert is_near_quantile(limit, volumes[ticker], 0.99)
    table = limits_table(lake, thresholds)
    recalibrate_limits(table, bars)
    assert rows(table.read().select("ticker", "volume_threshold")) == [
        row[:2] for row in limits
    ]


def test_blockwise_correlations_match_pairwise_reference(spark):
    rng = np.random.default_rng(3)
    market_returns = rng.normal(size=60)
    closes = {
        f"S{n:02}": np.exp(
            np.cumsum(rng.uniform(-2, 2) * market_returns + rng.normal(size=60)) / 100
        )
        for n in range(12)
    }
    for series in closes.values():
        series[rng.random(60) < 0.2] = np.nan
    # The time range crosses midnight, and one symbol has a constant price.
    ticks = [
        make_stored_tick(0, at(minutes=840 + minute), float(price), ticker=ticker)
        for ticker, series in {**closes, "FLAT": np.ones(60)}.items()
        for minute, price in enumerate(series)
    ]
    expected = []
    for ticker_a, ticker_b in combinations(closes, 2):
        returns = np.diff(np.log([closes[ticker_a], closes[ticker_b]]))
        paired_returns = returns[:, ~np.isnan(returns).any(axis=0)]
        if (
            paired_returns.shape[1] >= 20
            and abs(coefficient := np.corrcoef(paired_returns)[0, 1]) >= 0.5
        ):
            expected.append(
                (ticker_a, ticker_b, paired_returns.shape[1], float(coefficient))
            )
    assert len(expected) > 5
    assert_same_rows(
        correlation.compute_return_correlations(
            make_bars_df(spark, ticks), block_symbols=3
        ),
        expected,
    )


def test_correlates_near_constant_returns_and_excludes_constant_returns(spark):
    noise_factors = [1 + 1e-9 * (minute % 3) for minute in range(30)]
    closes = {
        "DOUBLING": [2.0**minute for minute in range(30)],
        "STEADY": [1.5**minute * factor for minute, factor in enumerate(noise_factors)],
        "WOBBLY": [100 * factor**1e6 for factor in noise_factors],
    }
    ticks = [
        make_stored_tick(0, at(minutes=n), closes[ticker][n], ticker=ticker)
        for ticker in closes
        for n in range(30)
    ]
    (pair,) = correlation.compute_return_correlations(
        make_bars_df(spark, ticks)
    ).collect()
    assert pair[:3] == ("STEADY", "WOBBLY", 29) and pair.correlation > 0.9999
