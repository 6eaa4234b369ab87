"""Model tests on held-out synthetic bars. Each symbol's log volume follows a noisy AR(1) process around its own mean."""

import json
from dataclasses import asdict

import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_same_rows, to_sorted_records, values
from tests.samples import at, make_bars_df, make_df, make_stored_tick, write_tables
from tickloom.functions.clock import is_before
from tickloom.models.next_minute import LinearScore, VolumeForecast
from tickloom.models.tiers import LEVEL_COLUMNS, assign_tiers
from tickloom.plans import learning

MINUTES, TRAINING_MINUTES, SYMBOLS = 200, 120, 12
CUTOFF = at(minutes=TRAINING_MINUTES)


@pytest.fixture(scope="module")
def market() -> pd.DataFrame:
    """Generate one row per bar, with symbols in four clusters that differ in volume, volatility and ticks per bar."""
    rng, bars = np.random.default_rng(5), []
    for symbol_index in range(SYMBOLS):
        cluster = symbol_index % 4
        log_volume_deviation = 0.0
        price = 100.0
        for minute in range(MINUTES):
            log_volume_deviation = 0.95 * log_volume_deviation + rng.normal(scale=0.3)
            price *= np.exp(rng.normal(scale=0.0003 * 3**cluster))
            volume = int(
                np.exp(5 + cluster + log_volume_deviation + rng.normal(scale=0.2))
            )
            if rng.random() < 0.95:
                bars.append(
                    (
                        f"S{symbol_index:02}",
                        cluster,
                        minute,
                        price,
                        volume,
                        cluster + 1,
                        volume * (cluster + 1),
                    )
                )
    return pd.DataFrame(
        bars,
        columns=["ticker", "kind", "minute", "price", "tick_volume", "ticks", "volume"],
    )


def make_ticks(market: pd.DataFrame) -> list[dict]:
    invalid_ticks = [
        make_stored_tick(-1, None),
        make_stored_tick(-2, at(0), float("nan")),
        make_stored_tick(-3, at(0), ticker=None),
    ]
    return invalid_ticks + [
        make_stored_tick(
            4 * bar.Index + tick_index,
            at(tick_index, bar.minute),
            bar.price,
            bar.tick_volume,
            bar.ticker,
        )
        for bar in market.itertuples()
        for tick_index in range(bar.ticks)
    ]


def compute_volume_limits(market: pd.DataFrame) -> pd.Series:
    return (
        market[market.minute < TRAINING_MINUTES]
        .groupby("ticker")
        .volume.quantile(0.85)
        .astype(int)
    )


def write_market(output_dir, market: pd.DataFrame) -> str:
    return write_tables(
        output_dir,
        tick_history=make_ticks(market),
        volume_thresholds=list(compute_volume_limits(market).items()),
    )


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory, market) -> str:
    return write_market(tmp_path_factory.mktemp("market"), market)


def test_volume_forecast_beats_per_symbol_mean_baseline(spark, market, market_dir):
    forecast_pdf = (
        learning.volume_forecast_model(spark, market_dir, CUTOFF).toArrow().to_pandas()
    )
    train_pdf = market[market.minute < TRAINING_MINUTES]
    has_previous_minute = market.groupby("ticker").minute.diff() == 1
    assert (
        len(forecast_pdf)
        == (has_previous_minute & (market.minute >= TRAINING_MINUTES)).sum()
    )

    actual = np.log1p(forecast_pdf.actual_volume)
    baseline = forecast_pdf.ticker.map(
        np.log1p(train_pdf.volume).groupby(train_pdf.ticker).mean()
    )
    assert (actual - np.log1p(forecast_pdf.predicted_volume)).abs().mean() < 0.6 * (
        actual - baseline
    ).abs().mean()


def test_anomaly_warning_ranks_anomalies_higher_and_beats_base_rate(
    spark, market, market_dir
):
    scored_pdf = (
        learning.anomaly_warning_model(spark, market_dir, CUTOFF).toArrow().to_pandas()
    )
    anomaly_scores = scored_pdf.risk[scored_pdf.is_anomaly].to_numpy()
    normal_scores = scored_pdf.risk[~scored_pdf.is_anomaly].to_numpy()
    train_pdf = market[market.minute < TRAINING_MINUTES]
    base_rate = (
        train_pdf.volume > train_pdf.ticker.map(compute_volume_limits(market))
    ).mean()

    assert scored_pdf.risk.between(0, 1).all() and len(anomaly_scores) >= 25
    assert (anomaly_scores[:, None] > normal_scores).mean() > 0.9
    assert ((scored_pdf.risk - scored_pdf.is_anomaly) ** 2).mean() < (
        (base_rate - scored_pdf.is_anomaly) ** 2
    ).mean()


@pytest.mark.parametrize(
    "query", [learning.volume_forecast_model, learning.anomaly_warning_model]
)
def test_scores_have_no_lookahead_leakage(spark, market, market_dir, tmp_path, query):
    modified_market = market.assign(
        tick_volume=market.tick_volume.where(market.minute < 150, 0)
    )
    at_or_before_change = is_before("window_start", at(minutes=151))
    original_df, modified_df = (
        query(spark, data_dir, CUTOFF)
        .where(at_or_before_change)
        .drop("actual_volume", "is_anomaly")
        for data_dir in (market_dir, write_market(tmp_path, modified_market))
    )
    assert_same_rows(original_df, modified_df)


def test_models_return_valid_scores_without_training_data(spark, market_dir):
    forecast_df = learning.volume_forecast_model(spark, market_dir, train_until=at(0))
    assert all(0 <= volume < 1e9 for volume in values(forecast_df, "predicted_volume"))
    assert set(
        values(
            learning.anomaly_warning_model(spark, market_dir, train_until=at(0)), "risk"
        )
    ) == {0.5}


def test_fitted_model_round_trips_through_json(spark, market):
    model = VolumeForecast.fit(
        VolumeForecast.examples(make_bars_df(spark, make_ticks(market.head(400))))
    )
    assert (
        VolumeForecast(LinearScore(**json.loads(json.dumps(asdict(model)))["change"]))
        == model
    )


def test_tiers_recover_true_symbol_clusters(spark, market, market_dir):
    tiers_df = learning.symbol_behaviour_clusters(spark, market_dir)
    by_symbol = market.groupby("ticker")
    abs_log_returns = (
        np.log(market.price / by_symbol.price.shift())
        .abs()
        .where(by_symbol.minute.diff() == 1)
    )
    expected_features = zip(
        by_symbol.groups,
        np.log1p(market.volume).groupby(market.ticker).mean(),
        np.log1p(10_000 * abs_log_returns.groupby(market.ticker).median()),
        np.log(by_symbol.ticks.mean()),
    )
    assert_same_rows(tiers_df.drop("tier"), list(expected_features))
    assigned_tiers = [record["tier"] for record in to_sorted_records(tiers_df)]
    assert sorted(assigned_tiers[:4]) == [
        0,
        1,
        2,
        3,
    ] and assigned_tiers == assigned_tiers[:4] * (SYMBOLS // 4)


@pytest.mark.parametrize(
    "volumes, tier_count", [([], 0), ([1.0, 1.0], 1), ([1.0, 1.0, 2.0], 2)]
)
def test_assign_tiers_handles_fewer_distinct_points_than_clusters(
    spark, volumes, tier_count
):
    schema = ", ".join(f"{column} DOUBLE" for column in LEVEL_COLUMNS)
    tiers = values(
        assign_tiers(
            make_df(spark, schema, [(volume, 0.5, 0.0) for volume in volumes])
        ),
        "tier",
    )
    assert (len(tiers), len(set(tiers))) == (len(volumes), tier_count)


def test_injected_spikes_score_highest_and_are_attributed_to_volume(
    spark, market, tmp_path
):
    spike_bars = market.sample(5, random_state=1)
    market_with_spikes = market.assign(
        tick_volume=market.tick_volume.mask(
            market.index.isin(spike_bars.index), 50_000_000
        )
    )
    scores = to_sorted_records(
        learning.unusual_bar_scores(spark, write_market(tmp_path, market_with_spikes))
    )
    top_bars = sorted(scores, key=lambda bar: -bar["score"])[:5]

    assert len(scores) == len(market)
    assert {(bar["ticker"], bar["window_start"]) for bar in top_bars} == {
        (bar.ticker, at(minutes=bar.minute)) for bar in spike_bars.itertuples()
    }
    assert all(bar["is_unusual"] and bar["main_trait"] == "volume" for bar in top_bars)
    assert 0.005 < np.mean([bar["is_unusual"] for bar in scores]) < 0.015
