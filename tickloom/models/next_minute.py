"""Forecast a symbol's next-minute volume and the probability that it exceeds its threshold.

A bar's features use only earlier bars, so its score is available before its minute starts.
Features are relative to the symbol's own recent level or threshold, so one model serves all symbols,
including new ones. A fitted model is a few coefficients, which ``dataclasses.asdict`` can serialise.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import minutes_between
from tickloom.functions.columns import clamp
from tickloom.operators.candles import bars_by_symbol
from tickloom.operators.gold import Thresholds, with_volume_threshold

_LEVEL_BARS = (1, 3, 10, 30)

# Clamp bounds on log-volume differences: level drift, distance from the threshold, and the forecast change.
_MAX_LEVEL_DRIFT = 1.5
_NEAR_LIMIT = 2.0
_JUMP = 3.0

_RIDGE_PENALTY = 1e-3


def with_recent_levels(bars: DataFrame, level: Column, outcome: str) -> DataFrame:
    """Return the bars that directly follow another bar, with their ``outcome`` column and lagged features.

    The features are the mean ``level`` of the previous 1, 3, 10 and 30 bars, and ``pace``: the log ratio of the
    previous bar's tick count to the recent mean, which distinguishes a quiet minute from a partly polled one.
    """
    by_symbol = bars_by_symbol(
        bars.withColumn("level", level), outcome, "tick_count", "level"
    )
    window = by_symbol.window
    with_features = by_symbol.borrow(before=max(_LEVEL_BARS)).extend(
        minutes_since=minutes_between(
            F.lag("window_start").over(window), "window_start"
        ),
        pace=F.ln(
            F.lag("tick_count").over(window)
            / F.avg("tick_count").over(window.rowsBetween(-10, -1))
        ),
        **{
            f"level_{lookback}": F.avg("level").over(window.rowsBetween(-lookback, -1))
            for lookback in _LEVEL_BARS
        },
    )
    return (
        with_features.table()
        .where("minutes_since = 1")
        .drop("minutes_since", "tick_count")
    )


@dataclass(frozen=True)
class LinearScore:
    """A linear model with an intercept and one weight per feature. Without weights, the score is constant."""

    intercept: float = 0.0
    weights: Sequence[float] = ()

    @classmethod
    def fit(
        cls,
        estimator: LinearRegression | LogisticRegression,
        examples: DataFrame,
        features: list[Column],
        label: Column,
    ) -> LinearScore:
        vectors = array_to_vector(F.array(*features))
        model = estimator.fit(
            examples.select(
                vectors.alias("features"), label.cast("double").alias("label")
            )
        )
        return cls(model.intercept, model.coefficients.toArray().tolist())

    def of(self, features: list[Column]) -> Column:
        return sum(
            (feature * weight for feature, weight in zip(features, self.weights)),
            F.lit(self.intercept),
        )


@dataclass(frozen=True)
class VolumeForecast:
    """Ridge regression of a bar's log volume on how its trailing means differ from the ten-bar mean.

    Differences are clamped, so volume spikes and vendors that report no volume do not distort the fit.
    """

    change: LinearScore

    @staticmethod
    def examples(bars: DataFrame) -> DataFrame:
        """Build the feature rows for ``fit`` and ``predict`` from minute bars."""
        return with_recent_levels(bars, F.log1p("total_volume"), outcome="total_volume")

    @classmethod
    def fit(cls, examples: DataFrame) -> VolumeForecast:
        """Fit the model. With no examples, the forecast falls back to the recent level."""
        if examples.isEmpty():
            return cls(LinearScore())
        regression = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
        return cls(
            LinearScore.fit(
                regression, examples, cls._features(), label=cls._drift("level")
            )
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        log_volume = F.col("level_10") + clamp(self.change.of(self._features()), _JUMP)
        return examples.select(
            "ticker",
            "window_start",
            F.col("total_volume").alias("actual_volume"),
            F.greatest(F.expm1(log_volume), F.lit(0.0)).alias("predicted_volume"),
        )

    @classmethod
    def _features(cls) -> list[Column]:
        return [*map(cls._drift, ("level_1", "level_3", "level_30")), F.col("pace")]

    @staticmethod
    def _drift(level_col: str) -> Column:
        return clamp(F.col(level_col) - F.col("level_10"), _MAX_LEVEL_DRIFT)


@dataclass(frozen=True)
class AnomalyWarning:
    """Logistic regression on how close a symbol's recent bars came to its volume threshold.

    Each bar's distance from the threshold is clamped, so one spike or empty bar cannot outweigh its neighbours.
    """

    log_odds: LinearScore

    @staticmethod
    def examples(bars: DataFrame, thresholds: Thresholds) -> DataFrame:
        """Build the feature rows for ``fit`` and ``predict`` from minute bars."""
        volume = F.col("total_volume")
        threshold = F.col("volume_threshold")
        flagged = with_volume_threshold(bars, thresholds).withColumn(
            "is_anomaly", volume > threshold
        )
        margin = F.log1p(volume) - F.log1p(F.greatest(threshold, F.lit(0)))
        return with_recent_levels(
            flagged, clamp(margin, _NEAR_LIMIT), outcome="is_anomaly"
        )

    @classmethod
    def fit(cls, examples: DataFrame) -> AnomalyWarning:
        """Fit the model. If either class is missing, the risk falls back to the smoothed anomaly rate."""
        is_anomaly = F.col("is_anomaly")
        n_positive, n_negative = examples.select(
            F.count_if(is_anomaly), F.count_if(~is_anomaly)
        ).first()
        if not n_positive or not n_negative:
            return cls(LinearScore(math.log((n_positive + 1) / (n_negative + 1))))
        regression = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4)
        return cls(
            LinearScore.fit(regression, examples, cls._features(), label=is_anomaly)
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        risk = 1 / (1 + F.exp(-self.log_odds.of(self._features())))
        return examples.select(
            "ticker", "window_start", "is_anomaly", risk.alias("risk")
        )

    @staticmethod
    def _features() -> list[Column]:
        return [
            *(F.col(f"level_{lookback}") for lookback in _LEVEL_BARS),
            F.col("pace"),
        ]
