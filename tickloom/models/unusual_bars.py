"""Unsupervised anomaly scoring of bars against each symbol's baseline."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns, clamp, coalesce_zero, struct_of
from tickloom.functions.prices import log_basis_points
from tickloom.operators.candles import with_returns
from tickloom.primitives.joins import broadcast_if_small
from tickloom.workspace import materialize

BAR_FEATURES = ("move", "range", "volume", "tick_rate")

# Shrink each symbol's variance toward this prior, so sparse or constant series still get a usable scale.
_PRIOR_BARS = 10
_PRIOR_VARIANCE = 0.25
_MIN_VARIANCE = 0.05

_INLIER_SIGMAS = 3.0


def standardize_features(bars: DataFrame) -> DataFrame:
    """Return per-symbol z-scores of the log-scaled ``BAR_FEATURES`` as ``<feature>_z`` columns.

    A bar that follows a gap has no return, so its move falls back to the open-to-close log return.
    """
    price_move = F.coalesce(
        "log_return", F.ln(F.col("close_price") / F.col("open_price"))
    )
    features = materialize(
        with_returns(bars).select(
            "ticker",
            "window_start",
            log_basis_points(F.abs(price_move)).alias("move"),
            log_basis_points(F.ln(F.col("high_price") / F.col("low_price"))).alias(
                "range"
            ),
            F.log1p("total_volume").alias("volume"),
            F.ln("tick_count").alias("tick_rate"),
        )
    )
    symbol_stats = features.groupBy("ticker").agg(
        *[F.avg(name).alias(f"{name}_mean") for name in BAR_FEATURES],
        *[_shrunk_stddev(name).alias(f"{name}_deviation") for name in BAR_FEATURES],
    )
    joined = features.join(broadcast_if_small(materialize(symbol_stats)), "ticker")
    scores = {
        f"{name}_z": (F.col(name) - F.col(f"{name}_mean")) / F.col(f"{name}_deviation")
        for name in BAR_FEATURES
    }
    return joined.select("ticker", "window_start", *alias_columns(scores))


def _shrunk_stddev(feature: str) -> Column:
    bar_count = F.count("*")
    pooled_variance = (
        bar_count * F.var_pop(feature) + _PRIOR_BARS * _PRIOR_VARIANCE
    ) / (bar_count + _PRIOR_BARS)
    return F.sqrt(F.greatest(pooled_variance, F.lit(_MIN_VARIANCE)))


@dataclass(frozen=True)
class MahalanobisModel:
    """Anomaly detector defined by the precision matrix of the standardized features and a review threshold.

    The score is the Mahalanobis distance, so it also catches bars whose features are individually normal
    but jointly unusual, such as high volume from very few ticks.
    """

    precision: Sequence[Sequence[float]]
    review_above: float = math.inf

    @classmethod
    def fit(
        cls, features: DataFrame, review_fraction: float = 0.01
    ) -> MahalanobisModel:
        """Fit on the output of ``standardize_features``, clamping covariance inputs to prevent outlier masking."""
        clamped = [clamp(F.col(f"{name}_z"), _INLIER_SIGMAS) for name in BAR_FEATURES]
        second_moments = features.select(
            [coalesce_zero(F.avg(x * y)) for x in clamped for y in clamped]
        ).first()
        covariance = np.reshape(second_moments, (len(BAR_FEATURES), len(BAR_FEATURES)))
        precision = np.linalg.inv(
            covariance + _MIN_VARIANCE * np.eye(len(BAR_FEATURES))
        ).tolist()
        threshold = (
            cls(precision)
            .score(features)
            .select(F.percentile_approx("score", 1 - review_fraction))
            .first()[0]
        )
        return cls(precision, threshold or 0.0)

    def score(self, features: DataFrame) -> DataFrame:
        """Add the anomaly ``score``, its top contributing feature, and a flag for scores above the review threshold."""
        z_scores = [F.col(f"{name}_z") for name in BAR_FEATURES]
        contributions = {
            f"{name}_share": z_score
            * sum(other_z * weight for other_z, weight in zip(z_scores, weights))
            for name, z_score, weights in zip(BAR_FEATURES, z_scores, self.precision)
        }
        score = F.sqrt(F.greatest(sum(map(F.col, contributions)), F.lit(0.0)))
        top_contribution = F.greatest(
            *[
                struct_of(share=f"{name}_share", trait=F.lit(name))
                for name in BAR_FEATURES
            ]
        )
        return features.withColumns(contributions).select(
            *features.columns,
            score.alias("score"),
            top_contribution.trait.alias("main_trait"),
            (score > self.review_above).alias("is_unusual"),
        )
