"""Model training and scoring on the tick history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import is_before
from tickloom.models.next_minute import AnomalyWarning, VolumeForecast
from tickloom.models.tiers import assign_tiers, compute_behaviour_levels
from tickloom.models.unusual_bars import MahalanobisModel, standardize_features
from tickloom.plans.common import load_history_bars
from tickloom.sources.tables import read_table
from tickloom.workspace import materialize

TRAIN_UNTIL = datetime(2025, 3, 6, tzinfo=UTC)


def _split_by_time(
    examples: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    materialized = materialize(examples)
    is_train = is_before("window_start", cutoff)
    return materialized.where(is_train), materialized.where(~is_train)


def volume_forecast_model(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Train a next-minute volume forecast on bars before ``train_until`` and predict on the remaining bars."""
    train_df, test_df = _split_by_time(
        VolumeForecast.examples(load_history_bars(spark, data_dir)), train_until
    )
    return VolumeForecast.fit(train_df).predict(test_df)


def anomaly_warning_model(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Train on bars before ``train_until`` to predict next-minute volume limit breaches, and score the rest."""
    examples = AnomalyWarning.examples(
        load_history_bars(spark, data_dir),
        read_table(spark, data_dir, "volume_thresholds"),
    )
    train_df, test_df = _split_by_time(examples, train_until)
    return AnomalyWarning.fit(train_df).predict(test_df)


def symbol_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four tiers by volume, price movement and tick rate."""
    return assign_tiers(compute_behaviour_levels(load_history_bars(spark, data_dir)))


def unusual_bar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's Mahalanobis anomaly score from its price change, range, volume and tick rate."""
    features = standardize_features(load_history_bars(spark, data_dir))
    return MahalanobisModel.fit(features).score(features)
