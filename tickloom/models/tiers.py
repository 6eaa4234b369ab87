"""Cluster symbols with similar behaviour into tiers, so that alerts can be configured per tier."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import log_basis_points
from tickloom.operators.candles import with_returns
from tickloom.primitives.medians import exact_median
from tickloom.session import run_concurrently
from tickloom.workspace import materialize

LEVEL_COLUMNS = ("volume_level", "move_level", "tick_level")

# A level whose standard deviation across symbols is this small is constant up to rounding error.
_CONSTANT_TOLERANCE = 1e-12


def compute_behaviour_levels(bars: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute each symbol's typical volume, price move in basis points and ticks per bar, all on a log scale."""
    moves = materialize(
        with_returns(bars).select(
            "ticker", "total_volume", "tick_count", F.abs("log_return").alias("move")
        )
    )
    activity = moves.groupBy("ticker").agg(
        F.avg(F.log1p("total_volume")).alias("volume_level"),
        F.ln(F.avg("tick_count")).alias("tick_level"),
        F.count("move").alias("returns"),
    )
    return (
        activity.where(F.col("returns") >= min_returns)
        .join(exact_median(moves, ["ticker"], "move"), "ticker")
        .withColumn("move_level", log_basis_points("median"))
        .select("ticker", *LEVEL_COLUMNS)
    )


def assign_tiers(levels: DataFrame, n_tiers: int = 4, n_init: int = 5) -> DataFrame:
    """Add a ``tier`` column by running k-means on the standardised levels.

    K-means can converge to a poor local optimum, so ``n_init`` seeds run concurrently and the lowest-cost model is used.
    """
    levels = materialize(levels)
    n_symbols, means, stddevs = levels.select(
        F.count("*"),
        F.array(*map(F.avg, LEVEL_COLUMNS)),
        F.array(*map(F.stddev_pop, LEVEL_COLUMNS)),
    ).first()
    scaled = [
        (F.col(name) - mean) / stddev
        for name, mean, stddev in zip(LEVEL_COLUMNS, means, stddevs)
        if n_symbols and stddev > _CONSTANT_TOLERANCE
    ]
    if not scaled:
        return levels.withColumn("tier", F.lit(0))
    points = levels.withColumn("features", array_to_vector(F.array(*scaled)))
    estimators = [
        KMeans(k=n_tiers, seed=seed, maxIter=300, predictionCol="tier")
        for seed in range(n_init)
    ]
    models = run_concurrently(
        levels.sparkSession,
        *[partial(estimator.fit, points) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")
