"""Pairwise correlation and grouping of symbols by their one-minute returns."""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.defaults import DAY
from tickloom.functions.clock import minute_of_day, period_number
from tickloom.functions.columns import clamp, int_divide, struct_of
from tickloom.operators import pair_sums
from tickloom.operators.candles import with_returns
from tickloom.primitives.components import connected_components
from tickloom.primitives.joins import broadcast_if_small
from tickloom.workspace import ScratchSpace, materialize

# Pickle the task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(pair_sums)

_BLOCK_PAIR = ("left_block", "right_block")
_SESSION_MINUTES = 180
_BLOCK_DAYS_PER_TASK = 256


def compute_return_correlations(
    bars: DataFrame,
    min_common: int = 20,
    min_strength: float = 0.5,
    block_symbols: int = 512,
) -> DataFrame:
    """Return all symbol pairs whose returns are strongly correlated over their overlapping minutes.

    The result is exact without materializing a row for every pair. Symbols are grouped into blocks by trading session.
    Each task multiplies two blocks as matrices, one day at a time, and filters out weak pairs. Block pairs with fewer
    than ``min_common`` overlapping minutes are pruned. Task memory depends only on ``block_symbols``.
    """
    min_common = max(min_common, 2)
    correlate = partial(
        pair_sums.correlate_blocks, min_common=min_common, min_strength=min_strength
    )
    with ScratchSpace() as scratch:
        series = scratch.table(_daily_series(bars))
        blocks = scratch.table(
            _pack_blocks(
                series,
                scratch.table(_assign_sessions(series, min_common)),
                block_symbols,
            )
        )
        candidates = scratch.table(_candidate_block_pairs(blocks, min_common))
        num_tasks = max(
            bars.sparkSession.sparkContext.defaultParallelism,
            candidates.count() // _BLOCK_DAYS_PER_TASK,
        )
        pairs = materialize(
            blocks.join(broadcast_if_small(candidates), ["block", "day_no"])
            .select(*_BLOCK_PAIR, "day_no", "block", "series")
            .repartition(num_tasks, *_BLOCK_PAIR)
            .sortWithinPartitions(*_BLOCK_PAIR, "day_no", "block")
            .mapInArrow(
                correlate,
                "one STRING, other STRING, common_minutes BIGINT, correlation DOUBLE",
            )
        )
        unstable_pairs = pairs.where("correlation IS NULL")
        if not unstable_pairs.isEmpty():
            pairs = pairs.unionByName(
                materialize(_recompute_correlations(unstable_pairs, series))
            )
    return pairs.where(F.abs("correlation") >= min_strength).select(
        F.least("one", "other").alias("ticker_a"),
        F.greatest("one", "other").alias("ticker_b"),
        "common_minutes",
        "correlation",
    )


def _daily_series(bars: DataFrame) -> DataFrame:
    """Collect minutes and returns into arrays of at most 1,440 elements, one row per symbol and day."""
    point = struct_of(
        minute=minute_of_day("window_start").cast("short"), log_return="log_return"
    )
    return (
        with_returns(bars)
        .where("log_return IS NOT NULL")
        .groupBy("ticker", period_number("window_start", DAY).alias("day_no"))
        .agg(F.collect_list(point).alias("points"))
        .selectExpr(
            "ticker",
            "day_no",
            "points.minute AS minutes",
            "points.log_return AS returns",
        )
    )


def _assign_sessions(series: DataFrame, min_common: int) -> DataFrame:
    """Assign each symbol a session by its usual closing time, dropping symbols with too few or constant returns."""
    symbol_stats = series.groupBy("ticker").agg(
        F.mode(
            int_divide(F.array_max("minutes"), _SESSION_MINUTES), deterministic=True
        ).alias("session"),
        F.sum(F.size("returns")).alias("returns"),
        (F.min(F.array_min("returns")) < F.max(F.array_max("returns"))).alias("varies"),
    )
    return symbol_stats.where(
        F.col("varies") & (F.col("returns") >= min_common)
    ).select("ticker", "session")


def _pack_blocks(
    series: DataFrame, sessions: DataFrame, block_symbols: int
) -> DataFrame:
    """Hash symbols into blocks and collect their ``series`` and distinct ``minutes``, one row per block and day."""
    block_counts = sessions.groupBy("session").agg(
        F.ceil(F.count("*") / block_symbols).alias("blocks")
    )
    block_id = F.shiftleft("session", 32) + F.pmod(F.xxhash64("ticker"), "blocks")
    assignments = sessions.join(F.broadcast(block_counts), "session").select(
        "ticker", block_id.alias("block")
    )
    return (
        series.join(broadcast_if_small(assignments, sessions), "ticker")
        .groupBy("block", "day_no")
        .agg(F.collect_list(F.struct("ticker", "minutes", "returns")).alias("series"))
        .withColumn("minutes", F.array_distinct(F.flatten("series.minutes")))
    )


def _candidate_block_pairs(blocks: DataFrame, min_common: int) -> DataFrame:
    """Return block pairs with enough overlapping minutes, with one row per ``block`` and ``day_no`` to read."""
    coverage = blocks.select("day_no", "block", "minutes")
    left, right = (
        coverage.toDF("day_no", side, f"{side}_minutes") for side in _BLOCK_PAIR
    )
    return (
        left.join(right, "day_no")
        .where("left_block <= right_block")
        .withColumn(
            "shared",
            F.size(F.array_intersect("left_block_minutes", "right_block_minutes")),
        )
        .where("shared > 0")
        .withColumn("shared", F.sum("shared").over(Window.partitionBy(*_BLOCK_PAIR)))
        .where(F.col("shared") >= min_common)
        .select(
            *_BLOCK_PAIR,
            "day_no",
            F.explode(F.array_distinct(F.array(*_BLOCK_PAIR))).alias("block"),
        )
    )


def _recompute_correlations(pairs: DataFrame, series: DataFrame) -> DataFrame:
    """Recompute the rare pairs with near-constant returns using Spark's numerically stable, centered aggregates."""
    points = series.select(
        "ticker", "day_no", F.inline(F.arrays_zip("minutes", "returns"))
    )
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    return (
        pairs.join(points.toDF("one", "day_no", "minute", "x"), "one")
        .join(
            points.toDF("other", "day_no", "minute", "y"), ["other", "day_no", "minute"]
        )
        .groupBy("one", "other", "common_minutes")
        .agg(F.when(has_variance, clamp(correlation, 1.0)).alias("correlation"))
    )


def find_comoving_groups(symbols: DataFrame, correlations: DataFrame) -> DataFrame:
    """Group symbols into connected components of the positive-correlation graph, labeled by their smallest ticker."""
    edges = materialize(
        correlations.where("correlation > 0").selectExpr(
            "ticker_a AS one", "ticker_b AS other"
        )
    )
    degrees = (
        symbols.selectExpr("ticker", "0L AS links")
        .unionByName(
            edges.selectExpr("explode(array(one, other)) AS ticker", "1L AS links")
        )
        .groupBy("ticker")
        .agg(F.sum("links").alias("link_count"))
    )
    labeled = degrees.join(
        connected_components(edges).withColumnRenamed("node", "ticker"),
        "ticker",
        "left",
    )
    members = materialize(
        labeled.withColumn("component", F.coalesce("component", "ticker"))
    )
    groups = members.groupBy("component").agg(
        F.min("ticker").alias("group_label"), F.count("*").alias("group_size")
    )
    return members.join(groups, "component").select(
        "ticker", "group_label", "group_size", "link_count"
    )
