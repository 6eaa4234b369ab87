"""Tests comparing the skew-resistant primitives with pure Python equivalents on the same synthetic rows."""

import random
import statistics
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, rows
from tests.samples import at, make_df
from tickloom.primitives.components import connected_components
from tickloom.primitives.cuts import SEGMENT_COLUMN, SEGMENT_ROWS_SETTING
from tickloom.primitives.medians import exact_median
from tickloom.primitives.sequences import Sequences

_rng = random.Random(7)

# Sorted (position, value) pairs per key. Positions have gaps, so some segments are short and others are empty.
SERIES = {
    key: [
        (position, _rng.choice([1, 1, 1, 2]))
        for position in sorted(_rng.sample(range(-40, 100), length))
    ]
    for key, length in {"hot": 70, "warm": 9, "lone": 1, None: 12}.items()
}


@pytest.fixture(params=["by_time", "by_number", "by_sample", "uncut"])
def sequences(request, spark) -> Sequences:
    if request.param != "uncut":
        request.getfixturevalue("tiny_segments")
    data = [
        (key, position, at(minutes=position), value)
        for key, points in SERIES.items()
        for position, value in points
    ]
    series_df = make_df(
        spark, "key STRING, place BIGINT, time TIMESTAMP, value BIGINT", data[::-1]
    )
    if request.param == "by_time":
        return Sequences.by_time(series_df, ["key"], ["time"])
    if request.param == "by_number":
        return Sequences.by_number(series_df, ["key"], ["place"])
    return Sequences.by_sample(series_df, ["key"], ["time", "place"])


def test_rolling_window_spans_segment_boundaries(sequences):
    overlapping = sequences.borrow(before=7)
    rolling_totals = overlapping.extend(
        total=F.sum("value").over(overlapping.window.rowsBetween(-7, 0))
    )
    expected = [
        (
            key,
            position,
            sum(value for _, value in points[max(index - 7, 0) : index + 1]),
        )
        for key, points in SERIES.items()
        for index, (position, _) in enumerate(points)
    ]
    assert_same_rows(rolling_totals.table().select("key", "place", "total"), expected)


def test_running_totals_span_segment_boundaries(sequences):
    expected = [
        (key, position, total or None)
        for key, points in SERIES.items()
        for (position, _), total in zip(
            points, accumulate((value for _, value in points), initial=0)
        )
    ]
    totals = sequences.running(exclusive=True, total=(F.sum, "value"))
    assert_same_rows(totals.table().select("key", "place", "total"), expected)


def test_lag_and_lead_span_segment_boundaries(sequences):
    expected = []
    for key, points in SERIES.items():
        padded = [None, *(position for position, _ in points), None, None]
        expected += [
            (key, position, previous, after_next)
            for previous, position, after_next in zip(padded, padded[1:], padded[3:])
            if previous is None or position - previous > 1
        ]
    follows_gap = F.isnull("previous") | (F.col("place") - F.col("previous") > 1)
    actual_df = sequences.compare("place", keep=follows_gap, previous=-1, after_next=2)
    assert_same_rows(
        actual_df.select("key", "place", "previous", "after_next"), expected
    )


def test_runs_are_merged_across_segment_boundaries(sequences):
    runs = [
        (key, list(run))
        for key, points in SERIES.items()
        for _, run in groupby(points, lambda point: point[1])
    ]
    expected = [
        (key, run[0][0], run[-1][0], len(run), len(run) * run[0][1])
        for key, run in runs
        if len(run) >= 3
    ]
    actual_df = sequences.runs(
        track=["place", "value"],
        continues=lambda prev, curr: prev.value == curr.value,
        keep=F.col("row_count") >= 3,
        total=(F.sum, "value"),
    )
    assert_same_rows(
        actual_df.select("key", "first_place", "last_place", "row_count", "total"),
        expected,
    )


def test_hot_key_is_split_across_many_segments(spark):
    session = spark.newSession()
    session.conf.set(SEGMENT_ROWS_SETTING, "1000")
    # All rows of the hot key have the same timestamp, so only the second sort column can split them.
    series_df = session.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id % 400) AS key", "timestamp_seconds(0) AS at", "id"
    )
    segmented = Sequences.by_sample(series_df, ["key"], ["at", "id"])
    assert (
        segmented.rows.groupBy("key", SEGMENT_COLUMN)
        .count()
        .select(F.max("count"))
        .first()[0]
        < 2500
    )
    assert not segmented.has_large_ties


@pytest.mark.parametrize("copies", [2, 100])
def test_distinct_removes_duplicates_and_preaggregates_large_ties(
    spark, tiny_segments, copies
):
    series_df = make_df(
        spark,
        "key STRING, id BIGINT",
        [("a", row_id) for row_id in range(20)] + [("a", 5)] * (copies - 1),
    )
    segmented = Sequences.by_sample(series_df, ["key"], ["id"])
    assert segmented.has_large_ties == (copies == 100)
    assert_same_rows(
        segmented.distinct().table(), [("a", row_id) for row_id in range(20)]
    )


def test_exact_medians(spark, tiny_segments):
    groups = {"odd": [5.0, 1.0, 3.0], "even": [1.0, 1.0, 2.0, 9.0], "flat": [4.0] * 6}
    groups["large"] = [float(_rng.randint(0, 30)) for _ in range(100)]
    data = [
        (key, value) for key, numbers in groups.items() for value in [*numbers, None]
    ] + [("empty", None)]
    medians_df = exact_median(
        make_df(spark, "key STRING, value DOUBLE", data), ["key"], "value"
    )
    assert_same_rows(
        medians_df,
        [(key, statistics.median(numbers)) for key, numbers in groups.items()],
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain_edges = [(f"chain{node}", f"chain{node + 1}") for node in range(40)]
    star_edges = [(f"star{leaf}", "star") for leaf in range(10)]
    edges_df = make_df(
        spark,
        "one STRING, other STRING",
        [*chain_edges, *star_edges, ("pair1", "pair2"), ("pair2", "pair1")],
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.count("*"))
        .drop("component")
    )
    assert rows(components_df) == [("chain0", 41), ("pair1", 2), ("star", 11)]
