"""Tests for the physical plan properties that queries need to scale to large inputs."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from tests.samples import make_df, make_messages_df, make_tick_json
from tickloom.jobs.backfill import replay_bronze
from tickloom.operators import messages
from tickloom.operators.quotes import normalize_quotes
from tickloom.plans import analytics, quality, quotes, readers, topic
from tickloom.primitives.cuts import SEGMENT_COLUMN
from tickloom.primitives.joins import BROADCAST_ROWS_SETTING, broadcast_if_small
from tickloom.sources.offsets import POSITION_SCHEMA, filter_from_offsets
from tickloom.sources.tables import read_table
from tickloom.sources.topics import FileTopic

ORDERED_QUERIES = [
    analytics.bar_price_trend,
    analytics.rolling_volume_anomalies,
    analytics.trend_crossovers,
    quality.alarm_transitions,
    quality.frozen_price_runs,
    quality.price_spike_screen,
    quotes.dead_letters_with_cause,
    quotes.missing_bar_gaps,
    quotes.poll_outage_runs,
    readers.consumer_stalls,
    topic.anomaly_episodes,
    topic.bar_closing_delay,
]


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def count_json_parses(plan: str) -> int:
    """Count the JSON parses applied to every payload, excluding the conditional re-parse of ambiguous fields."""
    return plan.count("from_json(ArrayType")


@pytest.mark.parametrize("feed", ["awkward", "sf0.1"])
def test_gold_reads_one_column_parses_once_and_shuffles_once(
    request, spark, awkward_dir, plan_of, feed
):
    data_dir = (
        awkward_dir
        if feed == "awkward"
        else str(request.getfixturevalue("data_root") / feed)
    )
    plan = plan_of(topic.gold_bars_batch(spark, data_dir))
    assert "ReadSchema: struct<msg_value:binary>" in plan
    assert count_json_parses(plan) == count_shuffles(plan) == 1
    assert "partial_sum" in plan and "BroadcastHashJoin" in plan


def test_silver_parses_once_and_does_not_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(
        messages.to_silver(
            messages.valid_ticks(read_table(spark, awkward_dir, "tick_messages"))
        )
    )
    assert (count_json_parses(plan), count_shuffles(plan)) == (1, 0)


def test_ticks_are_published_without_a_shuffle(spark, awkward_dir, plan_of):
    outgoing_df = messages.encode_ticks(
        normalize_quotes(read_table(spark, awkward_dir, "quote_polls"))
    )
    assert (
        count_shuffles(plan_of(FileTopic(spark, "unused").addressed(outgoing_df))) == 0
    )


def test_consumer_offset_filter_is_pushed_down(spark, awkward_dir, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    offsets_df = make_df(session, POSITION_SCHEMA, [("stock_prices", 0, 77)])
    plan = plan_of(
        filter_from_offsets(
            read_table(session, awkward_dir, "tick_messages"), offsets_df
        )
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(offset_no,77\)", plan)


def test_history_scan_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, plan_of
):
    plan = plan_of(analytics.daily_vwap(spark, awkward_dir))
    assert "GreaterThan(price,0.0)" in plan
    assert (
        "ReadSchema: struct<ticker:string,event_time:timestamp,price:double,volume:int>"
        in plan
    )


@pytest.mark.parametrize("query", [analytics.ohlc_candles, analytics.top_movers])
def test_open_and_close_prices_avoid_sort_aggregate(spark, awkward_dir, plan_of, query):
    assert "SortAggregate" not in plan_of(query(spark, awkward_dir))


def test_replay_prunes_date_partitions(spark, lake, plan_of):
    lake.bronze.append(messages.to_bronze(make_messages_df(spark, make_tick_json())))
    assert re.search(
        "PartitionFilters: .*2024-01-03",
        plan_of(replay_bronze(lake.bronze.read(), [date(2024, 1, 3)])),
    )


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(topic.first_messages(spark, awkward_dir))
    assert re.search(
        r"row_number\(\), 5, Partial", plan_of(analytics.top_movers(spark, awkward_dir))
    )


@pytest.mark.parametrize("query", ORDERED_QUERIES, ids=lambda query: query.__name__)
def test_ordered_queries_partition_by_segment_and_avoid_python_udfs(
    spark, awkward_dir, plan_of, tiny_segments, query
):
    plan = plan_of(query(spark, awkward_dir))
    assert re.search(rf"hashpartitioning\([^)]*{SEGMENT_COLUMN}", plan)
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas", plan)


def test_lateness_profile_does_not_sort_ticks(spark, awkward_dir, plan_of):
    plan = plan_of(topic.tick_lateness_profile(spark, awkward_dir))
    assert "BroadcastHashJoin" in plan and "partial_count" in plan
    assert not re.search(
        "Sort|Window|CartesianProduct|NestedLoopJoin|Python|Pandas", plan
    )


def test_broadcast_if_small_respects_row_limit(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_ROWS_SETTING, "10")
    small_plan, large_plan = (
        plan_of(session.range(99).join(broadcast_if_small(session.range(n)), "id"))
        for n in (10, 11)
    )
    assert "BroadcastHashJoin" in small_plan and "BroadcastHashJoin" not in large_plan
