"""Tests for publishing to and consuming from topics. The polls and broker addresses are synthetic."""

import json
from types import SimpleNamespace

from pyspark import TaskContext

from tests.comparison import (
    assert_same_rows,
    to_sorted_records,
    rows,
    run_duckdb,
    values,
)
from tests.samples import (
    at,
    make_df,
    make_message,
    make_poll,
    make_stored_tick,
    make_tick_json,
)
from tickloom import schemas
from tickloom.defaults import DEAD_LETTER_TOPIC
from tickloom.jobs.publishing import publish_quotes
from tickloom.jobs.reader_group import ConsumerGroup
from tickloom.operators import messages
from tickloom.plans.definitions import duckdb_sql
from tickloom.plans.quotes import symbol_send_order
from tickloom.sources.offsets import POSITION_SCHEMA, filter_from_offsets
from tickloom.sources.topics import (
    FileTopic,
    KafkaTopic,
    from_kafka,
    partition_and_sort_by_producer,
    open_topic,
    to_kafka,
)


def test_key_partition_and_order_are_preserved_across_publishes(
    spark, tmp_path, tiny_segments
):
    topic = FileTopic(spark, str(tmp_path / "topic"))
    for seconds in (range(19, -1, -1), range(20, 21), range(0), range(21, 30)):
        ticks = [
            make_stored_tick(second, at(second), ticker="ABCAA"[second % 5])
            for second in seconds
        ]
        topic.publish(
            messages.encode_ticks(make_df(spark, schemas.TICK_HISTORY_SCHEMA, ticks))
        )
    message_rows = rows(
        topic.read().select("partition_no", "offset_no", "broker_time", "msg_key")
    )

    assert len(message_rows) == 30
    assert len({(key, partition) for partition, _, _, key in message_rows}) == 3
    for partition in {row[0] for row in message_rows}:
        offsets, times = zip(*(row[1:3] for row in message_rows if row[0] == partition))
        assert len(set(offsets)) == len(offsets)
        assert list(times) == sorted(times)


def test_task_retries_do_not_lose_or_duplicate_messages(spark, tmp_path, tiny_segments):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    ticks_df = make_df(
        spark,
        schemas.TICK_HISTORY_SCHEMA,
        [make_stored_tick(second, at(second)) for second in range(20)],
    )
    topic = FileTopic(spark, str(tmp_path / "topic"))
    topic.publish(
        messages.encode_ticks(ticks_df.mapInArrow(fail_first_attempt, ticks_df.schema))
    )
    assert rows(topic.read().select("offset_no", "broker_time")) == [
        (second, at(second)) for second in range(20)
    ]


def test_dead_letter_includes_full_last_published_tick(spark, tmp_path):
    tick_topic = FileTopic(spark, str(tmp_path / "ticks"))
    dead_letter_topic = FileTopic(spark, str(tmp_path / "dead"), DEAD_LETTER_TOPIC)
    polls = [
        make_poll(1, 0.0),
        make_poll(2, None),
        make_poll(3, None, error="Timeout", attempts=2),
    ]
    publish_quotes(
        make_df(spark, schemas.POLL_SCHEMA, polls),
        tick_topic,
        dead_letter_topic,
        fixed_labels=False,
    )

    (tick,) = map(json.loads, values(tick_topic.read(), "msg_value"))
    first, second = (
        json.loads(record["msg_value"])
        for record in to_sorted_records(dead_letter_topic.read())
    )
    assert (tick["price"], tick["volume"], tick["timestamp"]) == (
        None,
        0,
        "2024-01-02T09:30:02.000000",
    )
    assert (first["error"], first["last_known_price"]) == ("ZeroPrice", None)
    assert second == {
        "ticker": "AAA",
        "timestamp": "2024-01-02T09:30:03.000000",
        "error": "Timeout",
        "error_message": "made-up failure",
        "retry_count": 2,
        "source": "vendor_producer",
        "last_known_price": tick,
    }


def test_consumer_group_reads_each_message_once(spark, lake):
    message_rows = [
        make_message(offset, make_tick_json(), partition=partition)
        for partition in (0, 1)
        for offset in (3, 4, 7)
    ]
    committed_offsets = [(at(0), 0, 7), (at(1), 0, 4), (at(1), 1, None), (at(1), 2, 50)]
    offset_rows = [
        (time, "g", "stock_prices", partition, offset, None)
        for time, partition, offset in committed_offsets
    ]
    snapshots_df = make_df(spark, schemas.CONSUMER_OFFSET_SCHEMA, offset_rows)

    def resume(topic_rows: list[tuple]) -> list[tuple]:
        consumed_df = ConsumerGroup(lake, "g").resume(
            make_df(spark, schemas.ENVELOPE_SCHEMA, topic_rows), snapshots_df
        )
        return rows(consumed_df.select("partition_no", "offset_no"))

    assert resume(message_rows) == [(0, 4), (0, 7), (1, 3), (1, 4), (1, 7)]
    assert resume(message_rows) == []
    assert resume([*message_rows, make_message(8, "plain text")]) == [(0, 8)]
    assert rows(ConsumerGroup(lake, "g").positions.read().drop("topic")) == [
        (0, 9),
        (1, 8),
        (2, 50),
    ]


def test_open_topic_resolves_uri_to_kafka_or_file_topic(spark):
    topic = open_topic(spark, "kafka://one.invalid:9092,two.invalid:9092/prices")
    assert topic == KafkaTopic(spark, "one.invalid:9092,two.invalid:9092", "prices")
    assert (
        topic.connector_options(subscribe="prices")["kafka.bootstrap.servers"]
        == topic.bootstrap_servers
    )
    assert open_topic(spark, "hdfs:///landing") == FileTopic(spark, "hdfs:///landing")


def test_kafka_records_round_trip_through_envelope_schema(spark):
    kafka_schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    envelope_df = from_kafka(
        make_df(spark, kafka_schema, [(b"AAA", b"{}", "stock_prices", 0, 5, at(0))])
    )
    assert envelope_df.dtypes == make_df(spark, schemas.ENVELOPE_SCHEMA, []).dtypes
    assert rows(envelope_df) == [make_message(5, "{}")]
    assert to_sorted_records(to_kafka(envelope_df)) == [{"key": b"AAA", "value": b"{}"}]


def test_batch_size_applies_to_kafka_and_file_topics(spark):
    assert open_topic(
        spark, "kafka://one.invalid:9092/prices", batch_size=9
    ).options == {"maxOffsetsPerTrigger": "9"}
    assert open_topic(spark, "hdfs:///landing", batch_size=9).files_per_batch == 9


def test_messages_with_same_key_are_produced_in_order_by_one_task(spark):
    ticks = [
        make_stored_tick(second, at(second), ticker="ABC"[second % 3])
        for second in range(30, 0, -1)
    ]
    outgoing_df = partition_and_sort_by_producer(
        messages.encode_ticks(
            make_df(spark, schemas.TICK_HISTORY_SCHEMA, ticks).repartition(4)
        )
    )
    outgoing_rows = outgoing_df.selectExpr(
        "string(msg_key)", "spark_partition_id()", "sequence_no"
    ).collect()
    for key in "ABC":
        partition_ids, sequence_numbers = zip(
            *(row[1:] for row in outgoing_rows if row[0] == key)
        )
        assert len(set(partition_ids)) == 1 and list(sequence_numbers) == sorted(
            sequence_numbers
        )


def test_stored_send_order_matches_publish_order(
    spark, lake, awkward_dir, tiny_segments
):
    stored_df = symbol_send_order(spark, awkward_dir, lake.root)
    reference_sql = f"""
        SELECT poll_id, ticker, fetched_at, row_number() OVER (PARTITION BY failed, ticker ORDER BY fetched_at, poll_id)
        FROM ({duckdb_sql("polls")})
    """
    assert_same_rows(
        stored_df.drop("topic", "sender_no", "send_no"),
        run_duckdb(reference_sql, awkward_dir),
    )
    outgoing_df = partition_and_sort_by_producer(
        spark.read.parquet(lake.path("outbox"))
    ).selectExpr("spark_partition_id()", "sequence_no")
    assert (
        outgoing_df.collect()
        == stored_df.orderBy("sender_no", "send_no")
        .select("sender_no", "poll_id")
        .collect()
    )


def test_kafka_backlog_sums_offset_lag_across_partitions(spark):
    source_progress = SimpleNamespace(
        endOffset='{"prices": {"0": 5}}', latestOffset='{"prices": {"0": 9, "1": 2}}'
    )
    assert (
        KafkaTopic(spark, "one.invalid:9092", "prices").backlog(
            "", SimpleNamespace(sources=[source_progress])
        )
        == 6
    )


def test_filter_from_offsets_handles_many_noncontiguous_partitions(spark):
    start_offsets = {
        partition: partition % 5 for partition in range(300) if partition % 7
    }
    message_rows = [
        make_message(offset, None, partition=partition)
        for partition in range(300)
        for offset in range(5)
    ]
    offsets_df = make_df(
        spark,
        POSITION_SCHEMA,
        [
            ("stock_prices", *partition_offset)
            for partition_offset in start_offsets.items()
        ],
    )
    unread_df = filter_from_offsets(
        make_df(spark, schemas.ENVELOPE_SCHEMA, message_rows), offsets_df
    ).select("partition_no", "offset_no")
    assert rows(unread_df) == [
        row[1:3] for row in message_rows if row[2] >= start_offsets.get(row[1], 0)
    ]
