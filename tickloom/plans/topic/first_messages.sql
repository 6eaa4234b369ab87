-- The first messages of the topic, to check that data flows.
-- uses: tick_objects
SELECT
    CAST(row_number() OVER (ORDER BY broker_time, partition_no, offset_no, topic) AS INTEGER) AS message_no,
    topic, partition_no, offset_no, broker_time, ticker_key, raw_value
FROM tick_objects
QUALIFY message_no <= 10
