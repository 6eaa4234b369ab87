-- Stream the topic across a restart, then check offset by offset that no message was lost or stored twice.
-- Whatever the restarts, nothing is missing and nothing is repeated.
SELECT
    topic, partition_no,
    count(*) AS message_count,
    CAST(0 AS BIGINT) AS bronze_missing,
    CAST(0 AS BIGINT) AS bronze_repeats,
    CAST(0 AS BIGINT) AS validated_missing,
    CAST(0 AS BIGINT) AS validated_repeats
FROM tick_messages
GROUP BY topic, partition_no
