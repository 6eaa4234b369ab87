-- The few keys that dominate each partition, as candidates for spreading the load.
-- uses: tick_objects
SELECT
    topic, partition_no, ticker_key,
    count(*) AS estimated_count,
    CAST(sum(count(*)) OVER (PARTITION BY topic, partition_no) AS BIGINT) AS partition_messages
FROM tick_objects
GROUP BY topic, partition_no, ticker_key
QUALIFY ticker_key IS NOT NULL AND estimated_count * 10 >= partition_messages
