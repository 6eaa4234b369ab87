-- How keys load the partitions, and which keys are split across partitions.
-- uses: tick_objects
SELECT
    topic, partition_no, ticker_key,
    count(*) AS message_count,
    count(*) / sum(count(*)) OVER (PARTITION BY topic, partition_no) AS partition_share,
    count(*) OVER (PARTITION BY topic, ticker_key) AS key_partitions,
    count(*) OVER (PARTITION BY topic, ticker_key) > 1 AND ticker_key IS NOT NULL AS is_split
FROM tick_objects
GROUP BY topic, partition_no, ticker_key
